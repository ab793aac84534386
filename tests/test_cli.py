"""Tests for the command-line interface."""

from datetime import UTC, date, datetime

import pytest

from tests.support import SQL, assert_rows_equal, run_sql
from tillhouse.cli import main
from tillhouse.queries import discover_queries
from tillhouse.sources.catalog import TABLES


def test_daily_workflow_end_to_end(spark, awkward, tmp_path, capsys):
    def run_command(*args):
        output = str(tmp_path / args[0])
        main(
            [
                *args,
                "--root",
                str(tmp_path / "lake"),
                "--environment",
                "qa",
                "--output",
                output,
            ]
        )
        return spark.read.parquet(output)

    def get_expected(name):
        return run_sql(awkward, SQL[name], rows="batch_no = 3")

    assert run_command("land", awkward, "--batch", "3").count() == 6
    assert_rows_equal(run_command("ingest"), get_expected("ingestion_run"))
    assert_rows_equal(
        run_command("transform", "--as-of", "2025-05-26"), get_expected("mart_totals")
    )
    assert_rows_equal(
        run_command("sql", "SELECT * FROM gold_customer_360"),
        get_expected("gold_customer_360"),
    )
    assert_rows_equal(
        run_command("live", "live_product_sales"), get_expected("stream_product_sales")
    )
    assert_rows_equal(run_command("compact").select("files_after").distinct(), [(1,)])
    assert_rows_equal(run_command("star"), get_expected("star_schema_publish"))
    assert_rows_equal(
        run_command("replay").groupBy().sum("count"),
        [(get_expected("quarantine_replay").num_rows,)],
    )
    revalidated_df = run_command(
        "gate", "products", "valid_sku=", "priced=price_usd > 0"
    ).where("feed = 'products'")
    priced_products = run_sql(
        awkward,
        "FROM products_feed WHERE product_id IS NOT NULL AND price_usd > 0",
        "batch_no = 3",
    )
    assert_rows_equal(
        revalidated_df.select("valid_rows"), [(priced_products.num_rows,)]
    )
    assert (
        run_command("erase").where("path LIKE '%/qa/tables/silver_products'").count()
        == 1
    )

    main(["audit", "--root", str(tmp_path / "lake"), "--environment", "qa"])
    assert "|clickstream|json" in capsys.readouterr().out


def test_recency_as_of_date_defaults_to_today(spark, awkward, tmp_path):
    start_date = datetime.now(UTC).date()
    main(["query", "gold_customer_360", awkward, "--output", str(tmp_path / "out")])
    customer = (
        spark.read.parquet(str(tmp_path / "out"))
        .dropna(subset="order_count")
        .toArrow()
        .to_pylist()[0]
    )
    as_of = date.fromordinal(
        customer["last_order_date"].astimezone(UTC).toordinal()
        + customer["days_since_last_order"]
    )
    assert start_date <= as_of <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    ("command", "names"), [("queries", discover_queries()), ("tables", TABLES)]
)
def test_lists_all_queries_and_tables_with_descriptions(capsys, command, names):
    main([command])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(names)


@pytest.mark.parametrize(
    "arguments",
    [["query", "nonsense", "data"], ["run", "--root", "lake", "--rate", "USD"], []],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
