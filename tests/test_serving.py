"""Tests for catalog registration and data quality history across successive runs."""

from tests.support import (
    SQL,
    assert_rows_equal,
    get_parquet_codecs,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.jobs.serving import (
    quality_history_run,
    consume_new_rows,
    record_quality_results,
    warehouse_catalog_run,
)
from tillhouse.sources.feeds import INVENTORY
from tillhouse.sources.staging import Staging
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import silver


def test_catalog_exposes_current_rows_per_environment(spark, awkward):
    result = warehouse_catalog_run(spark, awkward)
    predicates = {"dev": "true", "prod": "batch_no < 4"}
    counts = {
        env: collect_sorted_rows(
            run_sql(awkward, SQL["landing_to_gold_run"], predicate)
        )
        for env, predicate in predicates.items()
    }
    actual = result.toArrow()
    assert_rows_equal(
        actual.drop_columns("description"),
        [(env, *row) for env in counts for row in counts[env]],
    )
    assert all(actual["description"].to_pylist())
    assert not spark.catalog.getTable("prod.silver_customers").isTemporary


def test_quality_history_records_each_run_once(spark, awkward, tmp_path):
    expected, previous_failures = [], {}
    for run_no, latest_batch_no in enumerate((2, 3, 4), 1):
        for layer, prefix in (("bronze", "bronze_"), ("silver", "")):
            results = run_sql(
                awkward, SQL[f"{layer}_expectations"], f"batch_no <= {latest_batch_no}"
            )
            for name, rule, checked, failed in collect_sorted_rows(results):
                delta = failed - previous_failures[name, rule] if run_no > 1 else None
                expected.append((run_no, prefix + name, rule, checked, failed, delta))
                previous_failures[name, rule] = failed
    assert len(expected) == 78
    assert_rows_equal(
        quality_history_run(spark, awkward, root=str(tmp_path), environment="watched"),
        expected,
    )
    record_quality_results(Warehouse(spark, str(tmp_path), "watched"), 3)
    assert_rows_equal(spark.table("watched.quality_history"), expected)


def test_consumer_output_is_zstd_compressed(spark, warehouse, awkward, tmp_path):
    silver.maintain(
        warehouse, INVENTORY, rows=Staging(spark, awkward).stream(INVENTORY)
    )
    consumed_df = consume_new_rows(
        warehouse, "silver_inventory", str(tmp_path / "consumer"), run_no=1
    )
    assert_rows_equal(consumed_df.drop("run_no"), warehouse.read("silver_inventory"))
    assert get_parquet_codecs(tmp_path / "consumer") == {"ZSTD"}
