"""Tests for ingesting landing files into bronze. The malformed lines and customer records are synthetic."""

import os
import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, substring_index

from tests.staged import stage
from tests.support import assert_rows_equal
from tillhouse.jobs import raw_files
from tillhouse.jobs.monitoring import row_accounting
from tillhouse.session import settings
from tillhouse.sources.feeds import (
    CLICKSTREAM,
    FEEDS,
    LINEAGE,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    cdc_envelope_columns,
)
from tillhouse.sources.formats import UNPARSED, CsvDialect, parse_json_lines
from tillhouse.sources.staging import Staging
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import bronze, silver

PRODUCT_HEADER = ",".join(PRODUCTS.columns)


def write_landing_file(warehouse, feed, relative_path, *lines, modified_at=None):
    path = Path(warehouse.landing.folder_of(feed)) / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    if modified_at:
        os.utime(path, (modified_at, modified_at))


def test_ingests_each_file_once_with_lineage_and_expectation_counts(warehouse):
    write_landing_file(
        warehouse,
        PRODUCTS,
        "batch_no=1/a.csv",
        PRODUCT_HEADER,
        "p1,s1,Tent,,,",
        "p2,,Stove,,,",
    )
    bronze.ingest(warehouse, [PRODUCTS])
    bronze.ingest(warehouse, [PRODUCTS])
    write_landing_file(
        warehouse, PRODUCTS, "batch_no=2/b.csv", PRODUCT_HEADER, "p1,s1,Tent,,,"
    )
    bronze.ingest(warehouse, [PRODUCTS])

    lineage_cols = (
        "product_id",
        "batch_no",
        substring_index("_source_file", "/", -1),
        isnotnull("_ingested_at"),
    )
    valid = [("p1", 1, "a.csv", True), ("p1", 2, "b.csv", True)]
    quarantined = [("p2", 1, "a.csv", True)]
    assert_rows_equal(
        warehouse.read("bronze_products").select(*lineage_cols), valid + quarantined
    )
    assert_rows_equal(
        warehouse.read("bronze_products_valid").select(*lineage_cols), valid
    )
    assert_rows_equal(
        warehouse.read("bronze_products_quarantined").select(*lineage_cols), quarantined
    )
    counts_df = (
        warehouse.read("bronze_products_expectations")
        .groupBy("rule")
        .sum("checked_rows", "failed_rows")
    )
    assert_rows_equal(counts_df, [("valid_product_id", 3, 0), ("valid_sku", 3, 1)])


def test_rejects_write_to_table_with_missing_checkpoint(warehouse):
    write_landing_file(warehouse, PRODUCTS, "batch_no=1/a.csv", PRODUCT_HEADER, "p1,s1")
    bronze.append_new_files(warehouse, PRODUCTS)
    silver.maintain(warehouse, PRODUCTS)
    restored = Warehouse(
        warehouse.spark, str(Path(warehouse.folder).parent), "restored"
    )
    shutil.copytree(
        warehouse.folder, restored.folder, ignore=shutil.ignore_patterns("progress")
    )
    for job in (bronze.append_new_files, silver.maintain):
        with pytest.raises(RuntimeError, match="progress"):
            job(restored, PRODUCTS)


def test_unpartitioned_files_are_sequenced_by_mtime_with_no_age_limit(warehouse):
    write_landing_file(
        warehouse,
        PRODUCTS,
        "a.csv",
        PRODUCT_HEADER,
        "p1,s1,Tent,,,5",
        modified_at=1_700_000_000,
    )
    bronze.ingest(warehouse, [PRODUCTS])
    write_landing_file(
        warehouse,
        PRODUCTS,
        "b.csv",
        PRODUCT_HEADER,
        "p1,s1,Tent,,,9",
        "p2,s2,,,,1",
        modified_at=1_000_000_000,
    )
    bronze.ingest(warehouse, [PRODUCTS])
    silver.maintain(warehouse, PRODUCTS)
    assert_rows_equal(
        warehouse.read("silver_products").select("product_id", "price_usd"),
        [("p1", 5.0), ("p2", 1.0)],
    )


def test_reads_external_feed_folder_in_place_with_bom_and_crlf(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "lake"),
        feed_folders={"products": str(tmp_path / "inbox")},
    )
    write_landing_file(
        warehouse,
        PRODUCTS,
        "export.csv",
        f"\ufeff{PRODUCT_HEADER}\r",
        'p1,s1,"Pot, large",Camping,1.5,20\r',
    )
    bronze.ingest(warehouse, [PRODUCTS])
    valid_df = warehouse.read("bronze_products_valid").selectExpr(
        "name", "price_usd", "_source_file LIKE '%/inbox/%'"
    )
    assert_rows_equal(valid_df, [("Pot, large", 20.0, True)])
    with pytest.raises(ValueError, match="no such feed: returns"):
        Warehouse(spark, str(tmp_path), feed_folders={"returns": "anywhere"})


@pytest.mark.parametrize("feed", [ORDER_ITEMS, PRODUCTS], ids=lambda feed: feed.name)
def test_change_feed_is_registered_as_streaming_temp_view(spark, awkward, feed):
    view_name = silver.register_change_feed(Staging(spark, awkward).stream(feed), feed)
    changes_df = spark.sql(f"SELECT * FROM {view_name}")
    assert changes_df.isStreaming and spark.catalog.getTable(view_name).isTemporary
    assert changes_df.columns == [*feed.columns, *LINEAGE]


def test_row_accounting_detects_silver_lag(spark, warehouse):
    write_landing_file(
        warehouse,
        PRODUCTS,
        "batch_no=1/a.csv",
        PRODUCT_HEADER,
        "p1,s1",
        "p1,s2",
        "p2,s3",
        "p3",
    )
    bronze.ingest(warehouse, [PRODUCTS])
    assert_rows_equal(
        row_accounting(spark, warehouse.folder).where("raw_rows > 0"),
        [("products", 4, 1, 0, 1, 0, 2, 0)],
    )
    silver.maintain(warehouse, PRODUCTS)
    write_landing_file(
        warehouse, PRODUCTS, "batch_no=2/a.csv", PRODUCT_HEADER, "p1,s2,,,,9"
    )
    bronze.ingest(warehouse, [PRODUCTS])
    assert_rows_equal(
        row_accounting(spark, warehouse.folder).where("raw_rows > 0"),
        [("products", 5, 1, 0, 2, 2, 0, 1)],
    )


def test_rejects_mix_of_partitioned_and_unpartitioned_files(warehouse):
    write_landing_file(warehouse, PRODUCTS, "loose.csv", PRODUCT_HEADER, "p1,s1,,,,5")
    write_landing_file(
        warehouse, PRODUCTS, "batch_no=99/a.csv", PRODUCT_HEADER, "p1,s1,,,,9"
    )
    with pytest.raises(ValueError, match="loose.csv"):
        bronze.ingest(warehouse, [PRODUCTS])


def test_large_file_with_unclosed_quote_is_split_without_row_loss(spark, warehouse):
    lines = ['p,s,"Tent', *(f"p{number},s,Mat,Camping,1,2" for number in range(999))]
    write_landing_file(warehouse, PRODUCTS, "batch_no=1/a.csv", PRODUCT_HEADER, *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8_000}):
        bronze.ingest(warehouse, [PRODUCTS])
    bronze_df = warehouse.read("bronze_products")
    assert bronze_df.count() == 1_000 and len(bronze_df.inputFiles()) == 3


def test_multiline_csv_quarantines_lines_after_unclosed_quote(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), csv_dialect=CsvDialect.RFC4180)
    write_landing_file(
        warehouse,
        PRODUCTS,
        "a.csv",
        PRODUCT_HEADER,
        'p1,s,"two\nlines","",5d,2',
        'p2,s,"Tent',
        "p3,s,Mat,,1,2",
    )
    bronze.ingest(warehouse, [PRODUCTS])
    valid_df = warehouse.read("bronze_products_valid").select(*PRODUCTS.columns)
    assert_rows_equal(valid_df, [("p1", "s", "two\nlines", "", None, 2.0)])
    assert "p3,s,Mat" in warehouse.read("bronze_products_quarantined").first()[UNPARSED]


def test_readers_ingestion_and_audit_agree_on_malformed_lines(spark, tmp_path):
    event_prefix = '{"event_id":"a","event_type":"b","event_timestamp":"c"'
    events = [
        event_prefix + suffix
        for suffix in (
            "}",
            "}\r",
            "}]} junk",
            "},0] junk",
            ',"z":NaN}',
            ",'z':1}",
            '}],"_seal":0}',
        )
    ]
    products = [
        PRODUCT_HEADER,
        "p1,s,,,5d,12f",
        "p2,s,lone\rreturn,,0x1p3,1e3\r",
        '\0p3,s,"",\ufdd2,.5,"7"\r',
    ]
    lines = [
        {"file_path": feed, "line_no": line_no, "feed": feed, "line_text": text}
        for feed, texts in (("clickstream", events), ("products", products))
        for line_no, text in enumerate(texts, 1)
    ]
    folder = stage(tmp_path, landing_lines=lines)
    assert_rows_equal(
        raw_files.read_json_clickstream(spark, folder).select("event_id"),
        [("a",)] * 2 + [(None,)] * 5,
    )
    products_df = raw_files.read_csv_products(spark, folder).select(
        "name", "weight_kg", "price_usd"
    )
    assert_rows_equal(
        products_df,
        [(None, None, None), ("lone\rreturn", None, 1000.0), (None, 0.5, 7.0)],
    )
    counts_df = raw_files.ingest_text_files(spark, folder).drop("file_path")
    assert_rows_equal(counts_df, [("clickstream", 7, 2, 5), ("products", 3, 3, 0)])
    assert_rows_equal(
        raw_files.landing_audit(spark, folder)
        .where("row_count > 0")
        .select("row_count"),
        [(7,), (3,)],
    )


def test_unclosed_quote_does_not_corrupt_other_lines(warehouse):
    lines = (
        'p1,s1,"Tent,Camping,1,2',
        "",
        'p2,s2,"Pot, 9""",Camping,"1,5",2,extra',
        "p3,s3,Mat,Camping,1,2",
    )
    write_landing_file(warehouse, PRODUCTS, "a.csv", "any,header", *lines)
    bronze.ingest(warehouse, [PRODUCTS])
    bronze_df = warehouse.read("bronze_products")
    assert bronze_df.count() == 3
    unaffected_df = bronze_df.where("product_id != 'p1'").select(
        "name", "weight_kg", "price_usd", UNPARSED
    )
    assert_rows_equal(
        unaffected_df, [('Pot, 9"', None, 2.0, lines[2]), ("Mat", 1.0, 2.0, None)]
    )


def test_cdc_envelope_handles_custom_schema_and_malformed_lines(spark):
    cases = {
        '{"after": {"size": 2, "colour": "red", "id": "a"}, "op": "c", "ts_ms": 1}': (
            "c",
            1,
            None,
            ("a", 2),
        ),
        '{"op": "u", "ts_ms": "soon", "before": {"size": "big", "id": "b"}}': (
            "u",
            None,
            ("b", None),
            None,
        ),
        '{"op": "u", "ts_ms": 3, "after": {"id": "c"': (None, None, None, None),
        '{"op": "u"} and more': (None, None, None, None),
        '{"op": "u"},{"op": "d"}': (None, None, None, None),
        '[{"op": "u"}]': (None, None, None, None),
    }
    lines_df = spark.createDataFrame(
        [(line,) for line in (*cases, "", "   ")], "line string"
    )
    parsed_df = parse_json_lines(
        lines_df, "line", cdc_envelope_columns({"id": "string", "size": "int"})
    )
    assert_rows_equal(parsed_df.drop(UNPARSED), list(cases.values()))
    assert_rows_equal(
        parsed_df.select(UNPARSED).dropna(), [(line,) for line in list(cases)[1:]]
    )


def test_batch_delivery_is_idempotent(spark, warehouse, awkward):
    events_df = Staging(spark, awkward).read(CLICKSTREAM)
    warehouse.landing.deliver(CLICKSTREAM, events_df.where("batch_no < 3"))
    warehouse.landing.deliver(CLICKSTREAM, events_df)
    totals_df = (
        warehouse.landing.audit().where("batch_no = 4").select("feed", "row_count")
    )
    assert_rows_equal(
        totals_df,
        [
            (feed.name, events_df.count() if feed is CLICKSTREAM else 0)
            for feed in FEEDS
        ],
    )


def test_incrementally_staged_batch_is_ingested_exactly_once(
    spark, warehouse, tmp_path
):
    first, second = (
        {"product_id": product_id, "sku": "", "name": "a\nb \ufdd4n"}
        for product_id in ("p1", "p2")
    )
    for rows in ([first], [first, second], []):
        staged_df = Staging(spark, stage(tmp_path / "in", products=rows)).read(PRODUCTS)
        warehouse.landing.deliver(PRODUCTS, staged_df)
        bronze.append_new_files(warehouse, PRODUCTS)
        assert_rows_equal(
            warehouse.read("bronze_products").select(staged_df.columns), staged_df
        )


def test_audit_raises_on_unreadable_file(warehouse):
    write_landing_file(
        warehouse, ORDERS, "batch_no=1/a.csv.gz", "not compressed at all"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        warehouse.landing.audit().collect()
