"""Tests for small-file compaction and quarantine replay."""

import pytest
from pyspark.sql.functions import col

from tests.event_log import SessionActivity
from tests.staged import stage
from tests.support import SQL, assert_rows_equal, run_sql
from tillhouse.jobs import maintenance
from tillhouse.plans.retail import StoredRetailData
from tillhouse.sources.feeds import ORDER_ITEMS
from tillhouse.sources.landing import FIRST_REPLAY_NUMBER
from tillhouse.sources.sinks import APPEND_NO, DailyLog, SinkDefinition
from tillhouse.sources.staging import Staging
from tillhouse.streaming import bronze
from tillhouse.streaming.counters import watch_delivery_quality
from tillhouse.streaming.runner import run_available_now


def append(log, df):
    df.write.mode("append").parquet(f"{log.folder}_inbox")
    stream_df = log.spark.readStream.schema(df.schema).parquet(f"{log.folder}_inbox")
    run_available_now(log.writer(stream_df), f"{log.folder}_progress")
    return df


@pytest.fixture
def fragmented(spark, tmp_path):
    """Build a log from three appends of four input files each. Most rows are duplicates in the day 1 partition."""
    definition = SinkDefinition(
        "log", "", {"text": "string", "day": "int"}, "log", ["day", APPEND_NO]
    )
    log = DailyLog(spark, str(tmp_path / "log"), definition)
    for _ in range(3):
        day_expr = "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE 1 END AS day"
        append(log, spark.range(0, 1_000, 1, 4).selectExpr("'same' AS text", day_expr))
    return log


def test_compaction_reports_daily_event_counts(spark, awkward):
    report = maintenance.compact_event_table(spark, awkward).toArrow()
    daily_counts_sql = f"""
        SELECT event_timestamp::date AS event_date, count(*) AS row_count, count(DISTINCT event_id) AS event_count
        FROM ({SQL["silver_clickstream"]}) GROUP BY ALL
    """
    assert_rows_equal(
        report.drop_columns(["files_before", "files_after"]),
        run_sql(awkward, daily_counts_sql),
    )
    assert set(report["files_after"].to_pylist()) == {1}
    assert max(report["files_before"].to_pylist()) > 1


def test_compaction_preserves_rows_and_rewrites_each_once(spark, fragmented):
    original_df = fragmented.read()
    assert_rows_equal(
        maintenance.compact(fragmented),
        [(None, 300, 3, 1), (2, 300, 3, 1), (1, 2_400, 3, 1)],
    )
    assert_rows_equal(maintenance.compact(fragmented), [])
    assert len(fragmented.compactions()) == 1
    appended_df = append(fragmented, spark.sql("SELECT 'new' AS text, 5 AS day"))
    assert_rows_equal(fragmented.read(), original_df.union(appended_df))
    assert_rows_equal(spark.sql(fragmented.statement()), original_df.union(appended_df))
    assert_rows_equal(maintenance.compact(fragmented), [(5, 1, 1, 1)])
    assert_rows_equal(fragmented.read(), original_df.union(appended_df))


def test_day_filter_prunes_partitions(spark, fragmented):
    def count_files_read():
        activity = SessionActivity(spark)
        assert len(fragmented.read().where("day = 2").collect()) == 300
        return activity.files_read()

    assert count_files_read() == 3
    maintenance.compact(fragmented)
    assert count_files_read() == 1


def test_streaming_read_does_not_duplicate_rows_after_compaction(
    spark, fragmented, tmp_path
):
    def sync_and_read_copy():
        writer = (
            fragmented.stream()
            .writeStream.format("parquet")
            .option("path", str(tmp_path / "copy"))
        )
        run_available_now(writer, str(tmp_path / "copy_progress"))
        return spark.read.parquet(str(tmp_path / "copy"))

    assert sync_and_read_copy().count() == 3_000
    append(fragmented, spark.sql("SELECT 'new' AS text, 5 AS day"))
    maintenance.compact(fragmented)
    assert_rows_equal(sync_and_read_copy(), fragmented.read())


def test_compaction_that_loses_rows_is_not_committed(fragmented, monkeypatch):
    original_add = fragmented.add_compaction
    monkeypatch.setattr(
        fragmented,
        "add_compaction",
        lambda df, *args: original_add(df.where("day IS NOT NULL"), *args),
    )
    with pytest.raises(maintenance.CompactionError):
        maintenance.compact(fragmented)
    assert fragmented.compactions() == []
    assert fragmented.read().count() == 3_000


def test_compaction_preserves_concurrent_appends(spark, fragmented, monkeypatch):
    def read_then_append(original_read=fragmented.uncompacted):
        df = original_read()
        append(fragmented, spark.sql("SELECT 'new' AS text, 1 AS day"))
        return df

    monkeypatch.setattr(fragmented, "uncompacted", read_then_append)
    assert_rows_equal(
        maintenance.compact(fragmented).groupBy().sum("row_count"), [(3_000,)]
    )
    assert fragmented.read().count() == 3_001


def test_replay_is_idempotent_and_leaves_quarantine_unchanged(
    spark, warehouse, tmp_path
):
    lines = [
        {"order_item_id": sku, "order_id": "o", "sku": sku, "quantity": 1}
        for sku in ("A", "A", "B", "shared")
    ]
    warehouse.landing.deliver(
        ORDER_ITEMS,
        Staging(spark, stage(tmp_path / "in", order_items=lines)).read(ORDER_ITEMS),
    )
    bronze.ingest(warehouse)
    quarantine_before = warehouse.read("bronze_order_items_quarantined").toArrow()
    products_df = spark.createDataFrame(
        [("a", "A"), ("b", "B"), ("c", "shared"), ("d", "shared")],
        ["product_id", "sku"],
    )

    def replay(catalog_df):
        outcomes_df = (
            maintenance.replay_quarantine(warehouse, catalog_df)
            .select("sku", "outcome")
            .distinct()
        )
        return outcomes_df, warehouse.read("bronze_order_items_valid").select(
            "product_id"
        )

    outcomes_df, valid_df = replay(products_df.where(col("sku") != "B"))
    assert_rows_equal(
        outcomes_df, [("A", "repaired"), ("B", "unknown"), ("shared", "ambiguous")]
    )
    assert_rows_equal(valid_df, [("a",), ("a",)])
    for _ in range(2):
        assert_rows_equal(replay(products_df)[1], [("a",), ("a",), ("b",)])
    assert_rows_equal(
        warehouse.read("bronze_order_items_quarantined"), quarantine_before
    )
    audit_df = (
        warehouse.landing.audit()
        .where("feed = 'order_items'")
        .select("batch_no", "row_count")
    )
    assert_rows_equal(
        audit_df, [(1, 4), (FIRST_REPLAY_NUMBER, 6), (FIRST_REPLAY_NUMBER + 1, 7)]
    )
    quality_df = watch_delivery_quality(warehouse, StoredRetailData(warehouse)).select(
        "batch_no", "raw_rows"
    )
    assert_rows_equal(
        quality_df, [(1, 4), (FIRST_REPLAY_NUMBER, 2), (FIRST_REPLAY_NUMBER + 1, 1)]
    )
