"""Tests for the initial load of a keyed silver table."""

import pytest
from pyspark.sql.functions import lit

from tests.event_log import SessionActivity
from tests.support import assert_rows_equal
from tillhouse.sources.feeds import ORDER_ITEMS, ORDERS
from tillhouse.streaming.silver import merge_changes


@pytest.mark.parametrize("feed", [ORDERS, ORDER_ITEMS], ids=lambda feed: feed.name)
def test_preserves_source_file_column_without_shuffling_it(spark, warehouse, feed):
    columns = [f"CAST(id AS {dtype}) AS {name}" for name, dtype in feed.columns.items()]
    source_file_expr = "repeat(string(nullif(id % 4, 0)), 2000) AS _source_file"
    source_df = spark.range(1, 2_001).selectExpr(
        *columns, "1L AS batch_no", source_file_expr, "now() AS _ingested_at"
    )
    activity = SessionActivity(spark)
    merged_df = merge_changes(
        warehouse,
        feed,
        source_df.withColumn("timestamp", lit("2025-04-01T10:00:00")),
        0,
    )
    assert 0 < activity.shuffled_bytes() < 2_000 * 600
    assert_rows_equal(
        merged_df.select("order_id", "_source_file"),
        source_df.select("order_id", "_source_file"),
    )
