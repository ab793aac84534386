"""Tests for the initial load of the silver clickstream table."""

from tests.event_log import SessionActivity
from tests.support import assert_rows_equal
from tillhouse.plans.silver import conform_events
from tillhouse.sources import sinks
from tillhouse.sources.feeds import CLICKSTREAM
from tillhouse.streaming import bronze, silver


def test_large_backlog_is_not_shuffled_and_later_batches_are_appended(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "LARGE_BACKLOG_BYTES", 1, raising=False)
    column_exprs = {
        "event_id": "string(id)",
        "event_timestamp": "format_string('2025-04-%02dT10:00:00', id % 20)",
    }
    columns = [
        f"{column_exprs.get(name, 'string(0)')} AS {name}"
        for name in CLICKSTREAM.columns
    ]
    events = spark.range(0, 10_100, 1, 2).selectExpr(
        *columns, "id DIV 10000 AS batch_no"
    )
    activity = SessionActivity(spark)
    for batch_no in (0, 1):
        warehouse.landing.deliver(CLICKSTREAM, events.where(f"batch_no = {batch_no}"))
        bronze.append_new_files(warehouse, CLICKSTREAM)
        silver.maintain(warehouse, CLICKSTREAM)
    assert sum(activity.shuffled_rows_per_task()) < 500
    silver_df = warehouse.read("silver_clickstream")
    assert_rows_equal(silver_df, conform_events(events).select(silver_df.columns))
