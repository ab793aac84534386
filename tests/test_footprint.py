"""Tests for the storage footprint of landing files and bronze tables."""

from pathlib import Path

from tests.support import assert_rows_equal, get_parquet_codecs
from tillhouse.sources.feeds import CLICKSTREAM
from tillhouse.streaming import bronze


def test_landing_and_bronze_files_are_compressed_with_interleaved_sessions(
    spark, warehouse
):
    column_exprs = {
        "event_id": "string(id)",
        "session_id": "md5(string(id % 1000))",
        "customer_id": "sha(string(id % 1000))",
    }
    columns = [
        f"{column_exprs.get(name, 'string(0)')} AS {name}"
        for name in CLICKSTREAM.columns
    ]
    events = spark.range(0, 20_000, 1, 1).selectExpr(*columns, "1L AS batch_no")
    warehouse.landing.deliver(CLICKSTREAM, events)
    bronze.append_new_files(warehouse, CLICKSTREAM)

    landing_files = Path(warehouse.landing.folder_of(CLICKSTREAM)).rglob("part-*")
    assert 0 < sum(path.stat().st_size for path in landing_files) < 15 * 20_000
    assert get_parquet_codecs(warehouse.table("bronze_clickstream").folder) == {"ZSTD"}
    assert_rows_equal(
        warehouse.read("bronze_clickstream").select(events.columns), events
    )
