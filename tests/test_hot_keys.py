"""Data skew tests: when a third of all rows share a key, results stay correct and the key is spread across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from tests.event_log import SessionActivity
from tests.staged import stage
from tests.support import SQL, assert_rows_equal, run_sql
from tillhouse.operators import joins
from tillhouse.operators.timeline import SLICE_ROWS_SETTING
from tillhouse.plans.retail import open_retail
from tillhouse.queries import discover_queries
from tillhouse.session import settings
from tillhouse.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.sources.staging import Staging, with_ingestion_metadata
from tillhouse.streaming.events import keep_unique_events
from tillhouse.streaming.live import LIVE_JOBS
from tillhouse.streaming.silver import FLOWS, maintain, merge_changes

ROWS = 18_000
HOT_ROWS = ROWS // 3
# These thresholds make Spark plan the small test tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.files.openCostInBytes": "128m",
    SLICE_ROWS_SETTING: 300,
}


def key(prefix, number, cardinality=ROWS):
    return f"{prefix}{0 if number % 3 == 0 else number % cardinality}"


def time_text(number):
    return f"2025-04-{1 + number % 28:02d}T{number % 23:02d}:{number % 59:02d}:{number % 53:02d}"


def customer_change(number):
    image = {
        "customer_id": key("c", number),
        "email": "",
        "loyalty_tier": (None, None, "gold", "silver")[number % 4],
    }
    return {
        "op": "u",
        "ts_ms": 1_743_465_600_000 + 130_000 * number,
        "before": image,
        "after": image,
    }


def order(number):
    return {
        "order_id": f"o{number}",
        "customer_id": key("c", number),
        "timestamp": time_text(number),
    }


def order_line(number):
    ids = {
        "order_item_id": f"l{number}",
        "order_id": key("o", number),
        "product_id": key("p", number + 1, 500),
    }
    return {**ids, "sku": "s", "quantity": 1, "unit_price": number / 8}


def event(number):
    return {
        "event_id": f"e{number}",
        "session_id": key("v", number, 2_000),
        "customer_id": key("c", number, 2_000),
        "event_type": (
            "product_view",
            "add_to_cart",
            "product_view",
            "add_to_cart",
            "purchase",
        )[number % 7 % 5],
        "event_timestamp": time_text(number),
        "product_id": key("p", number + 1, 500),
        "referrer": f"r{number % 5}",
    }


def stage_skewed_data(folder, numbers):
    factories = {
        "customers": customer_change,
        "orders": order,
        "order_items": order_line,
        "clickstream": event,
    }
    products = [
        {"product_id": f"p{number}", "sku": "s", "category": str(number % 8)}
        for number in range(500)
    ]
    return stage(
        folder,
        parts=8,
        products=products,
        **{name: [*map(factory, numbers)] for name, factory in factories.items()},
    )


@pytest.fixture(scope="module")
def hot_keys(tmp_path_factory):
    """Stage data in which a third of the rows belong to one customer, session, order or product."""
    return stage_skewed_data(tmp_path_factory.mktemp("hot_keys"), range(ROWS))


@pytest.fixture(scope="module")
def hot_copies(tmp_path_factory):
    """Stage data in which a third of the rows are duplicates of one row."""
    return stage_skewed_data(
        tmp_path_factory.mktemp("hot_copies"),
        [number if number % 3 else 1 for number in range(ROWS)],
    )


def check_no_skew(spark, query_name, folder):
    activity = SessionActivity(spark)
    with settings(spark, LARGE_SCALE_CONF):
        result = discover_queries()[query_name](spark, folder).toArrow()
    assert max(activity.shuffled_rows_per_task()) < HOT_ROWS * 0.6
    if query_name in SQL:
        assert_rows_equal(result, run_sql(folder, SQL[query_name]))


@pytest.mark.parametrize(
    "name",
    [
        "silver_customers",
        "gold_customer_360",
        "fact_orders",
        "revenue_cube",
        "orders_with_customer_as_of",
        "abandoned_carts",
        "stream_customer_visits",
        "unusual_sessions",
    ],
)
def test_hot_key_is_distributed_across_tasks(spark, hot_keys, name):
    check_no_skew(spark, name, hot_keys)


@pytest.mark.parametrize(
    "name",
    [
        "silver_orders",
        "change_chain_breaks",
        "late_change_report",
        "stream_event_dedup",
    ],
)
def test_duplicates_are_aggregated_before_shuffle(spark, hot_copies, name):
    check_no_skew(spark, name, hot_copies)


def test_hot_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    events = [
        {**event(number), "event_timestamp": "2025-04-01"} for number in range(ROWS)
    ]
    check_no_skew(
        spark, "silver_clickstream", stage(tmp_path, parts=8, clickstream=events)
    )


def test_nested_scans_of_sliced_key_read_feed_once(spark, hot_keys):
    activity = SessionActivity(spark)
    check_no_skew(spark, "loyalty_tier_periods", hot_keys)
    assert activity.scans_of("batch_no") == 1


@pytest.mark.parametrize("feed", [CUSTOMERS, ORDER_ITEMS], ids=lambda feed: feed.name)
def test_merge_shuffles_only_affected_rows(spark, warehouse, hot_keys, tmp_path, feed):
    def merge_batch(folder, step):
        merge_changes(
            warehouse,
            feed,
            with_ingestion_metadata(Staging(spark, folder).read(feed)),
            step,
        )

    merge_batch(hot_keys, step=0)
    activity = SessionActivity(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for step in (1, 2):
            merge_batch(stage_skewed_data(tmp_path / str(step), [1, ROWS + step]), step)
    assert sum(activity.shuffled_rows_per_task()) < 200
    assert warehouse.read(FLOWS[feed].table).count() == ROWS + 2


def test_bucketing_alone_avoids_table_shuffle_on_merge_and_read(
    spark, warehouse, tmp_path, monkeypatch
):
    def process_batch(numbers):
        data = open_retail(spark, stage_skewed_data(tmp_path / "in", numbers))
        keep_unique_events(warehouse, data)
        maintain(warehouse, ORDER_ITEMS, rows=data.stream(ORDER_ITEMS))

    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    process_batch(range(ROWS))
    activity = SessionActivity(spark)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 24,
        },
    ):
        process_batch(range(ROWS - 100, ROWS + 100))
        tables = warehouse.read("live_unique_events"), spark.table(
            "dev.silver_order_items"
        )
        assert [len(table.toArrow()) for table in tables] == [ROWS + 100] * 2
    assert sum(activity.shuffled_rows_per_task()) < 2_000


@pytest.mark.parametrize("feed", [CUSTOMERS, ORDERS], ids=lambda feed: feed.name)
def test_bucketing_alone_avoids_history_shuffle_for_in_order_changes(
    spark, warehouse, hot_keys, tmp_path, monkeypatch, feed
):
    numbers = range(ROWS - 100, ROWS + 100)
    customers = [
        {**customer_change(number), "ts_ms": 1_800_000_000_000 + number}
        for number in numbers
    ]
    orders = [{**order(number), "timestamp": "2025-05-01"} for number in numbers]
    batch_folder = stage(tmp_path / "in", customers=customers, orders=orders)

    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    merge_changes(
        warehouse,
        feed,
        with_ingestion_metadata(Staging(spark, hot_keys).read(feed)),
        step=0,
    )
    activity = SessionActivity(spark)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 24,
        },
    ):
        merge_changes(
            warehouse,
            feed,
            with_ingestion_metadata(Staging(spark, batch_folder).read(feed)),
            step=1,
        )
        assert len(warehouse.read(FLOWS[feed].table).toArrow()) == ROWS + 200
    assert sum(activity.shuffled_rows_per_task()) < 3_000


def stage_purchases_and_snapshots(folder, numbers):
    """Stage purchase events, each with an order row and an inventory snapshot. A third share one order ID."""
    orders = [
        {**order(number), "order_id": key("o", number, 2 * ROWS)} for number in numbers
    ]
    purchases = [
        {
            **event(number),
            "customer_id": f"c{number}",
            "event_type": "purchase",
            "order_id": row["order_id"],
        }
        for number, row in zip(numbers, orders)
    ]
    snapshots = [
        {
            "snapshot_id": f"s{number}",
            "product_id": f"p{number}",
            "quantity_available": 1,
        }
        for number in numbers
    ]
    return stage(
        folder, parts=8, orders=orders, clickstream=purchases, inventory=snapshots
    )


@pytest.mark.parametrize(
    ("table", "name"),
    [
        ("live_customer_visits", "stream_customer_visits"),
        ("live_confirmed_purchases", "stream_purchase_order_match"),
        ("live_stock_alerts", "stream_stock_alerts"),
    ],
)
def test_bucketing_alone_avoids_state_shuffle_in_streaming_job(
    spark, warehouse, tmp_path, monkeypatch, table, name
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    LIVE_JOBS[table](
        warehouse,
        open_retail(spark, stage_purchases_and_snapshots(tmp_path / "in", range(ROWS))),
    )
    folder = stage_purchases_and_snapshots(
        tmp_path / "in",
        [number for number in range(ROWS - 150, ROWS + 150) if number % 3],
    )
    activity = SessionActivity(spark)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 24,
        },
    ):
        result = LIVE_JOBS[table](warehouse, open_retail(spark, folder)).toArrow()
    assert sum(activity.shuffled_rows_per_task()) < 4_000
    assert_rows_equal(result, run_sql(folder, SQL[name]))


def test_hot_order_records_are_distributed_across_buckets(spark, tmp_path):
    check_no_skew(
        spark,
        "stream_purchase_order_match",
        stage_purchases_and_snapshots(tmp_path, range(ROWS)),
    )


def test_hot_key_is_merged_into_history_by_multiple_tasks(spark, warehouse, hot_keys):
    changes_df = with_ingestion_metadata(Staging(spark, hot_keys).read(CUSTOMERS))
    is_late = F.hash("ts_ms") % 4 == 0
    with settings(spark, LARGE_SCALE_CONF):
        merge_changes(warehouse, CUSTOMERS, changes_df.where(~is_late), step=0)
        merge_activity = SessionActivity(spark)
        rows_written = merge_changes(
            warehouse, CUSTOMERS, changes_df.where(is_late), step=1
        ).count()
        assert max(merge_activity.shuffled_rows_per_task()) < HOT_ROWS * 0.6
        read_activity = SessionActivity(spark)
        assert_rows_equal(
            warehouse.read("silver_customers"),
            run_sql(hot_keys, SQL["silver_customers"]),
        )
        assert sum(read_activity.shuffled_rows_per_task()) == rows_written


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, 10_001), (1_024, 1_100)], ids=["overfull", "roomy"]
)
def test_prefilter_has_no_false_negatives(spark, monkeypatch, words, most_kept):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(-1, 10_000).select(
        nullif(col("id"), lit(-1)).cast("string").alias("key")
    )
    keys_df = df.where("key IS NULL OR key LIKE '%7'")
    filtered_rows = joins.prefilter_by_keys(df, keys_df).collect()
    assert set(keys_df.collect()) <= set(filtered_rows)
    assert len(filtered_rows) <= most_kept
