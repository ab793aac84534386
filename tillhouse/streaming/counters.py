"""Streaming aggregations of delivery quality and storefront traffic.

No watermark is set, because late-arriving rows must always be counted. State still stays small, with one
entry per output group rather than per event.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, window

from tillhouse.operators.changes import add_to_totals
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.rules import IS_QUARANTINED, flag_failures
from tillhouse.plans.marts import summarize_conversions
from tillhouse.plans.retail import RetailData, open_retail
from tillhouse.plans.silver import conform_events, is_event_type
from tillhouse.sources.feeds import CLICKSTREAM, FEEDS
from tillhouse.sources.landing import arrival_number
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse
from tillhouse.streaming.bronze import count_routes
from tillhouse.streaming.runner import run_foreach_batch, upsert_aggregate

ALERT_PERCENT = 2


def watch_delivery_quality(
    warehouse: Warehouse, data: RetailData, alert_percent: int = ALERT_PERCENT
) -> DataFrame:
    """Update ``live_delivery_quality``, flagging deliveries whose quarantine rate exceeds ``alert_percent``."""
    batch_no = arrival_number("_source_file", "batch_no").alias("batch_no")
    validation_results = union_all(
        flag_failures(data.stream(feed), data.gate(feed)).select(
            lit(feed.name).alias("feed"), batch_no, IS_QUARANTINED
        )
        for feed in FEEDS
    )
    quarantined = col("quarantined_rows")
    total = col("raw_rows")
    rates = count_routes(validation_results, "feed", "batch_no").withColumns(
        {
            "quarantine_rate": quarantined / total,
            "alert": quarantined * 100 > total * alert_percent,
        }
    )
    return upsert_aggregate(warehouse, "live_delivery_quality", rates)


def track_hourly_conversions(warehouse: Warehouse, data: RetailData) -> DataFrame:
    """Update ``live_hourly_conversions`` from new clickstream events."""
    events = conform_events(data.stream(CLICKSTREAM))
    stats = summarize_conversions(
        events, window("event_timestamp", "1 hour"), "device_type"
    )
    return upsert_aggregate(
        warehouse,
        "live_hourly_conversions",
        stats.withColumn("hour_start", col("window.start")),
    )


def track_category_traffic(warehouse: Warehouse, data: RetailData) -> DataFrame:
    """Update ``live_category_traffic``, using each product's category at processing time.

    Each micro-batch is pre-aggregated by product before the catalog join. Joining the stream directly would
    shuffle every event, and Spark does not split partitions skewed by a hot product in a stateful query.
    """
    table = warehouse.table("live_category_traffic")
    catalog = data.products().select("product_id", "category")
    is_view = is_event_type("product_view")
    is_cart_add = is_event_type("add_to_cart")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        product_counts = batch_df.groupBy("event_date", "product_id").agg(
            count_if(is_view).alias("views"), count_if(is_cart_add).alias("cart_adds")
        )
        increments = lookup_join(product_counts, catalog, ["product_id"]).drop(
            "product_id"
        )
        affected_dates = batch_df.select("event_date")
        table.merge(
            batch_id,
            affected_dates,
            lambda state: add_to_totals(state, increments, table.definition.keys),
        )

    events = conform_events(data.stream(CLICKSTREAM)).where(
        (is_view | is_cart_add) & isnotnull("event_timestamp")
    )
    product_events = events.select("event_date", "product_id", "event_type")
    run_foreach_batch(
        product_events, warehouse.progress_folder(table.definition.name), upsert_batch
    )
    return table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's quarantine rate per delivery, and flag deliveries above the alert threshold."""
    return watch_delivery_quality(ScratchWarehouse(spark), open_retail(spark, data_dir))


def stream_hourly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into hourly traffic and conversion metrics per device type."""
    return track_hourly_conversions(
        ScratchWarehouse(spark), open_retail(spark, data_dir)
    )


def stream_category_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming product events from the catalog and count daily views and cart adds per category."""
    return track_category_traffic(ScratchWarehouse(spark), open_retail(spark, data_dir))
