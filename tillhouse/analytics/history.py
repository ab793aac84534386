"""Point-in-time and history queries over the change data capture (CDC) feeds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, unix_millis

from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.operators.timeline import Timeline, as_of_join
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import (
    CURRENT_PRODUCTS,
    CUSTOMER_HISTORY,
    customer_changes,
    product_changes,
)
from tillhouse.session import materialize
from tillhouse.sources.catalog import CUSTOMER_COLUMNS
from tillhouse.sources.feeds import CUSTOMERS, PRODUCTS

DEFAULT_MOMENT = datetime(2025, 4, 14, tzinfo=UTC)


def customers_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Rebuild the customer table as of a point in time, including late-arriving changes."""
    changes = (
        open_retail(spark, data_dir)
        .customer_changes()
        .where(col("ts_ms") <= unix_millis(lit(as_of)))
    )
    return CUSTOMER_HISTORY.current(changes).withColumnRenamed("ts_ms", "start_at")


def with_customer_at_order_time(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the start time, tier and country of the customer version valid at order time, or nulls if none exists."""
    versions = CUSTOMER_HISTORY.winners(changes).select(
        "customer_id",
        "ts_ms",
        col("ts_ms").alias("version_start_at"),
        "loyalty_tier",
        "country",
    )
    orders_with_ts = orders.withColumn("ts_ms", unix_millis("timestamp"))
    return as_of_join(orders_with_ts, versions, ["customer_id"], "ts_ms").drop("ts_ms")


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the customer's loyalty tier and country as of the order time."""
    data = open_retail(spark, data_dir)
    orders = data.orders().select("order_id", "customer_id", "timestamp")
    return with_customer_at_order_time(orders, data.customer_changes())


def find_tier_periods(changes: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive versions with the same loyalty tier into one row per period."""
    tier_changes = materialize(
        CUSTOMER_HISTORY.winners(changes).select("customer_id", "ts_ms", "loyalty_tier")
    )
    timeline = Timeline.fit(tier_changes, ["customer_id"], ["ts_ms"])
    with_previous_tier = timeline.scan(
        tier_changes, previous={"inherited": col("loyalty_tier")}
    )
    versions = with_previous_tier.withColumn(
        "loyalty_tier", coalesce("loyalty_tier", "inherited")
    )
    return timeline.runs(
        versions, "loyalty_tier", [count("*").alias("version_count")]
    ).selectExpr(
        "customer_id",
        "run_start AS start_at",
        "next_start AS end_at",
        "loyalty_tier",
        "previous_value AS previous_tier",
        "version_count",
    )


def loyalty_tier_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer history as periods in each loyalty tier, showing tier transitions."""
    return find_tier_periods(open_retail(spark, data_dir).customer_changes())


def apply_deletes(cdc_events: DataFrame) -> DataFrame:
    """Build customer history where a delete closes the current version and later changes inherit no earlier values."""
    is_delete = col("op").eqNullSafe("d")
    deletes = (
        cdc_events.where(is_delete)
        .select("before.customer_id", "ts_ms", lit(True).alias("deleted"))
        .dropna()
    )
    changes = customer_changes(cdc_events.where(~is_delete)).withColumn(
        "deleted", lit(False)
    )
    history = CUSTOMER_HISTORY.build(union_all([changes, deletes]), deleted="deleted")
    return history.select(*CUSTOMER_COLUMNS, "start_at", "end_at")


def customer_history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer history with deletes applied: a deleted customer has no current version until recreated."""
    return apply_deletes(open_retail(spark, data_dir).judged(CUSTOMERS))


def find_price_periods(catalog_rows: DataFrame) -> DataFrame:
    """Collapse consecutive batches that list a product at the same price into one row per period."""
    order_columns = [name for name in CURRENT_PRODUCTS.order if name != "batch_no"]
    deduplicated = greatest_per_key(
        catalog_rows, ["product_id", "batch_no"], order_columns
    )
    # Each product has at most one row per batch, so no partition is large enough to need splitting.
    periods = Timeline(["product_id"], ["batch_no"]).runs(deduplicated, "price_usd")
    return periods.selectExpr(
        "product_id",
        "run_start AS from_batch",
        "next_start AS to_batch",
        "price_usd",
        "previous_value AS previous_price_usd",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's list price history from successive catalog exports."""
    return find_price_periods(
        product_changes(open_retail(spark, data_dir).judged(PRODUCTS))
    )
