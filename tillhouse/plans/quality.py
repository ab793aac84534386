"""Data quality reports for the feeds and silver tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    unix_millis,
    when,
    zeroifnull,
)

from tillhouse.functions.times import parse_time
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.keys import find_key_violations
from tillhouse.operators.rules import FAILED_RULES, get_failed_rows, rule_report
from tillhouse.operators.timeline import as_of_join
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import CUSTOMER_HISTORY, business_rules, is_event_type
from tillhouse.sources.feeds import (
    CLICKSTREAM,
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tillhouse.sources.warehouse import resolve_warehouse

FEED_KEYS = {
    PRODUCTS: "product_id",
    ORDER_ITEMS: "order_item_id",
    INVENTORY: "snapshot_id",
    CLICKSTREAM: "event_id",
}
BEFORE_IMAGE_FIELDS = ("email", "loyalty_tier", "country")


def _with_label(df: DataFrame, column: str, label: str) -> DataFrame:
    return df.select(lit(label).alias(column), "*")


def bronze_expectations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish the number of failing rows per feed and validation rule."""
    data = open_retail(spark, data_dir)
    report = union_all(
        _with_label(rule_report(data.raw(feed), data.gate(feed)), "feed", feed.name)
        for feed in FEEDS
    )
    return resolve_warehouse(spark, root, environment).publish(
        "bronze_expectations", report
    )


def silver_expectations(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish the number of failing rows per silver table and business rule. No rows are dropped."""
    data = open_retail(spark, data_dir)
    report = union_all(
        _with_label(rule_report(data.silver_table(name), rules), "table_name", name)
        for name, rules in business_rules(parameters.as_of).items()
    )
    return resolve_warehouse(spark, root, environment).publish(
        "silver_expectations", report
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per feed and combination of failed rules, with the first and last batch affected."""
    data = open_retail(spark, data_dir)
    rejected = union_all(
        _with_label(
            get_failed_rows(data.raw(feed), data.gate(feed)).select(
                FAILED_RULES, "batch_no"
            ),
            "feed",
            feed.name,
        )
        for feed in FEEDS
    )
    return rejected.groupBy("feed", col(FAILED_RULES).alias("failed_rules")).agg(
        count("*").alias("row_count"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )


def key_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would violate a primary key constraint if a feed were loaded as is.

    A ``variant_count`` of 1 means that the rows are exact duplicates.
    """
    data = open_retail(spark, data_dir)
    return union_all(
        _with_label(
            find_key_violations(data.raw(feed).drop("batch_no"), key), "feed", feed.name
        )
        for feed, key in FEED_KEYS.items()
    )


def find_before_image_mismatches(envelopes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return CDC before-image values that differ from the state reconstructed from earlier valid ``changes``."""
    before_images = envelopes.where(
        "ts_ms IS NOT NULL AND before.customer_id IS NOT NULL"
    ).select(
        "before.customer_id",
        "ts_ms",
        *[col("before")[name].alias(f"claimed_{name}") for name in BEFORE_IMAGE_FIELDS],
    )
    deduplicated_changes = CUSTOMER_HISTORY.winners(changes).select(
        "customer_id", "ts_ms", *BEFORE_IMAGE_FIELDS
    )
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col(f"claimed_{name}").alias("before_value"),
            col(name).alias("stored_value"),
        )
        for name in BEFORE_IMAGE_FIELDS
    ]
    return (
        as_of_join(
            before_images.distinct(),
            deduplicated_changes,
            ["customer_id"],
            "ts_ms",
            inclusive=False,
        )
        .select("customer_id", "ts_ms", inline(array(*comparisons)))
        .where(
            "before_value IS NOT NULL AND before_value IS DISTINCT FROM stored_value"
        )
        .distinct()
    )


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or rejected customer changes by comparing each before image with the history."""
    data = open_retail(spark, data_dir)
    return find_before_image_mismatches(data.raw(CUSTOMERS), data.customer_changes())


def measure_lateness(changes: DataFrame) -> DataFrame:
    """Count replayed and late-arriving changes per ``feed`` and ``batch_no``, relative to earlier batches.

    ``changes`` must also have ``key`` and ``sequence``. Each window partition has at most one row per batch.
    """
    change_counts = (
        changes.dropna(subset=["key", "sequence"])
        .groupBy("feed", "key", "sequence", "batch_no")
        .count()
    )
    first_batch = F.min("batch_no").over(Window.partitionBy("feed", "key", "sequence"))
    prior_batches = (
        Window.partitionBy("feed", "key")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermarks = (
        change_counts.groupBy("feed", "key", "batch_no")
        .agg(F.max("sequence").alias("high_mark"))
        .withColumn("high_mark", F.max("high_mark").over(prior_batches))
        .where(isnotnull("high_mark"))
    )
    flagged = change_counts.withColumn("replayed", col("batch_no") > first_batch)
    joined = lookup_join(flagged, high_watermarks, ["feed", "key", "batch_no"])
    is_late = ~col("replayed") & (col("high_mark") > col("sequence"))
    return joined.groupBy("feed", "batch_no").agg(
        F.sum("count").alias("change_rows"),
        F.sum(when(col("replayed"), col("count")).otherwise(0)).alias("replayed_rows"),
        F.sum(when(is_late, col("count")).otherwise(0)).alias("late_rows"),
        F.max(when(is_late, try_subtract("high_mark", "sequence"))).alias(
            "max_lateness_ms"
        ),
    )


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-order and replayed customer and order changes in each batch."""
    data = open_retail(spark, data_dir)
    key_and_sequence_by_feed = {
        CUSTOMERS: (col("after.customer_id"), col("ts_ms")),
        ORDERS: (col("order_id"), unix_millis(parse_time("timestamp"))),
    }
    changes = union_all(
        data.raw(feed).select(
            lit(feed.name).alias("feed"),
            key.alias("key"),
            sequence.alias("sequence"),
            "batch_no",
        )
        for feed, (key, sequence) in key_and_sequence_by_feed.items()
    )
    return measure_lateness(changes)


def reconcile_purchases(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order id found in purchase events or orders, with its reconciliation ``status``."""
    purchases = (
        events.where(is_event_type("purchase") & isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            count_distinct("event_id").alias("events"),
            F.min("customer_id").alias("least_buyer"),
            F.max("customer_id").alias("greatest_buyer"),
        )
    )
    customer_differs = (col("least_buyer") != col("customer_id")) | (
        col("greatest_buyer") != col("customer_id")
    )
    status = (
        when(isnull("timestamp"), "no_order")
        .when(isnull("events"), "no_event")
        .when(customer_differs, "customer_differs")
        .otherwise("matched")
    )
    return orders.join(purchases, "order_id", "full").select(
        "order_id",
        "customer_id",
        "sales_channel",
        zeroifnull("events").alias("purchase_events"),
        status.alias("status"),
    )


def purchase_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase events with orders to find untracked orders, missing orders and duplicate purchase events."""
    data = open_retail(spark, data_dir)
    return reconcile_purchases(data.events(), data.orders())
