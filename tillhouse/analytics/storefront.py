"""Clickstream analytics: conversion funnels, cart abandonment and product engagement."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from tillhouse.operators.graphs import page_rank
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import is_event_type
from tillhouse.session import materialize


def _timestamp_if_event(event_type: str) -> Column:
    return when(is_event_type(event_type), col("event_timestamp"))


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per device and how many reach each funnel stage in order: view, cart add, purchase.

    Session events are never sorted. The first view, last purchase and first and last cart add are nearly always
    sufficient. Other adds are checked only if there are adds both before the first view and after the last purchase.
    """
    session_keys = ["session_id", "device_type"]
    sessions = events.groupBy(*session_keys).agg(
        F.min(_timestamp_if_event("product_view")).alias("first_view"),
        F.min(_timestamp_if_event("add_to_cart")).alias("first_add"),
        F.max(_timestamp_if_event("add_to_cart")).alias("last_add"),
        F.max(_timestamp_if_event("purchase")).alias("last_purchase"),
    )
    sessions = materialize(sessions)

    def is_between_view_and_purchase(add_time_column: str) -> Column:
        return col(add_time_column).between(col("first_view"), col("last_purchase"))

    ambiguous = sessions.where("first_add < first_view AND last_add > last_purchase")
    adds = lookup_join(
        events.where(is_event_type("add_to_cart")),
        ambiguous,
        session_keys,
        "inner",
        match_nulls=True,
    )
    converted = (
        adds.where(is_between_view_and_purchase("event_timestamp"))
        .select(*session_keys)
        .distinct()
    )
    stages = sessions.select(
        "device_type",
        lit(True).alias("sessions"),
        isnotnull("first_view").alias("viewed"),
        (col("last_add") >= col("first_view")).alias("carted"),
        (
            is_between_view_and_purchase("first_add")
            | is_between_view_and_purchase("last_add")
        ).alias("purchased"),
        isnotnull("last_purchase").alias("any_purchase"),
    )
    counts = (
        union_all(
            [stages, converted.select("device_type", lit(True).alias("purchased"))]
        )
        .groupBy("device_type")
        .agg(*[count_if(stage).alias(stage) for stage in stages.columns[1:]])
    )
    return counts.withColumn("conversion_rate", col("any_purchase") / col("sessions"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure session conversion per device through the view, cart and purchase funnel stages."""
    return compute_funnel(open_retail(spark, data_dir).timed_events("session_id"))


def find_abandoned_cart_items(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products whose last cart add is not followed by a purchase in the same session."""
    adds = (
        events.where(is_event_type("add_to_cart") & isnotnull("product_id"))
        .groupBy("session_id", "product_id")
        .agg(
            F.max("event_timestamp").alias("last_added_at"),
            count_distinct("event_id").alias("add_count"),
        )
    )
    customer_with_ts = when(
        isnotnull("customer_id"), struct("event_timestamp", "customer_id")
    )
    sessions = (
        events.groupBy("session_id", "customer_id")
        .agg(
            F.max("event_timestamp").alias("event_timestamp"),
            F.max(_timestamp_if_event("purchase")).alias("last_purchase"),
        )
        .groupBy("session_id")
        .agg(
            F.max(customer_with_ts)["customer_id"].alias("customer_id"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    abandoned = lookup_join(adds, sessions, ["session_id"]).where(
        "last_purchase IS NULL OR last_purchase < last_added_at"
    )
    return lookup_join(
        abandoned, products.select("product_id", "price_usd"), ["product_id"]
    ).select(
        "session_id",
        "product_id",
        "customer_id",
        "last_added_at",
        "add_count",
        "price_usd",
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List abandoned cart items with their list price and the session's latest customer, for reminders."""
    data = open_retail(spark, data_dir)
    return find_abandoned_cart_items(data.timed_events("session_id"), data.products())


def compute_product_engagement(
    products: DataFrame, events: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count sessions with a view, sessions with a cart add and distinct orders for each product."""
    is_view = is_event_type("product_view")
    is_add = is_event_type("add_to_cart")
    engagement = (
        events.where((is_view | is_add) & isnotnull("session_id"))
        .groupBy("product_id", "session_id")
        .agg(bool_or(is_view).alias("viewed"), bool_or(is_add).alias("added"))
        .groupBy("product_id")
        .agg(
            count_if("viewed").alias("view_sessions"),
            count_if("added").alias("cart_sessions"),
        )
    )
    orders = lines.groupBy("product_id").agg(
        count_distinct("order_id").alias("order_count")
    )
    counts = (
        products.select("product_id")
        .join(engagement, "product_id", "left")
        .join(orders, "product_id", "left")
    )
    return counts.fillna(0).withColumn(
        "orders_per_view", try_divide("order_count", "view_sessions")
    )


def product_view_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's storefront engagement with its order count."""
    data = open_retail(spark, data_dir)
    return compute_product_engagement(data.products(), data.events(), data.lines())


def count_view_transitions(views: DataFrame) -> DataFrame:
    """Count transitions from ``source`` to ``target`` between consecutive product views in a session.

    The source is null for a session's first view and for a product viewed twice in a row.
    """
    timeline = Timeline.fit(views, ["session_id"], ["event_timestamp", "product_id"])
    transitions = timeline.scan(
        timeline.distinct(views), previous={"source": col("product_id")}
    )
    edge_columns = nullif(col("source"), col("product_id")).alias("source"), col(
        "product_id"
    ).alias("target")
    return transitions.groupBy(*edge_columns).agg(count("*").alias("weight"))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank centrality in the graph of product view transitions."""
    views = (
        open_retail(spark, data_dir)
        .timed_events("session_id", "product_id")
        .where(is_event_type("product_view"))
    )
    return page_rank(count_view_transitions(views)).withColumnRenamed(
        "node", "product_id"
    )
