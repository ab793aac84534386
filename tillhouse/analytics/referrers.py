"""Marketing attribution for storefront traffic sources."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tillhouse.operators.joins import union_all
from tillhouse.operators.markov import compute_removal_effects
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import is_event_type
from tillhouse.session import materialize

LOOKBACK = timedelta(hours=168)


def attribute_orders_to_referrers(
    sold_orders: DataFrame, touches: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Aggregate orders and revenue per referrer using first-touch and last-touch attribution within ``lookback``.

    To avoid joining orders to touches, each order adds a marker row to the customer's timeline at both bounds
    of its lookback window. Each marker takes the referrer of the nearest touch inside the window.
    """
    lookback_micros = lookback // timedelta(microseconds=1)
    ordered_at = unix_micros("timestamp")
    window_bounds = [
        struct(lit(model).alias("model"), ts.alias("at"), lit(side).alias("side"))
        for model, ts, side in (
            ("first_touch", ordered_at - lookback_micros, -1),
            ("last_touch", ordered_at, 1),
        )
    ]
    # Salt by order ID so the timeline can be split between orders with the same customer and timestamp.
    salt = F.hash("order_id").alias("spread")
    orders = materialize(
        sold_orders.select("customer_id", "timestamp", "total_zar", salt)
    )
    markers = orders.select(
        "customer_id", "total_zar", "spread", inline(array(*window_bounds))
    )
    touches = touches.selectExpr(
        "customer_id", "unix_micros(event_timestamp) AS at", "0 AS side", "referrer"
    )
    timeline = Timeline.fit(
        union_all([markers, touches]), ["customer_id"], ["at", "side", "spread"]
    )

    deduplicated = touches.groupBy("customer_id", "at", "side").agg(
        F.min("referrer").alias("referrer")
    )
    touch = when(col("side") == 0, struct("at", "referrer"))
    scanned = timeline.scan(
        union_all([markers, deduplicated]),
        previous={"before": touch},
        following={"after": touch},
    )
    nearest_touch = when(col("side") > 0, col("before")).otherwise(col("after"))
    attributed_referrer = when(
        F.abs(nearest_touch["at"] - col("at")) <= lookback_micros,
        nearest_touch["referrer"],
    )
    return (
        scanned.where(col("side") != 0)
        .groupBy("model", attributed_referrer.alias("referrer"))
        .agg(count("*").alias("order_count"), F.sum("total_zar").alias("revenue_zar"))
    )


def referrer_attribution(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Attribute order revenue to the customer's first and last referrer in the week before the order."""
    data = open_retail(spark, data_dir, parameters)
    return attribute_orders_to_referrers(
        data.sold_orders(), data.timed_events("customer_id", "referrer")
    )


def count_journey_transitions(touches: DataFrame) -> DataFrame:
    """Count transitions between referrers in customer journeys. Each purchase is a conversion and ends a journey."""
    touches = touches.withColumn("won", is_event_type("purchase"))
    timeline = Timeline.fit(
        touches, ["customer_id"], ["event_timestamp", "won", "referrer"]
    )
    transitions = timeline.scan(
        timeline.distinct(touches), previous={"before": struct("referrer", "won")}
    )
    source = when(~col("before.won"), col("before.referrer"))
    return transitions.groupBy(
        source.alias("source"), col("referrer").alias("target")
    ).agg(count("*").alias("steps"), count_if("won").alias("wins"))


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of purchases that would be lost without each referrer, based on customer journeys."""
    transitions = count_journey_transitions(
        open_retail(spark, data_dir).timed_events("customer_id", "referrer")
    )
    return compute_removal_effects(transitions).withColumnRenamed("state", "referrer")
