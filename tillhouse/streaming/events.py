"""Stateful jobs on the event stream: deduplication, sessionization and purchase-to-order matching.

State is never evicted, because late-arriving rows must always be processed. Since it grows with the data,
it is kept in tables on shared storage rather than in the executors' state stores, and is merged with
regular batch joins whose partitions Spark can split.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    unix_micros,
    when,
)

from tillhouse.functions.times import period_number
from tillhouse.operators.changes import CurrentState
from tillhouse.operators.intervals import (
    band_join,
    aggregate_to_intervals,
    with_session_start,
)
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.retail import RetailData, open_retail
from tillhouse.plans.silver import conform_events, is_event_type, order_changes
from tillhouse.sources.feeds import CLICKSTREAM, ORDERS
from tillhouse.sources.tables import TOMBSTONE
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse
from tillhouse.streaming.runner import run_foreach_batch

SESSION_GAP = timedelta(minutes=30)
CONFIRMATION_WINDOW = timedelta(hours=1)

EVENT_DEDUPLICATION = CurrentState(
    keys=["event_id"],
    order=["batch_no", "event_timestamp"]
    + [
        name
        for name in CLICKSTREAM.columns
        if name not in ("event_id", "event_timestamp")
    ],
    keep_least=True,
)


def keep_unique_events(warehouse: Warehouse, data: RetailData) -> DataFrame:
    """Update ``live_unique_events``. Deduplication is deterministic regardless of read order."""
    table = warehouse.table("live_unique_events")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            batch_df.select("event_id"),
            lambda state: EVENT_DEDUPLICATION.merge(state, batch_df),
        )

    events = conform_events(data.stream(CLICKSTREAM)).select(*table.definition.columns)
    run_foreach_batch(
        events, warehouse.progress_folder(table.definition.name), upsert_batch
    )
    return table.read()


def merge_sessions(
    existing_sessions: DataFrame, events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return sessions started or extended by new events, plus tombstones for existing sessions merged into them."""
    keys = ["customer_id"]
    counts = count("*").alias("event_count"), count_if(is_event_type("purchase")).alias(
        "purchase_count"
    )
    new_intervals = aggregate_to_intervals(events, keys, "event_timestamp", gap, counts)
    lower_bounds = events.groupBy(*keys).agg(
        (F.min("event_timestamp") - lit(gap)).alias("_from")
    )
    candidates = lookup_join(existing_sessions, lower_bounds, keys, "inner").where(
        col("ended_at") >= col("_from")
    )
    intervals = with_session_start(union_all([new_intervals, candidates]), keys, gap)

    # Every interval is aggregated into its session. An existing one whose start changed also tombstones its old key.
    is_superseded = isnotnull("_from") & (col("started_at") != col("session_start"))
    target_starts = when(is_superseded, array("session_start", "started_at")).otherwise(
        array("session_start")
    )
    return (
        intervals.withColumn("started_at", explode(target_starts))
        .groupBy(
            *keys,
            "started_at",
            (col("started_at") != col("session_start")).alias(TOMBSTONE)
        )
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
        )
    )


def track_visits(
    warehouse: Warehouse, data: RetailData, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Update ``live_customer_visits``. A late-arriving event may merge two existing sessions."""
    table = warehouse.table("live_customer_visits")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            batch_df.select("customer_id"),
            lambda state: merge_sessions(state, batch_df, gap),
        )

    events = conform_events(data.stream(CLICKSTREAM)).select(
        "customer_id", "event_timestamp", "event_type"
    )
    run_foreach_batch(
        events.dropna(), warehouse.progress_folder(table.definition.name), upsert_batch
    )
    return table.read()


def _join_purchases_to_orders(
    purchase_source: DataFrame, order_source: DataFrame, within: timedelta
) -> DataFrame:
    purchases = purchase_source.where(isnotnull("event_id")).withColumnRenamed(
        "seen_at", "purchased_at"
    )
    orders = order_source.where(isnull("event_id")).select(
        "order_id", col("seen_at").alias("ordered_at")
    )
    matches = band_join(
        purchases, orders, ["order_id"], "purchased_at", "ordered_at", within
    )
    return matches.withColumn(
        "delay_micros", unix_micros("purchased_at") - unix_micros("ordered_at")
    )


def _seen_hour_bucket(offset: timedelta = timedelta(0)) -> Column:
    return period_number(col("seen_at") + lit(offset), 3600)


def confirm_purchases(
    warehouse: Warehouse, data: RetailData, within: timedelta = CONFIRMATION_WINDOW
) -> DataFrame:
    """Update ``live_confirmed_purchases``. Each match is appended once, when both sides have arrived.

    Join state is bucketed by order and hour to reduce skew. New rows only look up the hours in their join window.
    """
    join_state = warehouse.table("live_order_sightings")
    confirmed = warehouse.table("live_confirmed_purchases")

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("_hour", _seen_hour_bucket())

        def deduplicate(state: DataFrame) -> DataFrame:
            return lookup_join(
                batch_df.distinct(),
                state,
                batch_df.columns,
                "left_anti",
                match_nulls=True,
            )

        new = join_state.merge(
            batch_id, batch_df.select("order_id", "_hour"), deduplicate
        )
        window_hours = explode(
            sequence(_seen_hour_bucket(-within), _seen_hour_bucket(within))
        ).alias("_hour")
        old = join_state.read_state(
            new.select("order_id", window_hours), before_step=batch_id
        )
        matches = [
            _join_purchases_to_orders(new, new.unionByName(old), within),
            _join_purchases_to_orders(old, new, within),
        ]
        confirmed.write(batch_id, union_all(matches))

    events = conform_events(data.stream(CLICKSTREAM)).where(is_event_type("purchase"))
    purchases = events.select(
        "order_id", col("event_timestamp").alias("seen_at"), "event_id"
    ).dropna()
    orders = order_changes(data.stream(ORDERS)).select(
        "order_id", col("timestamp").alias("seen_at")
    )
    run_foreach_batch(
        union_all([purchases, orders]),
        warehouse.progress_folder(confirmed.definition.name),
        join_batch,
    )
    return confirmed.read()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming clickstream events, so that each event id is stored once."""
    return keep_unique_events(ScratchWarehouse(spark), open_retail(spark, data_dir))


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's streaming events, ending a session after more than 30 minutes of inactivity."""
    return track_visits(ScratchWarehouse(spark), open_retail(spark, data_dir))


def stream_purchase_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the purchase event and order streams on order id, matching rows at most one hour apart."""
    return confirm_purchases(ScratchWarehouse(spark), open_retail(spark, data_dir))
