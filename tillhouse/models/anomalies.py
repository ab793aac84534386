"""Anomaly detection for bot-like sessions.

The baseline is the median and spread of four signals. Both are estimated from quartiles, so they are robust to
the bots themselves. A session's anomaly score is its highest robust z-score across the signals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hypot,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import fingerprint
from tillhouse.functions.times import MICROS_PER_SECOND
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import is_event_type
from tillhouse.session import materialize

# In standard deviations above the baseline.
DEFAULT_THRESHOLD = 3.0
_IQR_PER_STDDEV = 1.349
# Signals are log-scaled. This floor keeps a difference of a third from looking anomalous when sessions barely vary.
_MIN_SPREAD = 0.3
# Typical standard deviation of one shopper's log-scaled gaps between events.
_TYPICAL_GAP_SPREAD = 1.0


def build_session_features(events: DataFrame) -> DataFrame:
    """Deduplicate events and compute each session's size and the mean and stddev of its log gaps between events."""
    # Ids are only compared for equality here, so shuffle and sort their hashes instead.
    events = events.select(
        "session_id",
        "event_timestamp",
        xxhash64("event_id", "event_type").alias("event"),
        fingerprint("product_id").alias("product"),
        is_event_type("purchase").alias("is_purchase"),
    )
    timeline = Timeline.fit(events, ["session_id"], events.columns[1:])
    seconds = unix_micros("event_timestamp") / MICROS_PER_SECOND
    log_gap = log1p(seconds - col("seconds_before"))
    return (
        timeline.scan(timeline.distinct(events), previous={"seconds_before": seconds})
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            (F.max(seconds) - F.min(seconds)).alias("duration_seconds"),
            count("*").alias("event_count"),
            count_distinct("product").alias("product_count"),
            count_if("is_purchase").alias("purchase_count"),
            avg(log_gap).alias("pause_level"),
            stddev_pop(log_gap).alias("pause_spread"),
        )
    )


def _anomaly_signals() -> dict[str, tuple[Column, Column]]:
    """Map each signal name to its value (higher is more bot-like) and standard error.

    Counts are exact. Timing signals are less certain with fewer gaps, and null where undefined. A small sample of
    gaps often looks regular by chance, so the error of the regularity signal also grows with the signal itself.
    """
    gap_count = col("event_count") - 1
    regularity = when(gap_count > 1, -log(col("pause_spread") + 0.01))
    return {
        "many_events": (log(col("event_count") / (col("purchase_count") + 1)), lit(0)),
        "many_products": (log1p("product_count"), lit(0)),
        "fast_pace": (
            -col("pause_level"),
            try_divide(lit(_TYPICAL_GAP_SPREAD), sqrt(gap_count)),
        ),
        "even_pace": (
            regularity,
            sqrt(try_divide(1 + greatest(regularity, lit(0)), 2 * (gap_count - 1))),
        ),
    }


def score_sessions(sessions: DataFrame, threshold: float) -> DataFrame:
    """Add ``anomaly_score``, ``is_unusual`` and, for flagged sessions, the top-scoring signal as ``reason``."""
    signals = _anomaly_signals()
    quartiles = [
        percentile_approx(signal, [0.25, 0.5, 0.75]).alias(name)
        for name, (signal, _) in signals.items()
    ]
    baseline = sessions.agg(*quartiles).first()
    signal_scores = []
    for name, (signal, std_error) in signals.items():
        q1, median, q3 = baseline[name] or (0.0, 0.0, 0.0)
        spread = max((q3 - q1) / _IQR_PER_STDDEV, _MIN_SPREAD)
        z_score = (signal - median) / hypot(lit(spread), std_error)
        signal_scores.append(struct(z_score.alias("score"), lit(name).alias("reason")))
    highest = greatest(*signal_scores)
    is_unusual = highest["score"] > threshold
    return sessions.withColumns(
        {
            "anomaly_score": highest["score"],
            "is_unusual": is_unusual,
            "reason": when(is_unusual, highest["reason"]),
        }
    ).drop("pause_level", "pause_spread")


def unusual_sessions(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score every session against the baseline and flag the bot-like ones that distort conversion rates."""
    sessions = build_session_features(
        open_retail(spark, data_dir).timed_events("session_id")
    )
    return score_sessions(materialize(sessions), threshold)
