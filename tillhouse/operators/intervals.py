"""Time interval operators for sessionization and band joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_micros, when

from tillhouse.functions.times import period_number


def aggregate_to_intervals(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggregations: Sequence[Column],
) -> DataFrame:
    """Pre-aggregate events into intervals (``started_at``, ``ended_at``) with no inactivity longer than ``gap``.

    Each key has at most one interval per time bucket of width ``gap``, regardless of its event count.
    """
    bucket = period_number(time_col, int(gap.total_seconds())).alias("_slot")
    bounds = F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at")
    return events.groupBy(*keys, bucket).agg(*bounds, *aggregations).drop("_slot")


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session_start``, assigning intervals that overlap or are at most ``gap`` apart to the same session."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (col("started_at") <= max_previous_end + lit(gap)).eqNullSafe(
        True
    )
    with_starts = intervals.withColumn(
        "session_start", when(~is_same_session, col("started_at"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join rows with equal keys whose timestamps are at most ``tolerance`` apart.

    The join key includes a time bucket, so rows of a hot key are compared only with rows close in time.
    """
    bucket_seconds = 2 * int(tolerance.total_seconds())
    first_bucket = period_number(col(right_time) - lit(tolerance), bucket_seconds)
    right_bucketed = right.withColumn(
        "_slot", explode(array(first_bucket, first_bucket + 1))
    )
    diff_micros = F.abs(unix_micros(left_time) - unix_micros(right_time))
    joined = left.withColumn("_slot", period_number(left_time, bucket_seconds)).join(
        right_bucketed, [*keys, "_slot"]
    )
    return joined.where(diff_micros <= tolerance // timedelta(microseconds=1)).drop(
        "_slot"
    )
