"""Compare ordered scans, as-of joins, sessionization and ranking to plain Python, with and without key slicing."""

import itertools
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, count, timestamp_seconds, unix_micros

from tests.support import assert_rows_equal
from tillhouse.operators.intervals import (
    band_join,
    aggregate_to_intervals,
    with_session_start,
)
from tillhouse.operators.ranking import quantile_scores
from tillhouse.operators.timeline import SLICE_ROWS_SETTING, Timeline, as_of_join
from tillhouse.session import settings

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture(params=[100_000, 7], ids=["whole keys", "sliced keys"])
def is_sliced(spark, request):
    with settings(spark, {SLICE_ROWS_SETTING: request.param}):
        yield request.param == 7


def readings():
    """Return (key, unique position, value) rows, sparse enough that some slices contain only null values."""
    choice = random.Random(3).choice
    return [
        (
            choice(["hot", "hot", "hot", None, "", "a"]),
            ts,
            choice([None] * 12 + [0, 1, 5]),
        )
        for ts in range(200)
    ]


def test_scan_computes_previous_next_and_running_total_per_key(spark, is_sliced):
    df = spark.createDataFrame(readings(), "key string, at bigint, value bigint")
    timeline = Timeline.fit(df, ["key"], ["at"])
    value_col = col("value")
    assert (timeline.cuts is not None) == is_sliced

    expected = []
    for key, ts, current_value in readings():
        non_null = [
            (other_ts, value)
            for other_key, other_ts, value in readings()
            if other_key == key and value is not None
        ]
        before = [v for other_ts, v in non_null if other_ts < ts]
        after = [v for other_ts, v in non_null if other_ts > ts]
        expected.append(
            (
                key,
                ts,
                current_value,
                before[-1] if before else None,
                after[0] if after else None,
                sum(before),
            )
        )
    assert_rows_equal(
        timeline.scan(
            df, {"before": value_col}, {"after": value_col}, {"total": value_col}
        ),
        expected,
    )


def test_runs_continue_across_slices(spark, is_sliced):
    df = spark.createDataFrame(readings(), "key string, at bigint, value bigint")
    runs = Timeline.fit(df, ["key"], ["at"]).runs(
        df, "value", [count("*").alias("size")]
    )

    expected = []
    for key in {row[0] for row in readings()}:
        key_rows = [row for row in readings() if row[0] == key]
        groups = [
            list(group)
            for _, group in itertools.groupby(key_rows, key=lambda row: row[2])
        ]
        sentinel = [(None, None, None)]
        for prev_group, group, next_group in zip(
            [sentinel, *groups], groups, [*groups[1:], sentinel]
        ):
            expected.append(
                (
                    key,
                    group[0][1],
                    next_group[0][1],
                    group[0][2],
                    prev_group[0][2],
                    len(group),
                )
            )
    assert_rows_equal(
        runs.select(
            "key", "run_start", "next_start", "value", "previous_value", "size"
        ),
        expected,
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_returns_each_left_row_once(spark, is_sliced, inclusive):
    left_rows = [
        (key, ts)
        for key in ("hot", "a", "new", None)
        for ts in (None, *range(-1, 200, 2), 50, 50, 50)
    ]

    def get_value_as_of(key, ts):
        if key is None or ts is None:
            return None
        candidates = [
            v
            for other_key, other_ts, v in readings()
            if other_key == key and other_ts < ts + inclusive and v is not None
        ]
        return candidates[-1] if candidates else None

    left_df = spark.createDataFrame(left_rows, "key string, at bigint")
    changes_df = spark.createDataFrame(
        readings(), "key string, at bigint, value bigint"
    )
    assert_rows_equal(
        as_of_join(left_df, changes_df, ["key"], "at", inclusive),
        [(*row, get_value_as_of(*row)) for row in left_rows],
    )


def test_quantile_scores_count_strictly_lower_rows(spark, is_sliced):
    choice = random.Random(4).choice
    rows = [
        (row_id, choice([1, 1, 1, 2, 9]), choice(range(-50, 50)) / 4)
        for row_id in range(103)
    ]

    def compute_score(row, column_index):
        return 1 + 5 * sum(
            other[column_index] < row[column_index] for other in rows
        ) // len(rows)

    scored_df = quantile_scores(
        spark.createDataFrame(rows, "id int, few bigint, many double"),
        ["few", "many"],
        5,
    )
    assert_rows_equal(
        scored_df,
        [(row[0], compute_score(row, 1), compute_score(row, 2)) for row in rows],
    )


def test_inactivity_equal_to_gap_does_not_split_session(spark):
    gap = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    offsets = [-gap, 0 * gap, 0 * gap, gap, 2 * gap + microsecond, 3 * gap]
    events = spark.createDataFrame(
        [("a", EPOCH + offset) for offset in offsets], "key string, at timestamp"
    )
    intervals = aggregate_to_intervals(
        events, ["key"], "at", gap, [count("*").alias("events")]
    )
    sessions = (
        with_session_start(intervals, ["key"], gap)
        .groupBy(unix_micros("session_start"))
        .sum("events")
    )
    assert_rows_equal(
        sessions, [(-gap // microsecond, 4), (2 * gap // microsecond + 1, 2)]
    )


def test_band_join_returns_each_pair_within_tolerance_once(spark):
    rows = [(key, second) for key in "ab" for second in range(-45, 45, 5)]
    df = spark.createDataFrame(rows, "key string, second bigint").withColumn(
        "at", timestamp_seconds("second")
    )
    left_df = df.toDF("key", "left", "left_at")
    right_df = df.toDF("key", "right", "right_at")
    pairs = band_join(
        left_df, right_df, ["key"], "left_at", "right_at", timedelta(seconds=10)
    )
    expected = [
        (key, a, b)
        for key, a in rows
        for other_key, b in rows
        if key == other_key and abs(a - b) <= 10
    ]
    assert_rows_equal(pairs.select("key", "left", "right"), expected)
