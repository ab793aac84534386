"""Tests for current-state (SCD Type 1) and history (SCD Type 2) tables with partial, late and duplicate changes."""

import random
from dataclasses import replace

import pytest

from tests.support import assert_rows_equal
from tillhouse.operators.changes import (
    OMITTED,
    CurrentState,
    History,
    get_current_versions,
)
from tillhouse.operators.timeline import SLICE_ROWS_SETTING
from tillhouse.session import settings
from tillhouse.sources.feeds import to_ddl
from tillhouse.sources.tables import TableDefinition, VersionedTable

COLUMNS = {
    "id": "string",
    "at": "bigint",
    "tier": "string",
    "country": "string",
    "batch_no": "bigint",
}
HISTORY = History(
    keys=["id"], sequence="at", fields=["tier", "country"], precedence=["batch_no"]
)
LATEST = CurrentState(keys=["id"], order=["at", "batch_no", "tier", "country"])


def create_changes_df(spark, *rows):
    return spark.createDataFrame(rows, to_ddl(COLUMNS))


def versions(history):
    return history.select("start_at", "end_at", "tier", "country")


def generate_random_changes(seed):
    choice = random.Random(seed).choice
    return [
        (
            choice("aaaabcdefghi"),
            choice(range(25)),
            choice([None, None, "x", "y"]),
            choice([None, "", "ZA"]),
            choice(range(3)),
        )
        for _ in range(160)
    ]


def test_current_state_keeps_latest_row_including_nulls(spark):
    changes = create_changes_df(
        spark, ("a", 2, None, "ZA", 0), ("a", 1, "gold", "US", 1)
    )
    assert_rows_equal(LATEST.build(changes), [("a", 2, None, "ZA", 0)])


@pytest.mark.parametrize("keep_least", [False, True])
def test_merge_skips_duplicate_changes(spark, keep_least):
    existing_df = create_changes_df(spark, ("a", 2, None, "ZA", 0))
    changes = create_changes_df(
        spark, ("a", 2, None, "ZA", 0), ("b", 1, "gold", None, 1)
    )
    assert_rows_equal(
        replace(LATEST, keep_least=keep_least).merge(existing_df, changes),
        [("b", 1, "gold", None, 1)],
    )


def test_nulls_are_forward_filled_only_when_enabled(spark):
    changes = create_changes_df(
        spark, ("a", 10, "bronze", "ZA", 0), ("a", 30, None, "US", 0)
    )
    assert_rows_equal(
        versions(HISTORY.build(changes)),
        [(10, 30, "bronze", "ZA"), (30, None, "bronze", "US")],
    )
    no_fill_history = replace(HISTORY, inherit_nulls=False)
    assert_rows_equal(
        versions(no_fill_history.build(changes)),
        [(10, 30, "bronze", "ZA"), (30, None, None, "US")],
    )
    assert_rows_equal(no_fill_history.current(changes), [("a", None, "US", 30)])


def test_late_change_updates_forward_filled_values_in_later_versions(spark):
    existing_df = HISTORY.build(
        create_changes_df(spark, ("a", 10, "bronze", "ZA", 0), ("a", 30, None, "US", 0))
    )
    merged_df = HISTORY.merge(
        existing_df, create_changes_df(spark, ("a", 20, "gold", None, 1))
    )
    assert_rows_equal(
        versions(merged_df),
        [(10, 20, "bronze", "ZA"), (20, 30, "gold", "ZA"), (30, None, "gold", "US")],
    )


def test_merge_skips_earlier_versions_and_unaffected_keys(spark):
    existing_df = HISTORY.build(
        create_changes_df(
            spark, *[(key, seq, "x", "ZA", 0) for key in "ab" for seq in (1, 2, 3)]
        )
    )
    merged_df = HISTORY.merge(
        existing_df, create_changes_df(spark, ("a", 4, None, "US", 1))
    )
    assert_rows_equal(versions(merged_df), [(3, 4, "x", "ZA"), (4, None, "x", "US")])


def test_merge_returns_only_changed_versions(spark):
    changes = create_changes_df(
        spark, *[("a", seq, "x", None, 0) for seq in (10, 20, 30)]
    )
    existing_df = HISTORY.build(changes)
    assert_rows_equal(HISTORY.merge(existing_df, changes), [])
    merged_df = HISTORY.merge(
        existing_df, create_changes_df(spark, ("a", 15, "y", None, 1))
    )
    assert_rows_equal(versions(merged_df), [(10, 15, "x", None), (15, 20, "y", None)])


def test_forward_fill_ignores_change_dropped_by_tiebreak(spark):
    changes = create_changes_df(
        spark,
        ("a", 1, "bronze", "ZA", 0),
        ("a", 2, "gold", "US", 0),
        ("a", 2, None, "DE", 1),
    )
    assert_rows_equal(HISTORY.current(changes), [("a", "bronze", "DE", 2)])


def test_delete_closes_version_and_resets_forward_fill(spark):
    rows = [
        ("a", 1, "gold", "ZA", 0, False),
        ("a", 2, "x", "DE", 9, False),
        ("a", 2, None, None, 0, True),
    ]
    changes = spark.createDataFrame(
        [*rows, ("a", 5, None, "US", 0, False)], f"{to_ddl(COLUMNS)}, gone boolean"
    )
    assert_rows_equal(
        versions(HISTORY.build(changes, deleted="gone")),
        [(1, 2, "gold", "ZA"), (5, None, None, "US")],
    )


def test_current_rows_match_open_versions(spark):
    changes = create_changes_df(spark, *generate_random_changes(1))
    current_df = HISTORY.current(changes)
    assert_rows_equal(
        current_df,
        get_current_versions(HISTORY.build(changes)).select(*current_df.columns),
    )


@pytest.mark.parametrize(
    ("kept_as", "keys", "slice_rows"),
    [
        (LATEST, ["id"], 1_000),
        (replace(LATEST, keep_least=True), ["id"], 1_000),
        (HISTORY, ["id", "start_at"], 1_000),
        (HISTORY, ["id", "start_at"], 5),
    ],
    ids=["latest", "earliest", "history", "sliced history"],
)
def test_incremental_merges_match_full_load(spark, tmp_path, kept_as, keys, slice_rows):
    rows = generate_random_changes(2)
    expected_df = kept_as.build(create_changes_df(spark, *rows))
    table = VersionedTable(
        spark, str(tmp_path), TableDefinition("t", "", dict(expected_df.dtypes), keys)
    )
    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        for batch_id, batch in enumerate(
            (rows[:70], rows[60:130], rows[130:] + rows[:10])
        ):
            table.write(
                batch_id,
                kept_as.merge(table.read_state(), create_changes_df(spark, *batch)),
            )
    assert_rows_equal(table.read().drop(OMITTED), expected_df.drop(OMITTED))
