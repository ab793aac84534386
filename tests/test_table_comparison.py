"""Tests for counting added and removed rows between table versions."""

from tests.event_log import SessionActivity
from tests.support import assert_rows_equal
from tillhouse.jobs.rebuilds import compare_tables


def test_only_changed_tables_are_shuffled(spark):
    def create_ids_df(values):
        return spark.sql(f"SELECT explode(array({values})) AS id")

    before = {
        "same": spark.range(10_000),
        "swapped": create_ids_df("1, 1, 2, NULL"),
        "empty": spark.range(0),
    }
    after = {
        "same": spark.range(9_999, -1, -1),
        "swapped": create_ids_df("3, 3, 2, NULL"),
        "empty": spark.range(0),
    }
    activity = SessionActivity(spark)
    expected = [
        ("same", 10_000, 10_000, 0, 0),
        ("swapped", 4, 4, 2, 2),
        ("empty", 0, 0, 0, 0),
    ]
    assert_rows_equal(compare_tables(before, after), expected)
    assert sum(activity.shuffled_rows_per_task()) < 1_000
    expected_unchanged = [
        ("same", 10_000, 10_000, 0, 0),
        ("swapped", 4, 4, 0, 0),
        ("empty", 0, 0, 0, 0),
    ]
    assert_rows_equal(compare_tables(before, before), expected_unchanged)
