"""Tests that erasing a few customers avoids shuffling or modifying other customers' rows."""

from tests.event_log import SessionActivity
from tests.support import assert_rows_equal
from tillhouse.jobs.rebuilds import ERASED, erase_customers_from_feed
from tillhouse.operators import joins
from tillhouse.session import materialize, settings
from tillhouse.sources.feeds import ORDERS


def check_erasure(spark):
    orders = spark.range(10_000).selectExpr(
        "id", "string(nullif(id % 1000, 0)) AS customer_id"
    )
    ids_to_erase = materialize(
        spark.range(1, 6).selectExpr("string(id) AS customer_id")
    )
    expected_ids = [None, *[ERASED] * 5, *map(str, range(6, 1_000))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows_equal(
            erase_customers_from_feed(orders, ORDERS, ids_to_erase),
            list(enumerate(expected_ids * 10)),
        )


def test_erasure_shuffles_only_candidate_rows(spark):
    activity = SessionActivity(spark)
    check_erasure(spark)
    assert sum(activity.shuffled_rows_per_task()) < 200


def test_filter_false_positives_are_not_erased(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    check_erasure(spark)
