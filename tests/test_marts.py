"""Tests for the data marts against hand-calculated results. The customer records are synthetic."""

from datetime import date, datetime

import pytest

from tests.staged import stage
from tests.support import assert_rows_equal
from tillhouse.plans import legacy, marts
from tillhouse.plans.parameters import Parameters


def records(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return stage(
        tmp_path_factory.mktemp("shop"),
        customers=[
            {
                "op": "c",
                "ts_ms": 1,
                "after": {"customer_id": "buyer", "email": "buyer@example.test"},
            },
            {"op": "c", "ts_ms": 1, "after": {"customer_id": "browser", "email": ""}},
            {"op": "d", "ts_ms": 2, "before": {"customer_id": "browser"}},
        ],
        orders=records(
            "order_id customer_id timestamp currency",
            ("o1", "browser", "2025-05-01T09:00:00", "USD"),
            ("o1", "buyer", "2025-05-02T09:00:00", None),
            ("o2", "buyer", "2025-05-15T01:00:00+02:00", "GBP"),
            ("without lines", "browser", "2025-05-20T09:00:00", "ZAR"),
        ),
        order_items=records(
            "order_item_id order_id product_id sku quantity unit_price",
            ("l1", "o1", "tent", "T", 2, 10.0),
            ("l2", "o1", "tent", "T", 1, 5.0),
            ("l3", "o2", "tent", "T", 1, 100.0),
            ("l4", "never came", "tent", "T", 1, 1.0),
            ("l5", "o2", "tent", "T", None, 7.0),
        ),
        products=records("product_id sku", ("tent", "T"), ("idle", "I")),
        inventory=records(
            "snapshot_id snapshot_date product_id warehouse_id quantity_available",
            ("n3", "2025-05-01", "tent", "A", 100),
            ("n2", "2025-05-02", "tent", "A", 10),
            ("n1", "2024-01-01", "tent", None, 15),
        ),
    )


def select_customer_metrics(mart_df):
    return mart_df.select(
        "customer_id",
        "lifetime_value_zar",
        "order_count",
        "last_order_date",
        "days_since_last_order",
    )


def test_lifetime_value_uses_current_order_version_and_forward_filled_currency(
    spark, shop
):
    expected = [
        ("buyer", 537.5, 2, datetime(2025, 5, 14, 23), 12),
        ("browser", None, None, None, None),
    ]
    assert_rows_equal(
        select_customer_metrics(marts.gold_customer_360(spark, shop)), expected
    )


def test_as_of_date_and_exchange_rates_are_configurable(spark, shop):
    parameters = Parameters(as_of=date(2025, 5, 10), rates={"GBP": 20}, fallback_rate=0)
    mart_df = marts.gold_customer_360(spark, shop, parameters)
    assert_rows_equal(
        select_customer_metrics(mart_df).dropna(),
        [("buyer", 2_000.0, 2, datetime(2025, 5, 14, 23), -4)],
    )


def test_legacy_order_count_counts_line_items(spark, shop):
    assert_rows_equal(
        legacy.legacy_customer_360(spark, shop).select("order_count"), [(3,), (None,)]
    )


@pytest.mark.parametrize(("threshold", "at_risk"), [(25, False), (26, True)])
def test_stockout_risk_is_flagged_strictly_below_threshold(
    spark, shop, threshold, at_risk
):
    mart_df = marts.gold_product_performance(
        spark, shop, Parameters(stockout_threshold=threshold)
    )
    assert_rows_equal(
        mart_df.drop("sku", "name", "category"),
        [("tent", 5, 126.0, 25, at_risk), ("idle", 0, 0.0, 0, True)],
    )
