"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.event_log import SessionActivity
from tests.staged import stage
from tests.support import (
    SQL,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    sample_folder,
)
from tillhouse.models.anomalies import unusual_sessions
from tillhouse.models.forecast import demand_forecast, forecast_series
from tillhouse.models.propensity import purchase_propensity
from tillhouse.models.recommendations import product_recommendations, recommend
from tillhouse.models.retention import repeat_purchase_model
from tillhouse.models.segments import customer_segments
from tillhouse.session import settings

MAY_12 = date(2025, 5, 12)


@pytest.fixture
def sample():
    return sample_folder("sf0.1")


@pytest.fixture
def with_future_order(awkward_tables, tmp_path):
    """Stage the edge-case data plus one large order placed after every training cutoff."""
    stage(tmp_path, **awkward_tables)
    order = {"order_id": "new", "customer_id": "c1", "timestamp": "2025-05-20T10:00:00"}
    line = {
        "order_item_id": "new",
        "order_id": "new",
        "product_id": "p1",
        "sku": "s",
        "unit_price": 1.0,
    }
    return stage(tmp_path, orders=[order], order_items=[{**line, "quantity": 900}])


def area_under_curve(rows):
    labels = np.array([row[1] for row in rows])
    ranks = pd.Series([row[2] for row in rows]).rank()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_sold_lines(folder):
    """Return the customer, product, category, date and quantity of each line item sold."""
    query = f"""
        SELECT customer_id, product_id, category, "timestamp"::date AS day, quantity
        FROM ({SQL["fact_orders"]}) LEFT JOIN ({SQL["silver_products"]}) USING (product_id)
    """
    return collect_sorted_rows(run_sql(folder, query))


def test_propensity_model_meets_auc_threshold(spark, sample, tmp_path):
    predictions = purchase_propensity(
        spark, sample, model_folder=f"{tmp_path}/model"
    ).toArrow()
    eligible_sessions_sql = f"""
        SELECT session_id, first_purchase IS NOT NULL AS purchased
        FROM (
            SELECT session_id, min(event_timestamp) AS started_at,
                   min(event_timestamp) FILTER (event_type = 'purchase') AS first_purchase
            FROM ({SQL["silver_clickstream"]}) WHERE session_id IS NOT NULL GROUP BY ALL
        )
        WHERE started_at >= '2025-05-05' AND coalesce(first_purchase > started_at + INTERVAL 60 SECOND, true)
    """
    assert_rows_equal(
        predictions.drop_columns("score"), run_sql(sample, eligible_sessions_sql)
    )
    assert area_under_curve(collect_sorted_rows(predictions)) >= 0.72
    assert (tmp_path / "model" / "metadata").is_dir()


def test_propensity_scores_eligible_sessions_using_only_first_minute(
    spark, awkward_tables, tmp_path
):
    def make_event(event_type, time):
        return {
            "event_id": "e",
            "session_id": "new",
            "event_type": event_type,
            "event_timestamp": f"2025-05-06T{time}",
        }

    stage(tmp_path, **awkward_tables)
    early_conversion = [
        {**make_event("search", "10:00:00"), "session_id": "x"},
        {**make_event("purchase", "10:01:00"), "session_id": "x"},
    ]
    before = collect_sorted_rows(
        purchase_propensity(
            spark,
            stage(
                tmp_path,
                clickstream=[make_event("search", "10:00:00"), *early_conversion],
            ),
        )
    )
    later_events = [
        make_event("add_to_cart", "10:01:00.001"),
        make_event("purchase", "10:05:00"),
    ]
    after = collect_sorted_rows(
        purchase_propensity(spark, stage(tmp_path, clickstream=later_events))
    )

    assert ("new", False) in [row[:2] for row in before] and ("new", True) in [
        row[:2] for row in after
    ]
    assert all(session_id != "x" and 0 <= score <= 1 for session_id, _, score in before)
    assert {row[0]: row[2] for row in after} == pytest.approx(
        {row[0]: row[2] for row in before}
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, sample):
    assert area_under_curve(repeat_purchase_model(spark, sample).collect()) >= 0.65


def test_repeat_purchase_model_labels_every_buyer_without_leakage(
    spark, awkward, with_future_order
):
    cutoff = date(2025, 4, 28)
    label_end = date(2025, 5, 26)
    buyers = {
        customer for customer, *_, day, _ in read_sold_lines(awkward) if day < cutoff
    }
    repeat_buyers = {
        customer
        for customer, *_, day, _ in read_sold_lines(awkward)
        if cutoff <= day < label_end
    }
    predictions_df = repeat_purchase_model(spark, awkward)
    assert_rows_equal(
        predictions_df.drop("score"),
        [(customer, customer in repeat_buyers) for customer in buyers],
    )
    assert_rows_equal(
        repeat_purchase_model(spark, with_future_order).drop("ordered_again"),
        predictions_df.drop("ordered_again"),
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, sample):
    rows = customer_segments(spark, sample).collect()
    features, segments = np.array([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    sq_distances = np.array(
        [
            ((features - features[segments == segment].mean(axis=0)) ** 2).sum(axis=1)
            for segment in range(5)
        ]
    )
    assert (sq_distances.argmin(axis=0) == segments).mean() >= 0.98
    assert (
        sq_distances[segments, np.arange(len(rows))].sum() <= 0.38 * (features**2).sum()
    )


def test_every_buyer_is_assigned_a_segment(spark, awkward):
    log_features = ", ".join(
        f"ln(1 + greatest({column}, 0))"
        for column in ("days_since_last_order", "order_count")
    )
    buyers_sql = f"""
        SELECT customer_id, {log_features}, ln(1 + greatest(lifetime_value_zar, 0))
        FROM ({SQL["gold_customer_360"]}) WHERE order_count IS NOT NULL
    """
    assignments = customer_segments(spark, awkward).toArrow()
    assert_rows_equal(
        assignments.drop_columns("segment"),
        collect_sorted_rows(run_sql(awkward, buyers_sql)),
    )
    assert set(assignments["segment"].to_pylist()) == set(range(5))


def get_validated_recommendations(spark, folder):
    """Validate and return each buyer's recommended products, along with their training and holdout purchases."""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, _, day, _ in read_sold_lines(folder):
        (train_items if day < MAY_12 else holdout_items)[customer].add(product)
    for row in product_recommendations(spark, folder).orderBy("position").collect():
        recommendations[row.customer_id].append(row)

    catalog = set().union(*train_items.values())
    assert recommendations and set(recommendations) <= set(train_items)
    for customer, purchased in train_items.items():
        rows, scores = recommendations[customer], [
            row.score for row in recommendations[customer]
        ]
        assert [row.position for row in rows] == list(
            range(1, min(10, len(catalog - purchased)) + 1)
        )
        assert len({row.product_id for row in rows} & (catalog - purchased)) == len(
            rows
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return (
        {
            customer: {row.product_id for row in rows}
            for customer, rows in recommendations.items()
        },
        train_items,
        holdout_items,
    )


def test_recommendations_outperform_popularity_baseline(spark, sample):
    recommendations, train_items, holdout_items = get_validated_recommendations(
        spark, sample
    )
    buyer_counts = Counter(
        product for purchased in train_items.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    eval_customers = [
        customer
        for customer in train_items
        if holdout_items[customer] - train_items[customer]
    ]
    baseline = {
        customer: set([p for p in bestsellers if p not in train_items[customer]][:10])
        for customer in eval_customers
    }

    def count_hits(recommended_items):
        return sum(
            bool(recommended_items[customer] & holdout_items[customer])
            for customer in eval_customers
        )

    assert count_hits(recommendations) > 1.5 * count_hits(baseline)


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, awkward):
    get_validated_recommendations(spark, awkward)


def test_recommendations_are_independent_of_partition_count(spark):
    def collect_recommendations(num_partitions):
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, conf):
            return collect_sorted_rows(
                product_recommendations(spark, sample_folder("sf0.01"))
            )

    assert collect_recommendations(2) == collect_recommendations(5)


def get_validated_forecast(spark, folder):
    """Check that the forecast has correct actuals for every category and day, and return it with daily units sold."""
    units = Counter()
    for _, _, category, day, quantity in read_sold_lines(folder):
        units[category, day] += quantity
    categories = {category for category, day in units if day < MAY_12}
    days = [MAY_12 + timedelta(offset) for offset in range(14)]
    forecast = demand_forecast(spark, folder).toArrow()
    expected = [
        (category, day, units[category, day]) for category in categories for day in days
    ]
    assert_rows_equal(forecast.drop_columns("forecast_units"), expected)
    assert all(
        0 <= value < math.inf for value in forecast["forecast_units"].to_pylist()
    )
    return forecast, units


def test_forecast_outperforms_daily_mean_baseline(spark, sample):
    forecast, units = get_validated_forecast(spark, sample)
    history_days = (MAY_12 - min(day for _, day in units)).days
    daily_mean = Counter()
    for (category, day), quantity in units.items():
        daily_mean[category] += quantity / history_days if day < MAY_12 else 0
    errors = [
        (abs(actual - predicted), abs(actual - daily_mean[category]))
        for category, _, actual, predicted in collect_sorted_rows(forecast)
    ]
    model_error, baseline_error = np.sum(errors, axis=0)
    assert model_error < baseline_error


def test_forecast_ignores_orders_on_or_after_cutoff(spark, awkward, with_future_order):
    before, after = (
        get_validated_forecast(spark, folder)[0]
        for folder in (awkward, with_future_order)
    )
    assert_rows_equal(
        after.drop_columns("actual_units"), before.drop_columns("actual_units")
    )


def test_forecast_preserves_weekly_seasonality_despite_outlier_date():
    weekly_pattern = [10, 20, 30, 40, 50, 60, 0]
    history = {lag: weekly_pattern[-lag % 7] for lag in range(1, 57)}
    assert forecast_series(history | {20_000: 1}, 14).tolist() == pytest.approx(
        weekly_pattern * 2
    )


def test_forecast_retains_history_before_long_sales_gap():
    forecasts = [
        forecast_series({1: 1} | dict.fromkeys(range(1 + gap, 366 + gap), 1_000), 14)
        for gap in (28, 29, 90)
    ]
    assert np.allclose(forecasts, 1_000, rtol=0.15) and np.allclose(
        forecasts[0], forecasts[1], rtol=0.05
    )


def test_forecast_is_stable_as_history_grows():
    rng = random.Random(3)
    units = [rng.gauss(1, 0.05) * (200 if lag % 7 < 2 else 100) for lag in range(1, 41)]
    forecasts = [
        forecast_series(dict(enumerate(units[:history_days], 1)), 14)
        for history_days in range(1, 41)
    ]
    assert all(((50 < forecast) & (forecast < 300)).all() for forecast in forecasts)
    assert np.allclose(forecasts[13:-1], forecasts[14:], rtol=0.1)


def test_anomaly_detection_flags_only_bot_sessions(spark, tmp_path):
    rng = random.Random(8)

    def make_session(session_id, gaps_seconds):
        timestamps = [
            datetime(2025, 4, 1) + timedelta(seconds=float(offset))
            for offset in np.cumsum(gaps_seconds)
        ]
        base_event = {"session_id": session_id, "event_type": "product_view"}
        return [
            {
                **base_event,
                "event_id": f"{session_id}{ts}",
                "event_timestamp": str(ts),
                "product_id": str(rng.randrange(500)),
            }
            for ts in timestamps
        ]

    shoppers = [
        make_session(
            f"shopper{number}",
            [rng.lognormvariate(3.5, 1) for _ in range(rng.randint(1, 14))],
        )
        for number in range(300)
    ]
    duplicates = make_session("shopper sent often", [20, 45, 10]) * 200
    bots = [
        make_session("crawler", [rng.uniform(5, 90) for _ in range(400)]),
        make_session("metronome", [2] * 10),
    ]
    bots.append(make_session("rotating", [2] * 7))
    folder = stage(
        tmp_path,
        clickstream=[
            event for events in (*shoppers, duplicates, *bots) for event in events
        ],
    )
    predictions_df = unusual_sessions(spark, folder)
    assert predictions_df.count() == 304
    assert_rows_equal(
        predictions_df.where("is_unusual").select("session_id"),
        [("crawler",), ("metronome",), ("rotating",)],
    )


@pytest.mark.parametrize(
    "model",
    [
        purchase_propensity,
        repeat_purchase_model,
        customer_segments,
        product_recommendations,
        demand_forecast,
        unusual_sessions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert_rows_equal(model(spark, empty), [])


def test_training_iterations_do_not_shuffle_customer_ids(spark):
    id_exprs = (
        "lpad(id % 200, 10000, 'c') AS customer_id",
        "string(id % 97) AS product_id",
    )
    activity = SessionActivity(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        recommendations = recommend(
            spark.range(1_000).selectExpr(*id_exprs), 3
        ).toArrow()
    assert Counter(recommendations["customer_id"].to_pylist()) == {
        str(number).rjust(10_000, "c"): 3 for number in range(200)
    }
    assert 0 < activity.shuffled_bytes() < 6 * 1_000 * 10_000
