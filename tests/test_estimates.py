"""Tests that estimates stay within their stated error bounds, using exact results from DuckDB."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import SQL, assert_rows_equal, run_sql, sample_folder
from tillhouse.analytics import estimates
from tillhouse.plans.retail import open_retail


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else sample_folder("sf0.1")


def test_visitor_estimates_are_within_five_percent(spark, folder):
    events_by_day = defaultdict(list)
    events_sql = f"SELECT event_timestamp::date AS day, session_id, customer_id FROM ({SQL['silver_clickstream']})"
    for event in run_sql(
        folder, f"{events_sql} WHERE event_timestamp IS NOT NULL"
    ).to_pylist():
        events_by_day[event["day"]].append(event)

    rows = estimates.approx_rolling_visitors(spark, folder).collect()
    assert sorted((row.event_date, row.event_count) for row in rows) == sorted(
        (d, len(e)) for d, e in events_by_day.items()
    )
    for row in rows:
        events_7d = [
            event
            for day, events in events_by_day.items()
            if 0 <= (row.event_date - day).days < 7
            for event in events
        ]
        for metric, column in (
            ("sessions", "session_id"),
            ("customers", "customer_id"),
        ):
            for estimate, events in (
                (row[metric], events_by_day[row.event_date]),
                (row[f"{metric}_7d"], events_7d),
            ):
                assert estimate == pytest.approx(
                    len({event[column] for event in events} - {None}), rel=0.05
                )


def test_duplicates_do_not_change_estimate_at_high_cardinality(spark):
    events = spark.range(100_000).selectExpr(
        "DATE '2025-03-04' AS event_date", "id session_id", "NULL customer_id"
    )
    baseline = estimates.estimate_visitors(events).first()
    with_duplicates = estimates.estimate_visitors(
        events.union(events).repartition(3)
    ).first()
    assert (
        baseline.sessions
        == with_duplicates.sessions
        == pytest.approx(100_000, rel=0.03)
    )
    assert baseline.customers == baseline.customers_7d == 0


def test_quantiles_are_within_rank_error_bound(spark, folder):
    totals_by_channel = defaultdict(list)
    orders_sql = f"SELECT sales_channel, sum(total_zar) AS zar FROM ({SQL['fact_orders']}) GROUP BY 1, order_id ORDER BY 2"
    for order in run_sql(folder, orders_sql).to_pylist():
        totals_by_channel[order["sales_channel"]].append(order["zar"])

    rows = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert {row.sales_channel: row.order_count for row in rows} == {
        name: len(totals) for name, totals in totals_by_channel.items()
    }
    for channel, count, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = math.ceil((probability + 0.002) * count)
            assert (
                totals_by_channel[channel][min_rank - 1] - 1e-6
                <= estimate
                <= totals_by_channel[channel][max_rank - 1] + 1e-6
            )


def test_popular_pages_match_exact_counts(spark, folder):
    urls = run_sql(
        folder,
        f"SELECT page_url FROM ({SQL['silver_clickstream']}) WHERE page_url IS NOT NULL",
    )
    path_counts = Counter(url.partition("?")[0] for url in urls["page_url"].to_pylist())
    popular_pages = [
        (path, count)
        for path, count in path_counts.items()
        if count >= 0.002 * path_counts.total()
    ]
    assert popular_pages
    assert_rows_equal(estimates.approx_popular_pages(spark, folder), popular_pages)


def test_profile_has_exact_null_counts_and_distinct_counts_within_four_percent(
    spark, folder
):
    rows = estimates.approx_feed_profile(spark, folder).collect()
    assert len(rows) == 55
    for feed, name, row_count, null_count, estimate in rows:
        column = ".".join(f'"{part}"' for part in name.split("."))
        counts_sql = f"SELECT count(*) AS n, count({column}) AS filled, count(DISTINCT {column}) AS d FROM {feed}_feed"
        (counts,) = run_sql(folder, counts_sql).to_pylist()
        assert (row_count, null_count) == (counts["n"], counts["n"] - counts["filled"])
        assert estimate == pytest.approx(counts["d"], rel=0.04), name


def test_empty_feeds_return_zeros_or_no_rows(spark, empty):
    assert_rows_equal(
        estimates.approx_feed_profile(spark, empty).drop("feed", "column_name"),
        [(0, 0, 0)] * 55,
    )
    assert_rows_equal(estimates.approx_popular_pages(spark, empty), [])
    assert_rows_equal(
        estimates.estimate_visitors(open_retail(spark, empty).timed_events()), []
    )
