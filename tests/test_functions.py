"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal
from tillhouse.functions.numbers import exchange_rate, percentage
from tillhouse.functions.times import parse_date, parse_time, utc_date, utc_week
from tillhouse.session import settings


@pytest.fixture(params=["UTC", "America/St_Johns"], autouse=True)
def session_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def check_text_expressions(spark, cases, *expressions):
    texts = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert_rows_equal(texts.select("text", *expressions), cases)


def test_parse_time_assumes_utc_without_offset(spark):
    cases = [
        ("2025-03-04T10:11:12", datetime(2025, 3, 4, 10, 11, 12)),
        ("2025-03-04 10:11:12.5", datetime(2025, 3, 4, 10, 11, 12, 500_000)),
        ("2025-03-04T10:11:12Z", datetime(2025, 3, 4, 10, 11, 12)),
        ("2025-03-04T01:11:12+02:00", datetime(2025, 3, 3, 23, 11, 12)),
        ("2025-03-04T10:11:12.25-03:30", datetime(2025, 3, 4, 13, 41, 12, 250_000)),
        ("2025-03-04", datetime(2025, 3, 4)),
    ]
    check_text_expressions(spark, cases, parse_time("text"))


def test_unparseable_text_returns_null(spark):
    texts = [
        None,
        "",
        "n/a",
        "17/04/2025 10:30",
        "2025-02-30",
        "2025",
        "10:30:00",
        "today",
    ]
    check_text_expressions(
        spark,
        [(text, None, None) for text in texts],
        parse_time("text"),
        parse_date("text"),
    )


def test_date_and_week_boundaries_use_utc(spark):
    cases = [
        ("2025-03-09T23:59:59.999999", date(2025, 3, 9), date(2025, 3, 3)),
        ("2025-03-10T00:00:00", date(2025, 3, 10), date(2025, 3, 10)),
        ("1969-12-31T23:59:59.5", date(1969, 12, 31), date(1969, 12, 29)),
    ]
    check_text_expressions(
        spark, cases, utc_date(parse_time("text")), utc_week(parse_time("text"))
    )


def test_exchange_rate_uses_fallback_without_exact_currency_match(spark):
    cases = [("USD", 17.5), ("usd", 2.0), (" USD", 2.0), (None, 2.0)]
    check_text_expressions(
        spark, cases, exchange_rate("text", {"USD": 17.5}, fallback=2)
    )


def test_percentage_rounds_half_up(spark):
    cases = [
        (1, 32, 3.13),
        (201, 20_000, 1.01),
        (1, 3, 33.33),
        (0, 5, 0.0),
        (0, 0, None),
        (10**13, 10**14, 10.0),
    ]
    counts = spark.createDataFrame(
        [case[:2] for case in cases], "part bigint, whole bigint"
    )
    assert_rows_equal(counts.select("*", percentage("part", "whole")), cases)
