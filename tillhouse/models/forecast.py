"""Daily demand forecasts per product category.

A single category's daily sales are too noisy to model, so weekly seasonality and trend are fitted on total
sales, and the forecast is allocated top-down by each category's recent share.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, zeroifnull

from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.retail import open_retail
from tillhouse.session import materialize

DEFAULT_CUTOFF = date(2025, 5, 12)
# A day's weight halves with every eight weeks of age.
HALF_LIFE_DAYS = 56
# Prior standard deviations of the weekday and trend effects on log sales.
_WEEKDAY_SPREAD, _TREND_SPREAD = 0.3, 0.3
_FIT_ITERATIONS = 100


def forecast_series(units_by_age: Mapping[int, int], days: int) -> np.ndarray:
    """Forecast the next ``days`` of a series keyed by age in days (1 is the latest). Zero-sales days may be omitted.

    Each forecast is the probability of any sale on that weekday times the typical units on such a day. The full
    history is used, with exponentially decaying weights.
    """
    ages = np.array(sorted(age for age, units in units_by_age.items() if units > 0))
    if not len(ages):
        return np.zeros(days)
    units = np.array([units_by_age[age] for age in ages], dtype=float)
    future_ages = -np.arange(days)

    def featurize(day_ages: np.ndarray) -> np.ndarray:
        # Damp the trend so that it stays bounded however far it is extrapolated.
        trend = _TREND_SPREAD * np.tanh(
            (np.average(ages, weights=_recency_weights(ages)) - day_ages)
            / HALF_LIFE_DAYS
        )
        return np.column_stack(
            [np.ones(len(day_ages)), trend, _WEEKDAY_SPREAD * np.eye(7)[day_ages % 7]]
        )

    demand = np.exp(
        featurize(future_ages)
        @ _fit_robust_ridge(featurize(ages), np.log(units), _recency_weights(ages))
    )
    return demand * _weekday_sale_probabilities(ages)[future_ages % 7]


def _recency_weights(ages: np.ndarray) -> np.ndarray:
    return 0.5 ** ((ages - ages.min()) / HALF_LIFE_DAYS)


def _fit_robust_ridge(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge regression with Student's t errors to downweight outliers such as bulk orders or near-empty days.

    All coefficients except the intercept shrink toward 0, more strongly with noisier or fewer observations. The noise
    variance is estimated from leave-one-out residuals.
    """
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))
    variance, fit_weights = 1.0, weights
    for _ in range(_FIT_ITERATIONS):
        solver = np.linalg.solve(
            (features.T * fit_weights) @ features + variance * penalty,
            features.T * fit_weights,
        )
        coefficients = solver @ targets
        leverage = (features * solver.T).sum(axis=1)
        residuals = (targets - features @ coefficients) / np.maximum(1 - leverage, 1e-6)
        variance = max((fit_weights * residuals**2).sum() / weights.sum(), 1e-9)
        fit_weights = weights * 5 / (4 + residuals**2 / variance)
    return coefficients


def _weekday_sale_probabilities(ages: np.ndarray) -> np.ndarray:
    """Return the weighted fraction of days with sales for each weekday.

    Days are weighted by recency and by sales activity in the weeks before and after, so closures are discounted.
    """
    days = np.unique(ages[:, None] + np.arange(7))
    before, after = (
        np.isin(days[:, None] + direction * np.arange(1, 8), ages).sum(axis=1)
        for direction in (1, -1)
    )
    weights = _recency_weights(days) * np.minimum(before, after)
    active, total = (
        np.bincount(days % 7, values, 7) + 1e-15
        for values in (weights * np.isin(days, ages), weights)
    )
    return active / total


def forecast_categories(
    sold_lines: DataFrame, products: DataFrame, cutoff: date, days: int
) -> DataFrame:
    """Return daily forecast and actual units from ``cutoff`` onward for each category sold before it."""
    age = datediff(lit(cutoff), utc_date("timestamp")).alias("age")
    per_product = sold_lines.groupBy("product_id", age).agg(
        F.sum("quantity").alias("units")
    )
    categorised = lookup_join(
        per_product, products.select("product_id", "category"), ["product_id"]
    )
    daily = materialize(
        categorised.groupBy("category", "age").agg(F.sum("units").alias("units"))
    )
    history = daily.where(col("age") > 0)

    # Only one total per calendar day is collected to the driver.
    units_by_age = dict(history.groupBy("age").agg(F.sum("units")).collect())
    weighted_total = sum(
        units * 0.5 ** (age / HALF_LIFE_DAYS) for age, units in units_by_age.items()
    )
    total_forecast = [
        struct(
            lit(-days_ahead).alias("age"),
            lit(cutoff + timedelta(days_ahead)).alias("forecast_date"),
            lit(units).alias("overall"),
        )
        for days_ahead, units in enumerate(forecast_series(units_by_age, days).tolist())
    ]
    share = F.sum(col("units") * F.pow(0.5, col("age") / HALF_LIFE_DAYS)) / (
        weighted_total or 1.0
    )
    forecasts = (
        history.groupBy("category")
        .agg(share.alias("share"))
        .select("*", inline(array(*total_forecast)))
    )
    return lookup_join(forecasts, daily, ["category", "age"], match_nulls=True).select(
        "category",
        "forecast_date",
        zeroifnull("units").alias("actual_units"),
        (col("share") * col("overall")).alias("forecast_units"),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, days: int = 14
) -> DataFrame:
    """Forecast daily units per product category (two weeks by default) from the sales before the cutoff."""
    data = open_retail(spark, data_dir)
    return forecast_categories(data.sold_lines(), data.products(), cutoff, days)
