"""Column expressions for exchange rates, percentages, rounding and hashing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    nullifzero,
    when,
    xxhash64,
)

_COMPARISON_DECIMALS = 4


def exchange_rate(
    currency_col: str, rates: Mapping[str, float], fallback: float
) -> Column:
    """Look up the rate by exact currency code, defaulting to ``fallback``. Uses an expression to avoid a join."""
    rate_cases = [
        when(col(currency_col) == code, float(rate)) for code, rate in rates.items()
    ]
    return coalesce(*rate_cases, lit(float(fallback)))


def percentage(numerator: str, denominator: str) -> Column:
    """Return 100 * numerator / denominator for two count columns, rounded half up to two decimals.

    Rounding uses integer arithmetic because a floating-point quotient can fall just below an exact half.
    """
    basis_points = call_function(
        "div", col(numerator) * 20_000 + col(denominator), nullifzero(denominator) * 2
    )
    return basis_points / 100


def round_for_comparison(amount: Column | str) -> Column:
    """Round off floating-point error caused by summation order, so that equal sums rank as ties."""
    return F.round(amount, _COMPARISON_DECIMALS)


def fingerprint(column: str) -> Column:
    """Hash a column of any type for uses where only equality matters. Nulls are preserved."""
    return when(isnotnull(column), xxhash64(column))
