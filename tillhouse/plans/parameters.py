"""Business parameters for the marts and reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Exchange rates, in ZAR per unit of each order currency.
ZAR_RATES = {"ZAR": 1.0, "USD": 17.50, "EUR": 19.20, "AUD": 11.80}


@dataclass(frozen=True)
class Parameters:
    """Business parameters for a job. Results are reproducible because nothing reads the system clock.

    ``as_of`` is the reference date for recency. ``fallback_rate`` is the exchange rate used when an order's
    currency is missing or not in ``rates``. Products with stock below ``stockout_threshold`` are flagged as at risk.
    """

    as_of: date = date(2025, 5, 26)
    rates: Mapping[str, float] = field(default_factory=ZAR_RATES.copy)
    fallback_rate: float = 1.0
    stockout_threshold: int = 25


DEFAULTS = Parameters()
