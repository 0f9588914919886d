"""Column expressions shared by the operators."""

from riskbars.functions.dates import hours_between, local_date, local_time_of_day_micros, utc_date
from riskbars.functions.numeric import (
    PRICE, decimal_type, exact_mean, is_finite, pct, price, ratio9, round_half_up,
)
from riskbars.functions.text import normalize_ticker, strip_ws

__all__ = [
    "PRICE", "decimal_type", "exact_mean", "hours_between", "is_finite", "local_date",
    "local_time_of_day_micros", "normalize_ticker", "pct", "price", "ratio9",
    "round_half_up", "strip_ws", "utc_date",
]
