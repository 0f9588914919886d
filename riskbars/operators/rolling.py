"""Rolling volatility, moving averages, 52-week high and drawdown per ticker.

Windows count rows (trading days), never calendar days, and have no minimum
length: the first rows of a series use the rows they have.

Spark evaluates a sliding ``rowsBetween(-(n-1), 0)`` frame by re-aggregating the
whole frame whenever a row leaves it, which costs rows x n.  The operators here
give the same values in time linear in the rows:

* moving averages are differences of exact decimal running sums;
* the sample standard deviation of log returns (4-place values, so exact
  integers in units of 0.0001) comes from exact integer running sums of the
  values and their squares, with one ``sqrt`` in double at the end;
* the rolling maximum over n rows is the greatest of a short sliding maximum
  (about sqrt(n) rows) taken at about sqrt(n) lags.

Every step uses the ticker/date window of ``returns``, so the whole chain runs
after the return calculation without another exchange or sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbars.functions import decimal_type, pct, round_half_up
from riskbars.operators.returns import series_window, trailing, with_returns

ROLLING_COLUMNS = [
    "date", "ticker", "company_name", "close_price", "daily_return_pct", "log_return_pct",
    "volatility_30d", "volatility_60d", "volatility_90d", "sma_30d", "sma_90d", "high_52w",
    "drawdown_from_52w_high_pct",
]


def running(expr: Column) -> Column:
    """``expr`` over the ticker's rows from its first up to the current one (an O(1) update per row)."""
    return expr.over(series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))


def lagged(col: str, n: int, default=None) -> Column:
    """``col`` of the ticker's row ``n`` rows earlier (``default`` before the first)."""
    return F.lag(col, n, default).over(series_window())


def with_rolling_max(df: DataFrame, col: str, rows: int, out: str) -> DataFrame:
    """Add ``out`` = max of ``col`` over the current row and up to ``rows - 1`` earlier rows.

    A short sliding max over ``b`` rows (b about sqrt(rows)) is computed first; the
    long window is the greatest of that short max at lags 0, b, 2b, ... and
    ``rows - b``, whose blocks together cover exactly the long window.  That is
    about 2 * sqrt(rows) comparisons per row instead of ``rows``, in two window steps.
    """
    block = max(1, math.isqrt(rows - 1) + 1) if rows > 1 else 1
    short = f"_{out}_short"
    df = df.withColumn(short, F.max(col).over(trailing(block)))
    offsets = sorted(set(range(0, rows - block + 1, block)) | {rows - block})
    terms = [F.col(short) if k == 0 else lagged(short, k) for k in offsets]
    longest = terms[0] if len(terms) == 1 else F.greatest(*terms)
    return df.withColumn(out, longest).drop(short)


def with_rolling(returns: DataFrame, vol_windows: Sequence[int] = (30, 60, 90),
                 sma_windows: Sequence[int] = (30, 90), high_window: int = 252,
                 periods_per_year: int = 252) -> DataFrame:
    """Add the rolling columns to rows that already carry returns.

    ``volatility_{n}d``: sample standard deviation of the rounded log return over n
    rows, times sqrt(periods_per_year), 4 places (NULL with fewer than 2 values).
    ``sma_{n}d``: exact mean of the close over n rows, 4 places.
    ``high_52w``: highest close over ``high_window`` rows; the drawdown is the
    percentage of (close - high) / high at 4 places, never positive.
    """
    units = F.round(F.col("log_return_pct") * 10000.0).cast("bigint")
    df = returns.withColumns({
        "_x": units,
        "_rn": running(F.count(F.lit(1))),
    }).withColumns({
        "_s1": running(F.sum("_x")),
        "_s2": running(F.sum(F.col("_x") * F.col("_x"))),
        "_c": running(F.count("_x")),
        "_sp": running(F.sum("close_price")),
    })
    annualize = math.sqrt(periods_per_year)
    cols = {}
    for n in vol_windows:
        s1 = F.col("_s1") - lagged("_s1", n, 0)
        s2 = F.col("_s2") - lagged("_s2", n, 0)
        cnt = F.col("_c") - lagged("_c", n, 0)
        numerator = (cnt * s2 - s1 * s1).cast("double")
        variance = numerator / (cnt * (cnt - 1)).cast("double")
        std = F.sqrt(variance) / 10000.0
        cols[f"volatility_{n}d"] = F.when(cnt >= 2, round_half_up(std * annualize, 4))
    for n in sma_windows:
        total = F.col("_sp") - F.coalesce(lagged("_sp", n), F.lit(0).cast(T.DecimalType(1, 0)))
        count = F.least(F.col("_rn"), F.lit(n)).cast(T.DecimalType(10, 0))
        cols[f"sma_{n}d"] = F.round(F.try_divide(total, count), 4).cast(decimal_type(4))
    df = with_rolling_max(df.withColumns(cols), "close_price", high_window, "high_52w")
    close, high = F.col("close_price"), F.col("high_52w")
    return (df.withColumn("drawdown_from_52w_high_pct", pct(close - high, high, 4))
            .drop("_x", "_rn", "_s1", "_s2", "_c", "_sp"))


def rolling_metrics(bars: DataFrame) -> DataFrame:
    """Rolling metrics of deduplicated stock bars; each ticker's first bar never enters a window."""
    return with_rolling(with_returns(bars)).select(*ROLLING_COLUMNS)
