"""The two published marts.

``stock_performance`` is the daily mart: one row per stock metrics row with
crossover flags, sector labels and index levels rebased to a shared base date,
stacked with one row per index bar.  ``risk_return_summary`` is the per-stock
summary.  Both start from deduplicated stock bars, so every (ticker, date) is unique.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbars.functions import PRICE, decimal_type, pct
from riskbars.operators.benchmarks import DEFAULT_ALIASES, base_close, closes_by_date
from riskbars.operators.cleaning import dedupe_bars
from riskbars.operators.returns import series_window, with_returns
from riskbars.operators.rolling import with_rolling
from riskbars.operators.signals import with_crossovers
from riskbars.operators.summary import risk_return_summary

__all__ = ["index_levels", "performance_columns", "risk_return_summary", "stock_performance", "stock_rows",
           "index_rows"]

_METRIC_TYPES = {
    "daily_return_pct": decimal_type(4), "log_return_pct": T.DoubleType(),
    "sma_30d": decimal_type(4), "sma_90d": decimal_type(4),
    "volatility_30d": T.DoubleType(), "volatility_60d": T.DoubleType(),
    "volatility_90d": T.DoubleType(), "high_52w": PRICE,
    "drawdown_from_52w_high_pct": decimal_type(4),
}


def performance_columns(aliases: Mapping[str, str] = DEFAULT_ALIASES) -> list[str]:
    """Column order of the daily mart."""
    return ([
        "date", "ticker", "company_name", "sector", "industry", "row_type", "close_price",
        "high_price", "low_price", "open_price", "volume", "daily_return_pct", "log_return_pct",
        "sma_30d", "sma_90d", "golden_cross", "death_cross", "volatility_30d", "volatility_60d",
        "volatility_90d", "high_52w", "drawdown_from_52w_high_pct", "normalized_price",
    ] + [f"{a}_close" for a in aliases.values()] + [f"{a}_normalized" for a in aliases.values()])


def index_levels(staged_indices: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """One row per date with the close of each chosen index and its level, rebased to the shared base date.

    A close is the latest load's; the base is the least close of all staged rows of the base date.
    """
    return closes_by_date(dedupe_bars(staged_indices, "index_name"), aliases).withColumns({
        f"{alias}_normalized": pct(F.col(f"{alias}_close"), base_close(staged_indices, ticker), 4)
        for ticker, alias in aliases.items()
    })


def stock_rows(bars: DataFrame, staged_indices: DataFrame, sectors: DataFrame,
               aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """Stock rows of the daily mart from deduplicated stock bars and the staging view of the indices."""
    metrics = with_crossovers(with_rolling(with_returns(bars, keep_first_close=True)))
    labels = sectors.select("ticker", "company_name", "sector", "industry")
    # One row a calendar day.
    levels = F.broadcast(index_levels(staged_indices, aliases))
    return (metrics.drop("company_name")
            .join(labels, "ticker", "left")
            .join(levels, "date", "left")
            .withColumns({
                "row_type": F.lit("stock"),
                "normalized_price": pct(F.col("close_price"), F.col("first_close_price"), 4),
            })
            .select(*performance_columns(aliases)))


def index_rows(index_bars: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """Index rows of the daily mart: one per deduplicated index bar, rebased to its own first close."""
    first = F.first("close_price").over(series_window())
    cols = {
        "company_name": F.col("index_name"),
        "sector": F.lit("Benchmark"),
        "industry": F.lit("Benchmark"),
        "row_type": F.lit("benchmark"),
        "golden_cross": F.lit(0).cast("bigint"),
        "death_cross": F.lit(0).cast("bigint"),
        "normalized_price": pct(F.col("close_price"), first, 4),
    }
    cols.update({name: F.lit(None).cast(t) for name, t in _METRIC_TYPES.items()})
    for alias in aliases.values():
        cols[f"{alias}_close"] = F.lit(None).cast(PRICE)
        cols[f"{alias}_normalized"] = F.lit(None).cast(decimal_type(4))
    return index_bars.withColumns(cols).select(*performance_columns(aliases))


def stock_performance(bars: DataFrame, staged_indices: DataFrame, sectors: DataFrame,
                      aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """The daily mart: stock rows stacked with index rows, told apart by ``row_type``.

    ``bars`` are deduplicated; ``staged_indices`` is the staging view of the indices.
    """
    indices = index_rows(dedupe_bars(staged_indices, "index_name"), aliases)
    return stock_rows(bars, staged_indices, sectors, aliases).unionByName(indices)

