"""What holding a stock has been like: usual returns, returns over longer holding periods, volatility that
weighs recent days most, and the stocks that no other stock beats."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbars.functions import decimal_type, pct
from riskbars.operators.returns import series_window

HORIZONS = {"1m": 21, "3m": 63, "1y": 252}
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
#: Size of a quantile sketch; its error in rank is about 0.3%, however many are merged.
SKETCH = 1000


def weighted_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility per ticker and day, by the recurrence
    variance = decay * variance before + (1 - decay) * return squared, starting from the first return squared.

    A row without a return keeps the variance before.  The recurrence is a running sum of squares, each
    divided by a power of ``decay``.  Powers start anew in every block of returns, so that they never overflow;
    the weight of what lies before the previous block is below 1e-100.
    """
    block = max(1, int(100 / -math.log10(decay)))
    squared = F.col("log_return_pct") * F.col("log_return_pct")
    numbered = returns.select("ticker", "date", "log_return_pct", (F.count("log_return_pct").over(series_window()) - 1).alias("_n"))
    place = F.col("_n") % block
    shares = numbered.withColumns({
        "_block": F.floor(F.col("_n") / block),
        "_share": F.when(F.col("_n") == 0, squared).otherwise((1 - decay) * squared) * F.pow(F.lit(decay), -place)})
    here = F.sum("_share").over(Window.partitionBy("ticker", "_block").orderBy("date"))
    before = F.coalesce(F.sum("_share").over(Window.partitionBy("ticker").orderBy("_block").rangeBetween(-1, -1)), F.lit(0.0))
    variance = F.pow(F.lit(decay), place) * (here + before * decay ** block)
    return shares.select("ticker", "date", "log_return_pct", F.when(F.col("_n") >= 0, F.sqrt(variance * 252)).alias("weighted_volatility"))


def holding_period_returns(bars: DataFrame, horizons: Mapping[str, int] = HORIZONS) -> DataFrame:
    """Returns of buying on any day and selling a number of bars later, per ticker and horizon.

    The median is the lower of the two middle returns when their number is even.
    """
    close = F.col("close_price")
    sold = [F.struct(F.lit(name).alias("horizon"), pct(F.lead(close, n).over(series_window()) - close, close, 2).alias("earned"))
            for name, n in horizons.items()]
    bought = bars.select("ticker", F.array(*sold).alias("sold")).select("ticker", F.inline("sold")).filter("earned IS NOT NULL")
    money = decimal_type(2)
    return bought.groupBy("ticker", "horizon").agg(
        F.count("*").alias("purchases"), F.avg((F.col("earned") < 0).cast("int")).alias("loss_share"),
        F.min("earned").cast(money).alias("worst_pct"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY earned)").cast(money).alias("median_pct"),
        F.max("earned").cast(money).alias("best_pct"))


def monthly_return_sketches(returns: DataFrame) -> DataFrame:
    """A small summary of the daily returns of each ticker and month (its first day), with their exact number.

    Summaries of further months can be appended to stored ones.
    """
    known = returns.filter("daily_return_pct IS NOT NULL")
    return known.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("return_days"), F.kll_sketch_agg_double(F.col("daily_return_pct").cast("double"), SKETCH).alias("sketch"))


def return_quantiles(sketches: DataFrame, from_month: str, to_month: str) -> DataFrame:
    """Quantiles of each ticker's daily returns over a range of months (``2024-01``), from monthly summaries alone."""
    chosen = sketches.filter(F.col("month").between(F.lit(f"{from_month}-01").cast("date"), F.lit(f"{to_month}-01").cast("date")))
    merged = chosen.groupBy("ticker").agg(F.sum("return_days").alias("return_days"), F.kll_merge_agg_double("sketch", SKETCH).alias("sketch"))
    return merged.select("ticker", "return_days", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def _unbeaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that no other row beats; only such rows are held at any time."""
    best = None
    for batch in batches:
        rows = batch if best is None else pd.concat([best, batch])
        # A row can only be beaten by one before it in this order.
        rows = rows.sort_values(["cagr_pct", "avg_volatility_30d", "depth"], ascending=[False, True, True], ignore_index=True)
        figures, kept = rows[["cagr_pct", "avg_volatility_30d", "depth"]].to_numpy(float) * [-1, 1, 1], []
        for i, row in enumerate(figures):
            others = figures[kept]
            if not ((others <= row).all(1) & (others < row).any(1)).any():
                kept.append(i)
        best = rows.iloc[kept]
    if best is not None:
        yield best


def efficient_stocks(summary: DataFrame) -> DataFrame:
    """Stocks that no other one beats in growth, volatility and greatest drawdown at once.

    Every task drops the stocks that are beaten within it, so only a few candidates of each meet in the last one.
    """
    columns = ["ticker", "company_name", "cagr_pct", "avg_volatility_30d", "max_drawdown_pct"]
    known = summary.select(*columns, (-F.col("max_drawdown_pct")).cast("double").alias("depth")).dropna(subset=columns[2:])
    candidates = known.mapInPandas(_unbeaten, known.schema)
    return candidates.repartition(1).mapInPandas(_unbeaten, known.schema).select(columns)
