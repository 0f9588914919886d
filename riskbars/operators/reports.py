"""Dashboard reports over the marts: comparisons, movers, rankings, headline figures,
heatmap cells, risk profiles and single-stock detail.

Orderings put NULLs last and break ties by ticker, so every report is deterministic.
Whole-table rankings use :func:`global_rank`; top-k lists keep only k rows per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbars.functions import decimal_type, exact_mean, normalize_ticker, round_half_up
from riskbars.operators.ranking import global_rank, top_k


def performance_comparison(perf: DataFrame, tickers: Sequence[str] | None = None,
                           start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rebased series of the chosen stocks and indices (all when ``tickers`` is None) in
    an inclusive date range."""
    rows = perf
    if tickers is not None:
        wanted = [t.strip().upper() for t in tickers]
        rows = rows.where(normalize_ticker("ticker").isin(wanted))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    return rows.select("date", "ticker", "row_type", "company_name", "normalized_price")


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The k best ('gainer') and k worst ('loser') stock daily returns of each date.

    Spark limits each (date, direction) group to k rows inside every task before
    the shuffle, so a date with millions of stocks still moves only k rows per task.
    """
    rows = returns.where(F.col("daily_return_pct").isNotNull()).select(
        "date", "ticker", "daily_return_pct")

    def ranked(direction: str, order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("date").orderBy(order, F.col("ticker")))
        return (rows.withColumn("rank", rank).where(F.col("rank") <= k)
                .select("date", F.lit(direction).alias("direction"), F.col("rank").cast("bigint"),
                        "ticker", "daily_return_pct"))

    return ranked("gainer", F.col("daily_return_pct").desc()).unionByName(
        ranked("loser", F.col("daily_return_pct").asc()))


RANKING_HORIZONS = {"1m": "return_1m_pct", "3m": "return_3m_pct", "ytd": "return_ytd_pct"}


def return_ranking(summary: DataFrame, k: int = 10) -> DataFrame:
    """Top k stocks by 1-month, 3-month and year-to-date return; NULL returns are left out."""
    parts = []
    for horizon, column in RANKING_HORIZONS.items():
        rows = summary.where(F.col(column).isNotNull())
        best = top_k(rows, [F.col(column).desc(), F.col("ticker").asc()], k)
        parts.append(best.select(F.lit(horizon).alias("horizon"), "rank", "ticker", "company_name",
                                 F.col(column).alias("return_pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _headline_aggs():
    return [
        F.count(F.lit(1)).alias("stock_count"),
        round_half_up(F.avg("cagr_pct"), 4).alias("mean_cagr_pct"),
        exact_mean("avg_volatility_30d", 4).cast("double").alias("mean_volatility_30d"),
        F.min("max_drawdown_pct").cast(decimal_type(4)).alias("worst_drawdown_pct"),
    ]


def kpi_summary(summary: DataFrame) -> DataFrame:
    """Exactly one row of headline figures over all stocks (count 0 on empty input)."""
    return summary.agg(*_headline_aggs())


def sector_summary(summary: DataFrame) -> DataFrame:
    """Headline figures per sector; unknown tickers form one NULL-sector group."""
    return summary.groupBy("sector").agg(*_headline_aggs())


def summary_by_level(summary: DataFrame) -> DataFrame:
    """Headline figures per industry, per sector and over all stocks, in one pass.

    ``level`` tells what a row sums up, so a NULL label of unknown stocks is never taken for a total.
    """
    level = F.element_at(F.array(*map(F.lit, ("industry", "sector", "total"))), F.grouping("industry") + F.grouping("sector") + 1)
    sector, industry = F.col("sector"), F.col("industry")
    return (summary.groupingSets([(sector, industry), (sector,), ()], sector, industry)
            .agg(level.alias("level"), *_headline_aggs())
            .select("level", "sector", "industry", "stock_count", "mean_cagr_pct", "mean_volatility_30d", "worst_drawdown_pct"))


def volatility_heatmap(metrics: DataFrame) -> DataFrame:
    """Exact mean 30-row volatility (4 places) and row count per stock and calendar month."""
    return (metrics.groupBy("ticker", F.trunc("date", "month").alias("month"))
            .agg(exact_mean("volatility_30d", 4).cast("double").alias("avg_volatility_30d"),
                 F.count(F.lit(1)).alias("trading_days")))


def risk_return_profile(summary: DataFrame) -> DataFrame:
    """Growth against average volatility for every stock, ranked by the Sharpe proxy."""
    rows = summary.select("ticker", "company_name", "sector", "cagr_pct", "avg_volatility_30d",
                          "sharpe_proxy")
    return global_rank(rows, [F.col("sharpe_proxy").desc_nulls_last(), F.col("ticker").asc()])


def drawdown_ranking(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k stocks with the deepest maximum drawdown from their trailing 52-week high."""
    rows = summary.where(F.col("max_drawdown_pct").isNotNull())
    best = top_k(rows, [F.col("max_drawdown_pct").asc(), F.col("ticker").asc()], k)
    return best.select("rank", "ticker", "max_drawdown_pct", "current_drawdown_pct")


def current_risk_snapshot(metrics: DataFrame) -> DataFrame:
    """Each stock's latest volatility and drawdown, ranked from the most volatile."""
    latest = metrics.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        F.max_by(F.struct("volatility_30d", "drawdown_from_52w_high_pct"), "date").alias("_v"))
    rows = latest.select("ticker", "last_date", "_v.volatility_30d", "_v.drawdown_from_52w_high_pct")
    return global_rank(rows, [F.col("volatility_30d").desc_nulls_last(), F.col("ticker").asc()])


DETAIL_COLUMNS = ["date", "open_price", "high_price", "low_price", "close_price", "volume",
                  "sma_30d", "sma_90d", "golden_cross", "death_cross", "drawdown_from_52w_high_pct"]


def busiest_stock(bars: DataFrame) -> str | None:
    """The stock with the most bars, ties to the smallest ticker; None without bars."""
    first = bars.groupBy("ticker").count().orderBy(F.col("count").desc(), F.col("ticker").asc()).first()
    return first["ticker"] if first else None


def stock_detail(perf: DataFrame, ticker: str | None, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One stock's daily rows in an inclusive range.

    The ticker is compared with a constant, so the filter reaches the bars below all windows.
    """
    rows = perf.where((F.col("row_type") == "stock") & (F.col("ticker") == F.lit(ticker)))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    return rows.select(*DETAIL_COLUMNS)


EPISODE_COLUMNS = ["ticker", "episode", "peak_date", "trough_date", "end_date", "rows",
                   "max_drawdown_pct", "recovered"]


def drawdown_episodes(metrics: DataFrame) -> DataFrame:
    """Each stock's drawdown episodes: from a row whose close is its trailing 52-week high
    up to the row before the next such row, kept when the drawdown went below 0.

    ``trough_date`` is the first date of the deepest drawdown, ``recovered`` whether a
    new trailing high followed.  The high is the 252-row trailing one, so an episode
    can also end when an old peak leaves the window.  Episodes are numbered by a
    running count on the ticker window, and one aggregation on the same partitioning
    finishes them.
    """
    from riskbars.operators.rolling import running

    at_high = F.when(F.col("close_price") == F.col("high_52w"), 1).otherwise(0)
    numbered = metrics.withColumn("episode", running(F.sum(at_high)).cast("bigint"))
    last = F.max("episode").over(Window.partitionBy("ticker"))
    numbered = numbered.withColumn("_last_episode", last)
    trough = F.min(F.struct(F.col("drawdown_from_52w_high_pct"), F.col("date")))
    episodes = (numbered.where(F.col("episode") > 0)
                .groupBy("ticker", "episode")
                .agg(F.min("date").alias("peak_date"), F.max("date").alias("end_date"),
                     F.count(F.lit(1)).alias("rows"), trough.alias("_trough"),
                     F.first("_last_episode").alias("_last_episode")))
    return (episodes.where(F.col("_trough.drawdown_from_52w_high_pct") < 0)
            .select("ticker", "episode", "peak_date", F.col("_trough.date").alias("trough_date"), "end_date",
                    "rows", F.col("_trough.drawdown_from_52w_high_pct").alias("max_drawdown_pct"),
                    (F.col("episode") < F.col("_last_episode")).alias("recovered")))
