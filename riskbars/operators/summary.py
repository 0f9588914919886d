"""Per-instrument risk and return summary.

Bar-level anchors (first and last bar, closes 21 and 63 bars before the last, the
first close of the year) are added as window columns while every bar is present.
The first bar is then dropped, the rolling metrics are computed, and one
aggregation by ticker finishes the summary.  All of it runs on the single
exchange by ticker that the windows need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.functions import decimal_type, exact_mean, is_finite, pct, ratio9, round_half_up
from riskbars.operators.returns import series_window, with_returns
from riskbars.operators.rolling import with_rolling

SUMMARY_COLUMNS = [
    "ticker", "company_name", "sector", "industry", "first_date", "last_date", "first_close",
    "last_close", "days_in_period", "cagr_pct", "avg_volatility_30d", "avg_volatility_60d",
    "avg_volatility_90d", "current_volatility_30d", "max_drawdown_pct", "current_drawdown_pct",
    "best_day_return_pct", "worst_day_return_pct", "trading_days", "sharpe_proxy",
    "return_1m_pct", "return_3m_pct", "return_ytd_pct",
]


def with_anchors(bars: DataFrame, as_of: dt.date, lags: tuple[int, int] = (21, 63),
                 name_field: str | None = None) -> DataFrame:
    """Add per-ticker anchor columns to every bar (same value on all rows of a ticker).

    ``first_date``, ``last_date``, ``first_close``, ``last_close``; ``lag_close_<n>``,
    the close n bars before the last (NULL if the series is shorter); ``ytd_close``,
    the first close in the year of ``as_of`` (NULL if that year has no bar); and,
    with ``name_field``, ``last_name``, that column on the last bar.
    """
    whole = Window.partitionBy("ticker")
    rn = F.row_number().over(series_window())
    in_year = F.year("date") == as_of.year
    anchors = {
        "_rn": rn,
        "_total": F.count(F.lit(1)).over(whole),
        "first_date": F.min("date").over(whole),
        "last_date": F.max("date").over(whole),
        "first_close": F.min_by("close_price", "date").over(whole),
        "last_close": F.max_by("close_price", "date").over(whole),
        "ytd_close": F.min(F.when(in_year, F.struct("date", "close_price"))).over(whole)
                      .getField("close_price"),
    }
    if name_field:
        anchors["last_name"] = F.max_by(name_field, "date").over(whole)
    out = bars.withColumns(anchors)
    back = {
        f"lag_close_{n}": F.max(F.when(F.col("_rn") == F.col("_total") - n, F.col("close_price")))
        .over(whole)
        for n in lags
    }
    return out.withColumns(back).drop("_rn", "_total")


def cagr_pct(first_close: Column, last_close: Column, days: Column,
             days_per_year: float = 365.0) -> Column:
    """((last / first, 9 places) ^ (days_per_year / days) - 1) * 100 at 4 places, in double;
    NULL when ``days`` is 0 or the result is not finite."""
    growth = F.pow(ratio9(last_close, first_close).cast("double"), F.lit(days_per_year) / days)
    value = round_half_up((growth - 1.0) * 100.0, 4)
    return F.when((days != 0) & is_finite(value), value)


def sharpe_proxy(cagr: Column, volatility: Column) -> Column:
    """Rounded growth over rounded volatility, 4 places; no risk-free rate; NULL for 0 or NULL."""
    return round_half_up(F.try_divide(cagr, volatility), 4)


def _first(name: str) -> Column:
    return F.first(name).alias(name)


def summarize(bars: DataFrame, as_of: dt.date, name_field: str | None = None,
              vol_windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per-ticker summary of deduplicated bars (tickers with 2 or more bars).

    Labels are not attached; see :func:`risk_return_summary`.
    """
    metrics = with_rolling(with_returns(with_anchors(bars, as_of, name_field=name_field)))
    dec4 = decimal_type(4)
    aggs = [_first(c) for c in ("first_date", "last_date", "first_close", "last_close",
                                "lag_close_21", "lag_close_63", "ytd_close")]
    if name_field:
        aggs.append(_first("last_name"))
    aggs += [exact_mean(f"volatility_{n}d", 4).cast("double").alias(f"avg_volatility_{n}d")
             for n in vol_windows]
    aggs += [
        F.max_by("volatility_30d", "date").alias("current_volatility_30d"),
        F.min("drawdown_from_52w_high_pct").cast(dec4).alias("max_drawdown_pct"),
        F.max_by("drawdown_from_52w_high_pct", "date").cast(dec4).alias("current_drawdown_pct"),
        F.max("daily_return_pct").cast(dec4).alias("best_day_return_pct"),
        F.min("daily_return_pct").cast(dec4).alias("worst_day_return_pct"),
        F.count(F.lit(1)).alias("trading_days"),
    ]
    agg = metrics.groupBy("ticker").agg(*aggs)
    last = F.col("last_close")
    days = F.datediff("last_date", "first_date").cast("bigint")
    out = agg.withColumns({
        "days_in_period": days,
        "return_1m_pct": pct(last - F.col("lag_close_21"), F.col("lag_close_21"), 2),
        "return_3m_pct": pct(last - F.col("lag_close_63"), F.col("lag_close_63"), 2),
        "return_ytd_pct": pct(last - F.col("ytd_close"), F.col("ytd_close"), 2),
    })
    out = out.withColumn("cagr_pct", cagr_pct(F.col("first_close"), last, F.col("days_in_period")))
    return out.withColumn("sharpe_proxy", sharpe_proxy(F.col("cagr_pct"), F.col("avg_volatility_30d")))


def risk_return_summary(bars: DataFrame, sectors: DataFrame, as_of: dt.date) -> DataFrame:
    """The per-stock summary with name, sector and industry from the sector dimension
    (NULL for a ticker missing there)."""
    labels = sectors.select("ticker", "company_name", "sector", "industry")
    return summarize(bars, as_of).join(labels, "ticker", "left").select(*SUMMARY_COLUMNS)


INDEX_SUMMARY_COLUMNS = [
    "ticker", "index_name", "first_date", "last_date", "first_close", "last_close",
    "days_in_period", "cagr_pct", "avg_volatility_30d", "max_drawdown_pct",
    "current_drawdown_pct", "trading_days", "sharpe_proxy", "return_1m_pct", "return_3m_pct",
    "return_ytd_pct",
]


def index_risk_return_summary(index_bars: DataFrame, as_of: dt.date) -> DataFrame:
    """The same summary for market indices; the name is the one on each index's last bar."""
    return (summarize(index_bars, as_of, name_field="index_name", vol_windows=(30,))
            .withColumnRenamed("last_name", "index_name")
            .select(*INDEX_SUMMARY_COLUMNS))


def rank_bars(bars: DataFrame) -> DataFrame:
    """Number each ticker's bars from the oldest (``rn_asc``) and the newest (``rn_desc``) and
    add the series length (``total_rows``), in one pass over the ticker window."""
    rn = F.row_number().over(series_window())
    total = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return (bars.withColumns({"rn_asc": rn, "total_rows": total})
            .withColumn("rn_desc", F.col("total_rows") - F.col("rn_asc") + 1))


def price_endpoints(bars: DataFrame) -> DataFrame:
    """Per ticker: first and last date and close, and the calendar days between them."""
    return (bars.groupBy("ticker")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.min_by("close_price", "date").alias("first_close"),
                 F.max_by("close_price", "date").alias("last_close"))
            .withColumn("days_in_period", F.datediff("last_date", "first_date").cast("bigint")))
