"""Recomputing metrics for recent rows without rebuilding history.

A metrics row depends on at most the 252 rows before it (the widest window) and
the close before those.  So the rows of a ticker from ``from_date`` on are exact
when computed over the rows dated on or after ``from_date`` plus the last 253
bars before it.  Spark limits the earlier bars to 253 per ticker inside every
task before shuffling, so an update touches only the recent part of each series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbars.operators.cleaning import clean_prices
from riskbars.operators.returns import daily_returns
from riskbars.operators.rolling import rolling_metrics
from riskbars.sources.sinks import materialize
from riskbars.sources.versions import append_path

# Bars needed before the first recomputed row: the widest window plus the previous close.
LOOKBACK_BARS = 253


def history_for_update(bars: DataFrame, from_dates: DataFrame, lookback: int = LOOKBACK_BARS) -> DataFrame:
    """Bars of the tickers in ``from_dates`` (ticker, from_date): every bar dated on or
    after ``from_date`` plus the last ``lookback`` bars before it."""
    joined = bars.join(from_dates, "ticker")
    recent = joined.where(F.col("date") >= F.col("from_date"))
    newest_first = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    earlier = (joined.where(F.col("date") < F.col("from_date"))
               .withColumn("_back", F.row_number().over(newest_first))
               .where(F.col("_back") <= lookback).drop("_back"))
    return recent.unionByName(earlier).drop("from_date")


def rolling_metrics_from(bars: DataFrame, from_dates: DataFrame) -> DataFrame:
    """Rolling-metrics rows dated on or after each ticker's ``from_date``, equal to the rows a
    full rebuild gives for those dates."""
    part = rolling_metrics(history_for_update(bars, from_dates))
    return (part.join(from_dates, "ticker").where(F.col("date") >= F.col("from_date"))
            .select(*part.columns))


def daily_returns_from(bars: DataFrame, from_dates: DataFrame) -> DataFrame:
    """Daily-return rows dated on or after each ticker's ``from_date`` (only the previous close
    is needed from earlier history)."""
    part = daily_returns(history_for_update(bars, from_dates, lookback=1))
    return (part.join(from_dates, "ticker").where(F.col("date") >= F.col("from_date"))
            .select(*part.columns))


def recent_history(raw: DataFrame, since: dt.date) -> DataFrame:
    """Raw stock rows from the earliest date that metrics dated after ``since`` look back to.

    Only what tells valid bars apart is read to find that date; it then bounds the scan of full rows.
    """
    keys = clean_prices(raw).select("ticker", "date").distinct()
    later = keys.where(F.col("date") > F.lit(since)).select("ticker").distinct()
    newest_first = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    start = (keys.where(F.col("date") <= F.lit(since)).join(later, "ticker", "left_semi")
             .withColumn("_back", F.row_number().over(newest_first))
             .where(F.col("_back") <= LOOKBACK_BARS).agg(F.min("date")).first()[0])
    return raw.where(F.col("date") >= F.lit(start or since))


def extend_rolling_metrics(bars: DataFrame, stored: DataFrame, since: dt.date) -> DataFrame:
    """Rolling-metrics rows dated after ``since`` for every ticker, computed from the recent
    part of each series, minus the (ticker, date) keys ``stored`` already holds."""
    tickers = bars.where(F.col("date") > F.lit(since)).select("ticker").distinct()
    from_dates = tickers.select("ticker", F.date_add(F.lit(since), 1).alias("from_date"))
    new_rows = rolling_metrics_from(bars, from_dates)
    return (new_rows.join(stored.select("ticker", "date"), ["ticker", "date"], "left_anti")
            .select(*new_rows.columns))


def append_new_metrics(spark: SparkSession, bars: DataFrame, stored_path: str, since: dt.date) -> DataFrame:
    """Append to the stored metrics table at ``stored_path`` the rows dated after ``since``
    that it lacks, and return them; a rerun with the same ``since`` appends nothing."""
    current = append_path(spark, stored_path)
    new_rows = materialize(extend_rolling_metrics(bars, spark.read.parquet(current), since))
    if not new_rows.isEmpty():
        new_rows.write.mode("append").parquet(current)
    return new_rows
