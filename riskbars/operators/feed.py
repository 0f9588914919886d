"""Landed vendor deliveries: staging to loader-shaped bars, validation, revisions and
landing volume.

A delivery's ``Date`` is midnight of the bar's trading day in the exchange's own
time zone, stored as a UTC instant, so the bar's date is that instant read in the
symbol's ``exchange_tz``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbars.functions import is_finite, local_date, local_time_of_day_micros, utc_date

STAGED_COLUMNS = ["date", "ticker", "name", "asset_class", "open", "high", "low", "close",
                  "volume", "deliveries", "fetched_at"]

_PRICES = ("Open", "High", "Low", "Close")


def _pick_latest(*extra: str):
    return F.max(F.struct("fetched_at", "fetch_id", *_PRICES, "Volume", *extra))


def staged_bars(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Every delivered bar of a universe symbol, one row per (ticker, local date).

    The chosen delivery is the one with the latest ``fetched_at``, ties to the
    greater ``fetch_id``.  Besides the staged columns the result carries
    ``first_fetched_at``, the earliest delivery of the bar.

    The feed repeats bars many times (re-deliveries, and the main index requested
    by every loader shard).  The choice is a ``max`` over a struct, which Spark
    pre-aggregates on the map side, so repeats collapse before any shuffle, and only one
    row per (ticker, instant) meets the symbol list.
    """
    sym = universe.select("ticker", "name", "asset_class", "exchange_tz")
    once = (feed.groupBy("ticker", "Date")
            .agg(_pick_latest().alias("_d"), F.min("fetched_at").alias("_first"), F.count(F.lit(1)).alias("_n")))
    rows = once.join(sym, "ticker").select(
        "ticker", "name", "asset_class", local_date("Date", "exchange_tz").alias("date"), "_d", "_first", "_n")
    agg = (rows.groupBy("ticker", "date", "name", "asset_class")
           .agg(F.max("_d").alias("_d"), F.min("_first").alias("first_fetched_at"),
                F.sum("_n").alias("deliveries")))
    return agg.select(
        "date", "ticker", "name", "asset_class",
        *[F.col(f"_d.{p}").alias(p.lower()) for p in (*_PRICES, "Volume")],
        "deliveries", F.col("_d.fetched_at").alias("fetched_at"), "first_fetched_at",
        F.col("_d.fetch_id").alias("fetch_id"))


def stage_feed(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Loader-shaped bars with exchange-local dates from the whole feed, latest delivery winning."""
    return staged_bars(feed, universe).select(*STAGED_COLUMNS)


def prefilter_dates(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Keep deliveries whose instant can fall on a local date in [start, end).

    Exchange offsets lie within a day of UTC, so one day of margin on each side is
    enough; the bound on ``Date`` reaches the Parquet scan as a pushed filter.
    """
    utc = dt.timezone.utc
    lo = dt.datetime.combine(start, dt.time(), utc) - dt.timedelta(days=1)
    hi = dt.datetime.combine(end, dt.time(), utc) + dt.timedelta(days=1)
    return feed.where((F.col("Date") >= F.lit(lo)) & (F.col("Date") < F.lit(hi)))


def validate_feed(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Feed rows that cannot be loaded as they stand, each with the first failing rule:
    ``unknown_ticker``, ``not_local_midnight`` or ``missing_price``."""
    sym = universe.select("ticker", F.col("exchange_tz").alias("_tz"), F.lit(True).alias("_known"))
    prices_ok = is_finite("Open") & is_finite("High") & is_finite("Low") & is_finite("Close")
    rule = (F.when(F.col("_known").isNull(), F.lit("unknown_ticker"))
            .when(local_time_of_day_micros("Date", "_tz") != 0, F.lit("not_local_midnight"))
            .when(~prices_ok, F.lit("missing_price")))
    return (feed.join(sym, "ticker", "left")
            .withColumn("rule", rule)
            .where(F.col("rule").isNotNull())
            .select("Date", "ticker", "fetch_id", "fetched_at", *_PRICES, "rule"))


def feed_revisions(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars delivered with two or more distinct (Open, High, Low, Close, Volume) tuples.

    Grouping keys compare NULL equal to NULL and NaN equal to NaN.  The first
    aggregation collapses identical deliveries map-side; the second counts versions.
    """
    sym = universe.select("ticker", "exchange_tz")
    dated = feed.join(sym, "ticker").withColumn("date", local_date("Date", "exchange_tz"))
    versions = (dated.groupBy("ticker", "date", *_PRICES, "Volume")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("_first"),
                     F.max("fetched_at").alias("_last")))
    finite_close = F.when(is_finite("Close"), F.col("Close"))
    return (versions.groupBy("ticker", "date")
            .agg(F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
                 F.min(finite_close).alias("min_close"), F.max(finite_close).alias("max_close"),
                 F.min("_first").alias("first_fetched_at"), F.max("_last").alias("last_fetched_at"))
            .where(F.col("versions") >= 2))


def approx_load_report(feed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC landing day: exact delivered rows and an approximate distinct symbol count
    (HyperLogLog++, mergeable partial sketches, so no symbol list is ever gathered)."""
    return (feed.groupBy(utc_date("fetched_at").alias("landing_date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct("ticker", relative_error).cast("bigint").alias("approx_tickers")))
