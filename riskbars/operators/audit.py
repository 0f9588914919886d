"""Audits of the raw tables and the feed: what was loaded when, repeated and restated
bars, symbol and name problems, gaps and coverage.

Repeated rows are always collapsed by a map-side pre-aggregation before any
shuffle or window, so a bar loaded or delivered many times never sits whole in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbars.functions import hours_between, normalize_ticker, pct, utc_date
from riskbars.operators.quality import freshness_status


def load_history(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows appended per UTC load day, with the rows that re-append an already loaded bar.

    ``reloaded_rows`` counts rows whose normalized (ticker, date) already had a row
    with a strictly earlier ``ingested_at`` in the same table.
    """
    loads = (raw.groupBy(normalize_ticker("ticker").alias("ticker"), "date", "ingested_at")
             .agg(F.count(F.lit(1)).alias("_n")))
    first_load = F.min("ingested_at").over(Window.partitionBy("ticker", "date"))
    marked = loads.withColumn("_reload", F.col("ingested_at") > first_load)
    return (marked.groupBy(utc_date("ingested_at").alias("load_date"))
            .agg(F.sum("_n").alias("row_count"),
                 F.count_distinct("ticker").alias("tickers"),
                 F.min("date").alias("min_bar_date"),
                 F.max("date").alias("max_bar_date"),
                 F.coalesce(F.sum(F.when(F.col("_reload"), F.col("_n"))), F.lit(0)).alias("reloaded_rows"))
            .select(F.lit(table_name).alias("source_table"), "load_date",
                    F.col("row_count").cast("bigint"), F.col("tickers").cast("bigint"),
                    "min_bar_date", "max_bar_date", F.col("reloaded_rows").cast("bigint")))


def duplicate_bar_keys(clean: DataFrame) -> DataFrame:
    """(ticker, date) keys of staged stock bars that occur more than once."""
    return (clean.groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("close_price").alias("distinct_closes"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("copies") >= 2)
            .select("ticker", "date", "copies", F.col("distinct_closes").cast("bigint"),
                    "first_ingested_at", "last_ingested_at"))


def restated_history(clean: DataFrame) -> DataFrame:
    """Bars loaded with two or more distinct closes: the earliest and latest loaded close
    and the change between them in percent (4 places)."""
    keyed = (clean.groupBy("ticker", "date", "close_price")
             .agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")))
    per_key = (keyed.groupBy("ticker", "date")
               .agg(F.count(F.lit(1)).alias("_closes"),
                    F.min(F.struct("_first", "close_price")).getField("close_price").alias("earliest_close"),
                    F.max(F.struct("_last", "close_price")).getField("close_price").alias("latest_close"))
               .where(F.col("_closes") >= 2))
    earliest, latest = F.col("earliest_close"), F.col("latest_close")
    return per_key.select("ticker", "date", "earliest_close", "latest_close",
                          pct(latest - earliest, earliest, 4).alias("change_pct"))


def name_mismatches(clean: DataFrame, universe: DataFrame, sectors: DataFrame) -> DataFrame:
    """Stocks whose loaded names disagree with each other or with the symbol list.

    Names are compared exactly after stripping white space; case and accents matter.
    """
    names = clean.where(F.col("company_name").isNotNull()).select("ticker", "company_name").distinct()
    uni = universe.select("ticker", F.col("name").alias("universe_name"))
    sec = sectors.select("ticker", F.col("company_name").alias("sector_name"))
    per_ticker = (names.join(uni, "ticker", "left")
                  .groupBy("ticker", "universe_name")
                  .agg(F.count(F.lit(1)).alias("loaded_names"),
                       F.count_if(F.col("company_name") != F.col("universe_name")).alias("_differ")))
    return (per_ticker.where((F.col("loaded_names") > 1) | (F.col("_differ") > 0))
            .join(sec, "ticker", "left")
            .select("ticker", "loaded_names", "universe_name", "sector_name"))


def null_counts_by_column(raw: DataFrame, table_name: str) -> DataFrame:
    """Per column of a raw table: rows, NULL values and NaN values (NaN is not NULL)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in raw.schema.fields:
        aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"_null_{field.name}"))
        is_double = field.dataType.typeName() in ("double", "float")
        aggs.append((F.count_if(F.isnan(field.name)) if is_double else F.lit(0)).alias(f"_nan_{field.name}"))
    counts = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_null_{f.name}").cast("bigint").alias("nulls"),
                 F.col(f"_nan_{f.name}").cast("bigint").alias("nans"))
        for f in raw.schema.fields]))
    return counts.select(F.col("_rows").cast("bigint").alias("row_count"), rows.alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "row_count", "r.nulls", "r.nans")


def symbol_marks(raw: DataFrame) -> DataFrame:
    """Per normalized symbol (valid rows or not): its last date and how many calendar days
    it lags the table-wide mark."""
    mark = raw.select(F.max("date")).scalar()
    return (raw.groupBy(normalize_ticker("ticker").alias("ticker"))
            .agg(F.max("date").alias("last_date"))
            .withColumn("behind_days", F.datediff(mark, F.col("last_date")).cast("bigint")))


def freshness_by_symbol(raw: DataFrame, now: dt.datetime, warn_days: int = 3,
                        error_days: int = 7) -> DataFrame:
    """Per normalized symbol: its newest load, newest bar, age in hours and freshness grade."""
    per = (raw.groupBy(normalize_ticker("ticker").alias("ticker"))
           .agg(F.max("ingested_at").alias("latest_ingested_at"), F.max("date").alias("latest_date")))
    age = hours_between(F.lit(now).cast("timestamp"), F.col("latest_ingested_at"))
    return per.select("ticker", "latest_ingested_at", "latest_date", age.alias("age_hours"),
                      freshness_status(age, warn_days, error_days).alias("status"))


def universe_coverage(universe: DataFrame, feed: DataFrame, stock_raw: DataFrame,
                      index_raw: DataFrame) -> DataFrame:
    """Per requested symbol: delivered rows, loaded rows and date range, and a status of
    'no_data', 'not_loaded' or 'ok'."""
    delivered = feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("feed_rows"))

    def loaded(raw: DataFrame, asset_class: str) -> DataFrame:
        return (raw.groupBy(normalize_ticker("ticker").alias("ticker"))
                .agg(F.count(F.lit(1)).alias("loaded_rows"), F.min("date").alias("first_loaded"),
                     F.max("date").alias("last_loaded"))
                .withColumn("asset_class", F.lit(asset_class)))

    loads = loaded(stock_raw, "stock").unionByName(loaded(index_raw, "index"))
    out = (universe.select("ticker", "asset_class")
           .join(delivered, "ticker", "left")
           .join(loads, ["ticker", "asset_class"], "left"))
    feed_rows = F.coalesce(F.col("feed_rows"), F.lit(0)).cast("bigint")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    state = (F.when(feed_rows == 0, F.lit("no_data")).when(loaded_rows == 0, F.lit("not_loaded"))
             .otherwise(F.lit("ok")))
    return out.select("ticker", "asset_class", feed_rows.alias("feed_rows"),
                      loaded_rows.alias("loaded_rows"), "first_loaded", "last_loaded",
                      state.alias("status"))


def late_bars(staged: DataFrame, target: DataFrame, asset_class: str) -> DataFrame:
    """Delivered bars of ``asset_class`` dated on or before the target's table-wide mark
    that the target does not hold, so an incremental load will never pick them up."""
    mark = target.select(F.max("date")).scalar()
    loaded = target.select(normalize_ticker("ticker").alias("ticker"), "date")
    return (staged.where((F.col("asset_class") == asset_class) & (F.col("date") <= mark))
            .join(loaded, ["ticker", "date"], "left_anti")
            .select("ticker", "date", "asset_class", "first_fetched_at",
                    F.datediff(utc_date("first_fetched_at"), F.col("date")).cast("bigint")
                    .alias("lag_days")))


def missing_weekday_bars(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Days inside a stock's own date range on which other stocks of its exchange time zone
    traded but it has no bar.

    The trading calendar of a zone is every date on which any of its stocks has a
    bar; its days are numbered in order.  Each bar gets its day number, and only
    the gaps between consecutive bars of a stock are expanded into the days they
    skip, so the work is proportional to the bars plus the missing days.  The
    calendar is bounded by zones times calendar days and joins by broadcast.
    """
    zones = universe.select("ticker", "exchange_tz")
    zoned = bars.select("ticker", "date").join(zones, "ticker")
    calendar = (zoned.select("exchange_tz", "date").distinct()
                .withColumn("day_no", F.row_number().over(Window.partitionBy("exchange_tz").orderBy("date"))))
    calendar = F.broadcast(calendar)
    numbered = zoned.join(calendar, ["exchange_tz", "date"])
    prev = F.lag("day_no").over(Window.partitionBy("ticker").orderBy("date"))
    gaps = (numbered.withColumn("_prev", prev)
            .where(F.col("day_no") - F.col("_prev") > 1)
            .select("ticker", "exchange_tz",
                    F.explode(F.sequence(F.col("_prev") + 1, F.col("day_no") - 1)).alias("day_no")))
    return gaps.join(calendar, ["exchange_tz", "day_no"]).select("ticker", "date", "exchange_tz")


def symbols_without_sector(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Stocks with deduplicated bars but no sector row of exactly that symbol."""
    per = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
                                     F.max("date").alias("last_date"))
    return per.join(sectors.select("ticker"), "ticker", "left_anti").select(
        "ticker", F.col("bars").cast("bigint"), "first_date", "last_date")


__all__ = [
    "duplicate_bar_keys", "freshness_by_symbol", "late_bars", "load_history", "missing_weekday_bars",
    "name_mismatches", "null_counts_by_column", "restated_history", "symbol_marks",
    "symbols_without_sector", "universe_coverage",
]

