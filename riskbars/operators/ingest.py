"""Incremental loading of landed deliveries into the append-only raw tables.

The load finds the table-wide high-water mark (latest loaded date), plans the
window ``[mark + 1 day, as_of + 1 day)`` (or the last ``backfill_days`` on a first
load), selects one delivery per (ticker, local date) in the window and appends it
under the table's fixed schema.  The mark is read before anything is written, and
the batch is materialized first, so the rows returned are exactly the rows
appended and a rerun finds nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbars import schemas
from riskbars.functions import normalize_ticker
from riskbars.operators.feed import prefilter_dates, staged_bars
from riskbars.sources.sinks import append_table, materialize, replace_table
from riskbars.sources.tables import read_optional

NAME_FOR_CLASS = {"stock": "company_name", "index": "index_name"}
SCHEMA_FOR_CLASS = {"stock": schemas.RAW_DAILY_PRICES, "index": schemas.RAW_BENCHMARK_PRICES}


def high_water_mark(target: DataFrame | None, exclude_load_time: dt.datetime | None = None) -> dt.date | None:
    """Latest loaded date over the whole table; None when it is missing or empty.

    With ``exclude_load_time`` the rows of that load are ignored (the mark an
    interrupted run of that load used).
    """
    if target is None:
        return None
    rows = target
    if exclude_load_time is not None:
        rows = rows.where(F.col("ingested_at") != F.lit(exclude_load_time))
    return rows.agg(F.max("date")).first()[0]


def load_window(mark: dt.date | None, as_of: dt.date, backfill_days: int = 730) -> tuple[dt.date, dt.date]:
    """The half-open date range ``[start, end)`` the next load covers."""
    start = mark + dt.timedelta(days=1) if mark is not None else as_of - dt.timedelta(days=backfill_days)
    return start, as_of + dt.timedelta(days=1)


def shape_batch(staged: DataFrame, asset_class: str, load_time: dt.datetime) -> DataFrame:
    """Staged bars as rows of the raw table for ``asset_class``, stamped with ``load_time``."""
    schema = SCHEMA_FOR_CLASS[asset_class]
    return staged.select(
        "date", "ticker", F.col("name").alias(NAME_FOR_CLASS[asset_class]),
        "open", "high", "low", "close", "volume",
        F.lit(load_time).cast("timestamp").alias("ingested_at")).to(schema)


def select_batch(feed: DataFrame, universe: DataFrame, asset_class: str, start: dt.date,
                 end: dt.date, load_time: dt.datetime) -> DataFrame:
    """One delivery per (ticker, local date) in ``[start, end)`` for symbols of ``asset_class``."""
    symbols = universe.where(F.col("asset_class") == asset_class)
    staged = staged_bars(prefilter_dates(feed, start, end), symbols)
    staged = staged.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    return shape_batch(staged, asset_class, load_time)


def empty_batch(spark: SparkSession, asset_class: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMA_FOR_CLASS[asset_class])


def incremental_load(spark: SparkSession, feed: DataFrame, universe: DataFrame, target_path: str,
                     as_of: dt.date, load_time: dt.datetime, asset_class: str = "stock",
                     backfill_days: int = 730) -> DataFrame:
    """Append newly delivered bars to the raw table at ``target_path``; return the appended rows.

    The table is created on the first load.  An empty batch writes nothing, and a
    rerun with the same arguments appends no rows, because the mark has moved.
    """
    schema = SCHEMA_FOR_CLASS[asset_class]
    mark = high_water_mark(read_optional(spark, target_path, schema))
    start, end = load_window(mark, as_of, backfill_days)
    if start >= end:
        return empty_batch(spark, asset_class)
    batch = materialize(select_batch(feed, universe, asset_class, start, end, load_time))
    if not batch.isEmpty():
        append_table(batch, target_path, schema)
    return batch


def resume_incremental_load(spark: SparkSession, feed: DataFrame, universe: DataFrame,
                            target_path: str, as_of: dt.date, load_time: dt.datetime,
                            asset_class: str = "stock", backfill_days: int = 730) -> DataFrame:
    """Finish a load of ``load_time`` that may have stopped part-way.

    Rows stamped ``load_time`` are the interrupted attempt's (any subset of its
    batch, possibly doubled).  The mark is taken without them and the batch is
    rebuilt.  If the attempt wrote nothing, the batch is appended; if the table
    already holds each batch row exactly once, nothing changes; otherwise the
    table is replaced by its earlier rows plus each batch row exactly once, which
    rewrites the table.  Earlier rows are unchanged either way.  Returns the rows
    stamped ``load_time``.
    """
    schema = SCHEMA_FOR_CLASS[asset_class]
    target = read_optional(spark, target_path, schema)
    mark = high_water_mark(target, exclude_load_time=load_time)
    start, end = load_window(mark, as_of, backfill_days)
    batch = (select_batch(feed, universe, asset_class, start, end, load_time)
             if start < end else empty_batch(spark, asset_class))
    stamp = F.lit(load_time).cast("timestamp")
    if target is None:
        content = materialize(batch)
        if not content.isEmpty():
            append_table(content, target_path, schema)
        return content
    batch = materialize(batch)
    left = target.where(F.col("ingested_at") == stamp)
    if left.isEmpty():
        # Nothing was written before the stop: appending the batch completes the load.
        if not batch.isEmpty():
            append_table(batch, target_path, schema)
        return batch
    if left.exceptAll(batch).isEmpty() and batch.exceptAll(left).isEmpty():
        # The table already holds every batch row exactly once.
        return batch
    earlier = target.where(F.col("ingested_at") != stamp)
    content = replace_table(earlier.unionByName(batch), target_path, schema)
    return content.where(F.col("ingested_at") == stamp)


def backfill_new_symbols(spark: SparkSession, feed: DataFrame, universe: DataFrame,
                         target_path: str, load_time: dt.datetime) -> DataFrame:
    """Append the landed history of stocks that joined the symbol list late.

    For each stock, ``first_loaded`` is its earliest date in the table (symbols
    matched after clean-up).  Delivered bars dated before it, or every delivered
    bar up to the table-wide mark for a stock with no rows, are appended.  Gaps
    after ``first_loaded`` are not filled; a rerun appends nothing.
    """
    schema = schemas.RAW_DAILY_PRICES
    target = read_optional(spark, target_path, schema)
    if target is None:
        return empty_batch(spark, "stock")
    mark = target.select(F.max("date")).scalar()
    first_loaded = (target.groupBy(normalize_ticker("ticker").alias("ticker"))
                    .agg(F.min("date").alias("_first_loaded")))
    stocks = universe.where(F.col("asset_class") == "stock")
    staged = staged_bars(feed, stocks).join(first_loaded, "ticker", "left")
    wanted = F.when(F.col("_first_loaded").isNull(), F.col("date") <= mark).otherwise(
        F.col("date") < F.col("_first_loaded"))
    batch = materialize(shape_batch(staged.where(wanted), "stock", load_time))
    if not batch.isEmpty():
        append_table(batch, target_path, schema)
    return batch


def upsert_feed(spark: SparkSession, feed: DataFrame, universe: DataFrame, target_path: str,
                load_time: dt.datetime) -> DataFrame:
    """Merge the whole landed feed into the stock table by (ticker, date).

    Each delivered stock bar replaces every target row of its key (target symbols
    matched after clean-up) and is stamped ``load_time``; rows of other keys stay
    as they are, repeats and raw spelling included.  The merged table replaces the
    target and is returned.  A rerun with the same ``load_time`` gives the same table.
    """
    schema = schemas.RAW_DAILY_PRICES
    stocks = universe.where(F.col("asset_class") == "stock")
    source = shape_batch(staged_bars(feed, stocks), "stock", load_time)
    target = read_optional(spark, target_path, schema)
    if target is None:
        merged = source
    else:
        keys = source.select(F.col("ticker").alias("_key"), F.col("date").alias("_date"))
        kept = target.join(keys, (normalize_ticker(target["ticker"]) == F.col("_key"))
                           & (target["date"] == F.col("_date")), "left_anti")
        merged = kept.unionByName(source)
    return replace_table(merged, target_path, schema)


__all__ = [
    "backfill_new_symbols", "empty_batch", "high_water_mark", "incremental_load", "load_window",
    "resume_incremental_load", "select_batch", "shape_batch", "upsert_feed",
]

