"""Streaming load of vendor deliveries into a stock price table, with daily returns and
rolling metrics kept current.

The landed feed is read as an append-only file stream in any order and at any pace.  A
micro-batch is first reduced to the winning delivery of each (ticker, local date): the latest
``fetched_at``, ties to the greater ``fetch_id``.  It then meets the stored row of its key, which
keeps its ``fetch_id``, so the price table itself is the only memory of what was delivered.

* prices: only months that hold a winning row are rewritten;
* returns and rolling metrics: for each changed ticker, the rows from its earliest changed date
  on are recomputed from the price table (with just enough earlier history), and only months in
  which a row differs are rewritten; a month left without rows disappears.

Each table changes in one step (see ``sources.versions``), and a batch that is applied again after
a stop repeats every step with the same outcome, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbars import schemas
from riskbars.operators.cleaning import clean_prices
from riskbars.operators.feed import staged_bars
from riskbars.operators.incremental import LOOKBACK_BARS, daily_returns_from, rolling_metrics_from
from riskbars.sources.sinks import materialize
from riskbars.sources.versions import current_parts, replace_parts

#: The raw price table and the delivery that each row came from.
STORED = T.StructType([*schemas.RAW_DAILY_PRICES.fields, T.StructField("fetch_id", T.LongType())])


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob
    matching only itself (the source needs a folder or a pattern)."""
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    head, _, last = path.rpartition("/")
    return f"{head}/{last[:-1]}[{last[-1]}]" if last else path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream under its fixed schema."""
    reader = spark.readStream.schema(schemas.FEED_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def winning_deliveries(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """The winning delivery of each stock bar in ``feed``, shaped like the stored price table."""
    staged = staged_bars(feed, universe.where(F.col("asset_class") == "stock"))
    return staged.withColumnsRenamed({"name": "company_name", "fetched_at": "ingested_at"}).select(*STORED.fieldNames())


def _month(col: str = "date"):
    return F.date_format(F.trunc(col, "month"), "yyyy-MM")


def _months(rows: DataFrame) -> list[str]:
    """The months in which ``rows`` has dates: at most one string a calendar month."""
    return sorted(r[0] for r in rows.select(_month()).distinct().collect())


def read_month_table(spark: SparkSession, path: str, schema, months: list[str] | None = None,
                     since: str | None = None) -> DataFrame:
    """A stored table, or only the given months of it, or those from month ``since`` on; empty if absent."""
    parts = current_parts(spark, path) or {}
    chosen = [f for m, f in parts.items() if (months is None or m in months) and (since is None or m >= since)]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def upsert_prices(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Put each row of ``rows`` in the place of the stored row of its key unless that is a later delivery.

    Returns the rows that are now stored.  A row that is stored already counts as put there, so that
    a repeated batch also repeats the steps after this one.
    """
    batch = materialize(rows)
    months = _months(batch)
    stored = read_month_table(spark, path, STORED, months)
    known = stored.select("ticker", "date", F.struct("ingested_at", "fetch_id").alias("known"))
    later = F.col("known").isNull() | (F.struct("ingested_at", "fetch_id") >= F.col("known"))
    won = materialize(batch.join(known, ["ticker", "date"], "left").where(later).select(*STORED.fieldNames()))
    kept = stored.join(won.select("ticker", "date"), ["ticker", "date"], "left_anti")
    months = _months(won)
    if months:
        replace_parts(kept.unionByName(won).where(_month().isin(months)), path, _month(), months)
    return won


def upsert_from_dates(spark: SparkSession, path: str, rows: DataFrame, from_dates: DataFrame) -> None:
    """Let ``rows`` be, for each (ticker, from_date), all rows of that ticker dated on or after ``from_date``.

    Only months in which that makes a difference are rewritten.
    """
    new = materialize(rows)
    since = from_dates.agg(F.date_format(F.min("from_date"), "yyyy-MM")).first()[0]
    if since is None:
        return
    stored = read_month_table(spark, path, new.schema, since=since)
    old = stored.join(from_dates, "ticker").where(F.col("date") >= F.col("from_date")).select(*new.columns)
    both = new.withColumn("side", F.lit(1)).unionByName(old.withColumn("side", F.lit(-1)))
    months = _months(both.groupBy(*new.columns).agg(F.sum("side").alias("side")).where("side <> 0"))
    if months:
        kept = stored.join(old.select("ticker", "date"), ["ticker", "date"], "left_anti")
        replace_parts(kept.unionByName(new).where(_month().isin(months)), path, _month(), months)


def recent_prices(spark: SparkSession, path: str, from_dates: DataFrame) -> DataFrame:
    """Price rows of the changed tickers that a recomputation from ``from_dates`` needs.

    Only (ticker, date) is read to find, per ticker, the date of the earliest of the last
    ``LOOKBACK_BARS`` bars before its ``from_date``; full rows are then read from that month on.
    """
    keys = (read_month_table(spark, path, schemas.RAW_DAILY_PRICES).select("ticker", "date").join(from_dates, "ticker")
            .where(F.col("date") < F.col("from_date")))
    newest_first = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    reach = (keys.withColumn("_back", F.row_number().over(newest_first))
             .where(F.col("_back") <= LOOKBACK_BARS).agg(F.min("date")).first()[0])
    start = from_dates.agg(F.min("from_date")).first()[0]
    since = min((d for d in (reach, start) if d is not None), default=None)
    return read_month_table(spark, path, schemas.RAW_DAILY_PRICES, since=since and since.strftime("%Y-%m"))


@dataclass(frozen=True)
class BarStreamTargets:
    """Where a bar stream writes: the price table and, optionally, returns and metrics."""

    prices: str
    returns: str | None = None
    metrics: str | None = None


def _apply_batch(spark: SparkSession, targets: BarStreamTargets, universe: DataFrame, feed: DataFrame) -> None:
    won = upsert_prices(spark, targets.prices, winning_deliveries(feed, universe))
    if not (targets.returns or targets.metrics):
        return
    # Every delivered bar, valid or not, may change or withdraw rows from its date on.
    from_dates = materialize(won.groupBy("ticker").agg(F.min("date").alias("from_date")))
    bars = clean_prices(recent_prices(spark, targets.prices, from_dates))
    if targets.returns:
        upsert_from_dates(spark, targets.returns, daily_returns_from(bars, from_dates), from_dates)
    if targets.metrics:
        upsert_from_dates(spark, targets.metrics, rolling_metrics_from(bars, from_dates), from_dates)


def run_bar_stream(spark: SparkSession, feed_path: str, universe: DataFrame, targets: BarStreamTargets,
                   checkpoint: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True, processing_time: str | None = None):
    """Start the stream and return its ``StreamingQuery``.

    With ``available_now`` the query processes everything landed so far and stops;
    otherwise it keeps running on ``processing_time`` triggers.
    """
    writer = (read_feed_stream(spark, feed_path, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda feed, _batch_id: _apply_batch(spark, targets, universe, feed)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
