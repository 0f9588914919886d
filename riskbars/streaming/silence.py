"""Alerts for symbols whose deliveries stop, kept current as deliveries land.

What has landed is kept as runs: stretches of a symbol's landing dates with no silence long enough for a
warning between them.  A date inside a run changes nothing, so runs hold all that later deliveries need,
and there are hardly more of them than alerts.  A late delivery may lengthen a run or join two, which moves
or withdraws the alert between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbars.functions import utc_date
from riskbars.sources.sinks import materialize
from riskbars.sources.versions import read_together, replace_together
from riskbars.streaming.bars import read_feed_stream

#: Days of silence after which each alert is due.
LIMITS = {"warn": 3, "error": 7}


def landing_runs(feed: DataFrame) -> DataFrame:
    """Each landing date of ``feed`` (distinct UTC dates of ``fetched_at`` per ticker) as a run of its own."""
    landed = feed.where(F.col("fetched_at").isNotNull()).select("ticker", utc_date("fetched_at").alias("first_landed"))
    return landed.distinct().withColumn("last_landed", F.col("first_landed"))


def join_runs(runs: DataFrame) -> DataFrame:
    """Join runs of a ticker that overlap or lie no further apart than a warning allows."""
    in_order = Window.partitionBy("ticker").orderBy("first_landed", "last_landed")
    before = F.max("last_landed").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.date_diff("first_landed", before) > min(LIMITS.values())), 1).otherwise(0)
    return (runs.withColumn("_starts", starts)
            .withColumn("_run", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("ticker", "_run").agg(F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"))
            .drop("_run"))


def silence_alerts(runs: DataFrame) -> DataFrame:
    """One row per silence and limit that it passed.

    A silence lasts until the ticker's next delivery or, while there is none, until the latest delivery of any ticker.
    """
    clock = runs.select(F.max("last_landed")).scalar()
    resumed = F.lead("first_landed").over(Window.partitionBy("ticker").orderBy("first_landed"))
    silent = runs.select("ticker", "last_landed", resumed.alias("resumed_on"))
    days = F.date_diff(F.coalesce("resumed_on", clock), "last_landed")
    due = [F.when(days > limit, F.struct(F.lit(level).alias("level"), F.date_add("last_landed", limit + 1).alias("alert_date")))
           for level, limit in LIMITS.items()]
    return (silent.select("*", F.explode(F.array_compact(F.array(*due))).alias("due"))
            .select("ticker", "last_landed", "due.level", "due.alert_date", "resumed_on"))


def _apply_batch(spark: SparkSession, path: str, feed: DataFrame) -> None:
    stored, landed = read_together(spark, path), landing_runs(feed)
    runs = materialize(join_runs(landed.unionByName(stored["runs"]) if stored else landed))
    replace_together({"runs": runs, "alerts": silence_alerts(runs)}, path)


def run_silence_stream(spark: SparkSession, feed_path: str, path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Start the stream and return its ``StreamingQuery``; read the alerts with ``read_together(spark, path)["alerts"]``.

    Runs and alerts are switched together after every batch, and a batch that is applied again after a stop
    changes nothing, so no alert is lost or doubled.  Without ``processing_time`` the query takes what has landed so far and stops.
    """
    writer = (read_feed_stream(spark, feed_path, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda feed, _batch_id: _apply_batch(spark, path, feed)))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
