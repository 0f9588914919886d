"""One adjustment basis for bars that were loaded at different times.

A vendor restates past prices after a split or dividend.  A reload brings the restated
prices of its own window only, so older bars stay on the former basis and the series
jumps where the window starts.  Here the restatement, seen on the first two dates that
a reload shares with bars already held, is carried back to the bars before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.operators.cleaning import dedupe_bars

PRICES = ("open_price", "high_price", "low_price", "close_price")


def _carried(restatements: Column, date: Column, loaded: Column) -> Column:
    """Product of the restatements that reach a bar of ``date`` held since ``loaded``."""
    reach = F.filter(restatements, lambda r: (r["loaded"] > loaded) & (date < r["before"]))
    return F.aggregate(reach, F.lit(1.0), lambda product, r: product * r["ratio"])


def restatements(versions: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Per ticker, the ratios that its loads put on older bars: an array of (loaded, before, ratio).

    ``versions`` has one row per ticker, date and load, with the close held before.  A load
    counts if its first two shared dates tell the same ratio.  Only those two rows of each load
    are gathered, so a ticker's array is no longer than its number of loads.
    """
    by_load = Window.partitionBy("ticker", "ingested_at").orderBy("date")
    row = F.struct("date", F.col("close_price").cast("double").alias("close"),
                   F.col("held_close").cast("double").alias("held"), "held_at")
    loads = (versions.where(F.col("held_at").isNotNull())
             .withColumn("_n", F.row_number().over(by_load)).where("_n <= 2")
             .groupBy("ticker", "ingested_at")
             .agg(F.min(row).alias("first"), F.max(row).alias("second"),
                  F.count(F.lit(1)).alias("shared"), F.min(F.least("close_price", "held_close")).alias("least"))
             .where("shared = 2 AND least > 0")
             .groupBy("ticker")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("ingested_at").alias("loaded"), "first", "second"))).alias("loads")))

    def replay(known: Column, load: Column) -> Column:
        a, b = (load[d]["close"] / (load[d]["held"] * _carried(known, load[d]["date"], load[d]["held_at"]))
                for d in ("first", "second"))
        found = F.struct(load["loaded"].alias("loaded"), load["first"]["date"].alias("before"), a.alias("ratio"))
        return F.when(F.abs(a / b - 1) <= tolerance, F.concat(known, F.array(found))).otherwise(known)

    none = F.array().cast("array<struct<loaded:timestamp,before:date,ratio:double>>")
    return loads.select("ticker", F.aggregate("loads", none, replay).alias("restatements"))


def readjust_history(clean: DataFrame) -> DataFrame:
    """Deduplicated stock bars with their prices times ``factor``, the product of the
    restatements that later loads put on them (1 where there are none)."""
    per_load = dedupe_bars(clean, by=("ticker", "date", "ingested_at"))
    same_bar = Window.partitionBy("ticker", "date").orderBy("ingested_at")
    versions = per_load.withColumns({
        "held_at": F.lag("ingested_at").over(same_bar),
        "held_close": F.lag("close_price").over(same_bar),
        "_replaced": F.lead("ingested_at").over(same_bar).isNotNull(),
    })
    factor = F.coalesce(_carried(F.col("restatements"), F.col("date"), F.col("ingested_at")), F.lit(1.0))
    return (versions.where(~F.col("_replaced"))
            .join(restatements(versions), "ticker", "left")
            .withColumn("factor", factor)
            .select("ticker", "date", *[(F.col(p).cast("double") * F.col("factor")).alias(p) for p in PRICES],
                    "volume", "factor", "ingested_at"))
