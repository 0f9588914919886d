"""Weekly and monthly candles of daily bars, and days of unusual activity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbars.functions import pct
from riskbars.operators.rolling import lagged, running


def period_bars(bars: DataFrame) -> DataFrame:
    """One candle per ticker and week (from Monday) or month with at least one bar.

    A daily bar may hold a low that isn't positive or a high below the low, so the
    extremes come from all opens and closes and from those highs and lows that are
    positive.  ``return_pct`` compares a candle's close with the ticker's previous
    candle of the same period, however long ago that was.
    """
    prices = [F.col("open_price"), F.col("close_price"),
              *[F.when(F.col(c) > 0, F.col(c)) for c in ("high_price", "low_price")]]
    starts = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in ("week", "month")]))
    candles = (bars.select("*", starts.alias("_p"))
               .groupBy("ticker", "_p.period", "_p.period_start")
               .agg(F.min_by("open_price", "date").alias("open_price"),
                    F.max(F.greatest(*prices)).alias("high_price"),
                    F.min(F.least(*prices)).alias("low_price"),
                    F.max_by("close_price", "date").alias("close_price"),
                    F.sum("volume").alias("volume"),
                    F.count(F.lit(1)).alias("bars")))
    before = F.lag("close_price").over(Window.partitionBy("ticker", "period").orderBy("period_start"))
    return candles.withColumn("return_pct", pct(F.col("close_price") - before, before, 4))


def unusual_activity(bars: DataFrame, window: int = 30, multiple: float = 2) -> DataFrame:
    """Bars whose volume and price range both exceed ``multiple`` times their mean over the
    ticker's ``window`` bars before.

    A bar with fewer earlier bars never qualifies, nor does one whose volume or range is
    missing.  Sums are exact decimals, so a bar at exactly the multiple is told apart.
    """
    low, high = F.col("low_price"), F.col("high_price")
    spread = F.when((low > 0) & (high >= low), pct(high - low, F.col("close_price"), 4))
    df = bars.select("ticker", "date", "volume", spread.alias("range_pct"))
    df = df.withColumns({"_rows": running(F.count(F.lit(1)))} | {
        f"_{name}_{c}": running(agg(c)) for c in ("volume", "range_pct")
        for name, agg in (("n", F.count), ("sum", lambda c: F.sum(F.col(c).cast(T.DecimalType(24, 4)))))})

    def before(col: str):
        return F.coalesce(lagged(col, 1), F.lit(0)) - F.coalesce(lagged(col, window + 1), F.lit(0))

    df = df.withColumns({c: before(c) for c in df.columns if c.startswith(("_n_", "_sum_"))})
    factor = F.lit(Decimal(str(multiple))).cast(T.DecimalType(8, 4))

    def exceeds(c: str):
        total = F.col(f"_sum_{c}").cast(T.DecimalType(26, 4))
        return (F.col(f"_n_{c}") > 0) & (F.col(c) * F.col(f"_n_{c}").cast(T.DecimalType(10, 0)) > factor * total)

    def mean(c: str):
        return F.col(f"_sum_{c}").cast("double") / F.col(f"_n_{c}")

    return (df.where((F.col("_rows") > window) & exceeds("volume") & exceeds("range_pct"))
            .select("ticker", "date", "volume", mean("volume").alias("usual_volume"),
                    "range_pct", mean("range_pct").alias("usual_range_pct")))


def activity_changes(bars: DataFrame, window: int = 90, slack: float = 0.5, limit: float = 5) -> DataFrame:
    """Stretches in which a stock's trading volume stayed above or below its usual level.

    A bar's departure is its log volume against the mean and deviation of the ``window`` bars before it.  A score
    adds up departures beyond ``slack`` and never falls below zero; that is the running sum less its running
    minimum.  A change is a run of bars with a positive score that exceeds ``limit`` at least once.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    before = series.rowsBetween(-window, -1)
    level = F.log(F.col("volume").cast("double"))
    traded = bars.filter("volume > 0").select("ticker", "date", "volume", level.alias("_level"))
    usual = traded.withColumns({
        "_mean": F.avg("_level").over(before), "_deviation": F.stddev_samp("_level").over(before),
        "_varies": F.min("volume").over(before) < F.max("volume").over(before), "_earlier": F.count("*").over(before)})
    departure = F.when(F.col("_varies"), (F.col("_level") - F.col("_mean")) / F.col("_deviation")).otherwise(0.0)
    signs = F.array(F.struct(F.lit("rise").alias("direction"), departure.alias("_z")), F.struct(F.lit("fall").alias("direction"), (-departure).alias("_z")))
    both = usual.filter(F.col("_earlier") == window).select("ticker", "date", F.inline(signs))
    so_far = Window.partitionBy("ticker", "direction").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    summed = both.withColumn("_sum", F.sum(F.col("_z") - slack).over(so_far))
    scored = summed.withColumn("score", F.col("_sum") - F.least(F.min("_sum").over(so_far), F.lit(0.0)))
    runs = scored.withColumn("_run", F.count_if(F.col("score") <= 0).over(so_far)).filter("score > 0")
    return runs.groupBy("ticker", "direction", "_run").agg(
        F.min("date").alias("start_date"), F.min(F.when(F.col("score") > limit, F.col("date"))).alias("detected_date"),
        F.max("date").alias("end_date"), F.max("score").alias("peak_score")).filter("detected_date IS NOT NULL").drop("_run")
