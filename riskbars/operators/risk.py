"""Losses on bad days and in falling markets, standing against an index, and how sectors move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbars.functions import decimal_type, exact_mean, pct
from riskbars.operators.returns import series_window


def value_at_risk(returns: DataFrame) -> DataFrame:
    """Historical one-day value at risk and expected shortfall per ticker, at 95% and 99%.

    The value at risk is the k-th worst return, k being 5% or 1% of the days rounded
    up; the shortfall is the exact mean of the k worst.
    """
    series = Window.partitionBy("ticker")
    ranked = returns.where(F.col("daily_return_pct").isNotNull()).select(
        "ticker", "daily_return_pct",
        F.row_number().over(series.orderBy("daily_return_pct")).alias("_rank"),
        F.count(F.lit(1)).over(series).alias("_days"))
    figures = {}
    for level, share in ((95, 20), (99, 100)):
        # rank <= ceil(days / share), in whole numbers
        worst = F.when((F.col("_rank") - 1) * share < F.col("_days"), F.col("daily_return_pct"))
        figures[f"var_{level}_pct"] = F.max(worst)
        figures[f"shortfall_{level}_pct"] = exact_mean(worst, 4).cast(decimal_type(4))
    order = ["var_95_pct", "var_99_pct", "shortfall_95_pct", "shortfall_99_pct"]
    return ranked.groupBy("ticker").agg(F.count(F.lit(1)).alias("return_days"), *[figures[c].alias(c) for c in order])


def relative_performance(bars: DataFrame, index_bars: DataFrame, index_ticker: str = "^ALPX") -> DataFrame:
    """Each stock's level against an index's, both 100 on the stock's first bar with an index close.

    A stock bar takes the index's latest close on or before its date, so holidays that
    the two markets don't share leave no gap.
    """
    index = index_bars.where(F.col("ticker") == index_ticker).select(
        "ticker", F.col("date").alias("index_date"), F.col("close_price").alias("index_close"))
    following = F.lead("index_date").over(Window.partitionBy("ticker").orderBy("index_date"))
    held = F.sequence("index_date", F.coalesce(F.date_sub("_next", 1), "index_date"))
    # One row a calendar day, from the index's first bar to its last.
    days = F.broadcast(index.withColumn("_next", following)
                       .select(F.explode(held).alias("date"), "index_date", "index_close"))
    last = index.select(F.max(F.struct("index_date", "index_close"))).scalar()
    known = {c: F.coalesce(c, F.when(F.col("date") > last["index_date"], last[c])) for c in ("index_date", "index_close")}
    paired = (bars.select("ticker", "date", "close_price").join(days, "date", "left")
              .withColumns(known).where(F.col("index_close").isNotNull()))

    def level(col: str):
        return pct(F.col(col), F.first(col).over(series_window()), 4)

    return (paired.withColumns({"stock_level": level("close_price"), "index_level": level("index_close")})
            .select("ticker", "date", "index_date", "stock_level", "index_level",
                    pct(F.col("stock_level"), F.col("index_level"), 4).alias("relative_level")))


def sector_returns(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Mean daily return per sector and date, unrounded, in units of 0.0001%."""
    units = (F.col("daily_return_pct") * 10000).cast("decimal(24,0)")
    return (returns.where(F.col("daily_return_pct").isNotNull())
            .join(sectors.select("ticker", "sector"), "ticker")
            .groupBy("sector", "date")
            .agg((F.sum(units).cast("double") / F.count(F.lit(1))).alias("mean_return")))


def sector_correlations(daily: DataFrame) -> DataFrame:
    """Pearson correlation of each two sectors' daily returns over the dates both have.

    ``daily`` holds one row per sector and date (see ``sector_returns``), so a date has
    no more rows than there are sectors.  A series that never changes gives NULL.
    """
    one = daily.select("date", F.col("sector").alias("sector_a"), F.col("mean_return").alias("a"))
    other = daily.select("date", F.col("sector").alias("sector_b"), F.col("mean_return").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    ratio = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (one.join(other, "date").where("sector_a < sector_b")
            .groupBy("sector_a", "sector_b")
            .agg(F.count(F.lit(1)).alias("common_days"),
                 F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation")))


def index_falls(index_bars: DataFrame, index_ticker: str = "^ALPX", min_fall_pct: float = 10) -> DataFrame:
    """Falls of an index from a peak, each until its close is back at the peak's, by at least ``min_fall_pct``.

    Returns peak_date, trough_date (the earliest lowest close) and index_change_pct.
    """
    close, series = F.col("close_price"), series_window()
    # A bar as high as all before it ends a fall; the bars below it until the next such bar are its own fall.
    highs = index_bars.where(F.col("ticker") == index_ticker).withColumn(
        "_high", (close == F.max(close).over(series)).cast("int")).withColumn("_fall", F.sum("_high").over(series))
    falls = highs.groupBy("_fall").agg(F.min_by(F.struct("date", "close_price"), "date").alias("peak"),
                                       F.min(F.when(F.col("_high") == 0, F.struct("close_price", "date"))).alias("trough"))
    change = pct(F.col("trough.close_price") - F.col("peak.close_price"), F.col("peak.close_price"), 4)
    return (falls.where("trough IS NOT NULL")
            .select(F.col("peak.date").alias("peak_date"), F.col("trough.date").alias("trough_date"), change.alias("index_change_pct"))
            .where(F.col("index_change_pct") <= -min_fall_pct))


def market_falls(bars: DataFrame, falls: DataFrame) -> DataFrame:
    """How each stock changed from the peak to the trough of each of an index's ``falls``.

    A stock's close on a day without a bar is its last one before.  Stocks without a bar by the peak, or
    without a new one by the trough, are left out.
    """
    last_day = falls.select(F.max("trough_date")).scalar()
    held = F.sequence("bar_date", F.coalesce(F.date_sub("following", 1), last_day))
    closes = (bars.where(F.col("date") <= last_day)
              .select("ticker", F.col("date").alias("bar_date"), "close_price", F.lead("date").over(series_window()).alias("following"))
              .select("ticker", "bar_date", "close_price", F.explode(held).alias("date")))
    # Two days for each fall of the index: fewer than the calendar has.
    days = F.broadcast(falls.select("*", F.explode(F.array("peak_date", "trough_date")).alias("date")))
    at = [F.max(F.when(F.col("date") == F.col(f"{end}_date"), F.struct("bar_date", "close_price"))).alias(end) for end in ("peak", "trough")]
    both = closes.join(days, "date").groupBy("ticker", "peak_date", "trough_date", "index_change_pct").agg(*at)
    start, end = F.col("peak.close_price"), F.col("trough.close_price")
    return both.where("trough.bar_date > peak.bar_date").select(
        "peak_date", "trough_date", "index_change_pct", "ticker", pct(end - start, start, 4).alias("stock_change_pct"))
