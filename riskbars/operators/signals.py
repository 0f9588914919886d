"""Golden and death crosses of a fast over a slow moving average, and what following them earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbars.operators.returns import series_window


def with_crossovers(metrics: DataFrame, fast: str = "sma_30d", slow: str = "sma_90d") -> DataFrame:
    """Add ``golden_cross`` and ``death_cross`` flags (bigint 0/1).

    Golden: fast > slow now and fast <= slow on the ticker's previous row.  Death:
    fast < slow now and fast >= slow before.  A first row or a NULL average gives 0.
    The comparison uses the rounded averages.
    """
    w = series_window()
    f, s = F.col(fast), F.col(slow)
    pf, ps = F.lag(fast).over(w), F.lag(slow).over(w)
    golden = F.when((f > s) & (pf <= ps), 1).otherwise(0).cast("bigint")
    death = F.when((f < s) & (pf >= ps), 1).otherwise(0).cast("bigint")
    return metrics.withColumns({"golden_cross": golden, "death_cross": death})


def crossover_signals(metrics: DataFrame, fast: str = "sma_30d", slow: str = "sma_90d") -> DataFrame:
    """One row per signalling (ticker, date) with ``signal`` 'golden' or 'death'."""
    flagged = with_crossovers(metrics, fast, slow)
    return (flagged.where((F.col("golden_cross") == 1) | (F.col("death_cross") == 1))
            .select("ticker", "date",
                    F.when(F.col("golden_cross") == 1, F.lit("golden")).otherwise(F.lit("death"))
                    .alias("signal"),
                    fast, slow))


def backtest_crossovers(metrics: DataFrame) -> DataFrame:
    """Growth per ticker from holding only after golden crosses, against holding throughout.

    ``metrics`` carries ``prev_close_price``.  A cross seen at one close counts from the next
    row on, until the opposite cross.  Costs and interest are ignored.
    """
    w = series_window()
    seen = F.when(F.col("golden_cross") == 1, True).when(F.col("death_cross") == 1, False)
    invested = F.last(seen, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    close, before = F.col("close_price").cast("double"), F.col("prev_close_price").cast("double")
    rows = (with_crossovers(metrics)
            .withColumns({"_in": F.coalesce(invested, F.lit(False)), "_growth": F.coalesce(F.try_divide(close, before), F.lit(1.0))})
            .withColumn("_enters", F.col("_in") & ~F.lag("_in", 1, False).over(w)))
    return rows.groupBy("ticker").agg(
        F.count_if("_enters").alias("entries"),
        F.count_if("_in").alias("invested_days"),
        F.count(F.lit(1)).alias("trading_days"),
        F.coalesce(F.product(F.when(F.col("_in"), F.col("_growth"))), F.lit(1.0)).alias("strategy_growth"),
        F.product("_growth").alias("hold_growth"))
