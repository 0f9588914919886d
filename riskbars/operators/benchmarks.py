"""Market-index side inputs: closes side by side per date, the shared base date and
base closes, and index bars shaped as mart rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbars.functions import PRICE

# Index symbols and the column prefixes they get in the daily mart.
DEFAULT_ALIASES = {"^ALPX": "main_index", "^NMX5": "us_index"}


def closes_by_date(benchmarks: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """One row per date on which any index has a bar, with ``<alias>_close`` per alias.

    Each column is the greatest close of that alias's ticker on the date, NULL when
    it has no bar; nothing is carried forward over holidays.
    """
    return benchmarks.groupBy("date").agg(*[
        F.max(F.when(F.col("ticker") == ticker, F.col("close_price"))).alias(f"{alias}_close")
        for ticker, alias in aliases.items()
    ])


def base_date(benchmarks: DataFrame) -> Column:
    """The earliest date of all index bars, as a scalar subquery."""
    return benchmarks.select(F.min("date")).scalar()


def base_close(benchmarks: DataFrame, ticker: str) -> Column:
    """The close of ``ticker`` on the shared base date (least if repeated), as a scalar subquery."""
    on_base = benchmarks.where((F.col("ticker") == ticker) & (F.col("date") == base_date(benchmarks)))
    return on_base.select(F.min("close_price")).scalar()


def benchmark_base(spark: SparkSession, benchmarks: DataFrame,
                   aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """One row per alias: the shared base date, the alias's close on it and its own first date."""
    alias_rows = spark.createDataFrame(
        [(alias, ticker) for ticker, alias in aliases.items()],
        T.StructType([T.StructField("alias", T.StringType()), T.StructField("ticker", T.StringType())]))
    bd = base_date(benchmarks)
    per_ticker = (benchmarks
                  .where(F.col("ticker").isin(list(aliases)))
                  .groupBy("ticker")
                  .agg(F.min("date").alias("first_date"),
                       F.min(F.when(F.col("date") == bd, F.col("close_price"))).alias("base_close")))
    return (alias_rows.join(F.broadcast(per_ticker), "ticker", "left")
            .select("alias", "ticker", bd.alias("base_date"),
                    F.col("base_close").cast(PRICE), "first_date"))
