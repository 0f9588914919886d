"""Distributed ranking of a whole DataFrame.

A window without ``partitionBy`` moves every row into one task.  ``global_rank``
instead sorts with range partitioning, counts the rows of each sorted partition,
turns the counts into offsets (one small row per partition) and numbers rows
inside each partition, so the work stays spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free ``rank_col`` following ``order``, which must be a total order
    (end it with a unique key)."""
    sorted_df = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + within).cast("bigint"))
            .drop("_part", "_offset"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.  Each task keeps its own best k
    before the merge, so at most k rows per task ever move."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
