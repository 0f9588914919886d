"""Shards that each hold the same mixture of sources, by proportional interleaving.

Within each source, rows are ranked in a seeded random order.  Sorting all rows by their
fractional rank, (rank + 1/2) / rows of the source, spreads every source evenly over the
sequence, which is then cut into shards of equal counts.

No source and no part of the sequence is ordered in one task: ranks are counted within
slices of the random order, and positions within slices of the fractional rank, each with
an offset known from counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def assign_shards(rows: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``rows`` must have ``doc_id`` and ``source``; null sources form a source of their own.
    Existing columns named shard or slot are replaced, others stay.  The result depends only
    on ids and sources, not on how the input is partitioned; rows that repeat an id and a
    source may swap places with each other.  Shard counts differ by at most one.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    order = F.xxhash64(F.lit(seed), "doc_id")
    data = rows.select(F.struct(*own).alias("row"), "doc_id", "source", order.alias("mixed"),
                       F.pmod(F.shiftright(order, 20), F.lit(SLICES)).alias("slice"))
    counts = (rows.select("source", F.pmod(F.shiftright(order, 20), F.lit(SLICES)).alias("slice"))
              .groupBy("source", "slice").agg(F.count("*").alias("n")))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("source").alias("of_source"), F.col("slice").alias("of_slice"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy("source")).alias("total"))
    within = Window.partitionBy("source", "slice").orderBy("mixed", "doc_id")
    ranked = (data.withColumn("place", F.row_number().over(within) - 1)
              .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
              .withColumn("odd", 2 * (F.col("offset") + F.col("place")) + 1))
    # A source of n rows has floor((floor((2 n s - 1) / SLICES) + 1) / 2) of them before slice s of the fractions.
    ahead = F.expr(f"(((2 * total * part - 1) div {SLICES}) + 1) div 2")
    starts = (counts.groupBy("source").agg(F.sum("n").alias("total"))
              .select("total", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("part"))
              .groupBy("part").agg(F.sum(F.when(F.col("part") > 0, ahead).otherwise(0)).alias("start"),
                                   F.sum("total").alias("overall")))
    across = Window.partitionBy("part").orderBy(F.col("odd") / F.col("total"), "source", "mixed", "doc_id")
    placed = (ranked.withColumn("part", F.expr(f"cast((odd * {SLICES}) div (2 * total) as int)"))
              .withColumn("place", F.row_number().over(across) - 1).join(starts, "part")
              .withColumn("position", F.col("start") + F.col("place"))
              .withColumn("shard", F.expr(f"cast((position * {shards}) div overall as int)")))
    slot = F.expr(f"position - (shard * overall + {shards} - 1) div {shards}")
    return placed.select("row.*", "shard", slot.alias("slot"))
