"""Mixing sources to target weights with fixed-length blocks and index permutations.

The words of each source form one stream (documents in a seeded random order), packed into
blocks of a fixed number of words.  Output shards have near equal numbers of slots for blocks.
How many go to each source is a multinomial draw, conditioned on the sources' shares of a run of
shards (that is, a draw without replacement), so the whole mix meets its targets.  A source's slots map to its
blocks through pseudorandom permutations of the block numbers, a new one each time round,
and blocks are joined to slots by number.  The last block that a source gives is cut, so each
source gives exactly its target, rounded to a word.

Null sources form a source of their own, and null texts have no words.  A word is a run of
characters other than ASCII white space.  The number of sources must fit on the driver, as
their weights do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize

BLOCK_WORDS = 1024
SHARD_SLOTS = 1024
SLICES = 1024
#: Consecutive shards whose slots are drawn together, in one task.
SHARDS_TOGETHER = 1024
#: Bound on the steps of permutations; a step times a block number must fit in 64 bits.
LARGEST_STEP = 1 << 28
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def count_words(text: Column | str) -> Column:
    """Column with the number of words of a text column; null has none."""
    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([len(t.encode().split()) if t else 0 for t in texts], dtype=np.int64)

    return counted(text)


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; excess is shared again by weight."""
    targets, open_ = [0.0] * len(sizes), {i for i, w in enumerate(weights) if w > 0}
    while open_:
        rest = total - sum(t for i, t in enumerate(targets) if i not in open_)
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in open_:
            targets[i] = most * sizes[i] if i in full else unit * weights[i]
        if not full:
            break
        open_ -= full
    return targets


@dataclass(frozen=True)
class SourcePlan:
    """How one source fills its slots: ``slots`` of them, over ``blocks`` blocks, the last slot cut to ``cut`` words."""

    blocks: int
    slots: int
    cut: int
    steps: list[int]
    shifts: list[int]


def plan_source(size: int, target: int, block_words: int, rng: np.random.Generator) -> SourcePlan:
    """Permutations i -> (step * i + shift) mod blocks, one a round, and where the target is met."""
    blocks = math.ceil(size / block_words)
    if not blocks or not target:
        return SourcePlan(blocks, 0, 0, [], [])
    steps, shifts, largest = [], [], min(blocks, LARGEST_STEP)
    for _ in range(math.ceil(target / size)):
        step = int(rng.integers(1, largest + 1))
        while math.gcd(step, blocks) > 1:
            step = int(rng.integers(1, largest + 1))
        steps.append(step)
        shifts.append(int(rng.integers(blocks)))
    rounds = len(steps) - 1
    rest, missing = target - rounds * size, blocks * block_words - size
    short = pow(steps[-1], -1, blocks) * (blocks - 1 - shifts[-1]) % blocks if blocks > 1 else 0
    # Words given by the first n slots of the last round; the block that is not full stands at slot ``short``.
    given = lambda n: n * block_words - missing * (n > short)
    slots = math.ceil(rest / block_words)
    slots += given(slots) < rest
    return SourcePlan(blocks, rounds * blocks + slots, rest - given(slots - 1), steps, shifts)


def draw_shards(first: int, shards: int, slots: np.ndarray, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """Deal out the slots of a run of shards: (shard, source, the source's first slot there, how many).

    The run starts at shard ``first`` of ``shards`` and holds its share of every source's ``slots``.
    """
    rng, end = np.random.default_rng([seed, first]), min(first + SHARDS_TOGETHER, shards)
    given = slots * first // shards
    left = slots * end // shards - given
    for shard in range(first, end):
        drawn = rng.multivariate_hypergeometric(left, int(left.sum()) // (end - shard), method="marginals")
        yield from ((shard, i, int(given[i]), int(n)) for i, n in enumerate(drawn) if n)
        given, left = given + drawn, left - drawn


def draw_slices(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2,
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Decide which words of ``docs`` (``doc_id``, ``text``, ``source``) go where in the mix.

    Sources in order of code points, null last, take ``weights`` in turn.  The mix has
    ``share`` times all words, and no source gives more than ``most`` times its own.
    Returns the documents (doc_id, source_no, size, start in the source's stream,
    source_size, target) and the slices (source_no, start, doc_id, shard, slot, first word
    in the document, words).
    """
    spark = docs.sparkSession
    sized = materialize(docs.select("doc_id", "source", count_words("text").alias("size"),
                                    F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)).alias("slice")))
    sums = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sums = sorted(sums, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sums]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sums))], share * sum(sizes), most)
    rng = np.random.default_rng(seed)
    plans = [plan_source(n, round(t), block_words, rng) for n, t in zip(sizes, targets)]
    sources = spark.createDataFrame(
        [(i, r["source"], int(r["size"]), float(t), p.blocks, p.slots, p.cut, p.steps, p.shifts)
         for i, (r, t, p) in enumerate(zip(sums, targets, plans))],
        "source_no int, name string, source_size bigint, target double, blocks bigint, slots bigint, cut bigint,"
        "steps array<bigint>, shifts array<bigint>")

    known = sized.join(sources.select("source_no", "name", "source_size", "target"),
                       F.col("source").eqNullSafe(F.col("name")))
    sliced = known.groupBy("source_no", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.select("source_no", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "slice").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = materialize(known.withColumn("upto", F.sum("size").over(within)).join(offsets, ["source_no", "slice"])
                         .select("doc_id", "source_no", "size", (F.col("offset") + F.col("upto") - F.col("size")).alias("start"),
                                 "source_size", "target"))

    totals = np.array([p.slots for p in plans], np.int64)
    shards = math.ceil(int(totals.sum()) / shard_slots)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first in (i for batch in batches for i in batch["id"].tolist()):
            yield pd.DataFrame(draw_shards(first, shards, totals, seed), columns=["shard", "source_no", "first", "n"])

    drawn_slots = spark.range(0, shards, SHARDS_TOGETHER).mapInPandas(dealt, "shard int, source_no int, first bigint, n bigint")
    size = F.lit(block_words)
    slots = (drawn_slots.select("shard", "source_no", F.explode(F.expr("sequence(first, first + n - 1)")).alias("turn"))
             .join(F.broadcast(sources), "source_no")
             .select("source_no", "shard", F.col("turn").alias("slot"),
                     F.expr("(steps[cast(turn div blocks as int)] * (turn % blocks)"
                            " + shifts[cast(turn div blocks as int)]) % blocks").alias("block"),
                     F.when(F.col("turn") == F.col("slots") - 1, F.col("cut")).otherwise(size).alias("room")))
    low, high = F.greatest("start", F.col("block") * size), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * size)
    pieces = (placed.filter("size > 0")
              .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
              .select("doc_id", "source_no", "start", "block", (low - F.col("start")).alias("first"),
                      (low - F.col("block") * size).alias("at"), (high - low).alias("length")))
    taken = F.least("length", F.col("room") - F.col("at"))
    # There are as many slots as blocks, so neither side is small, whatever Spark expects of rows made in Python.
    slices = (pieces.join(slots.hint("merge"), ["source_no", "block"]).withColumn("words", taken).filter("words > 0")
              .select("source_no", "start", "doc_id", "shard", "slot", "first", "words"))
    return placed, slices


def _cut(text: str, first: list[int], words: list[int]) -> list[str]:
    """Parts of a text by word number, each with the white space after its words."""
    starts = [*(m.start() for m in WORD.finditer(text)), len(text)]
    starts[0] = 0
    return [text[starts[a]:starts[a + n]] for a, n in zip(first, words)]


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each part of a document that the mix takes, as a document.

    Returns the columns of ``docs`` with the part as ``text``, and its ``n_chars`` where there
    is one.  Options are those of ``draw_slices``.  Rows that share an id each give
    the parts drawn for all of them, so make ids unique first.  Documents without words give nothing.
    """
    _, slices = draw_slices(docs, **options)
    per_document = slices.groupBy(F.col("doc_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("shard", "slot", "first", "words"))).alias("parts"))

    @F.pandas_udf("array<string>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = zip(*batch)
            # A few rows at a time, so that not all parts of a batch are held at once.
            while some := [_cut(*row) for row in islice(rows, 200)]:
                yield pd.Series(some, dtype=object)

    # The documents' own columns stay inside ``row``, so that any names may occur among them.
    rows = (docs.filter("text IS NOT NULL").select(F.struct(*docs.columns).alias("row"))
            .join(per_document, F.col("row.doc_id") == F.col("id")))
    mixed = rows.select("row", F.explode(cut("row.text", F.col("parts.first"), F.col("parts.words"))).alias("part"))
    changed = {"text": F.col("part")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("part").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
