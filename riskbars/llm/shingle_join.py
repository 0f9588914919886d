"""Similarity join of documents by the Jaccard similarity of their word shingles, with PartEnum signatures.

Two similar sets have similar sizes, so they differ in few elements.  For each band of sizes the
domain of shingles is cut into so many parts that two similar sets differ in at most one element
within some part.  Each part is cut into three cells, and the subsets of two cells are enumerated:
the one without that element is the same in both sets.  A hash of it is a signature that both share.
Sets that share a signature are compared by sketches, which give a lower bound on how many elements
differ.  This takes place inside tasks, block by block; only pairs that the sketches allow are put out
and compared in full.

Documents with equal sets count as one in the search.  Among the sets that share a signature, a few are
compared with all others, then many more; sets that are known to be connected are never compared, so a large
group of near copies takes about as many comparisons as it has members.  No pair is left out otherwise: sets
that share signatures but miss the similarity are all held against each other's sketches.

A text with fewer words than a shingle has one shingle of all its words.  A null or wordless text has none
and is linked with nothing.  Of texts that share an id, all count as that document's.  Words are
separated by ASCII white space, and A-Z equals a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.llm.components import connected
from riskbars.sources.sinks import materialize

#: How many sets that share a signature are compared with all others at first, and how many times as many next.
LEADERS, MORE = 2, 64
#: A task holds the sketches of about this many leaders at once, against a portion of about so many other sets.
CREW, CHUNK = 1024, 16_384
#: A table of ids with at most this many rows is broadcast; a larger one is joined by shuffling.
FEW = 1_000_000
#: Most cells of a sketch; fewer make it less telling, never wrong.
CELLS = 2048


def _if_few(ids: DataFrame) -> DataFrame:
    """A written table of ids or signatures, marked for broadcasting if it is small."""
    ids = materialize(ids)
    return F.broadcast(ids) if ids.count() <= FEW else ids


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    count = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(7)), np.uint64, count))


def size_bands(size: int, percent: int) -> Iterator[int]:
    """Upper ends of the bands that hold ``size`` or the size of a larger similar set."""
    end, largest = 1, size * 100 // percent
    while True:
        if end >= size:
            yield end
        if end >= largest:
            return
        end = max(end + 1, end * 4 // 3)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of a sorted set; sets of ``percent`` similarity or more share at least one, but for equal ones."""
    sums, found = np.append(np.uint64(0), np.cumsum(elements, dtype=np.uint64)), [np.zeros(0, np.uint64)]
    for end in size_bands(len(elements), percent) if len(elements) else ():
        # Two sets of this band with the similarity differ in at most this many elements.
        differing = 2 * end * (100 - percent) // (100 + percent)
        if differing:
            parts = differing // 2 + 1
            cuts = np.arange(1, 3 * parts, dtype=np.uint64) * np.uint64(2**64 // (3 * parts))
            bounds = np.concatenate([[0], np.searchsorted(elements, cuts), [len(elements)]])
            cells = np.diff(sums[bounds]).reshape(parts, 3)
            names = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(end << 24)
            mixed = (cells.sum(1, keepdims=True, dtype=np.uint64) - cells) ^ (names * np.uint64(0x9E3779B97F4A7C15))
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((mixed ^ (mixed >> np.uint64(29))).ravel())
    return np.concatenate(found)


def sketch(elements: np.ndarray, percent: int) -> np.ndarray:
    """A byte for each cell of the domain of shingles, which depends on the elements in it."""
    differing = 2 * len(elements) * (100 - percent) // (100 + percent)
    bits = min(max(16 * differing, 8), CELLS).bit_length() - 1
    cells = (elements >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(cells, (elements & np.uint64(255)) | np.uint64(1), 1 << bits).astype(np.int64).astype(np.uint8)


def _by_length(sketches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and stacked cells of the sketches of each length."""
    lengths = np.fromiter(map(len, sketches), np.int64, len(sketches))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join(sketches[at]), np.uint8).reshape(len(at), length)


def least_differences(ones: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """How many elements differ at least between sets, by their sketches: position in ``ones``, positions in ``others``, counts."""
    for at, cells in _by_length(ones):
        for other_at, other_cells in _by_length(others):
            length = min(cells.shape[1], other_cells.shape[1])
            # Cells of the coarser sketch are sums of neighbouring cells of the finer one.
            coarse, other_coarse = (c.reshape(len(c), length, -1).sum(2, dtype=np.uint8) for c in (cells, other_cells))
            for i, one in zip(at, coarse):
                yield i, other_at, np.count_nonzero(other_coarse != one, axis=1)


def _described(text: Column | str, shingle_words: int, percent: int) -> Column:
    """Size, digest, signatures and sketch of a text's shingle set."""
    @F.pandas_udf("n_shingles bigint, digest binary, signatures array<bigint>, sketch binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, shingle_words) for t in texts]
            yield pd.DataFrame({"n_shingles": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "signatures": [signatures(s, percent).view(np.int64) for s in sets],
                                "sketch": [sketch(s, percent).tobytes() for s in sets]})

    return described(text)


def _elements(text: Column | str, shingle_words: int) -> Column:
    """A text's shingle set as an array."""
    @F.pandas_udf("array<bigint>")
    def elements(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingle_set(t, shingle_words).view(np.int64) for t in texts], dtype=object)

    return elements(text)


def _allowed(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs (a, b) of a leader and another set of its group that are not yet connected and whose sketches allow the similarity.

    Rows are sorted by group and role.  Those of role 0 and 1 are leaders, which are kept until their group ends;
    those of role 1 and 2 pass by them.
    """
    group, kept = None, []
    for rows in batches:
        groups, roles, *fields = (rows[c].to_numpy() for c in ("group", "role", "node", "root", "size", "sketch"))
        cuts, found = np.flatnonzero(groups[1:] != groups[:-1]) + 1, [np.zeros((2, 0), np.int64)]
        for begin, end in zip([0, *cuts], [*cuts, len(groups)] if len(groups) else []):
            passing, middle = begin + np.searchsorted(roles[begin:end], [1, 2])
            leaders = [f[begin:middle] for f in fields]
            kept = [np.concatenate(both) for both in zip(kept, leaders)] if groups[begin] == group else leaders
            group = groups[begin]
            nodes, roots, sizes, sketches = (f[passing:end] for f in fields)
            for i, at, differing in least_differences(kept[3], sketches):
                near = at[(differing * (100 + percent) <= (sizes[at] + kept[2][i]) * (100 - percent)) & (roots[at] != kept[1][i])]
                found.append(np.stack([np.minimum(nodes[near], kept[0][i]), np.maximum(nodes[near], kept[0][i])]))
        a, b = np.concatenate(found, axis=1)
        yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def _promising(placed: DataFrame, upto: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets to compare in full: leaders, whose ``turn`` is below ``upto``, with all sets of their bucket.

    ``placed`` holds bucket, n, turn, node, root, size and sketch.  A large bucket is dealt out as blocks
    of leaders against portions of all its sets.  A leader whose own portion meets its block goes there once, for both.
    """
    portions, crews = F.ceil(F.col("n") / CHUNK).cast("int"), F.ceil(F.least("n", F.lit(upto)) / CREW).cast("int")
    own_portion, own_crew = F.pmod(F.xxhash64("node"), portions).cast("int"), F.pmod(F.xxhash64("node", F.lit(1)), crews).cast("int")
    dealt = placed.withColumns({"leads": F.col("turn") < upto, "own_portion": own_portion, "own_crew": own_crew, "portions": portions, "crews": crews})
    leaders = dealt.filter("leads").withColumn("crew", F.col("own_crew")).withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    others = dealt.withColumn("portion", F.col("own_portion")).withColumn("crew", F.explode(F.sequence(F.lit(0), F.col("crews") - 1)))
    sides = [leaders.withColumn("role", (F.col("portion") == F.col("own_portion")).cast("int")),
             others.filter("NOT leads OR crew != own_crew").withColumn("role", F.lit(2))]
    one, other = (side.select(F.xxhash64("bucket", "crew", "portion").alias("group"), "role", "node", "root", "size", "sketch") for side in sides)
    return (one.union(other).repartition("group").sortWithinPartitions("group", "role")
            .mapInPandas(lambda batches: _allowed(batches, percent), "a bigint, b bigint").distinct())


def _verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose shingle sets are similar enough."""
    named = _if_few(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = materialize(docs.select("doc_id", "text").join(named, "doc_id", "left_semi")
                       .select("doc_id", _elements("text", shingle_words).alias("elements")))
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("one")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("other")), "b"))
    common = F.size(F.array_intersect("one", "other"))
    return both.filter(100 * common >= percent * (F.size("one") + F.size("other") - common)).select("a", "b").distinct()


def _meetings(sets: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``signatures``) by shared signature: node, bucket, n (sets that share it).

    Signatures are dealt out once, with nothing but their document.  Of those that the same documents share, one is kept.
    """
    dealt, sharing = sets.select(F.explode("signatures").alias("bucket"), F.col("doc_id").alias("node")), Window.partitionBy("bucket")
    met = materialize(dealt.withColumns({"low": F.min("node").over(sharing), "high": F.max("node").over(sharing), "n": F.count("*").over(sharing)})
                      .filter("low < high"))
    same = met.groupBy("bucket", "n", "low", "high").agg(F.bit_xor(F.xxhash64("node")).alias("members"))
    kept = same.groupBy("n", "low", "high", "members").agg(F.min("bucket").alias("bucket")).select("bucket")
    return met.select("node", "bucket", "n").join(_if_few(kept), "bucket", "left_semi")


def similar_links(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The smallest document that each linked one can reach over links (node, root).

    ``sets`` holds doc_id, n_shingles, signatures and sketch of each distinct set.
    """
    # Sets take their turns in the same order everywhere, so that groups with mostly the same sets have the same leaders.
    members = materialize(_meetings(sets).withColumn("turn", F.pmod(F.xxhash64("node", F.lit(2)), F.lit(1 << 40)) / (1 << 40) * F.col("n")))
    meeting = _if_few(members.select(F.col("node").alias("doc_id")).distinct())
    sketches = materialize(sets.join(meeting, "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "sketch"))
    roots = members.select("node", F.col("node").alias("root")).limit(0)
    links, done, upto = None, 0, LEADERS
    while True:
        placed = members.filter(F.col("turn") >= done).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = members.join(roots, "node", "left").groupBy("bucket").agg(
            F.min(F.coalesce("root", "node")).alias("low"), F.max(F.coalesce("root", "node")).alias("high")).filter("low < high")
        placed = materialize(placed.join(apart.select("bucket"), "bucket", "left_semi"))
        if placed.isEmpty():
            return roots
        pairs = materialize(_promising(placed.join(sketches, "node"), upto, percent))
        found = materialize(_verified(pairs, docs, shingle_words, percent))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            roots = materialize(connected(links))
        done, upto = upto, upto * MORE


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): doc_id, n_shingles and component_id.

    Documents link when the Jaccard similarity of their shingle sets is at least ``percent`` hundredths;
    component_id is the smallest doc_id that can be reached over links.
    """
    described = materialize(docs.select("doc_id", _described("text", shingle_words, percent).alias("set")).select("doc_id", "set.*"))
    firsts = materialize(described.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")))
    sets = described.join(_if_few(firsts.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
    roots = similar_links(docs, sets, shingle_words, percent)
    # Written out, so that both sides of the last join are shuffled and a set with very many copies can be split.
    groups = materialize(firsts.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id")))
    return described.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
