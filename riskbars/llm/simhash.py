"""Near-duplicate detection by SimHash fingerprints and a Gray-order hierarchical index.

A text's fingerprint has a bit set where more than half of its word shingles' 64-bit
hashes have it.  Fingerprints that differ in at most ``distance`` bits are linked, and
linked documents form components.

Two fingerprints within d bits agree on at least two of d + 2 disjoint blocks of bits, so
fingerprints are dealt out once per pair of blocks, by the pair's value.  A pair has twice the bits
of a single block, which keeps the fingerprints of one value few in large corpora.  Within a
value, they are sorted by Gray rank, which puts similar bit patterns side by side.  Consecutive
fingerprints form the groups of a tree whose nodes hold the bits shared by all members and
not already held higher up.  A search adds up differences on the way down and drops a whole
group once they exceed the distance.  Values with very many fingerprints are cut into
chunks whose pairs are searched separately, so no task holds more than two chunks of one.

A null or wordless text has fingerprint zero and is linked like any other.  A document with
fewer words than a shingle has one shingle of all its words.  Rows with repeated ids each
get their own result row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbars.llm.components import connected
from riskbars.sources.sinks import materialize

FANOUT = 8
CHUNK = 16_384
PAIRS_AT_ONCE = 4_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text with A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    shingles = [joined[a:b] for a, b in zip(starts.tolist(), last.tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles))
    bits = sum(np.unpackbits(hashes[k:k + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(0, dtype=np.int64) for k in range(0, len(hashes), 65_536))
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, shingle_words: int) -> Column:
    """Column of fingerprints (``bigint``) of a text column."""
    @F.pandas_udf("bigint")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype=np.int64)

    return computed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Trees over fingerprints sorted by (bucket, Gray rank), one for each bucket."""

    def __init__(self, buckets: np.ndarray, codes: np.ndarray) -> None:
        self.codes = codes
        size = np.bincount(buckets)
        first = np.append(0, np.cumsum(size))[:-1]
        place = np.arange(len(codes)) - first[buckets]
        self.largest, width, starts = int(size.max()), 1, [np.arange(len(codes))]
        while width < self.largest:
            width *= FANOUT
            starts.append(np.flatnonzero(place % width == 0))
        self.root = buckets
        above = np.zeros(len(codes), np.uint64)
        #: From the roots down: each level's shared bits, the mask that says which bits they are,
        #: each node's first child below it, and the last member of each node.
        self.levels = []
        for level in range(len(starts) - 1, -1, -1):
            begin = starts[level]
            every, some = np.bitwise_and.reduceat(codes, begin), np.bitwise_or.reduceat(codes, begin)
            shared = ~(every ^ some)
            own = shared & ~above[begin]
            ends = np.append(begin[1:], len(codes))
            children = np.append(np.searchsorted(starts[level - 1], begin), len(starts[level - 1])) if level else None
            self.levels.append((every & own, own, children, ends - 1))
            above = np.repeat(shared, ends - begin)

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of positions (a < b) of one bucket within ``distance`` bits, in portions."""
        step = max(1, PAIRS_AT_ONCE // self.largest)
        for k in range(0, len(self.codes), step):
            query = np.arange(k, min(k + step, len(self.codes)))
            node, found = self.root[query], np.zeros(len(query), np.int64)
            for pattern, mask, children, last in self.levels:
                found = found + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
                near = (found <= distance) & (last[node] > query)
                query, node, found = query[near], node[near], found[near]
                if children is not None:
                    count = children[node + 1] - children[node]
                    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    node = np.repeat(children[node], count) + offset
                    query, found = np.repeat(query, count), np.repeat(found, count)
            yield query, node


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions one common label, the smallest position of their component."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (further := labels[labels])).any():
            labels[:] = further


def _bucket_links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Link each fingerprint of whole buckets to its component's first one, where that is another."""
    rows = pd.concat([*batches, pd.DataFrame({"bucket": [], "code": []}, dtype=np.int64)])
    if len(rows) < 2:
        return
    codes = rows["code"].to_numpy(np.int64).view(np.uint64)
    _, buckets = np.unique(rows["bucket"].to_numpy(np.int64), return_inverse=True)
    order = np.lexsort((gray_rank(codes), buckets))
    codes, labels = codes[order], np.arange(len(codes))
    for a, b in GrayIndex(buckets[order], codes).links(distance):
        _merge(labels, a, b)
    linked = np.flatnonzero(labels != np.arange(len(codes)))
    yield pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[labels[linked]].view(np.int64)})


def near_links(codes: DataFrame, distance: int, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (``code``) within ``distance`` bits of each other."""
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [(F.lit(i), F.shiftrightunsigned("code", low).bitwiseAND((1 << (high - low)) - 1))
              for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    pairs = [F.xxhash64(*one, *other) for one, other in combinations(blocks, 2)]
    dealt = codes.select("code", F.explode(F.array(*pairs)).alias("block"))
    # At most len(pairs) * fingerprints / chunk values are this large.
    large = dealt.groupBy("block").count().filter(F.col("count") > chunk)
    parts = F.coalesce(F.ceil(F.col("count") / chunk), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    buckets = (dealt.join(large, "block", "left").select("code", "block", parts.alias("parts"))
               .select("code", "block", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
               .select("code", F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    return buckets.repartition("bucket").mapInPandas(lambda rows: _bucket_links(rows, distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its fingerprint and component.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that
    can be reached over links.
    """
    coded = materialize(docs.select("doc_id", fingerprints("text", shingle_words).alias("code")))
    codes = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    roots = materialize(connected(near_links(codes.select("code"), distance)))
    joined = codes.join(roots.withColumnRenamed("node", "code"), "code")
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = roots.join(least, "root").select(F.col("node").alias("code"), "component_id")
    # Written out, so that both sides of the last join are shuffled and a very common fingerprint can be split.
    groups = materialize(codes.join(linked, "code", "left"))
    return coded.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "first_id").alias("component_id"))
