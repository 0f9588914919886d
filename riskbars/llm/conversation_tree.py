"""Prefix tree of conversations, built from double-array tries.

Each distinct sequence of first turns is a node.  A conversation becomes a path of 16-byte
marks of its turns; equal paths are counted before anything else, so a conversation with very
many copies is one path.  Paths are range-partitioned and sorted, which gives every task shards
of neighbouring prefixes.  A shard numbers its turns densely, packs a trie of them into BASE and
CHECK arrays and walks its paths through it to count nodes.  Only nodes on a shard's first or last
path can occur in other shards too; their parts are added up globally.

Conversations of more than ``SEGMENT`` turns are cut into segments, deepest first, so that no task
holds a whole one.  A segment's trie hangs from the node that ends the segment before.

Turns without a conversation are skipped; a null turn number comes first; null roles and
texts count as empty.  Turns of one conversation with the same number are put in an order of
their own that depends on their content only, and repeated turns count each time.  Empty tables
have no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize

SEGMENT = 512
MARK = 16
#: Copies of each shared node that its children are spread over when they look up their parent.
SPREAD = 64
FOUND = ("conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_words bigint,"
         "parent_conv_id bigint, shared binary, parent binary, ends binary, hangs binary")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``role``, ``text``) as conv_id, place (from 0), mark and words.

    Places come from a global sort, so one very long conversation spreads over many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * MARK)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", mark.alias("mark"), words.alias("words"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("mark")]
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "mark", "words", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "conv_id", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(shifts, ["conv_id", "part"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("place"), "mark", "words")


def _segments(turns: DataFrame, conversations: DataFrame | None, segment: int) -> DataFrame:
    """Paths of up to ``segment`` turns: conv_id, level, top (mark of all before), ends (mark with this one), path, words, last."""
    step = F.struct("place", "mark", "words")
    rows = numbered_turns(turns).select("conv_id", F.floor(F.col("place") / segment).alias("level"), step.alias("step"))
    if conversations is not None:
        bare = conversations.filter("conv_id IS NOT NULL").select("conv_id", F.lit(0).cast("bigint"), F.lit(None)).distinct()
        rows = rows.union(bare)
    cut = rows.groupBy("conv_id", "level").agg(F.sort_array(F.collect_list("step")).alias("steps")).select(
        "conv_id", "level", F.array_join("steps.mark", "").alias("path"), F.col("steps.words").alias("words"))
    so_far = Window.partitionBy("conv_id").orderBy("level")

    def key(frame: Window) -> Column:
        halves = [F.coalesce(F.bit_xor(F.xxhash64(F.lit(seed), "level", "path")).over(frame), F.lit(0)) for seed in (1, 2)]
        return F.unhex(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in halves]))

    return cut.select(
        "conv_id", "level", key(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("top"),
        key(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("ends"), F.unhex("path").alias("path"), "words",
        F.lead("level").over(so_far).isNull().alias("last"))


class DoubleArray:
    """A trie in two arrays: the child of slot s by label c is slot ``base[s] + c``, if ``check`` there is s.

    Nodes are given by their parent's number and their label, parents first; node 0 is the root and has slot 0.
    """

    def __init__(self, parent: np.ndarray, label: np.ndarray) -> None:
        size = len(parent) + int(label.max(initial=0)) + 2
        used, slot, bases = np.zeros(size, bool), np.zeros(len(parent), np.int64), np.zeros(len(parent), np.int64)
        used[0] = True
        order = np.lexsort((label[1:], parent[1:])) + 1
        families = np.split(order, np.flatnonzero(np.diff(parent[order])) + 1) if len(order) else []
        alone = np.array([family[0] for family in families if len(family) == 1], np.int64)
        free = 1
        for family in sorted((f for f in families if len(f) > 1), key=len, reverse=True):
            while used[free]:
                free += 1
            at, offsets = free, label[family] - label[family[0]]
            while used[at] or used[(places := at + offsets)[places < len(used)]].any():
                at += 1
            if places[-1] + 1 >= len(used):
                used = np.append(used, np.zeros(places[-1] + len(used), bool))
            used[places], slot[family], bases[parent[family[0]]] = True, places, at - label[family[0]]
        used = np.append(used, np.zeros(len(alone), bool))
        slot[alone] = np.flatnonzero(~used)[:len(alone)]
        bases[parent[alone]] = slot[alone] - label[alone]
        self.base, self.check = np.zeros(len(used), np.int64), np.full(len(used), -1)
        self.base[slot], self.check[slot[1:]] = bases, slot[parent[1:]]

    def step(self, slots: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The children of slots by labels; all must exist."""
        children = self.base[slots] + labels
        assert (self.check[children] == slots).all()
        return children


def _trie(labels: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> DoubleArray:
    """The trie of sorted distinct paths, given as slices of ``labels``."""
    parents, names, nodes = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 1
    above, same = np.zeros(len(sizes), np.int64), np.arange(len(sizes)) > 0
    for depth in range(int(sizes.max())):
        paths = np.flatnonzero(sizes > depth)
        own = labels[starts[paths] + depth]
        # A path shares its node with the path before if that one is as long and they agree so far.
        same[paths] &= (sizes[paths - 1] > depth) & (labels[np.where(same[paths], starts[paths - 1] + depth, 0)] == own)
        new = ~same[paths]
        parents.append(above[paths][new])
        names.append(own[new])
        above[paths] = nodes + np.cumsum(new) - 1
        nodes += int(new.sum())
    return DoubleArray(np.concatenate(parents), np.concatenate(names))


def _shard(rows: pa.RecordBatch, level: int, segment: int, known: int, extended: bool) -> pa.RecordBatch:
    """Nodes of a shard of sorted paths.

    ``known`` is how many leading marks its first path shares with the path before, and ``extended``
    whether the path after begins with its last one.  Every node is new in one shard only, so the parts of
    a node that lies in several add up.
    """
    paths = rows.column("path").to_pylist()
    count, first, more_children, more_leaves, more_saved = (
        rows.column(c).to_numpy(zero_copy_only=False) for c in ("n", "conv_id", "n_children", "n_leaves", "saved_words"))
    sizes = np.array([len(p) // MARK for p in paths])
    starts = np.cumsum(sizes) - sizes
    _, labels = np.unique(np.frombuffer(b"".join(paths), f"S{MARK}"), return_inverse=True)
    labels, words = labels + 1, rows.column("words").flatten().to_numpy()
    trie = _trie(labels, starts, sizes)

    slots = len(trie.check)
    n, words_of, depth_of = np.zeros(slots, np.int64), np.zeros(slots, np.int64), np.full(slots, -1)
    least, new = np.full(slots, np.iinfo(np.int64).max), np.ones(slots, bool)
    example, edge = np.zeros(slots, np.int64), np.zeros(slots, bool)
    at, levels = np.zeros(len(paths), np.int64), []
    for depth in range(int(sizes.max())):
        going = np.flatnonzero(sizes > depth)
        at[going] = trie.step(at[going], labels[starts[going] + depth])
        np.add.at(n, at[going], count[going])
        np.minimum.at(least, at[going], first[going])
        words_of[at[going]], depth_of[at[going]], example[at[going]] = words[starts[going] + depth], depth, going
        levels.append(np.unique(at[going]))
        for end in (0, len(paths) - 1):
            if sizes[end] > depth:
                edge[at[end]] = True
        if depth < known:
            new[at[0]] = False

    children, leaves, saved = (np.zeros(slots, np.int64) for _ in range(3))
    nodes = np.concatenate(levels)
    np.add.at(children, trie.check[nodes], new[nodes])
    saved[nodes] = (n[nodes] - new[nodes]) * words_of[nodes]
    childless = (children[at] == 0) & (more_children == 0)
    childless[-1] &= not extended
    children[at] += more_children
    leaves[at] = childless + more_leaves
    saved[at] += more_saved
    for below in levels[:0:-1]:
        np.add.at(leaves, trie.check[below], leaves[below])
        np.add.at(saved, trie.check[below], saved[below])

    def key(slot: int) -> bytes:
        return hashlib.blake2b(paths[example[slot]][:MARK * (depth_of[slot] + 1)], digest_size=MARK).digest()

    shared = {slot: key(slot) for slot in np.flatnonzero(edge).tolist()}
    ends = dict(zip(at.tolist(), rows.column("ends").to_pylist()))
    above = trie.check[nodes]
    top = depth_of[nodes] == 0
    hangs = [paths[example[s]][:MARK] if level and d <= 1 else None for s, d in zip(nodes.tolist(), depth_of[nodes].tolist())]
    return pa.RecordBatch.from_pydict({
        "conv_id": least[nodes], "depth": level * segment + depth_of[nodes], "n_convs": n[nodes], "n_children": children[nodes],
        "n_leaves": leaves[nodes], "saved_words": saved[nodes],
        "parent_conv_id": pa.array(least[above], mask=top | edge[above]),
        "shared": pa.array([shared.get(s) for s in nodes.tolist()], pa.binary()),
        "parent": pa.array([None if t else shared.get(s) for s, t in zip(above.tolist(), top)], pa.binary()),
        "ends": pa.array([ends.get(s) for s in nodes.tolist()], pa.binary()), "hangs": pa.array(hangs, pa.binary())})


def _common(one: bytes, other: bytes) -> int:
    """How many leading marks two paths share."""
    n = 0
    while n < min(len(one), len(other)) and one[n:n + MARK] == other[n:n + MARK]:
        n += MARK
    return n // MARK


def _level_nodes(paths: DataFrame, level: int, segment: int) -> DataFrame:
    """Nodes of the tries of one level's distinct paths, those shared between shards added up."""
    ordered = materialize(paths.repartitionByRange("path").sortWithinPartitions("path").withColumn("part", F.spark_partition_id()))
    # Two paths a partition: what its first shard needs to know of the partition before, and its last one of the next.
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()
    previous = {b.part: bytes(a.last) for a, b in zip(edges, edges[1:])}
    following = {a.part: bytes(b.first) for a, b in zip(edges, edges[1:])}

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, b""
        for batch in (b for b in batches if b.num_rows):
            if held is None:
                before = previous.get(batch.column("part")[0].as_py(), b"")
            else:
                yield shard(held, before, batch.column("path")[0].as_py())
                before = held.column("path")[-1].as_py()
            held = batch
        if held is not None:
            yield shard(held, before, following.get(held.column("part")[0].as_py(), b""))

    def shard(batch: pa.RecordBatch, before: bytes, after: bytes) -> pa.RecordBatch:
        first, last = batch.column("path")[0].as_py(), batch.column("path")[-1].as_py()
        return _shard(batch, level, segment, _common(before, first), after.startswith(last))

    found = materialize(ordered.mapInArrow(shards, FOUND))
    parts = found.filter("shared IS NOT NULL").groupBy("shared").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_words")],
        F.min("parent_conv_id").alias("parent_conv_id"), F.max("parent").alias("parent"), F.max("ends").alias("ends"),
        F.max("hangs").alias("hangs"))
    parts = materialize(parts.select(*found.columns))
    copies = parts.select(F.col("shared").alias("parent"), F.col("conv_id").alias("of"),
                          F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy"))
    nodes = found.filter("shared IS NULL").union(parts).withColumn("copy", F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)).cast("int"))
    return nodes.join(copies, ["parent", "copy"], "left").withColumn("parent_conv_id", F.coalesce("of", "parent_conv_id"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, segment: int = SEGMENT) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of ``turns`` and where each conversation ends in it.

    ``conversations`` (``conv_id``) names conversations that count even without turns.  Returns the nodes
    (conv_id: the smallest that passes, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_words, ends)
    and the ends (conv_id, ends).  ``saved_words`` sums, over a node's subtree, the words of each node's last
    turn for every conversation but one.
    """
    segments = materialize(_segments(turns, conversations, segment))
    deepest = segments.agg(F.max("level")).first()[0] or 0
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends"]
    totals = ["n_children", "n_leaves", "saved_words"]
    found, hanging, below = [], None, None
    for level in range(deepest, -1, -1):
        paths = segments.filter(F.col("level") == level).groupBy("ends").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first(F.concat("top", "path")).alias("path"),
            F.first(F.concat(F.array(F.lit(0)), "words")).alias("words"))
        if below is None:
            paths = paths.select("*", *[F.lit(0).cast("bigint").alias(c) for c in totals])
        else:
            paths = paths.join(below, "ends", "left").fillna(0, totals)
        nodes = materialize(_level_nodes(paths, level, segment))
        if hanging is not None:
            tops = nodes.filter("ends IS NOT NULL").select(F.col("ends").alias("hangs"), F.col("conv_id").alias("top_id"))
            found.append(hanging.join(tops, "hangs").withColumn("parent_conv_id", F.col("top_id")).select(columns))
        if level:
            is_top = F.col("depth") == level * segment
            below = nodes.filter(is_top).select(F.col("hangs").alias("ends"), *totals)
            hanging = nodes.filter(~is_top & F.col("hangs").isNotNull())
            nodes = nodes.filter("hangs IS NULL")
        found.append(nodes.select(columns))
    return reduce(DataFrame.union, found), segments.filter("last").select("conv_id", "ends")


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids (``conv_id``) of each group (``ends``).

    Ids are sorted and joined into long strings over many tasks; only those are hashed in turn.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, ids = batch.column("ends").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [0, *(i for i in range(1, len(ids)) if groups[i] != groups[i - 1]), len(ids)]
            spans = [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_pydict({
                "ends": pa.array([groups[a] for a, _ in spans], pa.binary()), "first": pa.array([ids[a] for a, _ in spans], pa.int64()),
                "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in spans], pa.string())})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("ends").to_pylist(), batch.column("ids").to_pylist()):
                if key == group:
                    digest.update(b"," + ids.encode())
                    continue
                if group is not None:
                    done.append((group, digest.hexdigest()))
                group, digest = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                             ["ends", "ids_sha256"])
        if group is not None:
            yield pa.RecordBatch.from_pydict({"ends": pa.array([group], pa.binary()), "ids_sha256": [digest.hexdigest()]})

    order = ["ends", "conv_id"]
    strings = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(joined, "ends binary, first bigint, ids string"))
    return (strings.repartition("ends").sortWithinPartitions("ends", "first")
            .mapInArrow(hashed, "ends binary, ids_sha256 string"))
