"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample: each node's vectors are split by k-means until few
are left, and every vector of the table belongs to one leaf.  A query walks the tree best bin
first: a priority queue holds nodes by the largest inner product that their ball can hold, and
the best is opened next until enough leaves are found.  How many are enough is calibrated: the
number of leaves is widened until sample queries find the wanted share of their true neighbours.
A query whose leaves hold too few vectors for all its neighbours goes on to further ones.
Each query also knows how near the sample's vectors in its leaves are; the nearest of all vectors there
are at least as near, so leaves return nothing farther.

Vectors that are equal are searched once and carry their smallest ids, as many as could be
among the neighbours.  The vectors and the queries of a busy leaf are both cut into blocks, so
no task holds a whole leaf.

Vectors that are null, zero, of another length than most, or hold null or non-finite
components take no part.  Rows that repeat an id and a vector count as one candidate each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize

BRANCHES = 8
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows that take part in a search."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(x.isNotNull() & finite & F.exists(x, lambda v: v != 0)))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


@dataclass
class Node:
    """A ball around ``centre``; a leaf has a number, other nodes have children."""

    centre: np.ndarray
    radius: float
    leaf: int = -1
    children: list[Node] = field(default_factory=list)


class KMeansTree:
    """Hierarchical k-means over a sample."""

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 3) -> None:
        self.rng, self.leaf_size, self.leaves = np.random.default_rng(seed), leaf_size, 0
        self.root = self._grow(sample)

    def _grow(self, x: np.ndarray) -> Node:
        centre = x.mean(0)
        node = Node(centre, float(np.sqrt(((x - centre) ** 2).sum(1).max())))
        centres = np.unique(x[self.rng.permutation(len(x))[:BRANCHES]], axis=0)
        if len(x) > self.leaf_size and len(centres) > 1:
            for _ in range(8):
                near = self._nearest(x, centres)
                centres = np.stack([x[near == k].mean(0) if (near == k).any() else c for k, c in enumerate(centres)])
            near = self._nearest(x, centres)
            groups = [x[near == k] for k in range(len(centres)) if (near == k).any()]
            if len(groups) > 1:
                node.children = [self._grow(g) for g in groups]
                return node
        node.leaf, self.leaves = self.leaves, self.leaves + 1
        return node

    @staticmethod
    def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)

    def assign(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree by nearest centre."""
        leaf, open_ = np.zeros(len(x), np.int64), [(self.root, np.arange(len(x)))]
        while open_:
            node, rows = open_.pop()
            if node.leaf >= 0:
                leaf[rows] = node.leaf
            elif len(rows):
                near = self._nearest(x[rows], np.stack([c.centre for c in node.children]))
                open_ += [(c, rows[near == k]) for k, c in enumerate(node.children)]
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves for a query, best bin first."""
        length, count = float(np.sqrt(query @ query)), 0
        queue = [(0.0, 0, self.root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if node.leaf >= 0:
                yield node.leaf
            for child in node.children:
                count += 1
                # Half the radius: the bound of a whole ball is so loose in many dimensions that it hides the order.
                heapq.heappush(queue, (-float(query @ child.centre) - 0.5 * length * child.radius, count, child))

    def calibrate(self, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
        """Fewest leaves with which sample queries find the share ``recall`` of their ``k`` neighbours, on average."""
        leaf = self.assign(sample)
        needed = []
        for q in sample[self.rng.permutation(len(sample))[:queries]]:
            order = {n: i for i, n in enumerate(self.visit(q))}
            needed += [order[n] + 1 for n in leaf[np.argsort(-(sample @ q), kind="stable")[1:k + 1]].tolist()]
        return int(np.quantile(needed, recall, method="higher")) if needed else self.leaves


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query of a block, the ``k`` + 1 nearest vectors of a block that reach the query's bound."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "ids": [], "score": []})
    q, x = np.stack(queries["target"]), np.stack(vectors["vector"])
    bound, ids = queries["bound"].to_numpy(), vectors["ids"].to_numpy()
    row, column = np.nonzero(q @ x.T >= (bound - 1e-9 * np.maximum(1.0, np.abs(bound)))[:, None])
    score = np.concatenate([(q[row[i:i + 10_000]] * x[column[i:i + 10_000]]).sum(1) for i in range(0, len(row), 10_000)] or [[]])
    order = np.lexsort((np.array([i[0] for i in ids])[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    near = np.arange(len(row)) - np.searchsorted(row, row) <= k
    return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[row[near]], "ids": ids[column[near]], "score": score[near]})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, sample_values: int = 1_000_000,
            leaf_vectors: int = 4096) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` (``id``, ``vector``, see ``usable``) for those where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; ties
    go to the smaller id, and a query is never its own neighbour.  The tree is fitted on distinct vectors
    that hold about ``sample_values`` numbers, and has about 64 leaves or one for ``leaf_vectors`` vectors.
    """
    same = Window.partitionBy("vector").orderBy("id")
    distinct = materialize(vectors.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
                           .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    count, length = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    most = max(1, sample_values // length)
    drawn = distinct.filter(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < most * 1_000_000 // count)
    sample = np.array([r[0] for r in drawn.select("vector").orderBy("vector").collect()] or [distinct.first()["vector"]])
    tree = KMeansTree(sample, max(BRANCHES, 2 * len(sample) // max(64, count // leaf_vectors)))
    visits, sample_leaf = tree.calibrate(sample, k, recall), tree.assign(sample)

    @F.pandas_udf("bigint")
    def leaf_of(rows: pd.Series) -> pd.Series:
        return pd.Series(tree.assign(np.stack(rows)) if len(rows) else [], dtype=np.int64)

    held = materialize(distinct.select("vector", "ids", leaf_of("vector").alias("leaf")))
    # One number a leaf, and the tree has no more leaves than the sample has vectors.
    sizes = {r["leaf"]: r["n"] for r in held.groupBy("leaf").agg(F.sum(F.size(F.array_distinct("ids"))).alias("n")).collect()}

    def leaves_for(query: np.ndarray) -> list[int]:
        leaves, candidates = [], 0
        for leaf in tree.visit(query):
            # The query itself may be among the candidates.
            if len(leaves) >= visits and candidates > k:
                break
            leaves.append(leaf)
            candidates += sizes.get(leaf, 0)
        return leaves

    @F.pandas_udf("leaves array<bigint>, bound double")
    def search(rows: pd.Series) -> pd.DataFrame:
        leaves = [leaves_for(q) for q in rows]
        bounds = np.full(len(rows), -np.inf)
        for i, (q, own) in enumerate(zip(rows, leaves)):
            near = sample[np.isin(sample_leaf, own)] @ q
            # The query itself may be in the sample, so the one after the k nearest is the bound.
            bounds[i] = np.partition(near, -k - 1)[-k - 1] if len(near) > k else -np.inf
        return pd.DataFrame({"leaves": leaves, "bound": bounds})

    asked = materialize(vectors.filter(is_query)
                        .select(F.col("id").alias("query_id"), F.col("vector").alias("target"), search("vector").alias("found"))
                        .select("query_id", "target", "found.bound", F.explode("found.leaves").alias("leaf")))

    def parts(rows: DataFrame, size: int, name: str) -> DataFrame:
        # One row a leaf, and the tree has no more leaves than the sample has vectors.
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    blocks = F.broadcast(parts(held, BLOCK_VECTORS, "rows").join(parts(asked, BLOCK_QUERIES, "columns"), "leaf"))
    row, column = F.pmod(F.xxhash64("vector"), F.col("rows")), F.pmod(F.xxhash64("query_id"), F.col("columns"))
    held = held.join(blocks, "leaf").select("leaf", "vector", "ids", row.cast("int").alias("row"),
                                            F.explode(F.expr("sequence(0, columns - 1)")).alias("column"))
    asked = asked.join(blocks, "leaf").select("leaf", "target", "bound", "query_id", column.cast("int").alias("column"),
                                              F.explode(F.expr("sequence(0, rows - 1)")).alias("row"))
    key = ["leaf", "row", "column"]
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(
        lambda queries, rows: _best(queries, rows, k), "query_id bigint, ids array<bigint>, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
