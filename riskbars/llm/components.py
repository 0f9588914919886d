"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize

#: How many tasks the links of one node are spread over.
SPREAD = 64
#: A task joins about this many links at once.
PORTION = 250_000


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (a, b) of each node to the smallest one that it reaches over the links of its portion."""
    held = []
    for links in chain(batches, [None]):
        if links is not None:
            held.append(links)
        if held and (links is None or sum(map(len, held)) >= 2 * PORTION):
            portion, held = pd.concat(held), []
            nodes, ends = np.unique(portion[["a", "b"]].to_numpy(), return_inverse=True)
            one, other = ends.reshape(-1, 2).T
            low, before = np.arange(len(nodes)), None
            while not np.array_equal(low, before):
                before, least = low.copy(), np.minimum(low[one], low[other])
                for end in (low[one], low[other], one, other):
                    np.minimum.at(low, end, least)
                low = low[low]
            yield pd.DataFrame({"a": nodes, "b": nodes[low]})[low != np.arange(len(nodes))]


def _with_lowest(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``low``, the smallest b of each a.

    The links of a node are dealt into portions; the node's portions, not its links, meet to find the smallest.
    """
    dealt = links.withColumn("portion", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    portions = dealt.groupBy("a", "portion").agg(F.min("b").alias("least"))
    lowest = portions.groupBy("a").agg(F.min("least").alias("low"))
    return dealt.join(portions.join(lowest, "a").drop("least"), ["a", "portion"]).drop("portion")


def connected(links: DataFrame) -> DataFrame:
    """Map every node that occurs in ``links`` (a, b) to the smallest node it can reach.

    Returns (node, root).  Each task first joins a portion of the links, which settles it if there are few.
    Otherwise, rounds of large-star and small-star steps turn each component
    into a star around its smallest node in a logarithmic number of rounds; only minima
    are gathered per node, never its list of neighbours.  Each round is written to the
    shared checkpoint folder.  Links that are null on either side, or join a node to
    itself, are ignored.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a IS NOT NULL AND b IS NOT NULL AND a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        few = state[0] <= PORTION
        if before is None or few:
            edges = materialize(edges.coalesce(-(-state[0] // PORTION) or 1).mapInPandas(_stars, edges.schema))
        if few or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        large = _with_lowest(edges.union(edges.select("b", "a"))).filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        small = _with_lowest(large)
        edges = materialize(small.select("a", F.col("low").alias("b"))
                            .union(small.filter("b > low").select("b", "low")).distinct())
