"""Exact deduplication by sorting content.

Sampled splitters range-partition the normalised texts, each partition is sorted
(spilling to disk where needed), which places equal texts next to each other, and each
text is compared in full with its neighbour.  The sort key starts with a short beginning
and a hash of the text, so that splitters stay small, and ends with the document id, so
that a text with very many copies spreads over several partitions; the runs that touch a
partition's edge are then joined up.

Texts are equal when identical after lower-casing A-Z; null counts as empty.  Rows with a
null id take part but stay only if all their copies lack an id.  Of rows that repeat both
id and text, one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group sorted (doc_id, body) rows into runs of equal bodies, largest id first."""
    body, ids, first = None, [], True

    def run(edge: bool) -> pa.RecordBatch:
        n, digest = len(ids), hashlib.sha256(body.encode()).hexdigest()
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "keep_id": pa.array([ids[0]] * n, pa.int64()),
            "group_size": pa.array([n] * n, pa.int64()), "text_sha256": [digest] * n,
            "lead": [True] + [False] * (n - 1), "edge": [edge] * n})

    def packed(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(found).combine_chunks().to_batches()[0]

    found = []
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("body").to_pylist()):
            if text == body:
                ids.append(doc_id)
                continue
            if ids:
                found.append(run(first))
                first = False
                if len(found) >= 2_000:
                    yield packed(found)
                    found = []
            body, ids = text, [doc_id]
    if ids:
        found.append(run(True))
    if found:
        yield packed(found)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the group of equal texts it belongs to.

    Returns doc_id, keep_id (the group's largest id, whose row stays), group_size, kept
    and text_sha256 of the normalised text.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    keyed = rows.select(F.substring("body", 1, 16).alias("head"), F.xxhash64("body").alias("mark"), "body", "doc_id")
    ordered = (keyed.repartitionByRange("head", "mark", "doc_id")
               .sortWithinPartitions("head", "mark", "body", F.desc("doc_id")))
    found = materialize(ordered.select("doc_id", "body").mapInArrow(
        _runs, "doc_id bigint, keep_id bigint, group_size bigint, text_sha256 string, lead boolean, edge boolean"))
    # At most two runs of each partition touch its edge, so this side is small at any input size.
    across = found.filter("edge").groupBy("text_sha256").agg(
        F.max("keep_id").alias("whole_keep"), F.count("*").alias("whole_size"))
    keep = F.coalesce("whole_keep", "keep_id")
    return found.join(F.broadcast(across), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("lead") & F.col("doc_id").eqNullSafe(keep)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    def key(digest: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("string"), digest).alias("key")

    rows = docs.select(F.struct(*docs.columns).alias("row"), key(F.sha2(normalised(F.col("text")), 256)))
    kept = exact_groups(docs).filter("kept").select(key(F.col("text_sha256")))
    same = Window.partitionBy("key").orderBy(F.xxhash64("row"))
    return (rows.join(kept, "key", "left_semi").withColumn("copy", F.row_number().over(same))
            .filter("copy = 1").select("row.*"))
