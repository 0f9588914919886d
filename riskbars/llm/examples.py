"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, most: int = 10_000) -> DataFrame:
    """About ``most`` documents (``doc_id``, ``text``, the label) of those that ``labels`` covers.

    They are drawn by a hash of their id, before texts are touched, so only the drawn ids travel
    to the documents and no text is shuffled.  Rows without a label are skipped.
    """
    known = labels.select("doc_id", label).filter(F.col(label).isNotNull())
    share = most * 1_000_000 // max(known.count(), 1)
    drawn = known.filter(F.pmod(F.xxhash64(F.lit(label), "doc_id"), F.lit(1_000_000)) < share)
    return materialize(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
