"""Grouping of spelling variants by asymmetric chunks.

Words that differ by one inserted, deleted or replaced character are near.  To find them
without comparing all pairs, one word is cut into two halves, its chunks, and an edit leaves
one of them whole.  The other word gives the pieces of the same length that lie at the
chunk's place or one character beside it.  A chunk alone (a common ending, say) is shared by
very many words, so it is joined together with half of the rest, of which the edit leaves one
half whole too: three quarters of a word must agree before two words meet.  What meets is
verified by edit distance.

A variant's form is the near word that is most frequent, if it is frequent enough; forms
lead on to a root.  Null words are skipped.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize


def _pieces(word: Column, length: Column) -> list[Column]:
    """The word without one of its quarters, for each quarter, as if it had ``length`` characters."""
    cuts = [F.floor(length * i / 4).cast("int") for i in range(5)]
    return [F.xxhash64(length, F.lit(i), F.left(word, cuts[i]), F.right(word, length - cuts[i + 1])) for i in range(4)]


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of distinct ``word`` values of four characters or more, one edit apart.

    Further columns of ``words`` come along with ``near``.
    """
    length = F.length("word")
    chunks = words.select("word", F.explode(F.array(*_pieces(F.col("word"), length))).alias("piece"))
    grams = [piece for shift in (-1, 0, 1) for piece in _pieces(F.col("word"), length + shift)]
    others = words.withColumn("piece", F.explode(F.array(*grams))).withColumnRenamed("word", "near")
    apart = F.levenshtein("word", "near", 1) == 1
    return chunks.join(others, "piece").filter(apart).drop("piece").distinct()


def variants(occurrences: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """The form and root of every frequent word, from one row per occurrence (``word``).

    Words need ``least_length`` characters (four at least) and ``least_count`` occurrences.  A word's form is
    its near word with most occurrences (ties: the first in code-point order) if it has at least ``factor``
    times its own.  Returns word, form, root (the last form of a chain, or the word itself), n, n_near and form_n.
    """
    counted = materialize(occurrences.filter(F.length("word") >= max(least_length, 4)).groupBy("word")
                          .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))
    best = near_words(counted.withColumnRenamed("n", "near_n")).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= factor * F.col("n")
    found = materialize(counted.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n")))
    # Each step doubles the part of a chain that is followed; counts grow along it, so it is short.
    roots, longer = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while longer:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(further, "root", "left"))
        longer = not step.filter("next IS NOT NULL").isEmpty()
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
