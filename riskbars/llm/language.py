"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters, with word
edges) in order of frequency.  A document is compared by the out-of-place distance: how
far each of its own most frequent n-grams stands from its place in the profile, with the
profile's length for n-grams that it lacks.  The nearest profile wins.

Texts that are null or hold no letter are ``und`` with score 0, and so is everything when
no profile could be learned.  Labels, sources and ids never enter a prediction.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for every other character."""
    lower = (chr(i).lower() if chr(i).isalpha() else "\0" for i in range(sys.maxunicode + 1))
    return np.fromiter((ord(c[0]) for c in lower), np.int64, sys.maxunicode + 1)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as integers (21 bits a letter, 0 a word edge) and their counts."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    one = np.zeros(len(points) + 2, np.int64)
    one[1:-1] = _letters()[points]
    one = one[(one != 0) | np.append(True, one[:-1] != 0)]
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    return np.unique(np.concatenate([one[one != 0], two, three[one[1:-1] != 0]]), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, the most frequent first, ties by n-gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


class Profiles:
    """Ranked n-grams of several languages."""

    def __init__(self, ranked: dict[str, np.ndarray], size: int) -> None:
        self.languages, self.size = sorted(ranked), size
        self.grams = np.unique(np.concatenate([*ranked.values(), np.zeros(0, np.int64)]))
        self.places = np.full((len(self.grams) + 1, len(ranked)), 2 * size, np.int64)
        for k, language in enumerate(self.languages):
            self.places[np.searchsorted(self.grams, ranked[language]), k] = np.arange(len(ranked[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how much nearer it is than the second (0 to 1)."""
        own = _ranked(*ngrams(text), self.size)
        if not self.languages or not own.any():
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), max(len(self.grams) - 1, 0))
        places = self.places[np.where(self.grams[at] == own, at, len(self.grams))]
        distance = np.minimum(np.abs(places - np.arange(len(own))[:, None]), self.size).sum(0)
        best = int(distance.argmin())
        second = np.delete(distance, best).min(initial=self.size * len(own))
        return self.languages[best], float((second - distance[best]) / max(second, 1))


def fit_profiles(docs: DataFrame, per_language: int = 2_000, size: int = PROFILE_SIZE) -> Profiles:
    """Learn profiles from rows with ``doc_id``, ``text`` and ``lang``; rows lacking text or lang are skipped.

    About ``per_language`` documents of each language are used, chosen by a hash of their id.  The
    languages must be few enough for all their profiles to fit in a task.
    """
    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    share = labelled.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64(F.lit("profile"), "doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    # The shares are one row a language, far less than the profiles that every task holds later.
    schema = "lang string, gram bigint, n bigint"

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for k in range(0, len(texts), 500):
                    grams, counts = zip(*map(ngrams, texts[k:k + 500]))
                    gram, place = np.unique(np.concatenate(grams), return_inverse=True)
                    n = np.bincount(place, np.concatenate(counts), len(gram)).astype(np.int64)
                    yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    sample = labelled.join(F.broadcast(share), "lang").filter(drawn).select("lang", "text")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (sample.mapInPandas(counted, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size))
    rows = top.select("lang", "gram", "place").toPandas().sort_values(["lang", "place"])
    return Profiles({lang: own["gram"].to_numpy(np.int64) for lang, own in rows.groupby("lang")}, size)


def identify(text: Column | str, profiles: Profiles) -> Column:
    """Struct column with ``lang_pred`` and ``score`` for a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(text)
