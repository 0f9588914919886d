"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all their terms (words, and beginnings of
words); terms that are more frequent in toxic examples weigh more, by how sure that is.  The
nearest examples by cosine (in single precision) come from an inverted index cut into blocks of
examples: each common term keeps its largest weight in every block, so a block whose best possible
cosine is below the nearest found so far is never opened.  The neighbours vote by closeness, and a logistic
curve fitted to the examples' own leave-one-out votes turns the vote into a probability.  The
neighbours are returned as evidence.

A document with no known term, an empty one too, gets the rate of toxic examples without any,
drawn towards the rate of all examples where these are few.
Labels are read only from the examples given to ``fit``.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings of words that count as terms; they catch inflected and compound forms.
BEGINNINGS = (4, 6)
BLOCK = 64
#: Blocks opened first, to learn how near the nearest examples are at least.
FIRST_BLOCKS = 4
#: Terms in more than a twentieth of the examples, this many at most, are kept as matrices; all others as postings.
COMMON_TERMS = 1_500
#: Texts that are searched together.
TOGETHER = 256
REMEMBERED = 200_000


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, marked ``-``."""
    return [word, *(word[:k] + "-" for k in BEGINNINGS if len(word) > k)]


def terms(text: str | None) -> set[str]:
    """The words of a text in lower case and the beginnings of longer ones."""
    return {term for word in set(TERM.findall((text or "").lower())) for term in word_terms(word)}


class _TermNumbers(dict):
    """Place of each word met; three numbers a place say which terms the word has (-1: none).

    Terms that no example has get numbers of their own, beyond those of the known terms.
    """

    def __init__(self, known: dict[str, int]) -> None:
        super().__init__()
        self.known, self.others, self.numbers = known, {}, array("q")

    def __missing__(self, word: str) -> int:
        place, known, others, size = len(self), self.known, self.others, len(self.known)
        own = [known.get(word, size + 2 * place)]
        for k in BEGINNINGS:
            if len(word) > k:
                term = word[:k] + "-"
                own.append(known[term] if term in known else size + 2 * others.setdefault(term, len(others)) + 1)
            else:
                own.append(-1)
        self.numbers.extend(own)
        self[word] = place
        return place


class TermWeights:
    """Weighs the terms of texts.

    The numbers of the terms of each word met are kept, for about ``REMEMBERED`` words at a time.
    """

    def __init__(self, number: dict[str, int], value: np.ndarray, unseen: float) -> None:
        self.number, self.value, self.unseen = number, value, unseen
        self.words = _TermNumbers(number)

    def __getstate__(self) -> tuple:
        return self.number, self.value, self.unseen

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def __call__(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Numbers of the known terms of each text, ascending, and their weights.

        The vector of all terms has length one; terms that no example has count ``unseen`` each.
        """
        if len(self.words) > REMEMBERED:
            self.words = _TermNumbers(self.number)
        counts = [Counter(TERM.findall((text or "").lower())) for text in texts]
        places = np.fromiter(map(self.words.__getitem__, chain.from_iterable(counts)), np.int64)
        if not len(places):
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(texts)
        at = np.frombuffer(self.words.numbers, np.int64).reshape(-1, 1 + len(BEGINNINGS))[places]
        text = np.repeat(np.arange(len(texts)), [len(c) for c in counts])
        times = np.fromiter(chain.from_iterable(c.values() for c in counts), float, len(places))
        real = at >= 0
        keys, times = ((text[:, None] << 32) + at)[real], np.broadcast_to(times[:, None], at.shape)[real]
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        text, at = keys[first] >> 32, keys[first] & 0xFFFFFFFF
        weights, seen = 1 + np.log(np.add.reduceat(times[order], first)), at < len(self.value)
        weights[seen] *= self.value[at[seen]]
        weights[~seen] *= self.unseen
        weights /= np.maximum(np.sqrt(np.bincount(text, weights * weights, len(texts))), 1e-12)[text]
        at, weights, bounds = at[seen], weights[seen], np.searchsorted(text[seen], np.arange(len(texts) + 1)).tolist()
        return [(at[i:j], weights[i:j]) for i, j in zip(bounds, bounds[1:])]


def _places(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the given slices, one slice after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class BlockMaxIndex:
    """Search for the examples of largest cosine among all."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> None:
        self.size, self.blocks = len(vectors), -(-len(vectors) // BLOCK)
        rows = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(at) for at, _ in vectors])
        at, weights = (np.concatenate([*x, np.zeros(0, x[0].dtype)]) for x in zip(*vectors))
        n = np.bincount(at, minlength=n_terms)
        common = np.argsort(-n, kind="stable")[:COMMON_TERMS]
        common = common[n[common] * 20 > self.size]
        #: Place of a term among the common ones, or -1.
        self.place = np.full(n_terms, -1, np.int32)
        self.place[common] = np.arange(len(common))
        place = self.place[at]
        dense = place >= 0
        #: Weights of common terms by block, term and example, and the largest by term and block.
        self.common = np.zeros((self.blocks, len(common), BLOCK), np.float32)
        self.common[rows[dense] // BLOCK, place[dense], rows[dense] % BLOCK] = weights[dense]
        self.best = np.ascontiguousarray(self.common.max(2).T)
        at, rows, weights = at[~dense], rows[~dense], weights[~dense]
        order = np.argsort(at, kind="stable")
        #: Postings of any other term t: positions bounds[t] to bounds[t + 1].
        self.rows, self.weights = rows[order].astype(np.min_scalar_type(self.size)), weights[order].astype(np.float32)
        self.bounds = np.searchsorted(at[order], np.arange(n_terms + 1))

    def __getstate__(self) -> dict:
        """The matrices travel to the tasks without their zeros."""
        filled = np.flatnonzero(self.common)
        sparse = self.common.shape, filled.astype(np.min_scalar_type(self.common.size)), self.common.ravel()[filled]
        return {name: x for name, x in vars(self).items() if name != "best"} | {"common": sparse}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        shape, filled, weights = state["common"]
        self.common = np.zeros(shape, np.float32)
        self.common.ravel()[filled] = weights
        self.best = np.ascontiguousarray(self.common.max(2).T)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest positive cosine and the cosines; ties go to the smaller number."""
        return self.nearest_to_all([(at, weights)], k, [but])[0]

    def nearest_to_all(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int,
                       but: list[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for several vectors at once."""
        own = np.zeros((len(vectors), self.best.shape[0]), np.float32)
        scores = np.zeros((len(vectors), self.blocks, BLOCK), np.float32)
        flat = scores.reshape(len(vectors), -1)
        for i, (at, weights) in enumerate(vectors):
            place = self.place[at]
            own[i, place[place >= 0]] = weights[place >= 0]
            at, weights = at[place < 0], weights[place < 0]
            starts, ends = self.bounds[at], self.bounds[at + 1]
            places = _places(starts, ends)
            flat[i] = np.bincount(self.rows[places], self.weights[places] * np.repeat(weights, ends - starts), flat.shape[1])
            if but and but[i] >= 0:
                flat[i, but[i]] = -np.inf
        bound = own @ self.best + scores.max(2)
        opened = np.zeros(bound.shape, bool)
        first = np.argsort(-bound, 1, kind="stable")[:, :FIRST_BLOCKS]
        np.put_along_axis(opened, first, True, 1)
        self._open(own, scores, opened)
        seen = np.take_along_axis(scores, first[:, :, None], 1).reshape(len(vectors), -1)
        least = np.maximum(np.partition(seen, -k, 1)[:, -k], 0) if seen.shape[1] >= k else np.zeros(len(vectors))
        rest = ~opened & (bound > 0) & (bound >= least[:, None] - 1e-5)
        self._open(own, scores, rest)
        scores[~(opened | rest)] = 0
        found = []
        for row, enough in zip(flat, least):
            # At least k examples reach ``enough``, so the nearest are among those that do.
            rows = np.flatnonzero(row >= max(enough - 1e-5, 5e-7))
            near = row[rows].round(6)
            order = np.lexsort((rows, -near))[:k]
            found.append((rows[order], near[order].astype(float)))
        return found

    def _open(self, own: np.ndarray, scores: np.ndarray, wanted: np.ndarray) -> None:
        """Add what the common terms give to the scores of the wanted blocks."""
        for block in np.flatnonzero(wanted.any(0)).tolist():
            texts = np.flatnonzero(wanted[:, block])
            scores[texts, block] += own[texts] @ self.common[block]


class NearestExamples:
    """Labelled examples with their index and the calibration of their votes."""

    def __init__(self, ids: list[int], labels: list[int], vectors: list, weigh: TermWeights, neighbours: int) -> None:
        # Examples with the same leading term side by side give blocks with few, high maxima.
        lead = [int(at[w.argmax()]) if len(at) else len(weigh.value) for at, w in vectors]
        order = sorted(range(len(ids)), key=lambda i: (lead[i], ids[i]))
        self.ids, self.labels = np.array(ids, np.int64)[order], np.array(labels, float)[order]
        vectors = [vectors[i] for i in order]
        self.weigh, self.k = weigh, neighbours
        self.index = BlockMaxIndex(vectors, len(weigh.value)) if vectors else None
        bare = np.array([not len(at) for at, _ in vectors], bool)
        rate = (self.labels.sum() + 1) / (len(ids) + 2)
        self.bare = float((self.labels[bare].sum() + 2 * rate) / (bare.sum() + 2))
        self.curve = (0.0, 0.0)
        known = np.flatnonzero(~bare)
        own = [self._vote(*found) for i in range(0, len(known), TOGETHER) for found in self.index.nearest_to_all(
            [vectors[j] for j in known[i:i + TOGETHER]], neighbours, known[i:i + TOGETHER].tolist())]
        if own:
            self.curve = _logistic(np.array(own), self.labels[known])

    def _vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic neighbours, each counting by the inverse of its distance; one half if there are none."""
        weights = 1 / (1.05 - scores)
        return float((weights @ self.labels[rows] + 0.05) / (weights.sum() + 0.1))

    def score(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """Probability that each text is toxic, and its nearest examples."""
        vectors = self.weigh(texts)
        known = [i for i, (at, _) in enumerate(vectors) if len(at)]
        scored: list[tuple[float, list[dict]]] = [(self.bare, [])] * len(texts)
        slope, shift = self.curve
        for i, (rows, scores) in zip(known, self.index.nearest_to_all([vectors[i] for i in known], self.k) if known else []):
            evidence = [{"doc_id": int(self.ids[r]), "cosine": float(s), "toxic": int(self.labels[r])}
                        for r, s in zip(rows, scores)]
            scored[i] = float(1 / (1 + np.exp(-(slope * self._vote(rows, scores) + shift)))), evidence
        return scored


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a slightly damped logistic curve of y over x."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (y - p) - 0.05 * beta)
    return float(beta[0]), float(beta[1])


def term_values(n: np.ndarray, toxic: np.ndarray, examples: int, toxic_examples: int) -> np.ndarray:
    """Weights of terms that ``n`` examples have, ``toxic`` of them toxic ones.

    The inverse document frequency, raised for terms that lean toxic by the root of the likelihood ratio.
    """
    rate = toxic_examples / max(examples, 1)

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    ratio = 2 * (part(toxic, n * rate) + part(n - toxic, n * (1 - rate)))
    return np.log((examples + 1) / n) * (1 + np.sqrt(np.where(toxic > n * rate, np.maximum(ratio, 0), 0)))


def fit(examples: DataFrame, neighbours: int = 15) -> NearestExamples:
    """Index labelled examples (``doc_id``, ``text``, ``toxic``), all of which are held on the driver as vectors.

    Rows without a label are skipped.
    """
    drawn = examples.filter("toxic IS NOT NULL")

    @F.pandas_udf("array<string>")
    def own_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list(terms(t)) for t in texts], dtype=object)

    n, toxic = drawn.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    found = (drawn.select("toxic", F.explode(own_terms("text")).alias("term")).groupBy("term")
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toArrow().sort_by("term"))
    number = {term: i for i, term in enumerate(found["term"].to_pylist())}
    value = term_values(found["n"].to_numpy().astype(float), found["toxic"].to_numpy().astype(float), n, toxic)
    weigh = TermWeights(number, value, float(np.log(n + 1)))

    @F.pandas_udf("at array<int>, weights array<double>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([v for i in range(0, len(texts), TOGETHER) for v in weigh(texts[i:i + TOGETHER].tolist())],
                            columns=["at", "weights"])

    rows = drawn.select("doc_id", "toxic", vector("text").alias("v")).select("doc_id", "toxic", "v.*").toArrow()
    vectors = [(at.values.to_numpy().astype(np.int64), weights.values.to_numpy())
               for at, weights in zip(rows["at"], rows["weights"])]
    return NearestExamples(rows["doc_id"].to_pylist(), rows["toxic"].to_pylist(), vectors, weigh, neighbours)


def score(text: Column | str, examples: NearestExamples) -> Column:
    """Struct column with ``score`` and ``evidence`` (doc_id, cosine and label of the neighbours)."""
    @F.pandas_udf("score double, evidence array<struct<doc_id: bigint, cosine: double, toxic: int>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([found for i in range(0, len(texts), TOGETHER) for found in examples.score(texts[i:i + TOGETHER].tolist())],
                               columns=["score", "evidence"])

    return scored(text)
