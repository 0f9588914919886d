"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few plain measures.  Each measure is cut into bins, and boosting
cycles through the measures: a shallow tree over one measure's bins takes a small step
towards what the model still misses, and its leaf values are added to that measure's table.
The most useful pairs of measures then get two-way tables in the same manner.  A score is the
logistic function of the sum of table entries, so every score can be read off as additions.

Null texts count as empty.  With no labelled rows, every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("characters", "word_length", "distinct_words", "repeated_neighbours", "upper", "digits", "marks", "symbols",
            "breaks", "distinct_lines", "word_end_marks", "non_ascii")
BINS, COARSE = 48, 8


def _share(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256)
    for low, high in ranges:
        table[low:high + 1] = 1
    return table


#: Bytes of: upper-case letters, digits, sentence marks, other ASCII symbols, line breaks, other characters.
CLASSES = np.stack([_share((65, 90)), _share((48, 57)), _share((33, 34), (39, 41), (44, 46), (58, 59), (63, 63)),
                    _share((35, 38), (42, 43), (47, 47), (60, 62), (64, 64), (91, 96), (123, 126)), _share((10, 10)),
                    _share((128, 255))], 1)


def measures(text: str | None) -> list[float]:
    """The measures of a text, in the order of ``MEASURES``."""
    data = (text or "").encode()
    n = max(len(data), 1)
    upper, digits, marks, symbols, breaks, other = (np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASSES / n).tolist()
    words, lines = data.split(), data.split(b"\n")
    w = max(len(words), 1)
    ends = sum(len(x) for x in re.findall(rb"[!-/:-@\[-`{-~]+(?=\s|\Z)", data)) / w
    return [float(np.log1p(len(data))), sum(map(len, words)) / w, len(set(words)) / w ** 0.9, sum(map(eq, words, words[1:])) / w,
            upper, digits, marks, symbols, breaks, len(set(lines)) / len(lines), ends, other]


def measured(text: Column | str) -> Column:
    """Struct column of the measures of a text column."""
    @F.pandas_udf(", ".join(f"{m} double" for m in MEASURES))
    def rows(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures(t) for t in texts], columns=list(MEASURES))

    return rows(text)


def _step(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree of ``depth`` over ordered bins, given sums of gradients and of weights."""
    g, h = gradient.cumsum(), weight.cumsum()
    value = np.full(len(g), g[-1] / (h[-1] + 1))
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
        cut = int(gain.argmax()) + 1
        value = np.append(_step(gradient[:cut], weight[:cut], depth - 1), _step(gradient[cut:], weight[cut:], depth - 1))
    return value


def _step_pair(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of a tree that splits on one measure, then on the other, and how much it explains."""
    best = (np.zeros_like(gradient), -1.0)
    for turned in (False, True):
        g, h = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            value = np.empty_like(g)
            for side in (slice(0, cut), slice(cut, None)):
                value[side] = _step(g[side].sum(0), h[side].sum(0), 1)
            gain = float((value * g).sum())
            if gain > best[1]:
                best = (value.T if turned else value, gain)
    return best


class AdditiveModel:
    """Lookup tables of single measures and of pairs, learned by cyclic boosting."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 200, pairs: int = 4, rate: float = 0.1) -> None:
        columns = range(x.shape[1])
        share = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(x[:, j], share)) if len(x) else np.zeros(0) for j in columns]
        self.coarse = [e[np.linspace(0, len(e) - 1, min(COARSE - 1, len(e))).astype(int)] if len(e) else e for e in self.edges]
        mean = (y.sum() + 0.5) / (len(y) + 1)
        self.base = float(np.log(mean / (1 - mean)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        if not len(x):
            return
        total, bins = np.full(len(y), self.base), self._bins(x, self.edges)

        def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

        for _ in range(rounds):
            for j, table in enumerate(self.tables):
                step = rate * _step(*sums(bins[j], len(table)), 2)
                table += step
                total += step[bins[j]]
        coarse = self._bins(x, self.coarse)
        grids = {}
        for i, j in combinations(columns, 2):
            shape = len(self.coarse[i]) + 1, len(self.coarse[j]) + 1
            cells = coarse[i] * shape[1] + coarse[j]
            gain = _step_pair(*(s.reshape(shape) for s in sums(cells, shape[0] * shape[1])))[1]
            grids[i, j] = (gain, cells, shape)
        self.pairs = sorted(grids, key=lambda p: (-grids[p][0], p))[:pairs]
        self.pair_tables = [np.zeros(grids[p][2]) for p in self.pairs]
        for _ in range(rounds // 4):
            for p, table in zip(self.pairs, self.pair_tables):
                _, cells, shape = grids[p]
                step = rate * _step_pair(*(s.reshape(shape) for s in sums(cells, table.size)))[0]
                table += step
                total += step.ravel()[cells]

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of measures."""
        bins, coarse = self._bins(x, self.edges), self._bins(x, self.coarse)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins))
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total = total + table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def fit(examples: DataFrame) -> AdditiveModel:
    """Learn from ``doc_id``, ``text`` and ``quality``; rows without a label are skipped.

    The measures of all examples are held on the driver.
    """
    rows = (examples.filter("quality IS NOT NULL").select("doc_id", "quality", measured("text").alias("m"))
            .select("doc_id", "quality", "m.*").toPandas().sort_values("doc_id"))
    return AdditiveModel(rows[list(MEASURES)].to_numpy(float), rows["quality"].to_numpy(float))


def score(text: Column | str, model: AdditiveModel) -> Column:
    """Column of scores (0 to 1) of a text column."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.predict(np.array([measures(t) for t in texts], float).reshape(-1, len(MEASURES))))

    return scored(text)
