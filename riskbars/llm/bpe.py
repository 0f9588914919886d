"""Byte-level BPE encoding and decoding with a published vocabulary.

A word's parts lie in a contiguous array beside the merge ranks of adjacent parts.
Encoding repeatedly takes the lowest rank (the leftmost of equals), deletes the
boundary it stands for and refreshes the two neighbouring ranks.  The arrays of many
distinct short words are the rows of one NumPy matrix, so each step merges in all of
them at once; a long word uses a heap instead of scans, which keeps it near linear.

Null texts encode as no tokens.  Ids outside the vocabulary decode to nothing.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_MERGE = np.iinfo(np.int32).max
#: Longest word in bytes whose parts are scanned for the lowest rank.
SHORT = 48


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for one vocabulary, read from a ``tokenizer.json`` document.

    It is sent to tasks as that document; a Python worker builds it once and keeps the words it has met.
    """

    def __init__(self, document: str, cached_words: int = 150_000) -> None:
        self.document = document
        spec = json.loads(document)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        characters = _byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.added.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.array([vocabulary[c] for c in characters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        self.cached_words = cached_words
        self.cache: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return codec_of, (self.document,)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts; ``NO_MERGE`` where they do not merge or one is missing."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NO_MERGE)

    def _merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` bytes together; ids come back as int32 bytes."""
        raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(-1, width)
        used = np.arange(width + 1) < np.fromiter(map(len, words), np.int64, len(words))[:, None]
        parts = np.full((len(words), width + 1), -1, np.int32)
        parts[:, :-1] = self.byte_ids[raw]
        parts[~used] = -1
        ranks = np.full((len(words), width + 1), NO_MERGE, np.int32)
        both = used[:, 1:]
        ranks[:, :-1][both] = self._ranks(parts[:, :-1][both], parts[:, 1:][both])
        done, row, columns = np.full_like(parts, -1), np.arange(len(words)), np.arange(width)
        while row.size:
            lines = np.arange(row.size)
            best = ranks.argmin(1)
            rank = ranks[lines, best]
            if (ended := rank == NO_MERGE).any():
                done[row[ended]] = parts[ended]
                row, parts, ranks, best, rank = (x[~ended] for x in (row, parts, ranks, best, rank))
                lines = np.arange(row.size)
            source = columns + (columns > best[:, None])
            parts[:, :-1] = np.take_along_axis(parts, source, 1)
            ranks[:, :-1] = np.take_along_axis(ranks, source, 1)
            parts[lines, best] = self.merged[rank]
            ranks[lines, best] = self._ranks(parts[lines, best], parts[lines, best + 1])
            inner = best > 0
            before = best[inner] - 1
            ranks[lines[inner], before] = self._ranks(parts[lines[inner], before], parts[lines[inner], before + 1])
        counts = (done >= 0).sum(1)
        return [ids[:n].tobytes() for ids, n in zip(done, counts.tolist())]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        """Merge rank by pair of parts, for words whose parts are merged one at a time."""
        return dict(zip(self.keys.tolist(), self.order.tolist()))

    def _merge_long(self, word: bytes) -> bytes:
        """Merge one long word with a heap of ranks over a doubly linked list of parts."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        heap = [(r, i) for i, r in enumerate(self._ranks(parts[:-1], parts[1:]).tolist()) if r != NO_MERGE]
        heapq.heapify(heap)
        parts, rank_of = parts.tolist(), self._rank_of
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j < 0 or rank_of.get(parts[i] << 32 | parts[j]) != rank:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := rank_of.get(parts[a] << 32 | parts[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Put the ids of words not met before into the cache."""
        ordered = sorted(words, key=len)
        for k in range(0, len(ordered), 10_000):
            some = ordered[k:k + 10_000]
            raw = [w.encode() for w in some]
            width = min(SHORT, max(map(len, raw)))
            self.cache.update(zip(some, self._merge_short([b if len(b) <= width else b"" for b in raw], width)))
            self.cache.update((w, self._merge_long(b)) for w, b in zip(some, raw) if len(b) > width)

    def _split(self, text: str) -> list[str]:
        """Words of a text, with added tokens kept whole."""
        if not any(token in text for token in self.added):
            return WORDS.findall(text)
        either = "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True))
        pieces = regex.split(f"({either})", text)
        return [w for k, piece in enumerate(pieces) for w in ([piece] if k % 2 else WORDS.findall(piece))]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.cache) > self.cached_words:
            self.cache = {}
        self.cache.update((t, np.int32(i).tobytes()) for t, i in self.added.items())
        split = [self._split(t) if t else [] for t in texts]
        self._learn(set().union(*split) - self.cache.keys())
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        known = ids[(ids >= 0) & (ids < len(self.tokens))].tolist()
        return b"".join(map(self.tokens.__getitem__, known)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec_of(document: str) -> BytePairCodec:
    """The codec of a ``tokenizer.json`` document, built once in each process."""
    return BytePairCodec(document)


def read_codec(path: str) -> BytePairCodec:
    """The codec of a ``tokenizer.json`` file that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return codec_of(file.read())


def _portions(texts: pa.Array, characters: int = 1 << 19) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``characters`` together, so that few texts and words are held as Python objects."""
    portion, held = [], 0
    for value in texts:
        text = value.as_py()
        portion.append(text)
        held += len(text or "")
        if held >= characters:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Column of token ids (``array<int>``) of a text column; null texts give an empty array."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for portion in _portions(texts):
                yield pa.array(codec.encode(portion), pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Column of texts of an ``array<int>`` column of token ids; null gives null."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if x is None else codec.decode(np.asarray(x)) for x in rows], dtype=object)

    return texts(ids)


def digest(text: Column | str, codec: BytePairCodec) -> Column:
    """Struct column that fixes a text's tokens without holding them.

    Its fields are n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the text that the ids decode to).  Null counts as empty.
    """
    def summary(ids: np.ndarray) -> tuple[int, str, str]:
        listed = ",".join(map(str, ids.tolist()))
        return len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, codec.decode(ids)))

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for portion in _portions(texts):
                columns = zip(*map(summary, codec.encode(portion)))
                yield pa.StructArray.from_arrays(map(pa.array, columns), ["n_tokens", "ids_sha256", "decoded_sha256"])

    return rows(text)
