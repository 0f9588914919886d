"""Secret scanning by assignment-aware lexing.

Three patterns find plain secrets anywhere: values behind a telling name, cloud access keys
and long hexadecimal strings.  On top, lines that look like source code or configuration are
lexed into name and value pairs, of any length, with type annotations and subscripts.  A value is
a string literal, a bare configuration value or another name; names that stand for a literal are
followed to it, through several assignments if need be, wherever in the text they are assigned.  A bare value that could be a name, but is assigned nowhere in the text
and ends its line, is a configuration value.  A literal is scored by how sensitive the names it reaches are and by
how random it looks, and reported as ``literal`` when the score is high enough and no plain
pattern covers it already.

Spans count code points, their ends are exclusive, and null texts have none.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: A name, which may be a subscript and have a type, an assignment sign and a quoted literal, a name or a bare value.
#: What is read once is never given back, so long lines take linear time.
PAIR = re.compile(r"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*+)(?:["']?[ \t]*+\])?["']?[ \t]*+"""
                  r"""(?::[ \t]*+[A-Za-z_][\w.]*+(?:\[[\w., \t|\[]*+\]++)?[ \t]*+(?==[^=]))?"""
                  r"""(?::=|=>|=(?!=)|:(?!:))[ \t]*+"""
                  r"""(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|([^\s"',;(){}\[\]]++))""")
NAME = re.compile(r"[A-Za-z_$][\w.$]*\Z")
#: What follows the last value of a line: nothing, or a comment.
LINE_END = re.compile(r"[ \t]*+(?:[\r\n]|\Z|(?<=[ \t])#)")
PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How strongly a part of a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
             "credential": 0.9, "credentials": 0.9, "auth": 0.6, "private": 0.6, "key": 0.5, "signature": 0.5, "salt": 0.5,
             "mnemonic": 0.8}
#: Parts of names whose values may be several words.
PHRASES = {"passphrase", "mnemonic"}


def sensitivity(name: str) -> float:
    """0 to 1: the most telling part of a name, or the sum of two that belong together (access key)."""
    scores = sorted((SENSITIVE.get(p.lower(), 0.0) for p in PARTS.findall(name)), reverse=True)
    return min(1.0, sum(scores[:2]))


def randomness(value: str) -> float:
    """0 to 1: how varied the characters of a value are, raised by mixed kinds of characters."""
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (0.4 + 0.2 * min(kinds, 3))


def assigned_literals(text: str, threshold: float = 0.6) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, through constants too."""
    literals: dict[str, tuple[int, int]] = {}
    onward: dict[str, str] = {}
    named: list[tuple[str, tuple[int, int] | str]] = []
    pairs = list(PAIR.finditer(text))
    names = {pair[1] for pair in pairs}
    for pair in pairs:
        name, group = pair[1], next(g for g in (2, 3, 4) if pair[g])
        value, span = pair[group], pair.span(group)
        if group == 4 and NAME.match(value) and not (value := value.rstrip(".")).isdigit():
            if value in literals:
                span = literals[value]
            elif value in names:
                # Its own assignment follows.
                onward.setdefault(name, value)
                named.append((name, value))
                continue
            elif not LINE_END.match(text, span[1]):
                continue
        literals[name] = span
        named.append((name, span))

    best: dict[tuple[int, int], float] = {}
    for name, target in named:
        if isinstance(target, str):
            trail = {}
            while target not in literals and target in onward and target not in trail:
                trail[target] = None
                target = onward[target]
            span = literals.get(target)
            for passed in trail:
                del onward[passed]
                if span:
                    literals[passed] = span
            if not span:
                continue
        else:
            span = target
        score = sensitivity(name)
        if " " in text[span[0]:span[1]] and not PHRASES & {p.lower() for p in PARTS.findall(name)}:
            score = 0.0
        best[span] = max(best.get(span, 0.0), score)
    return [(a, b) for (a, b), score in best.items()
            if score > 0 and b - a >= 6 and math.sqrt(score * randomness(text[a:b])) >= threshold]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text, by start, then kind."""
    if not text:
        return []
    found = [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        plain = sorted((start, end) for _, start, end in found)
        starts, reach = [start for start, _ in plain], [0, *accumulate((end for _, end in plain), max)]
        found += [("literal", a, b) for a, b in assigned_literals(text) if reach[bisect_left(starts, b)] <= a]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(text: Column | str) -> Column:
    """Column of secrets, ``array<struct<kind, start, end>>``, of a text column."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return spans(text)
