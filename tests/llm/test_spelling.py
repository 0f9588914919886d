"""Spelling variants against comparing all pairs of words."""

from collections import Counter

import numpy as np

from riskbars.llm import spelling


def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


def test_variants(spark):
    rng, words = np.random.default_rng(7), Counter({"abcdefg": 625, "abcdefgh": 125, "abcdefghi": 25, "abcdefghij": 5, "short": 90, "rare word": 4})
    for n in range(300):
        letters = [*rng.choice(list("abé"), rng.integers(5, 9))]
        words["".join(letters)] += int(rng.choice([1, 5, 30, 200]))
    table = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)] + [(None,)] * 9, "word string")
    counts = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    expected, forms = {}, {}
    for word, n in counts.items():
        near = sorted((v for v in counts if one_edit_apart(word, v)), key=lambda v: (-counts[v], v))
        if near and counts[near[0]] >= 5 * n:
            forms[word] = near[0]
        expected[word] = len(near)
    found = spelling.variants(table.repartition(4)).collect()
    assert len(found) == len(counts) and forms["abcdefghij"] == "abcdefghi"
    for r in found:
        root = r.word
        while root in forms:
            root = forms[root]
        form = forms.get(r.word)
        assert tuple(r) == (r.word, form, root, counts[r.word], expected[r.word], counts.get(form))
    assert spelling.variants(table.limit(0)).count() == 0
