"""The similarity join against comparing all pairs."""

import numpy as np
import pytest

from riskbars.llm import components, jobs, shingle_join
from riskbars.llm.components import connected


def shingles(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def expected(texts, k, percent):
    """doc_id, size of the set and component, by comparing every pair."""
    sets, root = {i: shingles(t, k) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {(i, len(sets[i]), root[i]) for i in texts}


@pytest.fixture(scope="module")
def texts():
    """Families of copies with more and more words replaced, of all lengths, and odd texts."""
    rng, found = np.random.default_rng(5), {}
    for family in range(14):
        words = [f"w{n}" for n in rng.integers(0, 5000, 4 + family ** 3 // 6)]
        for copy in range(12):
            changed = list(words)
            for at in rng.integers(0, len(words), rng.integers(0, 2 + len(words) // 60)):
                changed[at] = f"new{rng.integers(10 ** 6)}"
            found[len(found)] = " ".join(changed)
    odd = [None, "", " \n", "one", "ONE", "one two", "É b c d", "é b c d", found[100].upper()]
    return found | {1000 + i: t for i, t in enumerate(odd)}


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80), (1, 50)])
def test_components(spark, texts, k, percent):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, digest string, node int")
    found = shingle_join.similar_documents(docs.repartition(6), k, percent).collect()
    assert len(found) == len(texts) and {tuple(r) for r in found} == expected(texts, k, percent)


def test_query_over_a_lake_folder(spark, texts, scratch):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert {tuple(r) for r in jobs.similar_documents(spark, scratch).collect()} == expected(texts, 3, 90)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(6)
    for size in [*range(1, 60), 100, 333, 1000, 5000]:
        for percent in (60, 80, 90, 95):
            one = np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64))
            most = size * (100 - percent) // percent
            added = rng.integers(0, 2 ** 64, most, dtype=np.uint64)
            dropped = one[rng.permutation(size)[size * (100 - percent) // 100:]]
            for other in (np.union1d(one, added), np.sort(dropped)):
                if len(other) and len(other) != size:
                    assert set(shingle_join.signatures(one, percent).tolist()) & set(shingle_join.signatures(other, percent).tolist())


@pytest.mark.parametrize("portion", [components.PORTION, 30])
def test_components_of_stars_and_chains(spark, monkeypatch, portion):
    monkeypatch.setattr(components, "PORTION", portion)
    links = [(0, i) for i in range(1, 2000)] + [(i, i + 1) for i in range(3000, 3050)] + [(7, None), (8, 8), (5000, 4000)]
    found = connected(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {(r.node, r.root) for r in found} == (
        {(i, 0) for i in range(2000)} | {(i, 3000) for i in range(3000, 3051)} | {(4000, 4000), (5000, 4000)})


def test_few_links_take_few_jobs(spark):
    """Every further round over the links would leave its own shuffle files and checkpoints."""
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    spark.sparkContext.setJobGroup("few-links", "few links")
    try:
        connected(links)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-links")) <= 8


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(7)
    for size in (1, 9, 60, 500, 9000):
        one = np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64))
        changes = (0, 1, size // 20, size // 3)
        others = [np.union1d(one[changed:], rng.integers(0, 2 ** 64, 2 * changed, dtype=np.uint64)) for changed in changes]
        packed = [np.array([shingle_join.sketch(s, 90).tobytes() for s in sets], object) for sets in ([one], others)]
        bounds = {j: n for i, at, counts in shingle_join.least_differences(*packed) for j, n in zip(at, counts)}
        assert len(bounds) == len(others)
        for j, changed in enumerate(changes):
            assert min(changed, 1) <= bounds[j] <= len(np.setxor1d(one, others[j]))


def test_large_groups_of_near_misses_in_blocks(spark, monkeypatch):
    """Texts around one original, most of them just too different from it and from each other, and chains between some."""
    monkeypatch.setattr(shingle_join, "CREW", 16)
    monkeypatch.setattr(shingle_join, "CHUNK", 32)
    rng, texts = np.random.default_rng(8), {}
    words = [f"w{n}" for n in range(150)]
    for i in range(260):
        changed = list(texts[i - 1].split() if i % 5 == 1 else words)
        for at in rng.integers(0, len(words), 1 if i % 5 == 1 else rng.integers(1, 6)):
            changed[at] = f"new{i}_{at}"
        texts[i] = " ".join(changed)
    found = shingle_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 90).collect()
    assert {tuple(r) for r in found} == expected(texts, 3, 90)
    assert 20 < len({r.component_id for r in found}) < 240
