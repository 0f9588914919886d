"""Prefix trees of small conversations against nodes counted one by one."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from riskbars.llm import conversation_tree, jobs

SCHEMA = "conv_id long, turn long, role string, text string, depth string, ends string"


@pytest.fixture(scope="module")
def talks(spark):
    # Made-up turns: few different ones, so that conversations share beginnings of any length.
    rng = np.random.default_rng(3)
    words = ["hello there", "how are you", "fine", "", None]
    rows = [(c, t, ["user", "bot", None][t % 3], words[rng.integers(5)]) for c in range(60) for t in range(rng.integers(1, 9))]
    rows += [(c, t, "user", f"same {t}") for c in range(60, 90) for t in range(20)]
    rows += [(90, None, "user", "hello there"), (90, 1, "bot", "fine"), (90, 1, "bot", "fine"), (None, 1, "user", "lost")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)


def expected_nodes(talks, others=()):
    paths = {c: [] for c in others}
    for r in sorted(talks.collect(), key=lambda r: (r.turn is not None, r.turn or 0)):
        if r.conv_id is not None:
            paths.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
        ends[tuple(path)].append(str(c))
    leaves, saved, nodes = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        if node:
            children[node[:-1]].append(node)
        digest = hashlib.sha256(",".join(ends[node]).encode()).hexdigest()
        nodes.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
                   leaves[node], saved[node], digest))
    return nodes


@pytest.mark.parametrize("batch, segment", [(10_000, 512), (3, 4)])
def test_nodes(spark, talks, batch, segment, monkeypatch):
    """Also with shards of three paths and conversations cut into segments of four turns."""
    monkeypatch.setattr(conversation_tree.prefix_tree, "__defaults__", (None, segment))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    others = spark.createDataFrame([(c,) for c in (5, 200, 201, None)], "conv_id long")
    try:
        found = [tuple(r) for r in jobs.conversation_nodes(talks, others).collect()]
        assert len(found) == len(set(found)) and set(found) == expected_nodes(talks, (200, 201))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(talks):
    assert jobs.conversation_nodes(talks.filter("conv_id < 0")).count() == 0


def test_double_array_finds_every_child():
    rng = np.random.default_rng(4)
    parent = np.array([0, *(rng.integers(0, i) for i in range(1, 400))])
    label = np.arange(400) * 7 % 401
    trie = conversation_tree.DoubleArray(parent, label)
    slot = np.zeros(400, np.int64)
    for node in range(1, 400):
        slot[node] = trie.step(slot[[parent[node]]], label[[node]])[0]
    assert len(set(slot.tolist())) == 400
