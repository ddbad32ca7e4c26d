"""Conversation tries against plain dictionaries over small made-up turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from chunkmill.llm import prefix_trie


def expected(conversations):
    """Nodes of {conv_id: [(role, text)]} by walking every prefix."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     sum(len(p) == len(path) + 1 for p in below),
                     sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("segment,shard_rows", [(4096, 200_000), (3, 40)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, segment, shard_rows):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(prefix_trie, "_CROWDED", 20)
    rng = random.Random(9)
    made = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.choice([0, 1, 2, 5, 12]))] for c in range(60)}
    made |= {c: [("user", "hello")] * 10 for c in range(100, 120)}
    rows = [(c, t if t else None, role or None, text or None, 1) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    everyone = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert sorted(map(tuple, prefix_trie.trie(turns, everyone).collect())) == expected(made)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.trie(turns).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    high, low = rng.integers(-2**62, 2**62, (2, 5000))
    table = prefix_trie.SlotTable(high[:4000], low[:4000])
    assert sorted(table.slots(high[:4000], low[:4000]).tolist()) == list(range(4000))
    assert (table.slots(high[4000:], low[4000:]) == -1).all()
