"""Source mixes against a seat-by-seat deal and plain refilling over small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from chunkmill.llm import mixing


def deal(votes, seats):
    """Seats dealt one at a time to the highest quotient, ties to the first party."""
    quota = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * quota[i] + 1), -i))
        quota[best] += 1
    return quota


def test_seats_equal_a_deal_one_by_one(spark):
    rng = random.Random(3)
    groups = [([rng.choice([0, 1, 7, 30, 1000, rng.randint(1, 99)]) for _ in range(rng.randint(1, 12))], rng.choice([0, 1, 5, 60, 700]))
              for _ in range(40)] + [([0, 0], 3), ([5] * 6, 4)]
    rows = [(g, i, v, seats) for g, (votes, seats) in enumerate(groups) for i, v in enumerate(votes)]
    found = mixing.apportion(spark.createDataFrame(rows, "g long, party long, votes long, seats long").select("g", "votes", "party", "seats"),
                             "g", "votes", "seats").collect()
    assert len(found) == len(rows)
    for g, (votes, seats) in enumerate(groups):
        got = {r["party"]: r["quota"] for r in found if r["g"] == g}
        assert sorted((votes[i], q) for i, q in got.items()) == sorted(zip(votes, deal(votes, seats)))


def refill(sizes, weights, share, most):
    """Targets by resharing what full sources can't take until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, wanted = set(), share * sum(sizes.values())
    while True:
        rest = wanted - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else weight[s] * rest / free for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("shard_words", [1_000_000, 3_000])
def test_sources_come_near_their_targets(spark, monkeypatch, shard_words):
    monkeypatch.setattr(mixing, "SHARD_WORDS", shard_words)
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "B", "é", None, "\U0001f600", "￿"]), rng.choice([0, 1, 40, 300, 2000]), "x") for i in range(400)]
    rows += [(1000 + i, "big", 900, "x") for i in range(100)] + [(None, "a", 50, "x"), (2000, "", None, "x"), (2001, "tiny", 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").repartition(3)
    mixed = mixing.mix(docs, (3, 1, 2), 1.5)
    found = mixed.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(7), (3, 1, 2), 1.5).collect()))
    sizes = {s: sum(r[2] or 0 for r in rows if r[1] == s) for s in {r[1] for r in rows}}
    expected = refill(sizes, (3, 1, 2), 1.5, 2)
    assert len(found) == len(rows)
    for source, size in sizes.items():
        own = [r for r in found if r["source"] == source]
        assert all(r["source_size"] == size and r["target"] == pytest.approx(expected[source]) for r in own)
        assert abs(sum(r["taken"] for r in own) - expected[source]) <= max(24, 0.01 * expected[source])
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"] == 2 * sum(s["words"] for s in r["spans"])
        assert [s["first_word"] for s in r["spans"]] == [sum(s["words"] for s in r["spans"][:i]) for i in range(len(r["spans"]))]


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "a", None)], "doc_id long, source string, size long")
    assert [r["taken"] for r in mixing.mix(docs, (3, 1, 2), 1.5).collect()] == [0, 0]
    assert mixing.mix(docs.where(F.lit(False)), (3, 1, 2), 1.5).count() == 0
