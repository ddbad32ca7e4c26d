"""Merkle manifests against a plain recursive walk over small made-up rows."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chunkmill.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(hashes, at, claimed):
    """(top, siblings of node ``at`` in order, top when node ``at`` is ``claimed`` instead)."""
    siblings = []
    while len(hashes) > 1:
        start = at - at % 3
        run = hashes[start:start + 3]
        others = run[:at % 3], run[at % 3 + 1:]
        siblings += others[0] + others[1]
        claimed = sha("".join(others[0]) + claimed + "".join(others[1]))
        hashes = [sha("".join(hashes[i:i + 3])) for i in range(0, len(hashes), 3)]
        at //= 3
    return hashes[0], siblings, claimed


def expected(rows):
    """Proofs of (id, group, hash, claimed) rows, as a sorted list of tuples."""
    key = lambda r: (r[1] is not None, (r[1] or "").encode())
    rows = sorted(rows, key=lambda r: (key(r), r[0] is not None, r[0] or 0, r[2]))
    groups = [list(g) for _, g in groupby(rows, key)]
    subroots = [climb([r[2] for r in g], 0, "")[0] for g in groups]
    out = []
    for number, group in enumerate(groups):
        for at, (row_id, _, own, claimed) in enumerate(group):
            subroot, lower, folded = climb([r[2] for r in group], at, claimed or own)
            root, upper, folded = climb(subroots, number, folded)
            out.append((row_id, own, "".join(lower + upper), subroot, root, folded))
    return sorted(out, key=str)


@pytest.mark.parametrize("stride,broadcast", [(6, 100_000), (2, 100_000), (1, 200)])
def test_proofs_equal_a_plain_walk(spark, monkeypatch, stride, broadcast):
    monkeypatch.setattr(manifest, "STRIDE", stride)
    sizes = {None: 2, "": 1, "a": 40, "B": 9, "é": 10, "z": 3, "zz": 4, "\U0001f600": 1, "￿": 1}
    rows = [(i, group, sha(f"{group} {i}"), sha("altered") if i % 4 == 1 else None) for group, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("no id"), None), (6, "a", sha("a 6"), None), (6, "a", sha("a 6"), None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, kind string, hash string, claimed string, leaf string")
    proofs = manifest.prove(*manifest.build(table, "kind", "id"), broadcast_nodes=broadcast)
    found = proofs.select("id", "hash", F.lower(F.hex("siblings")), "subroot", "root", "folded_root").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_single_and_missing_rows(spark):
    one = spark.createDataFrame([(1, None, sha("x"))], "id long, kind string, hash string")
    row = manifest.prove(*manifest.build(one, "kind", "id")).first()
    assert row["root"] == row["subroot"] == row["folded_root"] == sha("x") and bytes(row["siblings"]) == b""
    assert manifest.prove(*manifest.build(one.limit(0), "kind", "id")).count() == 0


def test_fields_are_told_apart(spark):
    row = spark.createDataFrame([(None, "", "é", -7)], "a string, b string, c string, d long")
    assert list(row.select(*[manifest.field(c) for c in "abcd"]).first()) == ["-", "0:", "2:é", "2:-7"]
