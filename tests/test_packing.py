"""Greedy packing: fixture sizes, edge cases and parallel-versus-sequential agreement."""

import random

import pytest
from pyspark.sql import functions as F

from chunkmill.operators import packing
from chunkmill.operators.chunking import chunk_elements, chunk_lines
from chunkmill.operators.ordering import number_rows
from chunkmill.operators.packing import OFF, pack, pack_locally


def employee_lines(n):
    head = "id,name,email,department,salary"
    rows = [f"{i},user_{i},user_{i}@example.com,dept_{i % 10},{50000 + 100 * i}" for i in range(1, n + 1)]
    return [head] + rows


def local_csv_sizes(lines, limit, max_items=None, header=True):
    if header:
        hb = len(lines[0].encode()) + 1
        recs = lines[1:]
    else:
        hb, recs = 0, lines
    w = [len(x.encode()) + 1 for x in recs]
    return [(b - a + 1, hb + sum(w[a:b + 1])) for a, b in pack_locally(w, (limit - hb) if limit else None, max_items)]


@pytest.mark.parametrize("rows,limit,items,header,counts,sizes", [
    (100, 1024, None, True, [23, 22, 22, 22, 11], [1017, 1000, 1000, 1000, 519]),
    (100, 10240, None, True, [100], [4408]),
    (500, 1024 * 1024, None, True, [500], [23209]),
    (100, 10 * 1024 * 1024, 25, True, [25] * 4, [1105, 1132, 1132, 1135]),
    (100, 1024, 10, True, [10] * 10, [445] + [472] * 8 + [475]),
])
def test_employee_csv_fixture_sizes(rows, limit, items, header, counts, sizes):
    got = local_csv_sizes(employee_lines(rows), limit, items, header)
    assert [c for c, _ in got] == counts
    assert [s for _, s in got] == sizes


def test_employee_csv_without_header():
    lines = employee_lines(50)
    got = local_csv_sizes(lines, 1024, header=False)
    assert [c for c, _ in got] == [24, 23, 4]
    assert [s for _, s in got] == [1017, 1012, 176]


def test_floor_division_is_not_the_rule():
    assert pack_locally([6, 6, 6], 10, None) == [(0, 0), (1, 1), (2, 2)]


def test_oversize_record_gets_its_own_chunk():
    assert pack_locally([11, 2001, 11], 1024, None) == [(0, 0), (1, 1), (2, 2)]


def test_both_limits_off_is_an_error():
    with pytest.raises(ValueError):
        packing.check_limits(0, 0)
    with pytest.raises(ValueError):
        packing.check_limits(None, -3)


def _records(spark, cases):
    rows = []
    for src, (weights, cap, maxi) in cases.items():
        for i, w in enumerate(weights):
            rows.append((src, i * 3 + 7, w, cap, maxi))
    df = spark.createDataFrame(rows, "source string, order long, weight long, cap long, maxi long")
    return number_rows(df, ["source"], "order", sums=["weight"])


def test_parallel_packing_matches_sequential_with_tiny_blocks(spark):
    rnd = random.Random(7)
    cases = {}
    for k in range(40):
        n = rnd.choice([1, 2, 5, 40, 300, 900])
        style = k % 4
        if style == 0:
            weights = [rnd.randint(1, 30) for _ in range(n)]
        elif style == 1:
            weights = [7] * n
        elif style == 2:
            weights = [rnd.choice([1, 1, 2, 50, 400]) for _ in range(n)]
        else:
            weights = [rnd.randint(1, 12) for _ in range(n)]
        cap = rnd.choice([1, 10, 25, 64, 100, OFF])
        maxi = rnd.choice([OFF, 3, 7]) if cap != OFF else rnd.choice([1, 3, 16])
        cases[f"s{k:02d}"] = (weights, cap, maxi)
    recs = _records(spark, cases)
    got = pack(recs, "cap", "maxi", block_bytes=64, block_records=16).toPandas()
    for src, (weights, cap, maxi) in cases.items():
        expected = pack_locally(weights, cap, maxi)
        mine = got[got.source == src].sort_values("chunk_id")
        assert list(mine.chunk_id) == list(range(len(expected))), src
        assert list(zip(mine.first_seq, mine.last_seq)) == expected, src
        assert list(mine.weight_sum) == [sum(weights[a:b + 1]) for a, b in expected], src


def test_block_size_does_not_change_the_chunks(spark):
    rnd = random.Random(3)
    cases = {"only": ([rnd.randint(1, 40) for _ in range(2000)], 100, OFF)}
    recs = _records(spark, cases)
    small = pack(recs, "cap", "maxi", block_bytes=200, block_records=16).toPandas()
    large = pack(recs, "cap", "maxi").toPandas()
    cols = ["chunk_id", "first_seq", "last_seq", "weight_sum"]
    assert (small.sort_values("chunk_id")[cols].values == large.sort_values("chunk_id")[cols].values).all()


def test_edge_cases_of_chunk_lines(spark):
    def run(lines, limit, items=None, header=True):
        df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "source string, line_no long, text string")
        return chunk_lines(df, limit, items, header=header).orderBy("chunk_id").collect()

    assert [r.n_bytes for r in run(["x" * 511] * 4, 1024, header=False)] == [1024, 1024]
    assert [r.n_bytes for r in run(["x" * 10, "y" * 2000, "z" * 10], 1024, header=False)] == [11, 2001, 11]
    assert [r.n_bytes for r in run(["h", "y" * 2000, "z" * 10], 1024)] == [2003, 13]
    assert run(["h"], 1024) == []
    assert [r.n_bytes for r in run(["あ" * 200] * 2, 1024, header=False)] == [601, 601]


def test_edge_cases_of_chunk_elements(spark):
    df = spark.createDataFrame([("d", 0, "1" * 510), ("d", 1, "2" * 510)], "source string, seq long, value string")
    rows = chunk_elements(df, 1024).collect()
    assert [r.n_bytes for r in rows] == [1023]
    df = spark.createDataFrame([("d", 0, "1" * 511), ("d", 1, "2" * 511)], "source string, seq long, value string")
    rows = chunk_elements(df, 1024).collect()
    assert [r.n_bytes for r in rows] == [1025]
