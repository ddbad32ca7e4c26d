"""Chunk jobs over the landed tables against one sequential greedy pass per file."""

import hashlib
import json
import os
import random

import pandas as pd
import pytest
from chunkmill.operators.packing import pack_locally
from chunkmill.plans import csv_chunks

from models import csv_chunks_model, same_rows

KEYS = ["path", "chunk_id"]


def folders(data_root):
    return [os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")]


@pytest.mark.parametrize("job,limit,items,header", [
    (csv_chunks.chunk_csv_by_size, 16384, None, True),
    (csv_chunks.chunk_csv_by_size_and_items, 65536, 500, True),
    (csv_chunks.chunk_csv_no_header, 8192, None, False),
])
def test_csv_chunks_equal_sequential_pass(spark, data_root, job, limit, items, header):
    for data_dir in folders(data_root):
        lines = pd.read_parquet(os.path.join(data_dir, "file_lines.parquet"))
        expected = csv_chunks_model(lines, limit, items, header)
        got = job(spark, data_dir).toPandas()
        assert same_rows(got, expected, KEYS), data_dir


def test_csv_report_and_totals(spark, data_root):
    for data_dir in folders(data_root):
        lines = pd.read_parquet(os.path.join(data_dir, "file_lines.parquet"))
        model = csv_chunks_model(lines, 1024)
        report = csv_chunks.csv_chunk_report(spark, data_dir).toPandas()
        want = model.assign(chunk_index=model.chunk_id + 1, size_bytes=model.n_bytes, lines=model.n_items + 1)
        assert same_rows(report, want[["path", "chunk_index", "size_bytes", "lines"]], ["path", "chunk_index"])
        totals = csv_chunks.csv_chunk_totals(spark, data_dir).toPandas().set_index("path")
        big = csv_chunks_model(lines, 50 * 1024 * 1024)
        csv_paths = {p for p in lines.path if p.lower().endswith(".csv")}
        assert set(totals.index) == csv_paths
        for p in csv_paths:
            mine = big[big.path == p]
            assert totals.loc[p, "partitions"] == len(mine)
            assert totals.loc[p, "total_bytes"] == mine.n_bytes.sum()
            assert totals.loc[p, "total_lines"] == (mine.n_items + 1).sum()


def test_largest_file_chunks(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "file_lines.parquet"))
    csv = lines[lines.path.str.lower().str.endswith(".csv")]
    counts = csv.groupby("path").size().reset_index(name="n").sort_values(["n", "path"], ascending=[False, True])
    largest = counts.path.iloc[0]
    expected = csv_chunks_model(csv[csv.path == largest], 1024 * 1024)
    got = csv_chunks.chunk_largest_file(spark, sf001).toPandas()
    assert same_rows(got, expected, KEYS)


def test_min_chunk_limit_is_smallest(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "file_lines.parquet"))
    got = csv_chunks.min_chunk_limit_for_count(spark, sf001).toPandas().set_index("path")
    csv = lines[lines.path.str.lower().str.endswith(".csv")].sort_values(["path", "line_no"])
    for path, g in csv.groupby("path"):
        texts = g.text.tolist()
        if len(texts) < 2:
            assert path not in got.index
            continue
        h = len(texts[0].encode()) + 1
        w = [len(t.encode()) + 1 for t in texts[1:]]

        def chunks(limit):
            return len(pack_locally(w, limit - h, None)) if limit > h else len(w)

        best = int(got.loc[path, "min_limit_bytes"])
        assert chunks(best) <= 10 and int(got.loc[path, "chunks"]) == chunks(best)
        assert best == 1 or chunks(best - 1) > 10


def test_min_chunk_limit_paths_agree(spark, sf001):
    from chunkmill.plans.csv_chunks import _min_limit_bisect

    lines = csv_chunks.csv_lines(spark, sf001)
    fast = {tuple(r) for r in csv_chunks.min_chunk_limit(lines).collect()}
    slow = {tuple(r) for r in _min_limit_bisect(lines, 10).collect()}
    assert fast == slow


def test_large_files_need_only_records_near_chunk_ends(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(f"{size}-{most}.csv", i, "x" * rng.randint(0, most)) for size, most in ((900, 3), (700, 1), (2500, 8), (40, 90)) for i in range(size)]
    lines = spark.createDataFrame(rows, "source string, line_no long, text string")
    expected = {tuple(r) for r in csv_chunks.min_chunk_limit(lines).collect()}
    searched = []
    bisect = csv_chunks._min_limit_bisect
    monkeypatch.setattr(csv_chunks, "_min_limit_bisect", lambda part, most: searched.append(
        {r.source for r in part.select("source").distinct().collect()}) or bisect(part, most))
    assert {tuple(r) for r in csv_chunks.min_chunk_limit(lines, whole_bytes=1100).collect()} == expected
    assert searched == [{"40-90.csv"}]
