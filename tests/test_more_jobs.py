"""Further jobs against plain-Python models: quantiles, estimates, quoted fields,
customer JSON chunks, written chunk files and replayed merges."""

import glob
import hashlib
import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from chunkmill.operators.packing import pack_locally
from chunkmill.plans import csv_chunks, file_jobs, json_chunks

from models import csv_chunks_model


def test_line_size_quantiles(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "file_lines.parquet"))
    sizes = lines.assign(s=lines.text.map(lambda t: len(t.encode()) + 1)).groupby("path").s.apply(sorted)
    for row in file_jobs.line_size_quantiles(spark, sf001).collect():
        values = sizes[row.path]
        n = len(values)
        assert row.n_lines == n and row.max_bytes == values[-1]
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row.p50_bytes), (0.9, row.p90_bytes), (0.99, row.p99_bytes)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - math.ceil(q * n)) <= slack for r in ranks)


def test_chunks_splitting_quoted_fields(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        lines = pd.read_parquet(os.path.join(data_dir, "file_lines.parquet"))
        model = csv_chunks_model(lines, 16384)
        csv = lines[lines.path.str.lower().str.endswith(".csv")].sort_values(["path", "line_no"])
        running = {}
        for path, g in csv.groupby("path"):
            total = 0
            for i, (no, text) in enumerate(zip(g.line_no, g.text)):
                if i > 0:
                    total += text.count('"')
                    running[(path, no)] = total
        want = {(r.path, r.chunk_id, r.last_line_no, running[(r.path, r.last_line_no)])
                for r in model.itertuples() if running[(r.path, r.last_line_no)] % 2 == 1}
        got = {tuple(r) for r in csv_chunks.chunks_splitting_quoted_fields(spark, data_dir).collect()}
        assert got == want


def test_customer_segment_json_chunks(spark, sf001):
    cust = pd.read_parquet(os.path.join(sf001, "customer.parquet")).sort_values("c_custkey")
    want = set()
    for seg, g in cust.groupby(cust.c_mktsegment.fillna("\0"), sort=False):
        elems = []
        for r in g.itertuples():
            bal = None if pd.isna(r.c_acctbal) else str(Decimal(repr(r.c_acctbal)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            name = "null" if r.c_name is None else json.dumps(r.c_name, ensure_ascii=False)
            nation = "null" if pd.isna(r.c_nationkey) else str(int(r.c_nationkey))
            elems.append(f'{{"c_custkey":{r.c_custkey},"c_name":{name},"c_nationkey":{nation},"c_acctbal":{bal or "null"}}}')
        w = [len(e.encode()) + 1 for e in elems]
        keys = g.c_custkey.tolist()
        for cid, (a, b) in enumerate(pack_locally(w, 4096, None)):
            text = "[" + ",".join(elems[a:b + 1]) + "]"
            want.add((None if seg == "\0" else seg, cid, keys[a], keys[b], b - a + 1, len(text.encode()),
                      hashlib.md5(text.encode()).hexdigest()))
    got = {tuple(r) for r in json_chunks.customer_segment_json_chunks(spark, sf001).collect()}
    assert got == want


def test_written_chunk_files(spark, sf001, tmp_path):
    spark_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    manifest = csv_chunks.write_csv_chunk_files(spark, sf001, run_id="files-test").collect()
    root = os.path.join(spark_dir, "runs", "csv_chunks", "files-test")
    root = os.path.join(root, open(os.path.join(root, "_current")).read())
    for row in manifest:
        data = open(os.path.join(root, row.path, row.file_name), "rb").read()
        assert len(data) == row.n_bytes and hashlib.md5(data).hexdigest() == row.content_md5
    again = csv_chunks.write_csv_chunk_files(spark, sf001, run_id="files-test").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, manifest))
    written = [p for p in glob.glob(os.path.join(root, "**", "p_*.csv"), recursive=True)]
    assert len(written) == len(manifest)
    jmanifest = json_chunks.write_json_chunk_files(spark, sf001, run_id="files-test").collect()
    jroot = os.path.join(spark_dir, "runs", "json_chunks", "files-test")
    jroot = os.path.join(jroot, open(os.path.join(jroot, "_current")).read())
    for row in jmanifest:
        data = open(os.path.join(jroot, row.path, row.file_name), "rb").read()
        assert isinstance(json.loads(data), list) and not data.endswith(b"\n")


def test_parse_log_file_events_matches_sequential_walk(spark, data_root):
    import re
    from datetime import datetime, timezone

    start = re.compile(file_jobs.LOG_START)
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        lines = pd.read_parquet(os.path.join(data_dir, "file_lines.parquet"))
        lines = lines[lines.path.str.startswith("logs/")].sort_values(["path", "line_no"])
        want = {}
        for path, g in lines.groupby("path"):
            current = None
            for i, (no, text) in enumerate(zip(g.line_no, g.text)):
                if i == 0 and text.startswith("﻿"):
                    text = text[1:]
                m = start.match(text)
                if m:
                    ts = datetime.strptime(m.group(2), "%Y-%m-%d %H:%M:%S,%f").replace(tzinfo=timezone.utc)
                    current = [path, int(no), m.group(1), int(ts.timestamp() * 1000), m.group(3), m.group(4),
                               m.group(5), m.group(6), m.group(7), []]
                    want[(path, int(no))] = current
                elif text != "" and current is not None:
                    current[9].append(text)
        want = {k: tuple(v[:9]) + ("\n".join(v[9]) if v[9] else None,) for k, v in want.items()}
        got = {(r.path, r.line_no): tuple(r) for r in file_jobs.parse_log_file_events(spark, data_dir).collect()}
        assert got == want, folder
