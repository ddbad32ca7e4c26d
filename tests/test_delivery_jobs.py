"""Delivered chunks, user code per chunk, and the reports and merges built on the same tables."""

import glob
import hashlib
import json
import os
import unicodedata
import urllib.parse
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chunkmill.operators.packing import pack_locally
from chunkmill.plans import csv_chunks, delivery_jobs, json_chunks, kana_jobs
from models import csv_chunks_model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def arrays(data_dir):
    """Path and elements of every document that the standard parser reads as an array."""
    docs = pd.read_parquet(os.path.join(data_dir, "json_arrays.parquet"))
    for path, body in zip(docs.path, docs.body):
        try:
            items = json.loads((body or "").strip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(items, list):
            yield path, items


def delivered(base):
    files = [p for p in glob.glob(os.path.join(base, "target", "*", "*")) if not p.endswith(".receipt")]
    return {(urllib.parse.unquote(p.split(os.sep)[-2]), int(p.split(os.sep)[-1])): p for p in files}


def test_csv_chunks_are_delivered_once(spark, data_dir):
    run = f"deliver-{uuid.uuid4().hex}"
    base = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "runs", "bulk_import_csv", run)
    receipts = delivery_jobs.bulk_import_csv_chunks(spark, data_dir, run).collect()
    model = csv_chunks_model(pd.read_parquet(os.path.join(data_dir, "file_lines.parquet")), 50 * 1024 * 1024)
    assert sorted(map(tuple, receipts)) == sorted(zip(model.path, model.chunk_id, model.n_items, model.n_bytes, model.content_md5))
    files = delivered(base)
    for row in receipts:
        with open(files[row.path, row.chunk_id], "rb") as file:
            assert hashlib.md5(file.read()).hexdigest() == row.content_md5
    times = {p: os.stat(p).st_mtime_ns for p in files.values()}
    lost = next(iter(times))
    os.remove(f"{lost}.receipt")
    again = delivery_jobs.bulk_import_csv_chunks(spark, data_dir, run).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, receipts))
    assert {p for p, t in times.items() if os.stat(p).st_mtime_ns != t} == {lost}


def test_json_chunks_are_delivered_whole(spark, data_dir):
    run = f"deliver-{uuid.uuid4().hex}"
    base = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "runs", "bulk_import_json", run)
    delivery_jobs.bulk_import_json_chunks(spark, data_dir, run)
    got = {}
    for (path, _), file in sorted(delivered(base).items()):
        with open(file, encoding="utf-8") as text:
            got.setdefault(path, []).extend(json.load(text))
    assert got == {path: items for path, items in arrays(data_dir) if items}


def test_user_code_runs_once_per_chunk(spark, data_root, tmp_path):
    calls = str(tmp_path)

    def note(source, chunk_id, data):
        with open(os.path.join(calls, uuid.uuid4().hex), "w") as file:
            file.write(f"{source} {chunk_id}")
        return str(len(data))

    out = delivery_jobs.map_chunks(spark, os.path.join(data_root, "odd"), note)
    rows = out.collect()
    assert out.count() == len(rows) == len(os.listdir(calls))
    assert all(r.result == str(r.n_bytes) for r in rows) and {r.kind for r in rows} == {"csv", "json"}


def test_json_elements_and_totals(spark, data_dir):
    want = dict(arrays(data_dir))
    got = {}
    for row in json_chunks.read_json_elements(spark, data_dir).orderBy("path", "seq").collect():
        assert row.seq == len(got.setdefault(row.path, [])) and row.n_bytes == len(row.value.encode())
        got[row.path].append(row.value)
    assert {p: [json.loads(v) for v in values] for p, values in got.items()} == {p: i for p, i in want.items() if i}
    report, totals = set(), set()
    for path in want:
        sizes = [len(v.encode()) + 1 for v in got.get(path, [])]
        spans = pack_locally(sizes, 1024, None) if sizes else []
        report |= {(path, i + 1, sum(sizes[a:b + 1]) + 1, b - a + 1) for i, (a, b) in enumerate(spans)}
        totals.add((path, 1, sum(sizes) + 1, len(sizes)) if sizes else (path, 0, 0, 0))
    assert {tuple(r) for r in json_chunks.json_chunk_report(spark, data_dir).collect()} == report
    assert {tuple(r) for r in json_chunks.json_chunk_totals(spark, data_dir).collect()} == totals


def test_exported_orders(spark, data_dir):
    orders = pd.read_parquet(os.path.join(data_dir, "orders.parquet"))
    got = csv_chunks.export_orders_csv_chunks(spark, data_dir).orderBy("chunk_id").collect()
    assert [r.chunk_id for r in got] == list(range(len(got)))
    assert sum(r.n_rows for r in got) == len(orders) and all(r.n_bytes <= 16384 for r in got)
    assert all(a.last_orderkey <= b.first_orderkey for a, b in zip(got, got[1:]))


def test_customer_names_change_width_and_back(spark, data_dir):
    names = pd.read_parquet(os.path.join(data_dir, "customer.parquet")).set_index("c_custkey").c_name
    for row in kana_jobs.customer_names_width(spark, data_dir).collect():
        if row.name_full is not None:
            assert unicodedata.normalize("NFKC", row.name_full) == row.name_half
            assert row.name_half in set(names.loc[[row.c_custkey]])
            assert not any("!" <= c <= "~" for c in row.name_full)


def test_merged_records_are_the_latest(spark, data_dir, tmp_path):
    merged = sorted(map(str, kana_jobs.merge_latest_kana_records(spark, data_dir, str(tmp_path / "kana")).collect()))
    records = kana_jobs.kana_records(spark, data_dir)
    for part in (2, 0, 1, 2):
        pieces = kana_jobs.merge_records(records.where(F.pmod(F.hash("note", "updated_at"), F.lit(3)) == part), str(tmp_path / "pieces"))
    assert sorted(map(str, pieces.collect())) == merged
    expected = {}
    for row in {tuple(r) for r in records.select("rec_id", "updated_at", "name_kana", "name", "address", "phone", "note").collect()}:
        expected.setdefault(row[0], []).append(tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in row[1:]))
    assert len(merged) == len(expected)
    for row in pieces.collect():
        rows = expected[row.rec_id]
        latest = max(rows)
        assert row.versions == len(rows) and row.updated_at == latest[0][1]
        name, note = [value.decode() if given else None for given, value in (latest[2], latest[5])]
        assert (row.name, row.note) == (name, note)
