"""Upload and transfer jobs against plain-Python models."""

import base64
import hashlib
import os

import pandas as pd
import pytest
from chunkmill.plans import upload_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    up = pd.read_parquet(os.path.join(data_dir, "uploads.parquet"))
    current = {}
    for row in up.itertuples():
        key = (row.uploaded_at, bytes(row.content), row.filename, row.username)
        if row.path not in current or key > current[row.path]:
            current[row.path] = key
    return data_dir, current


def test_current_versions_and_counts(spark, case):
    data_dir, current = case
    lines = {r.path: (r.bytes, r.lines) for r in upload_jobs.count_upload_lines(spark, data_dir).collect()}
    assert lines == {p: (len(v[1]), v[1].count(b"\n")) for p, v in current.items()}
    bad = {r.path: (r.size, r.first_bad_offset) for r in upload_jobs.invalid_utf8_uploads(spark, data_dir).collect()}
    want = {}
    for p, v in current.items():
        try:
            v[1].decode("utf-8")
        except UnicodeDecodeError as e:
            want[p] = (len(v[1]), e.start)
    assert bad == want


def test_slices_round_trip_and_compaction(spark, case):
    data_dir, current = case
    slices = upload_jobs.chunk_upload_blobs(spark, data_dir).toPandas()
    for p, v in current.items():
        mine = slices[slices.path == p].sort_values("chunk_id")
        assert b"".join(base64.b64decode(c) for c in mine.content) == v[1]
        assert list(mine.done) == [False] * (len(mine) - 1) + [True]
    assert all(r.same for r in upload_jobs.blob_slice_roundtrip(spark, data_dir).collect())
    compacted = {r.folder: (r.n_files, r.n_bytes, r.content_md5)
                 for r in upload_jobs.compact_upload_folders(spark, data_dir).collect()}
    folders = {}
    for p in sorted(current, key=lambda s: s.encode()):
        folders.setdefault(p.rsplit("/", 1)[0], []).append(current[p][1])
    assert compacted == {f: (len(c), sum(map(len, c)), hashlib.md5(b"".join(c)).hexdigest())
                         for f, c in folders.items()}


def test_transfers(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        sl = pd.read_parquet(os.path.join(data_dir, "upload_slices.parquet"))
        done, broken = {}, set()
        for tid, g in sl.groupby("transfer_id"):
            copies = g.drop(columns=["sent_at"]).drop_duplicates()
            if copies.duplicated(["slice_no"]).any():
                broken.add(tid)
                continue
            g = copies.sort_values("slice_no")
            n = len(g)
            ok = list(g.slice_no) == list(range(n)) and list(g.done) == [False] * (n - 1) + [True] \
                and list(g.offset) == list(g.read_bytes.cumsum())
            if ok:
                data = b"".join(base64.b64decode(c) for c in g.content)
                done[tid] = (g.path.iloc[0], n, len(data), hashlib.md5(data).hexdigest())
            else:
                broken.add(tid)
        got = {r.transfer_id: (r.path, r.slices, r.size, r.content_md5)
               for r in upload_jobs.assemble_transfers(spark, data_dir).collect()}
        assert got == done
        incomplete = {r.transfer_id for r in upload_jobs.incomplete_transfers(spark, data_dir).collect()}
        assert incomplete == broken
