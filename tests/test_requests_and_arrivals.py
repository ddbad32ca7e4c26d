"""Request serving and arriving-CSV chunking against plain-Python models."""

import os
import re

import pandas as pd
from chunkmill.operators.packing import pack_locally
from chunkmill.streaming import jobs

UNITS = {"KB": 1024, "MB": 1024 ** 2, "GB": 1024 ** 3}


def parse_int(text):
    if text is None:
        return 0
    t = text.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and int(t) >= 0 else None


def test_arriving_csv_totals_match_model(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    up = pd.read_parquet(os.path.join(data_dir, "uploads.parquet"))
    first = {}
    for row in up.itertuples():
        key = (row.uploaded_at, bytes(row.content))
        if row.path not in first or key < first[row.path][0]:
            first[row.path] = (key, row.filename)
    want = {}
    for path, ((_, content), filename) in first.items():
        if not filename.lower().endswith(".csv"):
            continue
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            continue
        text = re.sub(r"(\r\n|\r|\n)$", "", text)
        lines = re.split(r"\r\n|\r|\n", text) if content else []
        if len(lines) < 2:
            want[path] = (0, 0, 0)
            continue
        hb = len(lines[0].encode()) + 1
        w = [len(t.encode()) + 1 for t in lines[1:]]
        spans = pack_locally(w, 1024 * 1024 - hb, None)
        want[path] = (len(spans), sum(hb + sum(w[a:b + 1]) for a, b in spans), sum(b - a + 2 for a, b in spans))
    got = {r.path: (r.partitions, r.total_bytes, r.total_lines)
           for r in jobs.chunk_arriving_csv_stream(spark, data_dir).collect()}
    assert got == want
