"""Sequential models that the parallel jobs are checked against."""

from __future__ import annotations

import hashlib

import pandas as pd

from chunkmill.operators.packing import pack_locally


def csv_chunks_model(lines: pd.DataFrame, limit, max_items=None, header=True):
    """One sequential greedy pass per CSV file, as a single reader would do it."""
    rows = []
    lines = lines[lines.path.str.lower().str.endswith(".csv")].sort_values(["path", "line_no"])
    for path, g in lines.groupby("path"):
        texts, nos = g.text.tolist(), g.line_no.tolist()
        if header:
            head, hb = texts[0], len(texts[0].encode()) + 1
            recs, rnos = texts[1:], nos[1:]
        else:
            head, hb, recs, rnos = None, 0, texts, nos
        weights = [len(t.encode()) + 1 for t in recs]
        cap = (limit - hb) if limit else None
        if cap is not None and cap <= 0:
            cap = -1
        for cid, (a, b) in enumerate(pack_locally(weights, cap if cap != -1 else 0, max_items)
                                     if cap != -1 else [(i, i) for i in range(len(weights))]):
            body = (head + "\n" if header else "") + "".join(t + "\n" for t in recs[a:b + 1])
            rows.append((path, cid, rnos[a], rnos[b], b - a + 1, hb + sum(weights[a:b + 1]),
                         hashlib.md5(body.encode()).hexdigest()))
    return pd.DataFrame(rows, columns=["path", "chunk_id", "first_line_no", "last_line_no", "n_items",
                                       "n_bytes", "content_md5"])


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys) -> bool:
    a = actual[list(expected.columns)].sort_values(keys).reset_index(drop=True).astype(str)
    e = expected.sort_values(keys).reset_index(drop=True).astype(str)
    return a.shape == e.shape and (a.values == e.values).all()
