"""Sources cut several times with different limits: chunks and their stored text."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chunkmill.operators import shared_sources
from chunkmill.operators.chunking import chunk_elements, chunk_lines
from chunkmill.operators.packing import OFF, pack_locally

LIMITS = [(60, OFF), (200, 3), (OFF, 7), (5000, OFF), (1, OFF), (1 << 30, OFF)] * 3
"""More cuts than share a task; a capacity of 1 is below the header's size."""


def chunks_of(texts, cap, maxi, head, sep, tail):
    cap = cap - len(head) if head != b"[" and cap < OFF else cap
    sizes = [len(t) + 1 for t in texts]
    spans = pack_locally(sizes, cap, maxi) if cap > 0 else [(i, i) for i in range(len(texts))]
    return [head + sep.join(texts[a:b + 1]) + tail for a, b in spans]


def stored(folder):
    rows = [row for file in sorted(folder.glob("*.parquet")) for row in pq.read_table(file).to_pylist()]
    assert [row["chunk_id"] for row in rows] == list(range(len(rows)))
    return [row["content"] for row in rows]


@pytest.mark.parametrize("whole_bytes", [None, 1000])
@pytest.mark.parametrize("kind", ["header", "plain", "json"])
def test_each_cut_stores_its_own_chunks(spark, tmp_path, kind, whole_bytes):
    texts = [f"{i},{'語' * (i * 7 % 23)}" for i in range(400)]
    names = ["path", "line_no", "text"] if kind != "json" else ["path", "seq", "value"]
    rows = [("a", i, t) for i, t in enumerate(texts)] + [("unused", 0, "x"), ("short", 0, "only")]
    records = spark.createDataFrame(rows, names).withColumnRenamed("path", "source").repartition(3)
    cuts = spark.createDataFrame([("a", str(i), *limits) for i, limits in enumerate(LIMITS)] + [("short", "s", 50, OFF)],
                                 "source string, cut string, cap long, maxi long")
    given = dict(write_root=str(tmp_path), cuts=cuts, whole_bytes=whole_bytes, block_bytes=2000, block_records=50)
    chunks = (chunk_elements(records, "cap", "maxi", **given) if kind == "json" else
              chunk_lines(records, "cap", "maxi", header=kind == "header", **given)).toPandas()
    data = [t.encode() for t in texts]
    head, sep, tail = (b"[", b",", b"]") if kind == "json" else (b"", b"\n", b"\n")
    if kind == "header":
        head, data = data[0] + b"\n", data[1:]
    for i, (cap, maxi) in enumerate(LIMITS):
        want = chunks_of(data, cap, maxi, head, sep, tail)
        found = chunks[chunks.source == str(i)].sort_values("chunk_id")
        assert stored(tmp_path / str(i)) == want
        assert found.n_bytes.tolist() == [len(c) for c in want]
        assert found.content_md5.tolist() == [hashlib.md5(c).hexdigest() for c in want]
        assert found.n_items.sum() == len(data)
    assert set(chunks.source) == {str(i) for i in range(len(LIMITS))} | ({"s"} if kind != "header" else set())


def test_chunks_stay_open_between_windows(tmp_path, monkeypatch):
    monkeypatch.setattr(shared_sources, "WINDOW_BYTES", 300)
    texts = [b"x" * (i * 13 % 41) for i in range(900)]
    cuts = [{"cut": str(i), "cap": cap, "maxi": maxi} for i, (cap, maxi) in enumerate(LIMITS)]
    source = shared_sources._Source(cuts, True, "", "\n", "\n", str(tmp_path), False)
    for first in range(0, len(texts), 11):
        lines = pa.array([t + b"\n" for t in texts[first:first + 11]], pa.large_binary())
        offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
        list(source.add(memoryview(lines.buffers()[2]), offsets, np.arange(first, first + len(lines))))
    list(source.close_chunks(last=True))
    for i, (cap, maxi) in enumerate(LIMITS):
        assert stored(tmp_path / str(i)) == chunks_of(texts[1:], cap, maxi, texts[0] + b"\n", b"\n", b"\n")
