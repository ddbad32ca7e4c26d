"""Reading raw files back as ordered lines, and listing folders."""

import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from chunkmill.sources import text_files
from chunkmill.sources.text_files import _case_fold_key as case_fold_key
from chunkmill.sources.text_files import read_lines


def test_line_endings_bom_and_order(spark):
    root = tempfile.mkdtemp(prefix="chunkmill-lines-")
    with open(os.path.join(root, "a.txt"), "wb") as f:
        f.write("﻿h1\r\nx\ry\n\nlast".encode())
    os.makedirs(os.path.join(root, "sub"))
    body = "".join(f"line {i}\n" for i in range(5000)).encode()
    with open(os.path.join(root, "sub", "b.txt"), "wb") as f:
        f.write(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = [r.value for r in sorted((r for r in rows if r.path == "a.txt"), key=lambda r: r.seq)]
    assert a == ["﻿h1", "x", "y", "", "last"]
    b = sorted((r for r in rows if r.path == "sub/b.txt"), key=lambda r: r.seq)
    assert [r.seq for r in b] == list(range(5000))
    assert [r.value for r in b] == [f"line {i}" for i in range(5000)]


def test_case_fold_key_orders_ignoring_case():
    assert case_fold_key("Zeta") > case_fold_key("alpha")
    assert case_fold_key("ABC") == case_fold_key("abc")


def test_raw_counts_and_json_files(spark):
    from chunkmill.sources.json_files import read_json_arrays
    from chunkmill.sources.text_files import count_raw_lines

    root = tempfile.mkdtemp(prefix="chunkmill-raw-")
    for name, data in [("a", b"a\nb"), ("b", b"a\r\nb\r\n"), ("c", b"a\rb"), ("d.json", b'[1, "1", {"b": 2}]\n')]:
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    counts = {r.path: (r.bytes, r.lines) for r in count_raw_lines(spark, root).collect()}
    assert counts["a"] == (3, 1) and counts["b"] == (6, 2) and counts["c"] == (3, 0)
    elems = read_json_arrays(spark, root)[0].collect()
    assert sorted((r.seq, r.value) for r in elems if r.source.endswith("d.json")) == [(0, "1"), (1, '"1"'), (2, '{"b":2}')]


def test_landing_arrivals(spark):
    from chunkmill.streaming.jobs import landing_arrivals

    root = tempfile.mkdtemp(prefix="chunkmill-landing-")
    work = tempfile.mkdtemp(prefix="chunkmill-landing-out-")
    os.makedirs(os.path.join(root, "inbound", "alice"))
    with open(os.path.join(root, "inbound", "alice", "x.csv"), "wb") as f:
        f.write(b"h\n1\n")
    first = landing_arrivals(spark, root, os.path.join(work, "out"), os.path.join(work, "ck")).collect()
    assert [(r.path, r.username, r.size) for r in first] == [("inbound/alice/x.csv", "alice", 4)]
    for name in ("y.csv", "_tmp a.csv", ".hidden", "." + "x.csv." + "0" * 32 + ".tmp"):
        with open(os.path.join(root, "inbound", "alice", name), "wb") as f:
            f.write(b"h\n" if name == "y.csv" else b"")
    again = landing_arrivals(spark, root, os.path.join(work, "out"), os.path.join(work, "ck")).collect()
    assert sorted((r.filename, r.size, bytes(r.content)) for r in again) == [
        (".hidden", 0, b""), ("_tmp a.csv", 0, b""), ("x.csv", 4, b"h\n1\n"), ("y.csv", 2, b"h\n")]


class CountingFile(io.BytesIO):
    """A file that says how much of it was read."""

    taken = 0

    def size(self):
        return len(self.getbuffer())

    def read(self, n=-1):
        data = super().read(n)
        self.taken += len(data)
        return data


def test_last_lines_are_read_from_the_end(monkeypatch):
    rng = random.Random(2)
    monkeypatch.setattr(text_files, "TAIL_BYTES", 3)
    for _ in range(800):
        data = "".join(rng.choices(["a", "é漢", "\n", "\r", "\r\n", "\ufeff"], k=rng.randint(0, 30))).encode()
        lines, at, expected = rng.randint(1, 8), 0, []
        for line in data.splitlines(keepends=True):
            expected.append((at, line.splitlines()[0]))
            at += len(line)
        assert text_files.last_lines(CountingFile(data), lines) == expected[-lines:], data
    monkeypatch.undo()
    long = CountingFile(b"a line of text\n" * 2_000_000)
    assert len(text_files.last_lines(long, 100)) == 100 and long.taken == text_files.TAIL_BYTES


def test_lines_are_read_in_many_tasks_and_never_joined(spark, tmp_path):
    for name in range(60):
        (tmp_path / f"{name}.csv").write_bytes(b"h\n" + b"%d\r\n" % name * 50)
    lines = read_lines(spark, str(tmp_path))
    assert "Join" not in lines._jdf.queryExecution().executedPlan().toString()
    readers = lines.select("path", F.spark_partition_id().alias("task")).distinct()
    assert readers.select("task").distinct().count() > 8 and readers.count() == 60


def test_line_texts_are_those_of_splitlines():
    rng = random.Random(5)
    for _ in range(800):
        data = "".join(rng.choices(["a", "é漢", "\n", "\r", "\r\n", "﻿", "\x0b"], k=rng.randint(0, 30))).encode()
        assert text_files.line_texts(data).to_pylist() == [line.decode() for line in data.splitlines()]
    # Made up for the test: a character cut by a line feed.
    with pytest.raises(ValueError):
        text_files.line_texts("漢".encode()[:2] + b"\n" + "漢".encode()[2:])
