"""Slicing and reassembly of binary content, and raw byte and line-feed counting."""

import base64

from pyspark.sql import functions as F

from chunkmill.operators.blobs import assemble, slice_blobs
from chunkmill.functions.utf8 import valid_prefix_length


def test_slices_and_round_trip(spark):
    data = bytes(range(25))
    df = spark.createDataFrame([("a", data), ("empty", b"")], "key string, content binary")
    slices = slice_blobs(df, "key", "content", 10).orderBy("key", "chunk_id").collect()
    a = [s for s in slices if s.key == "a"]
    assert [s.read for s in a] == [10, 10, 5]
    assert [s.offset for s in a] == [10, 20, 25]
    assert [s.done for s in a] == [False, False, True]
    assert b"".join(base64.b64decode(s.content) for s in a) == data
    empty = [s for s in slices if s.key == "empty"]
    assert [(s.chunk_id, s.read, s.offset, s.done, s.content) for s in empty] == [(0, 0, 0, True, "")]
    back = assemble(slice_blobs(df, "key", "content", 10), ["key"], "chunk_id", "content").collect()
    assert {r.key: bytes(r.data) for r in back} == {"a": data, "empty": b""}


def test_line_feed_counting_is_bytewise(spark):
    rows = [("a", b"a\nb"), ("b", b"a\r\nb\r\n"), ("c", b"a\rb"), ("d", b""), ("sjis", b"\x83\x5c\n")]
    df = spark.createDataFrame(rows, "k string, c binary")
    size = F.octet_length("c")
    lf = size - F.octet_length(F.replace(F.col("c").cast("string"), F.lit("\n"), F.lit("")))
    got = {r.k: (r.b, r.l) for r in df.select("k", size.alias("b"), lf.alias("l")).collect()}
    assert got == {"a": (3, 1), "b": (6, 2), "c": (3, 0), "d": (0, 0), "sjis": (3, 1)}


def test_valid_utf8_prefix():
    assert valid_prefix_length(b"ok\xff") == 2
    assert valid_prefix_length("あ".encode()[:2]) == 0
    assert valid_prefix_length(b"\xed\xa0\x80") == 0
    assert valid_prefix_length(b"\xc0\xaf") == 0
    assert valid_prefix_length("fine".encode()) == 4
