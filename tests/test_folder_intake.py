"""Files taken in from a landing folder: across restarts, with any name, in small ranges."""

import io
import os

import pytest

from chunkmill.sources import text_files
from chunkmill.streaming import intake


def test_each_file_is_taken_in_once(spark, tmp_path):
    root, output = tmp_path / "landing", str(tmp_path / "out")
    first = {"inbound/ann/a.csv": b"h\n1\n2", "inbound/ann/_b.JSON": b"[1, 2]", ".hidden": b"", "inbound/x.json": b"[1", "inbound/bob/c.csv": b"h\n\xff\n"}
    later = {"inbound/bob/sub/d.csv": b"h\r\n", "e.bin": b"\xff\n"}
    expected = {("inbound/ann/a.csv", "ann", 5, 2, "csv", "ok", 1), ("inbound/ann/_b.JSON", "ann", 6, 0, "json", "ok", 1),
                (".hidden", None, 0, 0, "other", "ok", None), ("inbound/x.json", None, 2, 0, "json", "not_array", None),
                ("inbound/bob/c.csv", "bob", 4, 2, "csv", "bad_utf8", None)}
    for files, more in ((first, set()), (later, {("inbound/bob/sub/d.csv", "bob", 3, 1, "csv", "ok", 0), ("e.bin", None, 2, 1, "other", "ok", None)}), ({}, set())):
        for name, content in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_bytes(content)
        expected |= more
        assert sorted(map(tuple, intake.landing_folder_intake(spark, str(root), output).collect()), key=str) == sorted(expected, key=str)
    assert (tmp_path / "out/chunks/inbound/ann/a.csv/p_00000.csv").read_bytes() == b"h\n1\n2\n"
    assert (tmp_path / "out/chunks/inbound/ann/_b.JSON/p_00000.json").read_bytes() == b"[1,2]"
    refused = spark.read.parquet(os.path.join(output, "quarantine"))
    assert {r.path for r in refused.collect()} == {"inbound/x.json", "inbound/bob/c.csv"}


@pytest.mark.parametrize("size", [4, 5, 7, 100])
def test_characters_are_checked_across_ranges(size):
    for data in (b"", b"abc\n", "é漢😀\nß".encode(), b"\x80", b"a\x80b", "漢".encode()[:2], "漢".encode()[:2] + b"a", "é".encode() + b"\x80", b"\xff",
                 b"a" + b"\x80" * 9, "😀".encode() * 3 + b"\xf0\x9f", b"\xed\xa0\x80", b"\xc0\xaf"):
        try:
            data.decode()
            valid = True
        except UnicodeDecodeError:
            valid = False
        parts = [text_files._utf8_part(io.BytesIO(data), start, start + size) for start in range(0, max(len(data), 1), size)]
        assert (sum(p[0] for p in parts), sum(p[1] for p in parts), all(p[2] for p in parts)) == (len(data), data.count(b"\n"), valid), data
