"""Changed records of repeated CSV uploads: what is counted, what is delivered, and restarts."""

import os
from collections import Counter

from chunkmill.plans import change_jobs


def delivered(output):
    """Lines per version and the number of files, header left out of all but the first chunk."""
    lines, files = {}, 0
    for folder, _, names in os.walk(os.path.join(output, "target")):
        for name in sorted(n for n in names if not n.endswith(".receipt")):
            with open(os.path.join(folder, name), encoding="utf-8") as file:
                header, *rest = file.read().split("\n")[:-1]
            lines.setdefault(os.path.basename(folder), [header]).extend(rest)
            files += 1
    return lines, files


def test_only_new_records_are_delivered_once(spark, tmp_path):
    uploads = [("a.csv", 1, b"id,n\r\n1,x\r\n1,x\n\n2,y"), ("a.csv", 2, b"id,m\n2,y\n3,z\n1,x\n1,x\n1,x\n3,z\n"), ("a.csv", 2, b"id,m\n2,y\n3,z\n1,x\n1,x\n1,x\n3,z\n"),
               ("a.csv", 3, b""), ("B.CSV", 1, b"only\n"), ("bad.csv", 1, b"\xff\n"), ("c.txt", 1, b"x\ny\n")]
    table = spark.createDataFrame(uploads, "path string, uploaded_at int, content binary")
    versions, invalid = change_jobs.csv_versions(table)
    assert [tuple(r) for r in invalid.collect()] == [("bad.csv", 1)]
    counts = change_jobs.import_changed_records(versions, str(tmp_path), limit=16)
    expected = {("a.csv", 1, 1, 4, 0, 0), ("a.csv", 2, 2, 3, 1, 3), ("a.csv", 3, 3, 0, 6, 0), ("B.CSV", 1, 1, 0, 0, 0)}
    assert set(map(tuple, counts.collect())) == expected
    lines, files = delivered(tmp_path)
    assert {name: (got[0], Counter(got[1:])) for name, got in lines.items()} == {
        "a.csv%401": ("id,n", Counter(["1,x", "1,x", "", "2,y"])), "a.csv%402": ("id,m", Counter(["3,z", "3,z", "1,x"]))}
    stamps = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(tmp_path) for f in names}
    assert set(map(tuple, change_jobs.import_changed_records(versions, str(tmp_path), limit=16).collect())) == expected
    assert delivered(tmp_path) == (lines, files) and files > 2
    assert stamps == {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(tmp_path) for f in names}
