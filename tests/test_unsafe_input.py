"""Paths that lead out of the output folder, and files refused at their first arrival."""

import base64
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chunkmill.operators import writers
from chunkmill.plans import upload_jobs
from chunkmill.session import run_dir
from chunkmill.streaming import jobs

PATHS = ["a", "a/b", "../a", "a/../b", "a/../../b", "/a", "", ".", "a/..", "..", "./a", "a//b", "a/./..", "..a/b", "a/b/../../../c/d/e"]


def test_refused_paths_are_those_that_leave_the_folder(spark):
    refused = {r[0]: r[1] for r in spark.createDataFrame([(p,) for p in PATHS], "path string").select(
        "path", writers.leaves_folder(F.col("path"))).collect()}
    for path in PATHS:
        try:
            writers.inside("/root/out", path)
            assert not refused[path], path
        except ValueError:
            assert refused[path], path


def test_one_unsafe_transfer_does_not_stop_the_others(spark, tmp_path):
    # Made-up transfers; the second one's path leads out of its folder.
    rows = [(i, path, 0, 2, 2, True, base64.b64encode(b"ok").decode(), datetime(2026, 3, 2)) for i, path in enumerate(["a.txt", "../../x.txt", "b/c.txt"])]
    spark.createDataFrame(rows, "transfer_id long, path string, slice_no long, offset long, read_bytes long, done boolean, content string, sent_at timestamp") \
        .write.parquet(str(tmp_path / "upload_slices.parquet"))
    run = os.path.basename(tmp_path) + str(os.getpid())
    assert sorted(r.path for r in upload_jobs.assemble_transfers(spark, str(tmp_path), run).collect()) == ["a.txt", "b/c.txt"]
    assert [r.transfer_id for r in spark.read.parquet(f"{run_dir(spark, 'transfers', run)}/refused").collect()] == [1]


def test_files_are_joined_inside_the_root_only(spark, tmp_path):
    (tmp_path / "in").write_bytes(b"x")
    parts = spark.createDataFrame([("../out", 0, str(tmp_path / "in"))], "target string, ordinal int, path string")
    with pytest.raises(Exception, match="leaves the output folder"):
        writers.concat_files(parts, str(tmp_path / "root")).collect()
    assert not (tmp_path / "out").exists()


def test_a_refused_file_has_arrived(spark, tmp_path):
    schema = "path string, filename string, size long, username string, event string, uploaded_at timestamp, content binary"
    row = lambda day, name, content: (f"inbound/u/{name}", name, 1, "u", "upload", datetime(2026, 3, day), content)
    run = os.path.basename(tmp_path) + str(os.getpid())
    for part, rows in (("", [row(2, "a.csv", b"\xff"), row(2, "b.csv", b"h\n1\n")]), ("_part1", [row(3, "a.csv", b"h\n1\n"), row(3, "c.csv", b"h\n")])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"uploads{part}.parquet"))
        found = jobs.chunk_arriving_csv_stream(spark, str(tmp_path), run_id=run).collect()
    assert {(r.path, r.partitions) for r in found} == {("inbound/u/b.csv", 1), ("inbound/u/c.csv", 0)}
