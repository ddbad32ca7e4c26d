"""Inputs that ordinary test tables lack: odd file names, odd line ends, odd JSON, odd requests."""

import io
import os

import pytest
from pyspark.sql import functions as F
from chunkmill.operators.writers import filesystem, inside
from chunkmill.plans import csv_chunks, file_jobs
from chunkmill.sources.snapshots import readable
from chunkmill.sources.text_files import _case_fold_key, count_raw_lines, lines_from, read_lines
from chunkmill.streaming.common import run_available, table_stream
from chunkmill.streaming.jobs import split_text_lines


class Sized(io.BytesIO):
    def size(self):
        return len(self.getvalue())


@pytest.mark.parametrize("data", [
    b"", b"\n", b"\r", b"a", b"a\r\nb\rc\nd", b"a\r\n\r\n\r\rb", b"\r\n", b"ab\r", b"\n\nlast", b"long line without end" * 3])
def test_ranges_of_any_size_give_every_line_once(data):
    for width in range(1, 12):
        got = [line for start in range(0, max(len(data), 1), width) for line in lines_from(Sized(data), start, start + width)]
        assert got == data.splitlines()


def test_all_files_are_read_whatever_their_names(spark, tmp_path):
    files = {"d e.csv": b"h\n1\n\n", ".hidden": b"x", "_tmp/a%20b": b"\xef\xbb\xbfy\r\nz", "empty": b""}
    for name, data in files.items():
        os.makedirs(os.path.dirname(tmp_path / name), exist_ok=True)
        (tmp_path / name).write_bytes(data)
    got = sorted(map(tuple, read_lines(spark, str(tmp_path), range_bytes=3).collect()))
    assert got == sorted((name, i, line.decode()) for name, data in files.items() for i, line in enumerate(data.splitlines()))
    counts = {r["path"]: (r["bytes"], r["lines"]) for r in count_raw_lines(spark, str(tmp_path), range_bytes=3).collect()}
    assert counts == {name: (len(data), data.count(b"\n")) for name, data in files.items()}


def test_stream_reads_a_table_kept_as_a_folder(spark, tmp_path):
    spark.range(90).repartition(3).write.parquet(str(tmp_path / "t.parquet"))
    run_available(table_stream(spark, str(tmp_path), "t").writeStream.format("parquet").trigger(availableNow=True)
                  .option("checkpointLocation", str(tmp_path / "c")).start(str(tmp_path / "out")))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 90


def test_only_line_ends_end_lines(spark):
    row = spark.createDataFrame([("h\n1\n\n", "a,,\u2028", "INFO 2026-03-02 00:00:00,000 [t] [processor: p; event: e] l: x\u2028y\u0085z")],
                                "a string, b string, c string").select(
        split_text_lines(F.col("a").cast("binary")), file_jobs.csv_fields(F.col("b")), F.col("c").rlike(file_jobs.LOG_START)).first()
    assert list(row) == [["h", "1", ""], ["a", "", "\u2028"], True]


def test_snapshot_is_one_object_and_nothing_else(spark):
    rows = spark.createDataFrame([('{"a":1}',), ('{"a":1} xyz',), ('{"a":1},{}',), ("[1]",), (None,)], "b string")
    assert [bool(r[0]) for r in rows.select(readable(F.col("b"))).collect()] == [True, False, False, False, False]


def test_paths_stay_below_the_output_folder():
    assert inside("/out", "a/b.csv") == "/out/a/b.csv"
    for path in ("../x", "a/../../x", "/etc/x", "..", ""):
        with pytest.raises(ValueError):
            inside("/out", path)
    assert type(filesystem("s3a://bucket/key?region=us-east-1")[0]).__name__ == "S3FileSystem"


def test_rerun_with_fewer_chunks_leaves_no_old_file(spark, tmp_path):
    from chunkmill.session import run_dir

    def write(lines, folder):
        spark.createDataFrame([("a.csv", i, "x" * 100, "\n") for i in range(lines)],
                              "path string, line_no long, text string, eol string").write.parquet(f"{tmp_path}/{folder}/file_lines.parquet")
        return csv_chunks.write_csv_chunk_files(spark, f"{tmp_path}/{folder}", run_id=f"rerun-{os.getpid()}").count()

    assert write(1000, "one") > write(10, "two") == 1
    base = run_dir(spark, "csv_chunks", f"rerun-{os.getpid()}")
    with open(f"{base}/_current") as file:
        assert os.listdir(f"{base}/{file.read()}/a.csv") == ["p_00000.csv"]


def test_dotted_capital_i_sorts_as_i():
    assert _case_fold_key("\u0130") == _case_fold_key("i")
