"""Importing CSV files into a table so that each file arrives completely or not at all."""

from __future__ import annotations

import os
import posixpath
import uuid

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.operators.chunking import utf8_len
from chunkmill.operators.ordering import number_rows
from chunkmill.operators.quoted_csv import BYTE_ORDER_MARK, csv_records
from chunkmill.operators.writers import filesystem, write_atomic
from chunkmill.plans.csv_chunks import csv_lines
from chunkmill.session import materialize, run_dir

MOST_CHUNK_BYTES = 50_000_000
TARGET_SCHEMA = "path string, chunk_id long, seq long, fields array<string>"
_QUOTED = '"([^"]*+(?:""[^"]*+)*+)"'


def csv_values(record: Column) -> Column:
    """The values of a CSV record, in order.

    A field that opens with a quote loses it and the closing one, and doubled quotes inside become
    one; everything else stays as written, text after the closing quote included.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f',({_QUOTED}[^,]*+|[^,]*+)'), F.lit(1))

    def value(field: Column) -> Column:
        inner = F.regexp_extract(field, rf"\A{_QUOTED}", 1)
        rest = F.substring(field, F.length(inner) + 3, F.length(field))
        return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    return F.transform(fields, value)


def parsed_records(lines: DataFrame) -> DataFrame:
    """Records of CSV lines (source, line_no, text) with their values: source, line_no, closed, bytes, fields.

    A file's leading byte order mark is dropped, and so are records without any character.
    """
    records = csv_records(lines)
    marked = lines.where(F.col("text").startswith(BYTE_ORDER_MARK)).select("source").distinct()
    firsts = lines.join(marked, "source", "left_semi").groupBy("source").agg(F.min("line_no").alias("line_no")).withColumn("first", F.lit(True))
    text = F.when(F.col("first") & F.col("text").startswith(BYTE_ORDER_MARK), F.expr("substring(text, 2)")).otherwise(F.col("text"))
    return (records.join(firsts, ["source", "line_no"], "left").withColumn("text", text).where("text <> ''")
            .select("source", "line_no", "closed", utf8_len("text").alias("bytes"),
                    F.when(F.col("closed"), csv_values(F.col("text"))).alias("fields")))


def loads(target: str) -> list[str]:
    """Folders of the finished loads that make up the table at ``target``."""
    fs, base = filesystem(target)
    listed = fs.get_file_info(pafs.FileSelector(posixpath.join(base, "loads"), allow_not_found=True))
    return [os.path.join(target, "parts", info.base_name) for info in listed if not info.base_name.startswith(".")]


def imported(spark: SparkSession, target: str) -> DataFrame:
    """The table's rows: path, chunk_id, seq, fields."""
    parts = [os.path.join(folder, "rows") for folder in loads(target)]
    return spark.read.schema(TARGET_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], TARGET_SCHEMA)


def import_files(lines: DataFrame, target: str, limit: int = MOST_CHUNK_BYTES) -> DataFrame:
    """Add the records of CSV files (source, line_no, text) to the table at ``target``.

    A file's first record is its header. A file is rejected as a whole if a record has another
    number of values or if a quote is never closed. The others are written in chunks of at most
    ``limit`` bytes (a longer record makes a chunk of its own), in file order. All files of a load
    show up together once everything is written; a failed load removes what it wrote. Files that the
    table already has are skipped, so a load can be repeated.

    Returns the rejected files with their first broken record: path, line_no, closed, values, expected.
    """
    spark = lines.sparkSession
    done = [os.path.join(folder, "files") for folder in loads(target)]
    if done:
        lines = lines.join(spark.read.parquet(*done).select(F.col("path").alias("source")), "source", "left_anti")
    records = materialize(parsed_records(lines))
    files = records.groupBy("source").agg(F.min("line_no").alias("header"), F.max("bytes").alias("longest"),
                                          F.min_by(F.size("fields"), "line_no").alias("expected"))
    wrong = ~F.col("closed") | (F.size("fields") != F.col("expected"))
    broken = materialize(records.join(files, "source").where(wrong).groupBy("source").agg(
        F.min(F.struct("line_no", "closed", F.size("fields").alias("values"), "expected")).alias("first")))
    whole = materialize(files.join(broken, "source", "left_anti"))
    rows = number_rows(records.join(whole, "source").where("line_no > header"), ["source"], "line_no", sums=["bytes"])
    # Records that begin within limit - longest bytes of each other fit into one chunk.
    chunk = F.floor(F.col("bytes_before") / F.greatest(F.lit(limit) - F.col("longest"), F.lit(1))).cast("long")
    rows = rows.select(F.col("source").alias("path"), chunk.alias("chunk_id"), "seq", "fields")

    load = uuid.uuid4().hex
    fs, base = filesystem(target)
    try:
        rows.repartitionByRange("path", "chunk_id").sortWithinPartitions("path", "seq").write.parquet(os.path.join(target, "parts", load, "rows"))
        whole.select(F.col("source").alias("path")).write.parquet(os.path.join(target, "parts", load, "files"))
        write_atomic(fs, posixpath.join(base, "loads", load), b"")
    except BaseException:
        own = posixpath.join(base, "parts", load)
        if fs.get_file_info(own).type.name == "Directory":
            fs.delete_dir(own)
        raise
    return broken.select(F.col("source").alias("path"), "first.*")


def import_whole_csv_files(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Import every CSV file completely or not at all: path, seq and the values of each record.

    Rejected files are listed in ``rejected`` beside the table, with their first broken record.
    """
    root = run_dir(spark, "csv_import", run_id)
    target = os.path.join(root, "table")
    import_files(csv_lines(spark, data_dir), target).write.mode("overwrite").parquet(os.path.join(root, "rejected"))
    return imported(spark, target).select("path", "seq", "fields")
