"""Taking in files as they land in a folder, each one once, whatever its name or size."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.operators.chunking import chunk_elements, chunk_lines
from chunkmill.operators.merge import merge_new_keys, read_table
from chunkmill.operators.writers import filesystem
from chunkmill.session import materialize, ship_package
from chunkmill.sources.json_files import read_json_arrays
from chunkmill.sources.text_files import count_raw_lines, list_tree, read_lines
from chunkmill.streaming.common import run_available

#: Names that :func:`chunkmill.operators.writers.write_atomic` gives to unfinished files.
UNFINISHED = r"^\..*\.[0-9a-f]{32}\.tmp$"


def landed_files(spark: SparkSession, root: str, listing: str) -> DataFrame:
    """A stream of the files (path, size) below ``root``, hidden and empty ones included.

    Each call lists the folder and adds the paths never seen before to the table at ``listing``,
    which the stream reads. A path therefore comes once, also across restarts.
    """
    ship_package(spark)
    found = list_tree(spark, root).where(~F.col("is_dir") & ~F.col("name").rlike(UNFINISHED)).select("path", "size")
    fs, folder = filesystem(listing)
    if fs.get_file_info(folder).type.name != "NotFound":
        found = found.join(spark.read.schema("path string").parquet(listing), "path", "left_anti")
    found.write.mode("append").parquet(listing)
    return spark.readStream.schema("path string, size long").parquet(listing)


def take_in(files: DataFrame, root: str, chunk_folder: str, limit: int) -> DataFrame:
    """Check, count and chunk files (path, size) below ``root``.

    CSV and JSON files are chunked below ``chunk_folder``, in a folder per path. Everything is read
    in byte ranges, so no file is ever held whole. Returns path, username (the second folder of
    a path with three parts or more), size, lines (LF bytes), kind (csv, json or other), status
    (``bad_utf8``, ``not_array`` or ``ok``) and partitions (number of chunks; null if not chunked).
    """
    spark = files.sparkSession
    name, parts = F.lower("path"), F.split("path", "/")
    kind = F.when(name.endswith(".csv"), "csv").when(name.endswith(".json"), "json").otherwise("other")
    counted = materialize(count_raw_lines(spark, root, files=files).withColumn("kind", kind))
    usable = counted.where("valid_utf8").select("path", F.col("bytes").alias("size"), "kind")
    lines = read_lines(spark, root, files=usable.where("kind = 'csv'"))
    csv = chunk_lines(materialize(lines.select(F.col("path").alias("source"), F.col("seq").alias("line_no"), F.col("value").alias("text"))),
                      limit, write_root=chunk_folder)
    elements, problems = read_json_arrays(spark, root, files=usable.where("kind = 'json'"))
    arrays = materialize(elements.join(problems, "source", "left_anti"))
    chunks = csv.select("source").unionByName(chunk_elements(arrays, limit, write_root=chunk_folder).select("source"))
    made = materialize(chunks.groupBy(F.col("source").alias("path")).agg(F.count(F.lit(1)).alias("made")))
    status = (F.when((F.col("kind") != "other") & ~F.col("valid_utf8"), "bad_utf8")
              .when(F.col("problem").isNotNull(), "not_array").otherwise("ok"))
    checked = counted.join(problems.withColumnRenamed("source", "path"), "path", "left").join(made, "path", "left").withColumn("status", status)
    return checked.select(
        "path", F.when(F.size(parts) >= 3, F.get(parts, F.lit(1))).alias("username"), F.col("bytes").alias("size"), "lines", "kind", "status",
        F.when((F.col("kind") != "other") & (F.col("status") == "ok"), F.coalesce("made", F.lit(0))).cast("long").alias("partitions"))


def landing_folder_intake(spark: SparkSession, root: str, output: str, limit: int = 16384) -> DataFrame:
    """Take in all files that have landed below ``root`` since the last call with this ``output``.

    Chunks go to ``output``/chunks, files that can't be used are named in ``output``/quarantine, and
    the table of all files taken in so far is returned. A batch that is cut off runs again: chunks
    are replaced by renaming and results are keyed by path, so no file counts twice.
    """
    table = os.path.join(output, "files")

    def write(batch: DataFrame, batch_id: int) -> None:
        taken = materialize(take_in(materialize(batch), root, os.path.join(output, "chunks"), limit))
        taken.where("status <> 'ok'").write.mode("overwrite").parquet(os.path.join(output, "quarantine", f"batch={batch_id}"))
        merge_new_keys(spark, taken, table, ["path"])

    run_available(landed_files(spark, root, os.path.join(output, "listing")).writeStream.foreachBatch(write)
                  .option("checkpointLocation", os.path.join(output, "checkpoint")).trigger(availableNow=True).start())
    return read_table(spark, table)
