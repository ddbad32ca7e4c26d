"""Jobs over the landing area (``uploads``) and chunked transfers (``upload_slices``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.functions.jsontext import json_array_bytes
from chunkmill.functions.times import utc_date
from chunkmill.functions.utf8 import first_bad_offset
from chunkmill.operators.blobs import assemble, slice_blobs
from chunkmill.operators.merge import merge_new_keys
from chunkmill.operators.writers import concat_groups, leaves_folder
from chunkmill.session import materialize, run_dir
from chunkmill.sources.tables import load
from chunkmill.sources.uploads import current_versions, distinct_uploads


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "uploads")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(uploads(spark, data_dir))


def catalogue(history: DataFrame) -> DataFrame:
    """Catalogue rows from upload history: current version per path and version count."""
    cur = current_versions(history)
    return cur.select("path", "filename", "username", "uploaded_at",
                      F.octet_length("content").cast("long").alias("size"),
                      F.md5("content").alias("content_md5"), "versions")


def latest_uploads_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Maintain a catalogue of the current version of every uploaded path.

    Distinct events are merged into a keyed history (path, time, content hash), and the
    catalogue is derived from it, so replaying rows in any order leaves it unchanged and
    an older upload never replaces a newer one.
    """
    table = table or os.path.join(run_dir(spark, "upload_catalogue"), "history")
    events = distinct_uploads(uploads(spark, data_dir)).withColumn("content_sha", F.sha2("content", 256))
    history = merge_new_keys(spark, events, table, ["path", "uploaded_at", "content_sha"])
    return catalogue(history)


def count_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bytes and 0x0A bytes of the current version of every uploaded file."""
    content = F.col("content")
    size = F.octet_length(content)
    without_lf = F.octet_length(F.replace(content.cast("string"), F.lit("\n"), F.lit("")))
    return current(spark, data_dir).select("path", size.cast("long").alias("bytes"),
                                           (size - without_lf).cast("long").alias("lines"))


def count_upload_json_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level item count and bytes of current ``.json`` uploads; invalid ones flagged."""
    cur = current(spark, data_dir).where(F.lower("filename").endswith(".json"))
    parsed = cur.select("path", json_array_bytes(F.col("content")).alias("p"))
    valid = F.col("p.status") == "array"
    return parsed.select("path", valid.alias("valid"), F.when(valid, F.col("p.bytes")).alias("bytes"),
                         F.when(valid, F.size("p.items").cast("long")).alias("items"))


def invalid_utf8_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files whose bytes are not valid UTF-8, with the first bad byte's offset."""
    cur = current(spark, data_dir).where(~F.is_valid_utf8("content"))
    return cur.select("path", F.octet_length("content").cast("long").alias("size"),
                      first_bad_offset(F.col("content")).alias("first_bad_offset"))


def landing_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: upload events, distinct paths, bytes received, empty files."""
    ev = distinct_uploads(uploads(spark, data_dir))
    n = F.octet_length("content")
    return ev.groupBy("username", utc_date(F.col("uploaded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"), F.count_distinct("path").alias("paths"),
        F.sum(n).cast("long").alias("bytes"), F.count(F.when(n == 0, 1)).alias("empty_files"))


def size_mismatched_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upload events whose recorded size differs from the bytes received."""
    ev = distinct_uploads(uploads(spark, data_dir))
    actual = F.octet_length("content").cast("long")
    return ev.where(F.col("size") != actual).select(
        "path", "uploaded_at", F.col("size").alias("recorded_size"), actual.alias("actual_size"))


def chunk_upload_blobs(spark: SparkSession, data_dir: str, chunk_bytes: int = 1024) -> DataFrame:
    """Current version of every upload in 1 KB base64 slices, for download."""
    return slice_blobs(current(spark, data_dir), "path", "content", chunk_bytes)


def blob_slice_roundtrip(spark: SparkSession, data_dir: str, chunk_bytes: int = 1024) -> DataFrame:
    """Slice every current upload, assemble the slices again and compare byte for byte."""
    cur = current(spark, data_dir).select("path", "content")
    slices = slice_blobs(cur, "path", "content", chunk_bytes)
    back = assemble(slices, ["path"], "chunk_id", "content")
    return back.join(cur, "path").select(
        "path", "slices", F.octet_length("data").cast("long").alias("size"),
        F.md5("data").alias("content_md5"), (F.col("data") == F.col("content")).alias("same"))


def compact_upload_folders(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Concatenate the current files of each landing folder, in path order, into one
    target file per folder (written under a temporary name, then renamed)."""
    root = run_dir(spark, "compacted", run_id)
    cur = current(spark, data_dir).select(
        "path", "content", F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"))
    out = concat_groups(cur, "folder", "path", "content", root, lambda g: f"{g}/_compacted")
    return materialize(out).select(F.col("group").alias("folder"), "n_files", "n_bytes", "content_md5")


def slice_states(slices: DataFrame) -> DataFrame:
    """Per transfer: slices seen, gaps, final-slice and offset checks, completeness."""
    fields = ["transfer_id", "slice_no", "path", "offset", "read_bytes", "done", "content"]
    copies = slices.select(*fields).dropDuplicates(fields)
    per_slice = copies.groupBy("transfer_id", "slice_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("path"),
        F.min_by("offset", "content").alias("offset"), F.min_by("read_bytes", "content").alias("read_bytes"),
        F.max("done").alias("done"), F.min("content").alias("content"))
    by_slice = Window.partitionBy("transfer_id").orderBy("slice_no")
    per_slice = per_slice.select(
        "*", F.lag("slice_no").over(by_slice).alias("prev_no"),
        F.lag("offset").over(by_slice).alias("prev_offset"),
        F.sum("read_bytes").over(by_slice.rowsBetween(Window.unboundedPreceding, 0)).alias("through"))
    link_ok = F.when(F.col("slice_no") == 0, F.col("offset") == F.col("read_bytes")).when(
        F.col("prev_no") == F.col("slice_no") - 1,
        F.col("offset") == F.col("prev_offset") + F.col("read_bytes")).otherwise(F.lit(True))
    return per_slice.groupBy("transfer_id").agg(
        F.min("path").alias("path"), F.count(F.lit(1)).alias("slices_seen"),
        F.min("slice_no").alias("min_no"), F.max("slice_no").alias("max_slice_no"),
        F.array_sort(F.collect_list("slice_no")).alias("seen"),
        F.max("done").alias("has_done"),
        F.count(F.when(F.col("done"), 1)).alias("n_done"),
        F.max_by("done", "slice_no").alias("last_done"),
        F.bool_and(link_ok).alias("offsets_ok"),
        F.bool_and(F.col("offset") == F.col("through")).alias("offsets_sum_ok"),
        F.max("copies").alias("max_copies"))


def _complete(states: DataFrame):
    return ((F.col("min_no") == 0) & (F.col("slices_seen") == F.col("max_slice_no") + 1)
            & (F.col("n_done") == 1) & F.col("last_done") & F.col("offsets_sum_ok")
            & (F.col("max_copies") == 1))


def assemble_transfers(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Reassemble complete transfers (retries counted once) into files under an output
    root, ``<root>/<transfer_id>/<path>``; report slices, size and checksum.

    Slices are decoded on the JVM, then streamed per transfer in slice order into the
    target (temporary name, then rename) with an incremental MD5, so a task holds one
    slice at a time, never a whole file. Incomplete transfers are never written, nor are those
    whose path leads out of their folder; ``<root>/refused`` names these.
    """
    slices = load(spark, data_dir, "upload_slices")
    states = materialize(slice_states(slices))
    whole = states.where(_complete(states)).select("transfer_id", "path")
    root = run_dir(spark, "transfers", run_id)
    # An absolute path counts from the transfer's folder too.
    outside = leaves_folder(F.regexp_replace("path", "^/+", ""))
    whole.where(outside).write.mode("overwrite").parquet(f"{root}/refused")
    complete = whole.where(~outside)
    fields = ["transfer_id", "slice_no", "content"]
    parts = (slices.select(*fields).dropDuplicates(fields).join(complete, "transfer_id")
             .select(F.concat_ws("/", F.col("transfer_id").cast("string"), "path").alias("target"),
                     "slice_no", F.unbase64("content").alias("data")))
    written = materialize(concat_groups(parts, "target", "slice_no", "data", root, lambda g: g))
    return written.select(
        F.regexp_extract("group", "^([0-9]+)/", 1).cast("long").alias("transfer_id"),
        F.regexp_extract("group", "^[0-9]+/(.*)$", 1).alias("path"),
        F.col("n_files").alias("slices"), F.col("n_bytes").alias("size"), "content_md5")


def incomplete_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that cannot be assembled: gaps, no final slice, inconsistent offsets."""
    states = slice_states(load(spark, data_dir, "upload_slices"))
    missing = F.array_except(F.sequence(F.lit(0).cast("long"), F.col("max_slice_no")), F.col("seen"))
    return states.where(~_complete(states)).select(
        "transfer_id", "path", "slices_seen", "max_slice_no", F.array_sort(missing).alias("missing"),
        "has_done", "offsets_ok")


# Reference SQL (DuckDB, tables registered as views) stating what the jobs above return.

LANDING_DAILY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT path, filename, size, username, event, uploaded_at, content FROM uploads)
SELECT username, CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*)::BIGINT AS uploads,
       COUNT(DISTINCT path)::BIGINT AS paths, SUM(octet_length(content))::BIGINT AS bytes,
       COUNT(*) FILTER (WHERE octet_length(content) = 0)::BIGINT AS empty_files
FROM d GROUP BY ALL
"""

SIZE_MISMATCHED_UPLOADS_SQL = """
SELECT path, uploaded_at, size AS recorded_size, octet_length(content)::BIGINT AS actual_size
FROM (SELECT DISTINCT path, filename, size, username, event, uploaded_at, content FROM uploads)
WHERE size <> octet_length(content)
"""

LATEST_UPLOADS_MERGE_SQL = """
WITH d AS (SELECT DISTINCT path, filename, username, uploaded_at, content FROM uploads),
r AS (SELECT *, row_number() OVER (PARTITION BY path
                                   ORDER BY uploaded_at DESC, content DESC, filename DESC, username DESC) AS rn
      FROM d),
v AS (SELECT path, COUNT(*)::BIGINT AS versions FROM (SELECT DISTINCT path, uploaded_at, content FROM uploads)
      GROUP BY path)
SELECT path, filename, username, uploaded_at, octet_length(content)::BIGINT AS size,
       md5(content) AS content_md5, versions
FROM r JOIN v USING (path) WHERE rn = 1
"""


def upload_duplicate_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current uploaded files whose bytes equal another current file's: one row per such
    path with the shared checksum, size and how many paths hold the same bytes.

    Equality is by SHA-256 of the whole content (grouped and counted partially per
    task); the MD5 is reported for matching against chunk checksums."""
    cur = current(spark, data_dir).select(
        "path", F.sha2("content", 256).alias("sha256"), F.md5("content").alias("content_md5"),
        F.octet_length("content").cast("long").alias("size"))
    copies = cur.groupBy("sha256").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return cur.join(copies, "sha256").select("path", "content_md5", "size", "copies")


UPLOAD_DUPLICATE_CONTENTS_SQL = """
WITH d AS (SELECT DISTINCT path, filename, username, uploaded_at, content FROM uploads),
r AS (SELECT *, row_number() OVER (PARTITION BY path
                                   ORDER BY uploaded_at DESC, content DESC, filename DESC, username DESC) AS rn
      FROM d),
c AS (SELECT path, content FROM r WHERE rn = 1),
g AS (SELECT content, COUNT(*)::BIGINT AS copies FROM c GROUP BY content HAVING COUNT(*) > 1)
SELECT c.path, md5(c.content) AS content_md5, octet_length(c.content)::BIGINT AS size, g.copies
FROM c JOIN g USING (content)
"""
