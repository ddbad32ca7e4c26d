"""Streaming jobs over the landing stream, the log stream, the snapshot stream and the
record-change stream.

Every job uses the ``availableNow`` trigger and a checkpoint: a stopped job restarted
with the same run id resumes from its last committed batch. Sinks are Spark's
exactly-once file sink or ``foreachBatch`` merges keyed so that a replayed batch
changes nothing.
"""

from __future__ import annotations

import os
import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.functions.lines import split_text_lines
from chunkmill.functions.levels import normalised_level
from chunkmill.functions.times import utc_millis_text
from chunkmill.functions.width import to_fullwidth
from chunkmill.operators.chunking import chunk_lines
from chunkmill.operators.merge import merge_new_keys, read_table
from chunkmill.operators.ordering import top_n
from chunkmill.operators.writers import filesystem
from chunkmill.plans.kana_jobs import RECORD_COLUMNS, TEXT_COLUMNS, convert_columns
from chunkmill.plans.metric_jobs import blocked_alerts
from chunkmill.sources.snapshots import parse_snapshots, quarantine
from chunkmill.session import ship_package
from chunkmill.streaming.intake import landed_files
from chunkmill.streaming.common import run_available, stream_dirs, table_stream

MOST_CONTENT_BYTES = 1 << 30
RECENT_FIELDS = ["seq", "epoch_millis", "level", "logger", "message"]


def recent_logs_stream(spark: SparkSession, data_dir: str, capacity: int = 5000, lines: int = 100,
                       run_id: str | None = None) -> DataFrame:
    """Keep the newest ``capacity`` distinct events per host (ordered by ``seq``, never by
    arrival) and emit the newest ``lines`` per host after each batch.

    The buffer after a batch is a table of its own, made from the one before and the batch's
    rows, so a replayed batch changes nothing and one busy host is spread over tasks.
    """
    checkpoint, out = stream_dirs(spark, "recent_logs_stream", run_id)
    events = table_stream(spark, data_dir, "log_events").select("host", *RECENT_FIELDS)
    answers = os.path.join(out, "answers")

    def buffer(batch_id: int) -> str:
        return os.path.join(out, "buffers", str(batch_id))

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.unionByName(spark.read.parquet(buffer(batch_id - 1))) if batch_id else batch
        newest = top_n(known.dropDuplicates(["host", "seq"]), ["host"], "seq", capacity)
        newest.select(*batch.columns).write.mode("overwrite").parquet(buffer(batch_id))
        by_seq = Window.partitionBy("host").orderBy(F.desc("seq"))
        last = spark.read.parquet(buffer(batch_id)).withColumn("_n", F.row_number().over(by_seq)).where(F.col("_n") <= lines)
        last.drop("_n").write.mode("overwrite").parquet(os.path.join(answers, f"batch={batch_id}"))

    run_available(events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    emitted = spark.read.parquet(answers)
    current = emitted.where(F.col("batch") == F.lit(emitted.agg(F.max("batch")).first()[0]))
    return current.select("host", "seq", utc_millis_text(F.col("epoch_millis")).alias("timestamp"),
                          "level", "logger", "message")


def blocked_thread_alerts_stream(spark: SparkSession, data_dir: str, threshold: int = 5,
                                 run_id: str | None = None) -> DataFrame:
    """Raise the BLOCKED-thread alert as snapshots arrive, once per ``(host, collected_at)``;
    unreadable bodies go to a quarantine folder."""
    checkpoint, out = stream_dirs(spark, "blocked_alerts_stream", run_id)
    raw = table_stream(spark, data_dir, "jvm_snapshots")
    table = os.path.join(out, "alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        quarantine(batch).write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"batch={batch_id}"))
        merge_new_keys(spark, blocked_alerts(parse_snapshots(batch), threshold), table, ["host", "collected_at"])

    run_available(raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    result = read_table(spark, table)
    if result is None:
        return blocked_alerts(parse_snapshots(spark.read.parquet(os.path.join(data_dir, "jvm_snapshots.parquet")).where(F.lit(False))))
    return result


def fullwidth_records_stream(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Convert change rows to full width as they arrive and append them to a clean table
    (file sink with checkpoint: no row lost or written twice across restarts)."""
    checkpoint, out = stream_dirs(spark, "fullwidth_stream", run_id)
    rows = convert_columns(table_stream(spark, data_dir, "kana_records").select(*RECORD_COLUMNS),
                           TEXT_COLUMNS, to_fullwidth)
    run_available(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start(out))
    return spark.read.parquet(out)


def log_level_counts_stream(spark: SparkSession, data_dir: str, lateness: str = "10 minutes",
                            run_id: str | None = None) -> DataFrame:
    """Events per host, normalised level and event-time minute from the live stream.

    Repeated deliveries are dropped within the watermark; a minute is written once the
    watermark (latest event time minus ``lateness``) passes its end, so events later
    than that are not counted. Minutes still open when the input ends stay open.
    """
    checkpoint, out = stream_dirs(spark, "level_counts_stream", run_id)
    events = (table_stream(spark, data_dir, "log_events")
              .select("host", "seq", "level", F.timestamp_millis("epoch_millis").alias("event_time"))
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["host", "seq"]))
    counts = events.groupBy("host", normalised_level(F.col("level")).alias("level"),
                            F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("events"))
    counts = counts.select("host", F.col("w.start").alias("minute"), "level", "events")
    run_available(counts.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    return spark.read.parquet(out)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Per path the first upload of a batch (earliest ``uploaded_at``, ties smallest content)."""
    first = batch.groupBy("path").agg(F.min(F.struct("uploaded_at", "content", "filename", "username")).alias("f"))
    return first.select("f.filename", "path", F.octet_length("f.content").cast("long").alias("size"),
                        "f.username", F.lit("upload").alias("event"), "f.uploaded_at", "f.content")


def file_arrivals_stream(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One arrival event per uploaded path, the first time it lands; re-uploads and
    repeated events emit nothing. Emitted paths are kept in a table keyed by path, so a
    restart emits no path twice and misses none."""
    checkpoint, out = stream_dirs(spark, "file_arrivals_stream", run_id)
    table = os.path.join(out, "arrivals")
    uploads = table_stream(spark, data_dir, "uploads")

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_new_keys(spark, first_arrivals(batch), table, ["path"])

    run_available(uploads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    return read_table(spark, table)


def chunk_arriving_csv_stream(spark: SparkSession, data_dir: str, limit: int = 1024 * 1024,
                              run_id: str | None = None) -> DataFrame:
    """As CSV files land (first arrival per path), cut each into header-repeating chunks
    written under a folder per path and record chunk totals per file; files that are not
    valid UTF-8 are quarantined. Totals are merged by path, so each file counts once."""
    checkpoint, out = stream_dirs(spark, "arriving_csv_stream", run_id)
    table = os.path.join(out, "totals")
    uploads = table_stream(spark, data_dir, "uploads")

    def write(batch: DataFrame, batch_id: int) -> None:
        files = first_arrivals(batch).where(F.lower("filename").endswith(".csv"))
        done = read_table(spark, table)
        if done is not None:
            files = files.join(done.select("path"), "path", "left_anti")
        files.where(~F.is_valid_utf8("content")).select("path", "uploaded_at").write.mode("overwrite") \
            .parquet(os.path.join(out, "quarantine", f"batch={batch_id}"))
        good = files.where(F.is_valid_utf8("content")).select("path", "content")
        refused = files.where(~F.is_valid_utf8("content")).select("path")
        lines = good.select("path", F.posexplode(split_text_lines(F.col("content"))).alias("pos", "text"))
        lines = lines.select(F.col("path").alias("source"), F.col("pos").cast("long").alias("line_no"), "text")
        chunks = chunk_lines(lines, limit, write_root=os.path.join(out, "chunks"))
        totals = chunks.groupBy(F.col("source").alias("path")).agg(
            F.count(F.lit(1)).alias("partitions"), F.sum("n_bytes").alias("total_bytes"),
            F.sum(F.col("n_items") + 1).alias("total_lines"))
        result = good.select("path").join(totals, "path", "left").select(
            "path", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("partitions", "total_bytes", "total_lines")])
        # Refused paths are kept without totals, so that a later upload of one isn't its first arrival.
        merge_new_keys(spark, result.unionByName(refused, allowMissingColumns=True), table, ["path"])

    run_available(uploads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    return read_table(spark, table).where("partitions IS NOT NULL")


def landing_arrivals(spark: SparkSession, root: str, output: str, checkpoint: str) -> DataFrame:
    """Arrival events for files landing under ``root``: ``filename, path`` (relative),
    ``size``, ``username`` (first folder below ``inbound/`` when present), ``event``,
    ``uploaded_at`` (modification time) and ``content``.

    Each run lists the folder, hidden and empty files included, adds paths never seen before
    to a listing kept beside the checkpoint, and streams that listing, so every path fires
    once. Writers should rename files into place; names that :func:`write_atomic` gives to
    unfinished files are left out. A file too large for one value has null ``content``.
    Written with Spark's exactly-once file sink; returns the events written so far.
    """
    landed_paths = landed_files(spark, root, os.path.join(checkpoint, "listing")).select("path")

    def read(batches):
        fs, base = filesystem(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                full = posixpath.join(base, path)
                info = fs.get_file_info(full)
                content = None
                if info.size <= MOST_CONTENT_BYTES:
                    with fs.open_input_file(full) as file:
                        content = file.read()
                yield pa.RecordBatch.from_pydict({
                    "path": [path], "size": pa.array([info.size], pa.int64()),
                    "uploaded_at": pa.array([info.mtime], pa.timestamp("us", tz="UTC")),
                    "content": pa.array([content], pa.binary())})

    landed = landed_paths.mapInArrow(
        read, "path string, size long, uploaded_at timestamp, content binary")
    events = landed.select(
        F.regexp_extract("path", "([^/]*)$", 1).alias("filename"), "path", "size",
        F.nullif(F.regexp_extract("path", "^inbound/([^/]+)/", 1), F.lit("")).alias("username"),
        F.lit("upload").alias("event"), "uploaded_at", "content")
    run_available(events.writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoint, "stream"))
                  .trigger(availableNow=True).start(output))
    return spark.read.parquet(output)
