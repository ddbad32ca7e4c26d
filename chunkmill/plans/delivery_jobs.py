"""Delivering whole chunks to a bulk-import target exactly once, and running user code
once per whole chunk.

The user function runs inside the task that builds each chunk, with the chunk's bytes
and its key ``(source, chunk_id)``. Tasks may be retried, so delivery is idempotent by
key: a chunk lands at a key-named location through a temporary name and a rename, and
its receipt is stored beside it at once, so a restart delivers only what has none. Receipts
also go to a table keyed by the same pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.operators import writers
from chunkmill.operators.chunking import chunk_elements, chunk_lines
from chunkmill.operators.merge import merge_new_keys
from chunkmill.plans.csv_chunks import csv_lines
from chunkmill.plans.json_chunks import parsed_documents
from chunkmill.session import materialize, run_dir
from chunkmill.sources.json_docs import elements


class FolderImport:
    """A bulk-import target that stores each delivered chunk as one file named by its
    idempotency key, then its receipt (bytes and MD5) beside it; a key with a receipt is
    never delivered again."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, source: str, chunk_id: int, data: bytes) -> str:
        fs, base = writers.filesystem(self.root)
        key = f"{urllib.parse.quote(source, safe='')}/{chunk_id:08d}"
        target = f"{base}/{key}"
        if fs.get_file_info(f"{target}.receipt").type.name != "NotFound":
            return "already delivered"
        writers.write_atomic(fs, target, data)
        receipt = {"bytes": len(data), "md5": hashlib.md5(data).hexdigest()}
        writers.write_atomic(fs, f"{target}.receipt", json.dumps(receipt).encode())
        return "delivered"


def _receipts(chunks: DataFrame, table: str) -> DataFrame:
    fresh = materialize(chunks.select(F.col("source").alias("path"), "chunk_id", "n_items", "n_bytes",
                                      "content_md5"))
    merged = merge_new_keys(chunks.sparkSession, fresh, table, ["path", "chunk_id"])
    return merged.select("path", "chunk_id", "n_items", "n_bytes", "content_md5")


def bulk_import_csv_chunks(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Deliver every 50 MB header-repeating CSV chunk once and return one receipt per chunk."""
    base = run_dir(spark, "bulk_import_csv", run_id)
    target = FolderImport(os.path.join(base, "target"))
    chunks = chunk_lines(csv_lines(spark, data_dir), 50 * 1024 * 1024, deliver=target)
    return _receipts(chunks, os.path.join(base, "receipts"))


def bulk_import_json_chunks(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Deliver every 10,000-item JSON chunk once; non-array documents are quarantined."""
    base = run_dir(spark, "bulk_import_json", run_id)
    parsed = parsed_documents(spark, data_dir)
    parsed.where(F.col("parsed.status") != "array").select("path", F.col("parsed.status").alias("status")) \
        .write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    target = FolderImport(os.path.join(base, "target"))
    chunks = chunk_elements(elements(parsed), 100 * 1024 * 1024, 10000, deliver=target)
    return _receipts(chunks, os.path.join(base, "receipts"))


def chunk_profile(source: str, chunk_id: int, data: bytes) -> str:
    """Example user function: a JSON summary of one whole chunk (key, size, line feeds,
    checksum), the kind of call a size-limited import makes once per chunk."""
    return json.dumps({"key": [source, chunk_id], "bytes": len(data), "lf": data.count(b"\n"),
                       "sha256": hashlib.sha256(data).hexdigest()})


def map_chunks(spark: SparkSession, data_dir: str, fn=chunk_profile) -> DataFrame:
    """Run ``fn(source, chunk_id, data)`` once per whole 16 KB CSV chunk and JSON chunk,
    in parallel, however often the result is read; returns ``kind, path, chunk_id, n_items, n_bytes, result``."""
    csv = chunk_lines(csv_lines(spark, data_dir), 16384, deliver=fn).select(
        F.lit("csv").alias("kind"), "source", "chunk_id", "n_items", "n_bytes", "receipt")
    js = chunk_elements(elements(parsed_documents(spark, data_dir)), 16384, deliver=fn).select(
        F.lit("json").alias("kind"), "source", "chunk_id", "n_items", "n_bytes", "receipt")
    return materialize(csv.unionByName(js)).select("kind", F.col("source").alias("path"), "chunk_id", "n_items",
                                      "n_bytes", F.col("receipt").alias("result"))
