"""Jobs over received JSON array documents (``json_arrays``): validation, element
extraction, counting and chunking into valid JSON arrays bounded in bytes or items."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.operators.chunking import chunk_elements, utf8_len
from chunkmill.session import attempt_dir, materialize, publish
from chunkmill.sources.json_docs import classify, elements
from chunkmill.sources.json_files import read_json_arrays
from chunkmill.sources.tables import load

CHUNK_COLUMNS = ["path", "chunk_id", "first_seq", "last_seq", "n_items", "n_bytes", "content_md5"]


def parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(load(spark, data_dir, "json_arrays").select("path", "body"))


def validate_json_arrays(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Each document's status (``array``, ``empty_text``, ``malformed``, ``not_array``)
    and, for arrays, its top-level element count. Documents that aren't arrays are set
    aside under the run's ``quarantine`` folder with their status and raw text."""
    parsed = parsed_documents(spark, data_dir)
    rejected = parsed.where("parsed.status <> 'array'").select("path", F.col("parsed.status").alias("status"))
    load(spark, data_dir, "json_arrays").select("path", "body").join(rejected, "path").write.parquet(
        os.path.join(attempt_dir(spark, "json_validation", run_id), "quarantine"))
    return parsed.select("path", F.col("parsed.status").alias("status"),
                         F.size("parsed.items").cast("long").alias("items")).withColumn(
        "items", F.when(F.col("status") == "array", F.col("items")))


def read_json_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level element of every array document, in order, as compact JSON text."""
    out = elements(parsed_documents(spark, data_dir))
    return out.select(F.col("source").alias("path"), "seq", "value",
                      utf8_len("value").alias("n_bytes"))


def count_json_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level item count and bytes through the closing bracket; nulls for non-arrays."""
    parsed = parsed_documents(spark, data_dir)
    valid = F.col("parsed.status") == "array"
    return parsed.select("path", valid.alias("valid"),
                         F.when(valid, F.col("parsed.bytes")).alias("bytes"),
                         F.when(valid, F.size("parsed.items").cast("long")).alias("items"))


def _chunks(spark, data_dir, limit, max_items=None, with_content=True, write_root=None):
    elems = elements(parsed_documents(spark, data_dir))
    out = chunk_elements(elems, limit, max_items, with_content=with_content, write_root=write_root)
    return out.withColumnRenamed("source", "path")


def chunk_json_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON array chunks of at most about 16 KB; elements are never split."""
    return _chunks(spark, data_dir, 16384).select(*CHUNK_COLUMNS)


def chunk_json_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array chunks of at most 10,000 items and 100 MB."""
    return _chunks(spark, data_dir, 100 * 1024 * 1024, 10000).select(*CHUNK_COLUMNS)


def json_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and item count of each 1 KB chunk, numbered from 1."""
    out = _chunks(spark, data_dir, 1024, with_content=False)
    return out.select("path", (F.col("chunk_id") + 1).alias("chunk_index"),
                      F.col("n_bytes").alias("size_bytes"), F.col("n_items").alias("items"))


def json_chunk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per array document: number of 50 MB chunks, total bytes and items (zeros for ``[]``)."""
    parsed = parsed_documents(spark, data_dir)
    arrays = parsed.where(F.col("parsed.status") == "array").select("path")
    chunks = chunk_elements(elements(parsed), 50 * 1024 * 1024, with_content=False)
    totals = chunks.groupBy(F.col("source").alias("path")).agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n_bytes").alias("total_bytes"),
        F.sum("n_items").alias("total_items"))
    out = arrays.join(totals, "path", "left")
    return out.select("path", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ("partitions", "total_bytes", "total_items")])


def write_json_chunk_files(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Write each 16 KB array chunk as ``<attempt>/<path>/p_NNNNN.json`` (no trailing newline)."""
    root = attempt_dir(spark, "json_chunks", run_id)
    out = materialize(_chunks(spark, data_dir, 16384, write_root=root))
    publish(root)
    return out.select("path", "chunk_id",
                      F.format_string("p_%05d.json", F.col("chunk_id")).alias("file_name"),
                      "n_items", "n_bytes", "content_md5")


NULL_SEGMENT = "\u0000null"
"""Grouping key standing for a null segment (null is its own segment)."""


def customer_elements(customers: DataFrame) -> DataFrame:
    """Customers as compact JSON objects ``{"c_custkey":K,"c_name":"N","c_nationkey":K,
    "c_acctbal":A}`` (two-decimal balance, nulls written as null), one array per segment
    in ascending ``c_custkey``: ``source, seq, value``."""
    obj = F.struct("c_custkey", "c_name", "c_nationkey",
                   F.col("c_acctbal").cast("decimal(18,2)").alias("c_acctbal"))
    return customers.select(
        F.coalesce(F.col("c_mktsegment"), F.lit(NULL_SEGMENT)).alias("source"),
        F.col("c_custkey").alias("seq"),
        F.to_json(obj, {"ignoreNullFields": "false"}).alias("value"))


def customer_segment_json_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON array of customers per market segment, cut into chunks of at most 4 KB."""
    elems = customer_elements(load(spark, data_dir, "customer"))
    out = chunk_elements(elems, 4096)
    segment = F.when(F.col("source") == NULL_SEGMENT, F.lit(None)).otherwise(F.col("source"))
    return out.select(segment.alias("segment"), "chunk_id",
                      F.col("first_seq").alias("first_custkey"),
                      F.col("last_seq").alias("last_custkey"), "n_items", "n_bytes", "content_md5")


def chunk_json_feed_file(spark: SparkSession, root: str, limit: int = 65536, deliver=None) -> DataFrame:
    """Cut the JSON array file in the folder ``root`` into array chunks of about ``limit`` bytes.

    The file may be of any size: it is read in parallel ranges, and all of it is checked before the
    first chunk is built, so a file that is not one valid array gives an error and no chunk.
    """
    found, problems = read_json_arrays(spark, root)
    broken = problems.first()
    if broken:
        raise ValueError(f"{broken['source']} is not one JSON array: {broken['problem']}")
    chunks = chunk_elements(materialize(found), limit, deliver=deliver)
    return chunks.select("chunk_id", "first_seq", "last_seq", "n_items", "n_bytes", "content_md5")
