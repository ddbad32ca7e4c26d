"""Width normalisation jobs over customer records with Japanese text (``kana_records``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.functions.width import to_fullwidth, to_halfwidth
from chunkmill.operators.merge import publish, read_table
from chunkmill.session import materialize, run_dir
from chunkmill.sources.tables import load

TEXT_COLUMNS = ["name", "name_kana", "address", "phone", "note"]
RECORD_COLUMNS = ["rec_id", *TEXT_COLUMNS, "updated_at"]


def kana_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "kana_records")


def convert_columns(df: DataFrame, columns, convert) -> DataFrame:
    """Apply a width conversion to ``columns``; every other column is kept as is."""
    return df.withColumns({c: convert(F.col(c)) for c in columns})


def to_fullwidth_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its text columns converted to full width; repeats kept."""
    return convert_columns(kana_records(spark, data_dir).select(*RECORD_COLUMNS), TEXT_COLUMNS, to_fullwidth)


def to_halfwidth_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its text columns converted to half width; repeats kept."""
    return convert_columns(kana_records(spark, data_dir).select(*RECORD_COLUMNS), TEXT_COLUMNS, to_halfwidth)


def customer_names_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer name in full-width and half-width form."""
    customers = load(spark, data_dir, "customer")
    return customers.select("c_custkey", to_fullwidth(F.col("c_name")).alias("name_full"),
                            to_halfwidth(F.col("c_name")).alias("name_half"))


def merge_latest_kana_records(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the latest version of each record into a current table with full-width
    reading and half-width address and phone."""
    table = table or os.path.join(run_dir(spark, "kana_current"), "current")
    return merge_records(kana_records(spark, data_dir), table)


def merge_records(records: DataFrame, table: str) -> DataFrame:
    """Merge customer records into the current table at ``table``, one row per ``rec_id``.

    The latest ``updated_at`` wins, among ties the greatest name_kana, name, address, phone and
    note, nulls lowest. ``versions`` counts a record's distinct rows. Digests of the rows merged so
    far lie beside the current rows, so merging rows again, in any order and any split into
    batches, changes nothing.
    """
    spark = records.sparkSession
    digest = F.sha2(F.to_json(F.struct(*RECORD_COLUMNS)), 256)
    fresh = records.select(*RECORD_COLUMNS, digest.alias("digest")).dropDuplicates(["digest"])
    seen, current = read_table(spark, table, "digests"), read_table(spark, table, "rows")
    if seen is not None:
        fresh = fresh.join(seen, "digest", "left_anti")
    fresh = materialize(fresh)
    given = F.struct("updated_at", "name_kana", "name", "address", "phone", "note").alias("given")
    states = fresh.select("rec_id", given, F.lit(1).cast("long").alias("versions"))
    if current is not None:
        states = states.unionByName(current.select("rec_id", "given", "versions"))
    merged = states.groupBy("rec_id").agg(F.max("given").alias("given"), F.sum("versions").alias("versions"))
    rows = merged.select(
        "rec_id", "given.name", to_fullwidth(F.col("given.name_kana")).alias("name_kana"),
        *[to_halfwidth(F.col(f"given.{c}")).alias(c) for c in ("address", "phone")], "given.note", "given.updated_at", "versions", "given")
    digests = fresh.select("digest")
    return publish(rows, table, digests=digests if seen is None else seen.unionByName(digests)).drop("given")
