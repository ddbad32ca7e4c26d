"""Importing only what changed when a CSV export is uploaded again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkmill.functions.lines import split_text_lines
from chunkmill.operators.chunking import chunk_lines, is_csv_path
from chunkmill.plans.delivery_jobs import FolderImport
from chunkmill.session import materialize

KEY = ["path", "version"]


def csv_versions(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Uploads of CSV files as versions 1, 2, ... of their path, and those that aren't valid UTF-8.

    Versions are path, version, uploaded_at, header (the first line, null in an empty file) and
    records (all other lines). An upload that comes twice counts once; versions are ordered by time,
    then content.
    """
    files = uploads.where(is_csv_path("path")).select("path", "uploaded_at", "content").distinct()
    valid = files.where(F.is_valid_utf8("content")).withColumn(
        "version", F.row_number().over(Window.partitionBy("path").orderBy("uploaded_at", "content")).cast("long"))
    lines = valid.withColumn("lines", split_text_lines(F.col("content")))
    return (lines.select(*KEY, "uploaded_at", F.get("lines", F.lit(0)).alias("header"), F.expr("slice(lines, 2, greatest(size(lines) - 1, 0))").alias("records")),
            files.where(~F.is_valid_utf8("content")).select("path", "uploaded_at"))


def record_changes(versions: DataFrame) -> DataFrame:
    """Each record text of each version and the one before: how often it was added, removed and kept.

    Versions are compared as multisets, by exact text in any order, the first with an empty file.
    ``first`` is the text's first position in the new version. Counts are taken before the versions
    meet, so a text that fills a third of a file is one row.
    """
    counts = versions.select(*KEY, F.posexplode("records").alias("at", "text")).groupBy(*KEY, "text").agg(
        F.count(F.lit(1)).alias("now"), F.min("at").alias("first"))
    counts = materialize(counts)
    later = counts.select("path", (F.col("version") + 1).alias("version"), "text", F.col("now").alias("before")).join(
        versions.select(*KEY), KEY, "left_semi")
    both = counts.unionByName(later, allowMissingColumns=True).groupBy(*KEY, "text").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("now", "before")], F.min("first").alias("first"))
    kept = F.least("now", "before")
    return both.select(*KEY, "text", "first", (F.col("now") - kept).alias("added"), (F.col("before") - kept).alias("removed"), kept.alias("kept"))


def import_changed_records(versions: DataFrame, output: str, limit: int = 1 << 20) -> DataFrame:
    """Deliver each version's added records below ``output`` and count what changed.

    They come in chunks of at most ``limit`` bytes with the version's header first, in the order of
    their first occurrence, further copies of a record after all others. A chunk has its receipt
    beside it, so a run with the same ``output`` delivers only what is missing.
    """
    versions = materialize(versions)
    changes = materialize(record_changes(versions))
    name = F.concat("path", F.lit("@"), F.col("version").cast("string")).alias("source")
    copies = changes.where("added > 0").join(versions.select(*KEY, F.size("records").alias("size")), KEY).select(
        name, "first", "size", "text", F.explode(F.sequence(F.lit(0), F.col("added") - 1)).alias("copy"))
    added = copies.select("source", (F.col("copy") * F.col("size") + F.col("first") + 1).cast("long").alias("line_no"), "text")
    headers = versions.select(name, F.lit(0).cast("long").alias("line_no"), F.coalesce("header", F.lit("")).alias("text"))
    materialize(chunk_lines(headers.unionByName(added), limit, deliver=FolderImport(os.path.join(output, "target"))))
    totals = changes.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ("added", "removed", "kept")])
    return versions.join(totals, KEY, "left").select(
        *KEY, "uploaded_at", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "kept")])
