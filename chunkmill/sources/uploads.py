"""Uploaded files (``uploads``): distinct events and the current version of each path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPLOAD_COLUMNS = ["path", "filename", "size", "username", "event", "uploaded_at", "content"]


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """Identical repeated events count once."""
    return uploads.select(*UPLOAD_COLUMNS).dropDuplicates()


def current_versions(uploads: DataFrame) -> DataFrame:
    """Per path, the upload with the latest ``uploaded_at``; ties go to the greatest
    content (bytewise). Adds ``versions`` = distinct ``(uploaded_at, content)`` pairs.

    The winner is a ``max`` over a struct, which Spark aggregates partially per task.
    """
    keyed = uploads.select("path", "uploaded_at", "content", "filename", "username",
                           F.sha2("content", 256).alias("_h"))
    agg = keyed.groupBy("path").agg(
        F.max(F.struct("uploaded_at", "content", "filename", "username")).alias("cur"),
        F.count_distinct("uploaded_at", "_h").alias("versions"))
    return agg.select("path", "cur.filename", "cur.username", "cur.uploaded_at",
                      "cur.content", "versions")
