"""Stream sources, run helpers and idempotent per-batch sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chunkmill.session import run_dir, ship_package


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``data_dir`` as they land:
    ``<name>.parquet``, a file or a folder of part files, and later parts named
    ``<name>_part*.parquet``."""
    ship_package(spark)
    schema = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(data_dir, f"{{{name}.parquet,{name}_part*.parquet}}"))


def stream_dirs(spark: SparkSession, job: str, run_id: str | None = None) -> tuple[str, str]:
    """``(checkpoint, output)`` folders of one streaming job run under the shared folder."""
    base = run_dir(spark, job, run_id)
    return os.path.join(base, "checkpoint"), os.path.join(base, "out")


def run_available(query: StreamingQuery) -> None:
    """Process everything available now (``availableNow`` trigger) and wait for it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
