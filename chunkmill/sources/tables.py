"""Load a named Parquet table from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chunkmill.session import ship_package


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
