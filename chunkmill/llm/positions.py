"""Number the rows of any order, over all rows and within keys, without a window over a whole key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkmill.session import materialize


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add ``position`` (0-based within ``keys``, by ``order``) and ``key_rows`` (rows of the key).

    The rows are sorted into ranges of (keys, order), so a key with a third of all rows lies in
    many of them. Each row knows its place in its range; a table of one row per (key, range)
    says how much comes before. Null keys form a key of their own and come first. Rows equal
    in keys and order are numbered one after the other in no particular order.
    """
    place = F.monotonically_increasing_id()
    ranged = materialize(df.orderBy(*keys, *order).select("*", place.alias("_at")))
    part, at = F.shiftright("_at", 33).alias("_part"), F.col("_at").bitwiseAND((1 << 33) - 1)
    runs = ranged.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("_n"), F.min(at).alias("_first"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_run"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("key_rows"))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = ranged.withColumn("_part", part).join(runs, [F.col("_part") == F.col("_run"), *same])
    return joined.select(*df.columns, (at + F.col("_shift")).alias("position"), "key_rows")
