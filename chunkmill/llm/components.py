"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkmill.session import materialize


def connected(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Components of ``edges`` (two long columns ``a``, ``b``): (node, component).

    ``component`` is the smallest node reachable. Every round replaces each node's edges by
    edges to its smallest neighbour, first for larger neighbours and then for smaller ones,
    until nothing changes; the number of rounds grows with the logarithm of the longest
    path. Smallest neighbours come from partial aggregates, so nodes with very many edges
    aren't gathered in one task.
    """
    current = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct())
    before = None
    for _ in range(most_rounds):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        flat = larger.where("a <> b").distinct()
        own = flat.groupBy("a").agg(F.min("b").alias("least"))
        joined = flat.join(own, "a")
        current = materialize(
            joined.select("a", F.col("least").alias("b"))
            .union(joined.select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")))
            .where("a <> b").distinct())
        state = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
