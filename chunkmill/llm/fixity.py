"""Fixity audit of replicated archive files with Merkle trees.

An archive file (such as a WARC) is a series of records at known offsets. Each record is
hashed, and the hashes are combined over ordered offset ranges: a leaf covers a fixed
stretch of the file, and each level above covers ``FANOUT`` nodes of the one below, up to
one root per file. Replicas are compared from the roots down, and only branches that differ
are followed, so undamaged files cost one comparison and damage is located to the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkmill.session import materialize

LEAF_BYTES = 1 << 20
FANOUT = 16


def _combined(order: str, *parts: str) -> Column:
    """Hash of a node's parts in the order of their offsets."""
    return F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(order, *parts)))), 256)


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, length, digest) of records given as (file, offset, content).

    A null content is hashed apart from an empty one. Other columns are ignored.
    """
    return records.select(
        "file", F.col("offset").cast("long").alias("offset"), F.octet_length("content").cast("long").alias("length"),
        F.coalesce(F.sha2("content", 256), F.lit("null")).alias("digest"))


def merkle_levels(hashes: DataFrame, height: int) -> list[DataFrame]:
    """Node tables (file, node, hash) from the leaves up to the roots (node 0 at ``height``)."""
    leaf = F.floor(F.coalesce("offset", F.lit(-1)) / LEAF_BYTES).cast("long")
    level = hashes.groupBy("file", leaf.alias("node")).agg(_combined("offset", "length", "digest").alias("hash"))
    levels = [materialize(level)]
    for _ in range(height):
        above = levels[-1].groupBy("file", F.floor(F.col("node") / FANOUT).cast("long").alias("up")).agg(
            _combined("node", "hash").alias("hash"))
        levels.append(materialize(above.withColumnRenamed("up", "node")))
    return levels


def _differing(one: DataFrame, other: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys whose values differ between the replicas or that only one of them has."""
    left = one.select(*[F.col(k).alias(f"l_{k}") for k in keys], F.col(value).alias("l_value"))
    right = other.select(*[F.col(k).alias(f"r_{k}") for k in keys], F.col(value).alias("r_value"))
    same = [F.col(f"l_{k}").eqNullSafe(F.col(f"r_{k}")) for k in keys]
    return (left.join(right, same, "full").where(~F.col("l_value").eqNullSafe(F.col("r_value")))
            .select(*[F.coalesce(f"l_{k}", f"r_{k}").alias(k) for k in keys]))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ: file, offset, damage and both lengths and digests.

    Both inputs hold (file, offset, content). ``damage`` is ``changed``, ``missing`` (only
    the original has a record there) or ``extra``. Repeated rows at one offset are compared
    as a whole: their number and contents must agree. Equal replicas, and empty ones, give
    no rows. A record with a null offset is compared like one at a place of its own.
    """
    hashes = [materialize(record_hashes(records)) for records in (original, replica)]
    ends = [one.agg(F.max("offset")).first()[0] or 0 for one in hashes]
    height, covered = 0, LEAF_BYTES
    while covered <= max(ends):
        height, covered = height + 1, covered * FANOUT
    trees = [merkle_levels(one, height) for one in hashes]
    differing = _differing(trees[0][height], trees[1][height], ["file", "node"], "hash")
    for level in range(height - 1, -1, -1):
        # Children of differing nodes only; all other branches are left alone.
        parents = materialize(differing.select("file", F.col("node").alias("up")))
        below = [tree[level].withColumn("up", F.floor(F.col("node") / FANOUT).cast("long"))
                 .join(parents, ["file", "up"], "left_semi") for tree in trees]
        differing = _differing(below[0], below[1], ["file", "node"], "hash")
    leaves = materialize(differing)
    found = []
    for side, one in zip(("original", "replica"), hashes, strict=True):
        inside = one.withColumn("node", F.floor(F.coalesce("offset", F.lit(-1)) / LEAF_BYTES).cast("long")).join(
            leaves, ["file", "node"], "left_semi")
        found.append(inside.groupBy("file", F.coalesce("offset", F.lit(-1)).alias("offset")).agg(
            F.max("length").alias(f"{side}_length"),
            F.array_join(F.array_sort(F.collect_list("digest")), " ").alias(f"{side}_digest")))
    damage = (F.when(F.col("replica_digest").isNull(), "missing").when(F.col("original_digest").isNull(), "extra")
              .otherwise("changed"))
    return (found[0].join(found[1], ["file", "offset"], "full")
            .where(~F.col("original_digest").eqNullSafe(F.col("replica_digest")))
            .select("file", "offset", damage.alias("damage"), "original_length", "replica_length",
                    "original_digest", "replica_digest"))
