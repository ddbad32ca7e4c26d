"""The trie of all conversation prefixes, with what each of its subtrees would save.

Conversations that begin with the same turns share a node per common turn. Spark enumerates the
distinct prefixes by 128-bit digests. What a node owes its descendants (childless nodes, saved
bytes) is summed in shards: each shard gives its digests slots by a minimal perfect hash, scatters
the nodes' own counts into flat arrays and adds them up through an array of parent slots, deepest
first. Sums of different shards add up, so a subtree may be spread over all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkmill.llm.kernels import mix
from chunkmill.llm.positions import numbered
from chunkmill.session import materialize

#: Turns of one conversation that are handled together; longer ones are cut.
SEGMENT = 4096
SHARD_ROWS = 200_000
#: Parents with so large a share of all nodes as children are broadcast: at most as many.
_CROWDED = 10_000


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: each gets a slot below their number.

    Digests that share a place with another go on to the next, smaller level. Slots keep their
    digest, so a digest that isn't in the table is told apart.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        taken, left = 0, np.arange(len(high))
        while len(left):
            place = self._place(high[left], low[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append((slots, 2 * len(left)))
            settled = alone[place]
            at = slots[place[settled]]
            self.high[at], self.low[at] = high[left[settled]], low[left[settled]]
            taken, left = taken + len(at), left[~settled]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(high.view(np.uint64) ^ seed ^ mix(low.view(np.uint64))) % np.uint64(size)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slot of every digest, -1 where it isn't in the table."""
        found, left = np.full(len(high), -1), np.arange(len(high))
        for level, (slots, size) in enumerate(self.levels):
            at = slots[self._place(high[left], low[left], level, size)]
            found[left], left = at, left[at < 0]
        known = found >= 0
        known[known] = (self.high[found[known]] == high[known]) & (self.low[found[known]] == low[known])
        return np.where(known, found, -1)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Sums over the shard's part of every subtree. One row per distinct digest."""
    column = {name: shard[name].to_numpy() for name in shard.column_names if name != "shard"}
    table = SlotTable(column["high"], column["low"])
    slot = table.slots(column["high"], column["low"])
    parent, depth = np.full(len(slot), -1), np.zeros(len(slot), dtype=np.int64)
    parent[slot] = np.where(column["first"], -1, table.slots(column["up_high"], column["up_low"]))
    depth[slot] = column["depth"]
    sums = {name: np.zeros(len(slot), dtype=np.int64) for name in ("n_leaves", "saved_bytes")}
    for name, values in sums.items():
        values[slot] = column[name]
    deepest_first = np.argsort(-depth, kind="stable")
    ends = np.flatnonzero(np.diff(depth[deepest_first])) + 1
    for level in np.split(deepest_first, ends):
        level = level[parent[level] >= 0]
        for values in sums.values():
            np.add.at(values, parent[level], values[level])
    return pa.table({"high": table.high, "low": table.low, **sums})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each digest's comma-joined conversation ids, from rows sorted by digest and id."""
    key, running = None, None

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        high, low, hashes = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(hashes, pa.string())],
                                          names=["high", "low", "ends_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, ids = (batch.column(i).to_numpy() for i in range(3))
        starts = np.concatenate([[0], np.flatnonzero((np.diff(high) != 0) | (np.diff(low) != 0)) + 1])
        done = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
            text = ",".join(map(str, ids[start:end].tolist())).encode()
            if key == (high[start], low[start]):
                running.update(b"," + text)
            else:
                if key:
                    done.append((*key, running.hexdigest()))
                key, running = (high[start], low[start]), hashlib.sha256(text)
        yield finished(done)
    if key:
        yield finished([(*key, running.hexdigest())])


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included: its digest and its parent's.

    A digest is the exclusive or of hashes of (position, role, text), so those of long
    conversations are put together from segments.
    """
    text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    hashed = turns.select("conv_id", "turn", F.xxhash64(*text).alias("one"), F.xxhash64(F.lit("other"), *text).alias("two"),
                          F.octet_length(text[1]).cast("long").alias("n_bytes"))
    placed = numbered(hashed, ["conv_id"], ["turn", "one", "two"]).select(
        "conv_id", (F.col("position") + 1).alias("depth"), "key_rows", "n_bytes", F.floor(F.col("position") / SEGMENT).alias("segment"),
        F.xxhash64("one", "two", "position").alias("one"), F.xxhash64("position", "two", "one").alias("two"))
    pieces = placed.where(F.col("key_rows") > SEGMENT).groupBy("conv_id", "segment").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select("conv_id", "segment", *[F.bit_xor(c).over(earlier).alias(f"{c}_before") for c in ("one", "two")])
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digests = placed.join(carried, ["conv_id", "segment"], "left").select(
        "*", *[F.bit_xor(c).over(so_far).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))).alias(d) for c, d in (("one", "high"), ("two", "low"))])
    chains = digests.select("conv_id", "depth", "segment", "high", "low", F.col("high").bitwiseXOR(F.col("one")).alias("up_high"),
                            F.col("low").bitwiseXOR(F.col("two")).alias("up_low"), "n_bytes", (F.col("depth") == F.col("key_rows")).alias("last"))
    nothing = F.lit(0).cast("long")
    begun = turns.select("conv_id").distinct().withColumn("begun", F.lit(True))
    roots = conversations.select("conv_id").union(turns.select("conv_id")).distinct().join(begun, "conv_id", "left").select(
        "conv_id", *[nothing.alias(c) for c in ("depth", "segment", "high", "low", "up_high", "up_low", "n_bytes")], F.col("begun").isNull().alias("last"))
    return chains.unionByName(roots)


def _own_counts(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Prefixes with the counts of the nodes that their conversation is the smallest member of.

    What the later segments of a long conversation own is credited to the last prefix of the
    segment before, their common ancestor.
    """
    leaf = (F.col("n_convs") == F.col("n_ends")).cast("long")
    own = nodes.select("conv_id", "depth", leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"))
    counted = prefixes.select("conv_id", "depth", "segment", "high", "low", "up_high", "up_low").join(own, ["conv_id", "depth"], "left")
    per_segment = counted.groupBy("conv_id", "segment").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    later = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(1, Window.unboundedFollowing)
    credits = per_segment.where(F.col("segment") > 0).select("conv_id").distinct().join(per_segment, "conv_id").select(
        "conv_id", ((F.col("segment") + 1) * SEGMENT).alias("depth"),
        *[F.sum(c).over(later).alias(f"later_{c}") for c in ("n_leaves", "saved_bytes")])
    both: list[Column] = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"later_{c}", F.lit(0))).alias(c) for c in ("n_leaves", "saved_bytes")]
    return counted.join(credits, ["conv_id", "depth"], "left").select("conv_id", "depth", "segment", "high", "low", "up_high", "up_low", *both)


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie over conversations given as turns (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name more that have no turns. Turns are ordered by number,
    null first, equal ones by a hash of their content; null role and text count as empty. A node
    is named by its smallest member ``conv_id`` and its ``depth``; the root has depth 0 and no
    parent. Adds ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes below or at the node), ``saved_bytes`` (what the subtree's texts take in all but one of
    their members) and ``ends_sha256`` (hash of the ascending, comma-joined ids of the
    conversations that end here). Without conversations there are no nodes.
    """
    conversations = turns.select("conv_id") if conversations is None else conversations
    prefixes = materialize(_prefixes(turns, conversations))
    nodes = materialize(prefixes.groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.min("up_high").alias("up_high"), F.min("up_low").alias("up_low"), F.max("n_bytes").alias("n_bytes")))
    counted = _own_counts(prefixes, nodes)
    n_shards = -(-prefixes.count() // SHARD_ROWS) or 1
    shards = counted.groupBy(F.pmod(F.xxhash64("conv_id", "segment"), F.lit(n_shards)).alias("shard"), "high", "low").agg(
        F.min("depth").alias("depth"), F.min((F.col("depth") == 0) | ((F.col("segment") > 0) & (F.col("depth") % SEGMENT == 1))).alias("first"), F.min("up_high").alias("up_high"),
        F.min("up_low").alias("up_low"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    sums = shards.groupBy("shard").applyInArrow(_subtree_sums, "high long, low long, n_leaves long, saved_bytes long")
    fans = nodes.where(F.col("depth") > 0).groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low")).agg(
        F.count(F.lit(1)).alias("n_children"))
    ends = prefixes.where("last").select("high", "low", "conv_id").repartition("high", "low").sortWithinPartitions(
        "high", "low", "conv_id").mapInArrow(_hash_ends, "high long, low long, ends_sha256 string")
    known = nodes.select("high", "low", "conv_id", "depth", "n_convs", "up_high", "up_low")
    for part in (fans, ends, sums):
        known = known.unionByName(part, allowMissingColumns=True)
    whole = materialize(known.groupBy("high", "low").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "n_convs", "up_high", "up_low", "n_children", "ends_sha256")],
        *[F.sum(c).alias(c) for c in ("n_leaves", "saved_bytes")]))
    return _with_parents(whole).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the parent's ``conv_id``. Parents with very many children are broadcast, as few can have so many."""
    many = nodes.count() // _CROWDED
    parents = nodes.where("n_children > 0").select(F.col("high").alias("up_high"), F.col("low").alias("up_low"),
                                                   F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") > many).alias("crowded"))
    crowded = F.broadcast(parents.where("crowded").drop("crowded"))
    below = nodes.where("depth > 0")
    keys = ["up_high", "up_low"]
    return (below.join(crowded, keys).unionByName(below.join(crowded, keys, "left_anti").join(parents.where("NOT crowded").drop("crowded"), keys))
            .unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")), allowMissingColumns=True))
