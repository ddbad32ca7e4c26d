"""Pack token pieces into as few fixed-length sequences as possible.

Pieces are dealt to groups, and each group is packed best-fit decreasing on its own. A
lower bound from dual-feasible functions then certifies a group whose sequence count can't
be beaten. Groups with a gap give up every sequence that isn't full, and certified groups
their emptiest one; the documents given up are mixed in fewer groups and packed again, until
one group holds them all or a round no longer helps. No task holds more than one group, and
a full sequence is never touched again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, LongType, StructField, StructType

from chunkmill.llm.rowwise import with_computed
from chunkmill.llm.word_tokens import SLICE_BYTES, word_ids
from chunkmill.session import materialize

GROUP_PIECES = 20_000
MOST_ROUNDS = 6
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, text_col: str = "text",
                 id_col: str = "doc_id") -> DataFrame:
    """One row per piece: ``id_col``, piece, start, length and token_ids (binary).

    A document is its whole text's ids followed by one end id; a null or empty text is the
    end id alone. Only documents longer than ``capacity`` are cut, every piece but the last
    at full length. ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    width = 4 * capacity

    def kernel(texts: pa.Array) -> list[list[list[bytes]]]:
        ids = word_ids(shared.value)
        end = END_ID.to_bytes(4, "little")
        whole = (one + end for one in ids.encode(texts))
        return [[[one[at:at + width] for at in range(0, len(one), width)] for one in whole]]

    cut = with_computed(docs.select(id_col, text_col), text_col,
                        [("_pieces", ArrayType(BinaryType()), pa.list_(pa.binary()))], kernel, [id_col], SLICE_BYTES)
    return cut.select(id_col, F.posexplode("_pieces").alias("piece", "token_ids")).select(
        id_col, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("token_ids") / 4).cast("long").alias("length"), "token_ids")


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can go below.

    The largest of three families of bounds: the plain sum, rounding that lifts items above
    ``capacity - e`` to a full bin and drops those below ``e``, and stepwise rounding to
    multiples of ``1/k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    total = int((counts * size).sum())
    best = -(-total // capacity)
    items_from = np.cumsum(counts[::-1])[::-1]
    weight_to = np.cumsum(counts * size)
    edges = np.arange(1, capacity // 2 + 1)
    above = np.where(capacity - edges + 1 <= capacity, items_from[np.minimum(capacity - edges + 1, capacity)], 0)
    middle = weight_to[capacity - edges] - weight_to[edges - 1]
    best = max(best, int((above + -(-middle // capacity)).max()))
    for k in range(1, 21):
        scaled = size * (k + 1)
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (capacity * k)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and offset of every item, and each bin's fill.

    Bins are kept by free space, with a bit set of the spaces in use, so an item finds the
    tightest bin that holds it in constant time.
    """
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, fills = 0, []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            target = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, target = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = target, fills[target]
        fills[target] += length
        left = space - length
        if left:
            by_space[left].append(target)
            spaces |= 1 << left
    return bins, offsets, np.array(fills, dtype=np.int64)


def _pack_round(pieces: DataFrame, groups: int, turn: int, capacity: int, keys: list[str], last: bool) -> DataFrame:
    """Pack ``pieces`` in ``groups`` groups; ``_settled`` marks rows of sequences that stay."""
    added = ["sequence_id", "offset", "_settled"]
    schema = StructType([*pieces.schema.fields, *[StructField(name, LongType()) for name in added]])

    def pack_group(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).drop_columns(["_group"])
        table = table.sort_by([("length", "descending"), *[(k, "ascending") for k in keys]])
        lengths = table["length"].to_numpy()
        bins, offsets, fills = best_fit(lengths, capacity)
        settled = np.ones(len(fills), dtype=bool)
        if not last:
            if len(fills) > least_bins(lengths, capacity):
                settled = fills == capacity
            elif fills.min() < capacity:
                settled[np.argmin(fills)] = False
        ids = (np.int64(turn) << 56) + (np.int64(key[0].as_py()) << 28) + bins
        for name, values in zip(added, (ids, offsets, settled[bins].astype(np.int64)), strict=True):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches()

    # All atomic columns take part, so pieces without an id don't share one group.
    spread = [f.name for f in pieces.schema.fields if isinstance(f.dataType, AtomicType)]
    group = F.pmod(F.xxhash64(F.lit(turn), *spread), F.lit(groups)).alias("_group")
    return pieces.select("*", group).groupBy("_group").applyInArrow(pack_group, schema)


def pack(pieces: DataFrame, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id", "piece"),
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) plus sequence_id and offset.

    Sequences have no gaps from offset 0. ``keys`` identify a piece; repeated keys are
    packed as separate pieces. Pass narrow rows: they are shuffled once per round. Existing
    columns named like the outputs are replaced. An empty input gives an empty result.
    """
    waiting = materialize(pieces.drop("sequence_id", "offset", "_settled", "_group"))
    left, settled = waiting.count(), []
    for turn in range(MOST_ROUNDS):
        groups = max(1, math.ceil(left / group_pieces))
        last = groups == 1 or turn == MOST_ROUNDS - 1
        packed = materialize(_pack_round(waiting, groups, turn, capacity, list(keys), last))
        settled.append(packed.where("_settled = 1").drop("_settled"))
        waiting = packed.where("_settled = 0").drop("_settled", "sequence_id", "offset")
        if last:
            break
        left = waiting.count()
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result


def sequences(packed: DataFrame, ids_col: str = "token_ids") -> DataFrame:
    """The packed sequences themselves: sequence_id and token_ids, pieces joined by offset."""
    parts = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", ids_col))).alias("_parts"))
    joined = F.aggregate("_parts", F.lit(b""), lambda done, part: F.concat(done, part[ids_col]))
    return parts.select("sequence_id", joined.alias("token_ids"))
