"""Remove long byte strings that occur more than once in a corpus, by induced suffix sorting.

Every string of ``width`` bytes holds an anchor, a sequence of half its length chosen by
content alone. Only the suffixes that start at recurring anchors are sorted directly: Spark
sorts them as tuples of anchor and following bytes, spilling to disk, so a shard can be far
larger than memory. Sorted anchors are then read in order, and the order of the suffixes one
byte further left is induced from the one before, again and again, carrying the common-prefix
length of neighbours along. A string is repeated exactly when a neighbour shares ``width``
bytes with it.

All tuples of one anchor are sorted in one task. Anchors too common for that, such as a notice
that many documents carry, are resolved without one: the strings around them are counted by
their hashes, which spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from chunkmill.llm.kernels import byte_codes, mix, span_hashes, text_slices
from chunkmill.llm.recurrence import (anchors, answers, ask_while_reading, bucketed, covered, member, questions,
                                      recurring, window_starts)
from chunkmill.session import materialize

MARK_BYTES = 24
BATCH_TUPLES = 12_000
TUPLE = pa.schema([("anchor", pa.int64()), ("following", pa.binary()), ("preceding", pa.binary()), ("nearest", pa.int32()),
                   ("times", pa.int32()), ("bucket", pa.int32()), ("name", pa.int64())])
TUPLE_OR_QUESTION = ("anchor long, following binary, preceding binary, nearest int, times int, bucket int, name long, "
                     "shard int, hashes binary")


class Runs:
    """Strings of ``width`` bytes in some texts, grouped by the anchor that stands for them.

    Run ``i`` is the strings that start from ``first[i]`` to ``last[i]``; ``at[i]`` is their
    anchor's place, ``anchor[i]`` its hash, and ``name[i]`` a hash of all that they cover.

    The least hash of ``MARK_BYTES`` bytes marks a place in every string. The anchor starts there
    or, if the mark is in the string's second half, half a string before it; either way the
    string holds the whole anchor.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int) -> None:
        begins = window_starts(offsets, width)
        if not len(begins):
            self.first = self.last = self.at = np.empty(0, dtype=np.int64)
            self.anchor = self.name = np.empty(0, dtype=np.uint64)
            return
        codes = byte_codes(data)
        places = np.arange(len(data) - MARK_BYTES + 1)
        marks = anchors(span_hashes(codes, places, places + MARK_BYTES), width - MARK_BYTES + 1, begins)
        half = (width + 1) // 2
        at = marks - (marks - begins) // half * half
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (begins[1:] != begins[:-1] + 1)]))
        self.first, self.last = begins[new], begins[np.append(new[1:], len(begins)) - 1]
        self.at = at[new]
        self.anchor = span_hashes(codes, self.at, self.at + width - half + 1)
        self.name = mix(span_hashes(codes, self.first, self.last + width) + (self.at - self.first).astype(np.uint64))

    def starts(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all strings of the ``chosen`` runs."""
        counts = self.last[chosen] - self.first[chosen] + 1
        return np.arange(counts.sum()) + np.repeat(self.first[chosen] - (np.cumsum(counts) - counts), counts)


def _common_prefixes(texts: list[bytes], width: int) -> np.ndarray:
    """Length of the common prefix of each text with the one before it."""
    lengths = np.array([len(text) for text in texts])
    padded = np.frombuffer(b"".join([text.ljust(width, b"\0") for text in texts]), dtype=np.uint8).reshape(-1, width)
    shared = np.zeros(len(texts), dtype=np.int64)
    differs = padded[1:] != padded[:-1]
    shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    shared[1:] = np.minimum(shared[1:], np.minimum(lengths[1:], lengths[:-1]))
    return shared


def induce(group: np.ndarray, following: list[bytes], preceding: list[bytes], nearest: np.ndarray,
           width: int) -> np.ndarray:
    """Which strings around sorted anchors are repeated.

    Rows are sorted by ``group`` (the anchor) and ``following`` (the bytes from the anchor
    on). Entry ``[i, d]`` tells whether the ``width`` bytes that start ``d`` before anchor
    ``i`` also start ``d`` before another anchor of its group; ``d`` runs from ``nearest[i]``
    to the length of ``preceding[i]``.
    """
    reach = np.array([len(text) for text in preceding])
    deepest = int(reach.max(initial=0))
    leftward = np.frombuffer(b"".join([text[::-1].ljust(deepest, b"\0") for text in preceding]),
                             dtype=np.uint8).reshape(len(preceding), deepest)
    repeated = np.zeros((len(group), deepest + 1), dtype=bool)
    order = np.arange(len(group))
    shared = _common_prefixes(following, width)
    shared[1:][group[1:] != group[:-1]] = 0
    for depth in range(deepest + 1):
        best = np.maximum(shared, np.append(shared[1:], 0))
        repeated[order[(best >= width) & (nearest[order] <= depth)], depth] = True
        # One step left adds at most one common byte, which rules out most suffixes early.
        alive = np.flatnonzero((reach[order] > depth) & (best + reach[order] - depth >= width))
        if not len(alive):
            break
        bucket = group[order[alive]] * 256 + leftward[order[alive], depth]
        moved = np.argsort(bucket, kind="stable")
        places, bucket = alive[moved], bucket[moved]
        together = np.flatnonzero(bucket[1:] == bucket[:-1])
        spans = np.stack([places[together] + 1, places[together + 1] + 1], axis=1).reshape(-1)
        least = np.minimum.reduceat(np.append(shared, 0), spans)[::2] if len(spans) else shared[:0]
        order = order[places]
        shared = np.zeros(len(order), dtype=np.int64)
        shared[together + 1] = least + 1
    return repeated


def _judge(rows: pa.Table, width: int) -> pa.RecordBatch:
    """Per bucket and run name the repeated strings of some complete anchors, as packed bits."""
    following, preceding = rows["following"].to_pylist(), rows["preceding"].to_pylist()
    anchor, nearest = rows["anchor"].to_numpy(), rows["nearest"].to_numpy()
    new = np.array([True, *[following[i] != following[i - 1] or preceding[i] != preceding[i - 1]
                            for i in range(1, len(following))]])
    new[1:] |= anchor[1:] != anchor[:-1]
    distinct = np.flatnonzero(new)
    of = np.cumsum(new) - 1
    times = np.bincount(of, weights=rows["times"].to_numpy())
    group = np.cumsum(np.concatenate([[0], anchor[distinct][1:] != anchor[distinct][:-1]]))
    repeated = induce(group, [following[i] for i in distinct], [preceding[i] for i in distinct], nearest[distinct], width)
    depth = np.arange(repeated.shape[1])
    reach = np.array([len(preceding[i]) for i in distinct])
    own = (depth >= nearest[distinct][:, None]) & (depth <= reach[:, None])
    repeated = (repeated | (times > 1)[:, None]) & own
    some = np.flatnonzero(repeated.any(axis=1)[of])
    bits = np.packbits(repeated, axis=1, bitorder="little")
    return pa.RecordBatch.from_pydict({
        "bucket": rows["bucket"].combine_chunks().take(pa.array(some)),
        "name": rows["name"].combine_chunks().take(pa.array(some)),
        "bits": pa.array([bits[i].tobytes() for i in of[some]], pa.binary())})


def remove_repeated(docs: DataFrame, width: int = 400, id_col: str = "doc_id", text_col: str = "text",
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus n_bytes, n_removed, n_spans and ``kept_bytes``, one row per row of ``docs``.

    Texts are UTF-8 bytes; null counts as empty. A byte is removed if any string of
    ``width`` bytes that covers it also starts anywhere else, in the same document or
    another; overlaps count, and strings are judged on the texts as given. ``kept_bytes`` is
    binary, since a cut can fall inside a character. Kept columns named like an output are
    replaced.
    """
    added = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
             StructField("n_spans", LongType()), StructField("kept_bytes", BinaryType())]
    kept = [c for c in dict.fromkeys(keep) if c not in [f.name for f in added]]
    rows, shards = bucketed(docs.select(F.struct(*kept).alias("row"), F.col(id_col).alias("_id"),
                                         F.col(text_col).alias("text")), "_id", "text")
    rows = rows.drop("_id")

    def anchor_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(texts):
            runs = Runs(data, offsets, width)
            at, index = np.unique(runs.at, return_index=True)
            yield from np.split(runs.anchor[index], np.searchsorted(at, offsets[1:-1]))

    def tuples(table: pa.Table, known: pa.Table) -> pa.Table:
        """Suffix tuples at recurring anchors; around common ones, questions about every string."""
        confirmed, common, out, asked = answers(known), answers(known, "common"), [], []
        bucket = table["bucket"][0].as_py() if len(table) else 0
        seen: dict[int, int] = {}
        for _, _, data, offsets in text_slices(table["text"]):
            runs, flat = Runs(data, offsets, width), data.tobytes()
            often = member(runs.anchor, common)
            if often.any():
                starts = runs.starts(np.flatnonzero(often))
                asked.append(span_hashes(byte_codes(data), starts, starts + width))
            for i in np.flatnonzero(member(runs.anchor, confirmed) & ~often).tolist():
                name = int(runs.name[i].view(np.int64))
                if name in seen:
                    out[seen[name]][4] = 2
                    continue
                seen[name] = len(out)
                first, last, at = int(runs.first[i]), int(runs.last[i]), int(runs.at[i])
                out.append([int(runs.anchor[i].view(np.int64)), flat[at:last + width], flat[first:at], at - last, 1,
                            bucket, name])
        found = pa.table([pa.array([row[i] for row in out], field.type) for i, field in enumerate(TUPLE)], schema=TUPLE)
        asking = questions(bucket, np.concatenate(asked) if asked else np.empty(0, np.uint64), shards)
        return pa.concat_tables([found, asking], promote_options="default")

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            if held >= BATCH_TUPLES:
                table = pa.Table.from_batches(waiting)
                anchor = table["anchor"].to_numpy()
                complete = int(np.searchsorted(anchor, anchor[-1]))
                if complete:
                    yield _judge(table.slice(0, complete), width)
                    waiting, held = table.slice(complete).combine_chunks().to_batches(), len(table) - complete
        if held:
            yield _judge(pa.Table.from_batches(waiting), width)

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        often = answers(known.filter(pc.is_null(known["name"])), "bits")
        known = known.filter(pc.is_valid(known["name"]))
        names = known["name"].to_numpy().view(np.uint64) if len(known) else np.empty(0, np.uint64)
        order = np.argsort(names)
        names, bits = names[order], known["bits"].combine_chunks().take(pa.array(order)).to_pylist() if len(known) else []
        sizes, removed, spans, texts = [], [], [], []
        for _, _, data, offsets in text_slices(table["text"]):
            runs = Runs(data, offsets, width)
            hits = np.flatnonzero(member(runs.name, names))
            begins = [np.empty(0, dtype=np.int64)]
            for i, found in zip(hits.tolist(), np.searchsorted(names, runs.name[hits]).tolist()):
                depths = np.flatnonzero(np.unpackbits(np.frombuffer(bits[found], np.uint8), bitorder="little"))
                begins.append(runs.at[i] - depths)
            if len(often):
                starts = window_starts(offsets, width)
                begins.append(starts[member(span_hashes(byte_codes(data), starts, starts + width), often)])
            gone = covered(len(data), np.concatenate(begins), width)
            starts = gone.copy()
            starts[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            starts[inner] = gone[inner]
            gone_before = np.concatenate([[0], np.cumsum(gone)])
            starts_before = np.concatenate([[0], np.cumsum(starts)])
            left = data[~gone].tobytes()
            edges = offsets - gone_before[offsets]
            texts += [left[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            sizes.append(np.diff(offsets))
            removed.append(np.diff(gone_before[offsets]))
            spans.append(np.diff(starts_before[offsets]))
        none = [np.empty(0, dtype=np.int64)]
        return pa.table({"row": table["row"], "n_bytes": np.concatenate(sizes or none),
                         "n_removed": np.concatenate(removed or none), "n_spans": np.concatenate(spans or none),
                         "kept_bytes": pa.array(texts, pa.binary())})

    confirmed = recurring(ask_while_reading(rows, "text", shards, anchor_hashes))
    found = materialize(rows.groupBy("bucket").cogroup(confirmed.groupBy("bucket")).applyInArrow(tuples, TUPLE_OR_QUESTION))
    suffixes = found.where("shard is null").select(*TUPLE.names)
    judged = (suffixes.repartition("anchor").sortWithinPartitions("anchor", "following", "preceding")
              .mapInArrow(sort_out, "bucket int, name long, bits binary"))
    counted = recurring(found.where("shard is not null").select("shard", "bucket", "hashes"))
    judged = judged.union(counted.select("bucket", F.lit(None).cast("long"), "hashes"))
    schema = StructType([StructField("row", rows.schema["row"].dataType), *added])
    return (rows.groupBy("bucket").cogroup(judged.groupBy("bucket")).applyInArrow(remove, schema)
            .select("row.*", "n_bytes", "n_removed", "n_spans", "kept_bytes"))
