"""Chunks of sources that are cut several times, each time with other limits.

The rule is that of :mod:`chunkmill.operators.packing`. A source's records aren't copied for
each of its cuts: they stream in order through one task per ``CUTS_AT_ONCE`` cuts, which holds
the records since the earliest open chunk. All chunks of a cut go into one Parquet file, as a
source cut by thousands would otherwise leave more files than a file system takes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkmill.operators import writers
from chunkmill.operators.packing import OFF
from chunkmill.session import ship_package

CUTS_AT_ONCE = 16
"""Cuts of one source that share a task and its records."""
WINDOW_BYTES = 16 << 20
"""Record bytes that arrive before the cuts go on, and chunk bytes written at once."""

_SCHEMA = ("source string, chunk_id long, first_key long, last_key long, n_items long, n_bytes long, "
           "content_md5 string, receipt string")


class _Cut:
    """One cut of a source: its limits, where its open chunk starts, and its file."""

    def __init__(self, name: str, cap: int, maxi: int):
        self.name, self.cap, self.maxi = name, cap, maxi
        self.start = self.chunk_id = 0
        self.rows = None

    def closed_chunks(self, ends: list[int], last: bool) -> list[int]:
        """Positions where chunks start, the open one's included; ``ends`` are the running bytes."""
        pos, count = self.start, len(ends) - 1
        starts = [pos]
        while pos < count:
            stop = min(pos + self.maxi, count)
            end = max(bisect_right(ends, ends[pos] + self.cap, pos + 1, stop + 1) - 1, pos + 1)
            if end == count and not last:
                break
            starts.append(end)
            pos = end
        return starts


class _Source:
    """A source while its records arrive, with the cuts to make."""

    def __init__(self, cuts: list[dict], header: bool, prefix: str, sep: str, suffix: str, root: str, digests: bool):
        self.cuts = [_Cut(c["cut"], c["cap"], c["maxi"]) for c in cuts]
        self.head = None if header else prefix.encode("utf-8")
        self.sep, self.tail = sep.encode("utf-8"), suffix.encode("utf-8")
        self.root, self.digests = root, digests
        self.data, self.sizes, self.keys = [b""], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.waiting = 0

    def add(self, data, offsets: np.ndarray, keys: np.ndarray):
        """Records that follow; each text ends with the separator. Yields the chunks they close."""
        if self.head is None and len(keys):
            self.head = bytes(data[offsets[0]:offsets[1]])
            offsets, keys = offsets[1:], keys[1:]
            for cut in self.cuts:
                cut.cap -= len(self.head) if cut.cap < OFF else 0
        self.data.append(bytes(data[offsets[0]:offsets[-1]]))
        self.sizes.append(np.diff(offsets))
        self.keys.append(keys)
        self.waiting += len(self.data[-1])
        # Waiting for as much as is held keeps the copying of large open chunks in proportion.
        if self.waiting >= max(WINDOW_BYTES, len(self.data[0])):
            yield from self.close_chunks(last=False)

    def close_chunks(self, last: bool):
        import pyarrow as pa

        data, sizes, keys = b"".join(self.data), np.concatenate(self.sizes), np.concatenate(self.keys)
        ends = np.concatenate(([0], np.cumsum(sizes)))
        running = ends.tolist()
        for cut in self.cuts:
            starts = cut.closed_chunks(running, last)
            if len(starts) > 1:
                yield from self.write(cut, pa.py_buffer(data), ends, np.array(starts), keys)
            cut.start = starts[-1]
            if last and cut.rows is not None:
                cut.rows.close()
        kept = min(cut.start for cut in self.cuts)
        for cut in self.cuts:
            cut.start -= kept
        self.data, self.sizes, self.keys, self.waiting = [data[running[kept]:]], [sizes[kept:]], [keys[kept:]], 0

    def write(self, cut: _Cut, data, ends: np.ndarray, starts: np.ndarray, keys: np.ndarray):
        """Write the chunks between ``starts`` and yield a row for each."""
        import pyarrow as pa
        import pyarrow.compute as pc

        places = ends[starts]
        bodies = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(places), data])
        sizes = np.diff(places) - len(self.sep) + len(self.head) + len(self.tail)
        head, tail, nothing = (pa.scalar(value, pa.large_binary()) for value in (self.head, self.tail, b""))
        if cut.rows is None:
            cut.rows = writers.ChunkRows(self.root, cut.name, cut.chunk_id)
        turns = np.flatnonzero(np.diff(np.cumsum(sizes) // WINDOW_BYTES)) + 1
        for first, stop in zip([0, *turns.tolist()], [*turns.tolist(), len(sizes)]):
            texts = pc.binary_slice(bodies.slice(first, stop - first), 0, -len(self.sep))
            texts = pc.binary_join_element_wise(head, texts, tail, nothing)
            ids = np.arange(cut.chunk_id, cut.chunk_id + stop - first)
            cut.rows.write(ids, texts)
            digests = [hashlib.md5(t.as_buffer()).hexdigest() for t in texts] if self.digests else pa.nulls(len(ids), pa.string())
            yield pa.RecordBatch.from_pydict({
                "source": pa.repeat(cut.name, len(ids)), "chunk_id": ids, "first_key": keys[starts[first:stop]],
                "last_key": keys[starts[first + 1:stop + 1] - 1], "n_items": np.diff(starts[first:stop + 1]),
                "n_bytes": sizes[first:stop], "content_md5": digests, "receipt": pa.nulls(len(ids), pa.string())})
            cut.chunk_id += len(ids)


def cut_shared(records: DataFrame, cuts: DataFrame, root: str, *, header: bool = False, prefix: str = "",
               sep: str = "\n", suffix: str = "\n", digests: bool = False) -> DataFrame:
    """Chunks of ``records`` (``source``, ``key``, ``text``) for every row of ``cuts``
    (``source``, ``cut``, and its limits ``cap`` and ``maxi``, ``packing.OFF`` when off).

    With ``header`` a source's first record opens each chunk and its bytes come off the
    capacity; otherwise ``prefix`` does. The chunks of a cut are written as the rows
    ``chunk_id, content`` of ``<root>/<cut>/p_00000.parquet``.

    Returns ``source`` (the name of the cut), ``chunk_id, first_key, last_key, n_items,
    n_bytes, content_md5`` (null without ``digests``) and an empty ``receipt``.
    """
    import pyarrow as pa

    ship_package(records.sparkSession)
    number = F.row_number().over(Window.partitionBy("source").orderBy("cut"))
    groups = (cuts.withColumn("share", F.floor((number - 1) / CUTS_AT_ONCE)).groupBy("source", "share")
              .agg(F.collect_list(F.struct("cut", "cap", "maxi")).alias("cuts")))
    lines = records.join(groups.select("source", "share"), "source").select(
        "source", "share", F.lit(None).cast(groups.schema["cuts"].dataType).alias("cuts"),
        F.col("key").cast("long").alias("key"), F.concat("text", F.lit(sep)).alias("text"))
    opening = groups.select("source", "share", "cuts", F.lit(0).cast("long").alias("key"), F.lit("").alias("text"))
    tasks = 8 * records.sparkSession.sparkContext.defaultParallelism
    ordered = (lines.unionByName(opening).repartition(tasks, "source", "share")
               .sortWithinPartitions("source", "share", F.col("cuts").isNull(), "key").select("cuts", "key", "text"))

    def run(batches):
        source = None
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("text").cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
            data, keys = memoryview(texts.buffers()[2] or b""), batch.column("key").to_numpy()
            # The row with the cuts comes first of each group.
            openings = np.flatnonzero(batch.column("cuts").is_valid().to_numpy(zero_copy_only=False)).tolist()
            first = 0
            for stop in [*openings, len(keys)]:
                if stop > first:
                    yield from source.add(data, offsets[first:stop + 1], keys[first:stop])
                if stop < len(keys):
                    if source is not None:
                        yield from source.close_chunks(last=True)
                    source = _Source(batch.column("cuts")[stop].as_py(), header, prefix, sep, suffix, root, digests)
                first = stop + 1
        if source is not None:
            yield from source.close_chunks(last=True)

    return ordered.mapInArrow(run, _SCHEMA)
