"""Which hashes occur more than once in the whole corpus, answered per bucket of documents.

Documents are dealt to buckets of bounded text. A bucket asks about its distinct hashes, so
a passage found in every document is asked about once per bucket, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 8_000_000
SHARD_BUCKETS = 6
COUNT_STEP = 32
COMMON_QUESTIONS = 256
POSITION_BITS = np.uint64(27)


def bucketed(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``docs`` with a column ``bucket``, and how many shards of hashes to use with them:
    fewer than buckets, since hashes take less room than texts. Buckets go by a hash of id and
    text, so rows without an id spread too."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    return docs.withColumn("bucket", F.pmod(F.xxhash64(id_col, text_col), F.lit(buckets)).cast("int")), -(-buckets // SHARD_BUCKETS)


def asked(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes to ask about, sorted, and where each shard's begin.

    A hash that occurs again is asked about twice, and once more for every ``COUNT_STEP``
    occurrences, so questions tell roughly how common it is.
    """
    values, counts = np.unique(hashes, return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2) + counts // COUNT_STEP)
    edges = (np.arange(1, shards, dtype=object) * (1 << 64) // shards).astype(np.uint64)
    return values, np.concatenate([[0], np.searchsorted(values, edges), [len(values)]]).astype(np.int64)


def questions(bucket: int, hashes: np.ndarray, shards: int) -> pa.Table:
    """One row per shard: shard, bucket and its hashes (binary)."""
    values, at = asked(hashes, shards)
    used = np.flatnonzero(np.diff(at))
    return pa.table({"shard": pa.array(used, pa.int32()), "bucket": pa.array([bucket] * len(used), pa.int32()),
                     "hashes": pa.array([values[at[s]:at[s + 1]].tobytes() for s in used], pa.binary())})


QUESTION = "shard int, bucket int, hashes binary"


def recurring(asking: DataFrame) -> DataFrame:
    """(bucket, hashes, common): of each bucket's hashes those that occur twice or more anywhere.

    ``common`` holds those with ``COMMON_QUESTIONS`` questions or more; any other occurs fewer
    than ``COMMON_QUESTIONS * COUNT_STEP`` times in the whole corpus.
    """
    def answer(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(bucket, np.frombuffer(hashes, dtype=np.uint64)) for batch in batches
                for bucket, hashes in zip(batch.column("bucket").to_pylist(), batch.column("hashes").to_pylist())]
        values, counts = np.unique(np.concatenate([hashes for _, hashes in rows]), return_counts=True)
        again, common = values[counts > 1], values[counts >= COMMON_QUESTIONS]
        for bucket, hashes in rows:
            found = np.unique(hashes[member(hashes, again)])
            if len(found):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()),
                                                  "hashes": pa.array([found.tobytes()], pa.binary()),
                                                  "common": pa.array([found[member(found, common)].tobytes()], pa.binary())})

    return asking.groupBy("shard").applyInArrow(answer, "bucket int, hashes binary, common binary")


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known`` (sorted)."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def answers(table: pa.Table, column: str = "hashes") -> np.ndarray:
    """All hashes answered for a bucket, sorted."""
    parts = [np.frombuffer(one, dtype=np.uint64) for one in table[column].to_pylist()]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, dtype=np.uint64)


def ask_while_reading(docs: DataFrame, text_col: str, shards: int,
                      hashes_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """Questions straight from a scan of ``docs``: ``hashes_of`` gives one array per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column(0).to_numpy()
            order = np.argsort(buckets, kind="stable")
            per_text = list(hashes_of(batch.column(1)))
            for rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
                if len(rows):
                    yield from questions(int(buckets[rows[0]]), np.concatenate([per_text[r] for r in rows]),
                                         shards).to_batches()

    return docs.select("bucket", text_col).mapInArrow(run, QUESTION)


def anchors(grams: np.ndarray, window_grams: int, window_starts: np.ndarray) -> np.ndarray:
    """For each window of ``window_grams`` consecutive hashes the position of its least one.

    Equal windows choose the same place inside them, so the chosen hashes are a thin sample
    that every repeated window is sure to share with its other occurrences.
    """
    low = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= window_grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = window_grams - span
    return (np.minimum(least[window_starts], least[window_starts + rest]) & low).astype(np.int64)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Starts of all windows of ``width`` symbols that lie inside one text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - counts), counts)


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``width`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int32)
    change[:size] += np.bincount(starts, minlength=size)[:size].astype(np.int32)
    change -= np.bincount(starts + width, minlength=size + 1)[:size + 1].astype(np.int32)
    return np.cumsum(change[:size]) > 0
