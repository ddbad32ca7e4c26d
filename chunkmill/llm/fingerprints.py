"""Document fingerprints by locally consistent parsing.

A text's characters are cut into short phrases where deterministic coin tossing (repeated
comparison of neighbours by their lowest differing bit) has a local maximum; phrases get
hashed names, and the names are parsed again. Every cut depends on a few neighbours only, so
equal passages get equal phrase names wherever they stand. A fingerprint is a min-hash
sketch of the names of the third level, about five words each, and of the second level,
which serves short texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkmill.llm.kernels import mix, span_hashes

LEVELS = 3
CELLS = 64
FEW_CELLS = 24
EMPTY = 0
SLICE_CHARS = 1 << 18
ROWS_PER_PARTITION = 2_000
MOST_PARTITIONS = 10_000

_SINGLE_BIT = ((np.uint32(1) << np.arange(32, dtype=np.uint32)) * np.uint32(0x077CB531)) >> np.uint32(27)
_BIT_INDEX = np.zeros(32, dtype=np.uint8)
_BIT_INDEX[_SINGLE_BIT] = np.arange(32)


def _label_table() -> np.ndarray:
    """One coin toss between labels below 64: entry ``64 * left + own``."""
    left, own = np.divmod(np.arange(64 * 64), 64)
    differing = np.where(left == own, 1, left ^ own)
    lowest = np.log2(differing & -differing).astype(np.int64)
    return (2 * lowest + (own >> lowest & 1)).astype(np.uint8)


_TOSS = _label_table()


def _toss(labels: np.ndarray) -> np.ndarray:
    pairs = np.zeros(len(labels), dtype=np.uint16)
    pairs[1:] = labels[:-1]
    pairs <<= np.uint16(6)
    pairs |= labels
    return _TOSS[pairs]


def parse_level(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parse texts of 32-bit symbols one level up.

    ``starts`` are the texts' first symbols (no text is empty). Returns the names of their
    phrases, 32 bits each, and the texts' first phrases.
    """
    changed = np.empty(len(symbols), dtype=bool)
    changed[0] = True
    np.not_equal(symbols[1:], symbols[:-1], out=changed[1:])
    changed[starts] = True
    runs = np.flatnonzero(changed)
    lengths = np.diff(runs, append=len(symbols)).astype(np.uint32)
    symbols = symbols[runs] * np.uint32(2) + (lengths > 1) * (lengths * np.uint32(0x9E3779B1) | np.uint32(1))
    starts = np.searchsorted(runs, starts)

    left = np.zeros(len(symbols), dtype=np.uint32)
    left[1:] = symbols[:-1]
    left[starts] = 0
    differing = left ^ symbols
    lowest = _BIT_INDEX[((differing & (~differing + np.uint32(1))) * np.uint32(0x077CB531)) >> np.uint32(27)]
    labels = (lowest << np.uint8(1)) | ((symbols >> lowest) & np.uint32(1)).astype(np.uint8)
    labels = _toss(_toss(labels))
    cut = np.empty(len(labels), dtype=bool)
    cut[0] = True
    cut[1:] = labels[1:] > labels[:-1]
    cut[1:-1] &= labels[1:-1] >= labels[2:]
    cut[starts] = True
    # The first symbols of a text have no left context of their own; they join its first phrase.
    for near in (1, 2, 3):
        early = starts + near
        early = early[early < len(cut)]
        cut[early[~np.isin(early, starts, assume_unique=True)]] = False
    cut[starts] = True
    firsts = np.flatnonzero(cut)
    names = span_hashes(mix(symbols.astype(np.uint64) + np.uint64(1)), firsts, np.append(firsts[1:], len(symbols)))
    return (names >> np.uint64(32)).astype(np.uint32), np.searchsorted(firsts, starts)


def _sketch(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text and cell the least 16-bit value of its names there (0: none)."""
    spread = mix(names.astype(np.uint64))
    texts = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(names)))
    cells = (spread >> np.uint64(58)).astype(np.int64) + texts * CELLS
    sketch = np.full(len(starts) * CELLS, 0xFFFF, dtype=np.uint16)
    values = (spread & np.uint64(0xFFFF)).astype(np.uint16)
    values = np.clip(values, 1, 0xFFFE)
    np.minimum.at(sketch, cells, values)
    sketch[sketch == 0xFFFF] = EMPTY
    return sketch.reshape(len(starts), CELLS)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``2 * CELLS`` 16-bit values per text; an empty text's row is all 0."""
    result = np.zeros((len(texts), 2 * CELLS), dtype=np.uint16)
    run: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        if text:
            run.append(row)
            size += len(text)
        if run and (size >= SLICE_CHARS or row == len(texts) - 1):
            symbols = np.frombuffer("".join([texts[r] for r in run]).encode("utf-32-le", "surrogatepass"), np.uint32)
            starts = np.cumsum([0, *[len(texts[r]) for r in run[:-1]]])
            for level in range(1, LEVELS + 1):
                symbols, starts = parse_level(symbols, starts)
                if level >= LEVELS - 1:
                    at = (level - LEVELS + 1) * CELLS
                    result[run, at:at + CELLS] = _sketch(symbols, starts)
            run, size = [], 0
    return result


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated share of phrases that two texts have in common, from 0 to 1, row by row.

    Texts with few long phrases are compared by short ones. Two empty texts have 1, an
    empty one and another text 0.
    """
    def share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        either = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
        same = ((a == b) & (a != EMPTY)).sum(axis=1)
        jaccard = np.where(either, same / np.maximum(either, 1), 1.0)
        return 2 * jaccard / (1 + jaccard)

    few = np.minimum((one[:, CELLS:] != EMPTY).sum(axis=1), (other[:, CELLS:] != EMPTY).sum(axis=1)) < FEW_CELLS
    return np.where(few, share(one[:, :CELLS], other[:, :CELLS]), share(one[:, CELLS:], other[:, CELLS:]))


def _in_descending_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, _extra) sorted by falling id over the partitions, null ids last.

    Each partition ends with copies (``_extra``) of the first rows of the next one, and the
    last with those of the first, so every row's successor is in its own partition. The
    driver sees one id per partition; their number is bounded.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = max(1, min(MOST_PARTITIONS, rows.count() // ROWS_PER_PARTITION))
    cuts = rows.stat.approxQuantile("id", [i / parts for i in range(1, parts)], 0.25 / parts) if parts > 1 else []
    limits = np.unique(np.array(cuts, dtype=np.int64))

    def places(ids: pa.Array) -> np.ndarray:
        """Partitions by falling id; null ids are in the last."""
        below = len(limits) - np.searchsorted(limits, ids.fill_null(0).to_numpy(), side="right")
        return np.where(ids.is_null().to_numpy(zero_copy_only=False), len(limits), below)

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array(places(ids), pa.int32())

    first = {row["part"]: row["id"] for row in
             rows.select("id", part_of("id").alias("part")).groupBy("part").agg(F.max("id").alias("id")).collect()}
    used = sorted(first)
    before = dict(zip(used, used[-1:] + used[:-1]))

    @F.arrow_udf("int")
    def copied_to(ids: pa.Array) -> pa.Array:
        """The partition before, for the first id of each partition; else null."""
        return pa.array([before[part] if first[part] == id else None
                         for part, id in zip(places(ids).tolist(), ids.to_pylist())], pa.int32())

    placed = rows.select("id", "text", part_of("id").alias("_own"), copied_to("id").alias("_copy")).select(
        "id", "text", F.explode(F.filter(F.array(
            F.struct(F.col("_own").alias("part"), F.lit(False).alias("extra")),
            F.struct(F.col("_copy").alias("part"), F.lit(True).alias("extra"))), lambda p: p["part"].isNotNull())).alias("_p"))
    return (placed.select("id", "text", F.col("_p.extra").alias("_extra"), F.col("_p.part").alias("_part"))
            .repartitionById(len(limits) + 1, F.col("_part"))
            .sortWithinPartitions("_extra", F.desc_nulls_last("id"), "text").drop("_part"))


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    The next document is the one with the next smaller id (after the last: the first; rows
    with one id follow each other by text). Null texts count as empty. Returns the id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        texts: list[str] = []
        extra: list[bool] = []
        marks = np.zeros((0, 2 * CELLS), dtype=np.uint16)
        for batch in batches:
            added = batch.column("text").to_pylist()
            marks = np.concatenate([marks, fingerprints(added)])
            ids, texts, extra = (ids + batch.column("id").to_pylist(), texts + added,
                                 extra + batch.column("_extra").to_pylist())
            known = [i for i in range(len(ids) - 1) if not extra[i]]
            if known:
                edited = []
                for i in known:
                    half = len(texts[i]) // 2
                    edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
                changed = fingerprints(edited)
                own, after = marks[known], marks[np.array(known) + 1]
                yield pa.RecordBatch.from_pydict({
                    id_col: pa.array([ids[i] for i in known], pa.int64()),
                    "n_chars": pa.array([len(texts[i]) for i in known], pa.int64()),
                    "edited_sha256": [hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited],
                    "fingerprint": [row.tobytes().hex() for row in own],
                    "edited_fingerprint": [row.tobytes().hex() for row in changed],
                    "near_edited": likeness(own, changed), "near_next": likeness(own, after)})
            ids, texts, extra, marks = ids[-1:], texts[-1:], extra[-1:], marks[-1:]

    return _in_descending_order(docs, id_col, text_col).mapInArrow(
        run, f"{id_col} long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
