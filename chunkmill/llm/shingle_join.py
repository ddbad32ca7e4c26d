"""Similarity join of documents on word shingles, with signature trees.

Documents with equal shingle sets count as one. Min-hash bands gather the sets that can be
similar in regions; a pair at the threshold misses all bands with a probability below one
in ten million, and less the more alike it is. Inside a region, a tree over the sets holds
OR-combined token bitmaps and size ranges; two trees are walked together, and a pair of nodes
is dropped when even its largest possible overlap is too small, or when all its documents are
linked already. What remains is compared exactly. Regions too large for one task are cut, and
every pair of parts is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from chunkmill.llm.components import connected
from chunkmill.llm.kernels import byte_codes, lower_ascii, mix, span_hashes, text_slices, word_spans
from chunkmill.llm.rowwise import with_computed
from chunkmill.session import materialize

WORDS = 5
BANDS = 60
BAND_ROWS = 5
PART_SHINGLES = 4_000_000
TASK_SHINGLES = 2_000_000
BITMAP_WORDS = 32
LEAF_SETS = 8

_FACTORS = np.random.default_rng(75).integers(1, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of concatenated texts, and where each text's begin.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text of
    fewer than ``width`` words has them all as its one shingle; a text without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(byte_codes(lower_ascii(data)), starts, ends)
    counts = np.diff(first)
    texts = np.repeat(np.arange(len(counts)), np.where(counts, np.maximum(counts - width + 1, 1), 0))
    per_text = np.bincount(texts, minlength=len(counts))
    begins = np.arange(len(texts)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[texts]
    hashes = span_hashes(words, begins, np.minimum(begins + width, first[texts + 1]))
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(counts) + 1))


def _band_keys(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per set (none empty) one 64-bit key for each band of min-hash values."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(firsts), BANDS), dtype=np.uint64)
    for at, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(short * factor, firsts)
        band = at // BAND_ROWS
        keys[:, band] = mix(keys[:, band] + least + np.uint64(at + 1))
    return keys


def describe_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_shingles, same, text_key, bands): ``same`` is equal for equal shingle sets."""
    def kernel(texts: pa.Array) -> list[pa.Array]:
        sizes, same, bands = [], [], []
        for first, last, data, offsets in text_slices(texts):
            hashes, at = shingles(data, offsets)
            n = np.diff(at)
            full = np.flatnonzero(n)
            key = np.zeros(last - first, dtype=np.uint64)
            keys = np.zeros((0, BANDS), dtype=np.uint64)
            if len(full):
                key[full] = mix(np.add.reduceat(mix(hashes), at[full]) + n[full].astype(np.uint64))
                keys = _band_keys(hashes, at[full])
            sizes.append(n)
            same.append(key.view(np.int64))
            lengths = np.where(n > 0, BANDS, 0)
            bands.append(pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(keys.reshape(-1).view(np.int64))))
        if not sizes:
            return [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64()))]
        return [pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(same)), pa.concat_arrays(bands)]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    return with_computed(rows, "text", [("n_shingles", LongType(), pa.int64()), ("same", LongType(), pa.int64()),
                                        ("bands", ArrayType(LongType()), pa.list_(pa.int64()))],
                         kernel, ("doc_id", "text_key"))


class _Sets:
    """Shingle sets of one task, their bitmaps, and which are known to be linked."""

    def __init__(self, hashes: np.ndarray, at: np.ndarray, numerator: int, denominator: int) -> None:
        self.hashes, self.at = hashes, at
        self.sizes = np.diff(at)
        self.numerator, self.denominator = numerator, denominator
        self.root = np.arange(len(self.sizes))
        bits = np.zeros((len(self.sizes), BITMAP_WORDS), dtype=np.uint64)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = hashes % np.uint64(BITMAP_WORDS * 64)
        np.bitwise_or.at(bits, (owner, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
        self.bits = bits
        self.hidden = self.sizes - np.bitwise_count(bits).sum(axis=1)

    def enough(self, overlap: np.ndarray | int, total: np.ndarray | int) -> np.ndarray | bool:
        """Whether ``overlap`` common shingles make sets of ``total`` shingles together similar."""
        return self.denominator * overlap >= self.numerator * (total - overlap)

    def link(self, one: int, other: int) -> None:
        low, high = sorted((self.root[one], self.root[other]))
        self.root[self.root == high] = low

    def compare(self, one: int, others: np.ndarray) -> None:
        """Exact comparison of a set with ``others`` that aren't linked to it yet."""
        others = others[self.root[others] != self.root[one]]
        possible = np.minimum(self.sizes[one], self.sizes[others])
        shared = np.bitwise_count(self.bits[one] & self.bits[others]).sum(axis=1) + np.minimum(self.hidden[one], self.hidden[others])
        others = others[self.enough(np.minimum(possible, shared), self.sizes[one] + self.sizes[others])]
        own = self.hashes[self.at[one]:self.at[one + 1]]
        for other in others:
            if self.root[other] != self.root[one]:
                theirs = self.hashes[self.at[other]:self.at[other + 1]]
                found = np.searchsorted(own, theirs)
                overlap = int((own[np.minimum(found, len(own) - 1)] == theirs).sum())
                if self.enough(overlap, len(own) + len(theirs)):
                    self.link(one, other)


def _tree(sets: _Sets, members: np.ndarray) -> tuple:
    """Node over ``members`` (sorted by size): bitmap, least and largest size, hidden, members, children."""
    half = len(members) // 2
    children = (_tree(sets, members[:half]), _tree(sets, members[half:])) if len(members) > LEAF_SETS else ()
    return (np.bitwise_or.reduce(sets.bits[members], axis=0), sets.sizes[members[0]], sets.sizes[members[-1]],
            sets.hidden[members].max(), members, children)


def link_sets(sets: _Sets, members: np.ndarray) -> None:
    """Link all similar pairs among ``members``, up to pairs that are linked through others."""
    members = members[np.argsort(sets.sizes[members], kind="stable")]
    for leader in {int(members[0]), int(members[len(members) // 2]), int(members[-1])}:
        sets.compare(leader, members)
    tree = _tree(sets, members)
    pairs = [(tree, tree)]
    while pairs:
        one, other = pairs.pop()
        roots = sets.root[one[4]]
        if (roots == roots[0]).all() and (sets.root[other[4]] == roots[0]).all():
            continue
        overlap = min(one[2], other[2], int(np.bitwise_count(one[0] & other[0]).sum()) + min(one[3], other[3]))
        least = max(overlap, one[1]) + max(overlap, other[1])
        if not sets.enough(overlap, least):
            continue
        if one is other and one[5]:
            pairs += [(one[5][0], one[5][0]), (one[5][1], one[5][1]), one[5]]
        elif one[5] and (not other[5] or len(one[4]) >= len(other[4])):
            pairs += [(one[5][0], other), (one[5][1], other)]
        elif other[5]:
            pairs += [(one, other[5][0]), (one, other[5][1])]
        else:
            for member in one[4]:
                sets.compare(int(member), other[4])


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   numerator: int = 75, denominator: int = 100) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, text_key and leads.

    ``component_id`` is the smallest id it is linked to, itself included. ``leads`` marks one
    document of each group, the one with that id (of rows with one id, the least ``text_key``).

    Two documents are linked when common shingles make up ``numerator / denominator`` of all
    their distinct shingles, or more. Documents without words are linked with nothing. Each
    row counts as a document of its own; a null id never becomes a component_id unless the
    whole group has none.
    """
    described = materialize(describe_sets(docs, id_col, text_col))
    classes = materialize(
        described.where("n_shingles > 0").groupBy("same").agg(
            F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("least"),
            F.min(F.struct("text_key", "n_shingles", "bands")).alias("one"))
        .select("same", "least", "one.*"))
    keys = classes.select("same", F.explode("bands").alias("band"))
    blocks = keys.groupBy("band").agg(F.min("same").alias("least"), F.max("same").alias("most")).where("least <> most")
    regions = connected(keys.join(blocks, "band").select(F.col("same").alias("a"), F.col("least").alias("b")))
    placed = regions.withColumnRenamed("node", "same").join(classes.select("same", "text_key", "n_shingles"), "same")
    sizes = materialize(placed.groupBy("component").agg(F.sum("n_shingles").alias("total")))
    whole = sizes.agg(F.sum("total")).first()[0] or 0
    parts = F.ceil(F.col("total") / F.lit(PART_SHINGLES)).cast("int")
    tasks = max(1, int(whole // TASK_SHINGLES))
    placed = placed.join(sizes, "component").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.hash("same"), F.col("parts")))
    # Part i of a region takes part in every task (i, j) and (j, i); a whole region is in one task.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn(
        "task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
        .otherwise(-1 - F.pmod(F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")), F.lit(1 << 40))))
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    loaded = placed.select("text_key", "same", "component", "task").join(texts, "text_key")

    def compare_region(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, region, hashes, counts = [], [], [], []
        seen: set[int] = set()
        for batch in batches:
            names = batch.column("same").to_numpy()
            fresh = [i for i, name in enumerate(names.tolist()) if not (name in seen or seen.add(name))]
            batch = batch.take(pa.array(fresh, pa.int64()))
            same.append(batch.column("same").to_numpy())
            region.append(batch.column("component").to_numpy())
            for _, _, data, offsets in text_slices(batch.column("text")):
                found, at = shingles(data, offsets)
                hashes.append(found)
                counts.append(np.diff(at))
        names, regions_here = np.concatenate(same), np.concatenate(region)
        sets = _Sets(np.concatenate(hashes), np.concatenate([[0], *[np.atleast_1d(c) for c in [np.cumsum(np.concatenate(counts))]]]),
                     numerator, denominator)
        order = np.argsort(regions_here, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(regions_here[order])) + 1):
            if len(members) > 1:
                link_sets(sets, members)
        linked = np.flatnonzero(sets.root != np.arange(len(names)))
        yield pa.RecordBatch.from_pydict({"a": names[linked], "b": names[sets.root[linked]]})

    links = loaded.groupBy("task").applyInArrow(compare_region, "a long, b long")
    groups = connected(links).withColumnRenamed("node", "same")
    members = groups.join(classes.select("same", "least"), "same")
    smallest = members.groupBy("component").agg(F.min("least").alias("first"))
    named = members.select("same", "component").join(smallest, "component").select("same", "first")
    per_class = classes.select("same", "least").join(named, "same", "left").select(
        "same", F.coalesce("first", "least").alias("first"))
    full = described.where("n_shingles > 0").join(per_class, "same").select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "text_key",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("leads"))
    empty = described.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_key", F.lit(True).alias("leads"))
    return full.unionByName(empty)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of similar ones; repeated rows count once."""
    leading = similar_groups(docs, id_col, text_col).where("leads").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    return keyed.join(leading, same, "left_semi").dropDuplicates([id_col, "_text_key"]).drop("_text_key")
