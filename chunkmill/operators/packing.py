"""Exact greedy packing of ordered records into chunks, in parallel.

The rule: within a source, in ``seq`` order, a chunk takes the longest run of following
records whose weight sum is at most the capacity and whose count is at most
``max_items``, and always at least one record. Each boundary depends on the one before,
so the answer is a chain, and ``floor(running_weight / capacity)`` is wrong.

The chain is found in three data-parallel steps, so no task ever holds more than one
block of a source, however large the source:

1. **Tabulate.** Records are cut into blocks by their running weight (``block_bytes``
   wide, and at least twice the capacity), or by count when only an item limit is set.
   The chain can enter a block only within one chunk length of its start, so each block
   follows the chain from every possible entry, using the head of the next block as a
   halo, and reports ``entry -> (exit, chunks closed)``. Chains that meet share the rest
   of their walk, and the table is stored as runs, so it stays small.
2. **Compose.** Per source, the block tables are composed in block order. This is a
   short loop over a few rows per block, not over records.
3. **Label.** Each block's records are streamed in order from its now-known entry, and
   one row is emitted per chunk that starts in it, with its content checksum when asked.

All three steps group by ``(source, block)`` or ``source`` over narrow columns; only
step 3 carries record text, and only when a checksum is wanted.
"""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkmill.operators import writers
from chunkmill.session import materialize, ship_package

OFF = 1 << 60
"""A limit that never binds; stands for "no size limit" or "no item limit"."""

BLOCK_BYTES = 16 << 20
"""Width of a packing block in record bytes (at least twice the capacity is used)."""
BLOCK_RECORDS = 1 << 18
"""Records per block when only an item limit is set (at least twice the limit is used)."""
WHOLE_SOURCE_BYTES = 64 << 20
"""Sources up to this many record bytes are chunked whole, one task each."""

ROLE_OWN, ROLE_HALO, ROLE_PREFIX, ROLE_ENTRY = 0, 1, 2, 3

_TABLE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("pblock", T.LongType()),
    T.StructField("entry_lo", T.LongType()),
    T.StructField("entry_hi", T.LongType()),
    T.StructField("exit_lo", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("chunks", T.LongType()),
])

_ENTRY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("pblock", T.LongType()),
    T.StructField("entry", T.LongType()),
    T.StructField("base", T.LongType()),
])

_CHUNK_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("chunk_id", T.LongType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("n_items", T.LongType()),
    T.StructField("weight_sum", T.LongType()),
    T.StructField("first_key", T.LongType()),
    T.StructField("last_key", T.LongType()),
    T.StructField("content_md5", T.StringType()),
    T.StructField("receipt", T.StringType()),
])


def limit_value(value: int | None) -> int:
    """Map a user limit to the internal form: 0, negative or None means off."""
    return OFF if value is None or value <= 0 else int(value)


def check_limits(capacity: int | None, max_items: int | None) -> None:
    """Both limits off is an error, before any data is read."""
    if limit_value(capacity) == OFF and limit_value(max_items) == OFF:
        raise ValueError("a size limit or an item limit is required")


def next_starts(weights: np.ndarray, n_own: int, cap: int, maxi: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums and, for each own position, where the next chunk starts if one starts there."""
    prefix = np.zeros(len(weights) + 1, dtype=np.int64)
    np.cumsum(weights, out=prefix[1:])
    starts = np.arange(n_own, dtype=np.int64)
    ends = np.searchsorted(prefix, prefix[:n_own] + min(cap, OFF), side="right") - 1
    ends = np.maximum(ends, starts + 1)
    ends = np.minimum(ends, starts + min(maxi, OFF))
    return prefix, ends


def _tabulate(pdf: pd.DataFrame) -> pd.DataFrame:
    """Step 1 for one block: entry -> (exit, chunks) for every possible entry, as runs."""
    source, pblock = pdf["source"].iloc[0], int(pdf["pblock"].iloc[0])
    cap, maxi = int(pdf["cap"].iloc[0]), int(pdf["maxi"].iloc[0])
    # The halo follows the block's own records.
    seqs = pdf["seq"].to_numpy(np.int64)
    s0, n_own = int(seqs.min()), int((pdf["role"] == ROLE_OWN).sum())
    weights = pdf["weight"].to_numpy(np.int64)[np.argsort(seqs)]
    prefix, ends = next_starts(weights, n_own, cap, maxi)
    n_cand = int(np.searchsorted(prefix[:n_own], min(cap, OFF), side="left"))
    n_cand = max(1, min(n_cand, maxi, n_own))
    nxt = ends.tolist()
    exit_of = [-1] * n_own
    count_of = [0] * n_own
    for cand in range(n_cand):
        path = []
        pos = cand
        while pos < n_own and exit_of[pos] < 0:
            path.append(pos)
            pos = nxt[pos]
        if pos >= n_own:
            exit_pos, count = pos, 0
        else:
            exit_pos, count = exit_of[pos], count_of[pos]
        for node in reversed(path):
            count += 1
            exit_of[node] = exit_pos
            count_of[node] = count
    rows = []
    lo = 0
    step = None
    for cand in range(1, n_cand + 1):
        if cand < n_cand and count_of[cand] == count_of[cand - 1]:
            delta = exit_of[cand] - exit_of[cand - 1]
            if delta in (0, 1) and (step is None or step == delta):
                step = delta
                continue
        rows.append((source, pblock, s0 + lo, s0 + cand - 1, s0 + exit_of[lo],
                     step or 0, count_of[lo]))
        lo, step = cand, None
    return pd.DataFrame(rows, columns=[f.name for f in _TABLE_SCHEMA.fields])


def _compose(pdf: pd.DataFrame) -> pd.DataFrame:
    """Step 2 for one source: follow the block tables in order to each block's entry."""
    pdf = pdf.sort_values(["pblock", "entry_lo"])
    source = pdf["source"].iloc[0]
    rows = []
    entry, base = None, 0
    groups = list(pdf.groupby("pblock", sort=True))
    for number, (pblock, runs) in enumerate(groups):
        lo = runs["entry_lo"].to_numpy()
        if entry is None:
            entry = int(lo[0])
        idx = int(np.searchsorted(lo, entry, side="right")) - 1
        if idx < 0 or entry > int(runs["entry_hi"].iloc[idx]):
            # Only the last block can be lighter than one chunk and be jumped over.
            if number == len(groups) - 1 and entry > int(runs["entry_hi"].max()):
                rows.append((source, int(pblock), entry, base))
                break
            raise RuntimeError(f"chunk chain of {source!r} enters block {pblock} outside its table")
        run = runs.iloc[idx]
        rows.append((source, int(pblock), entry, base))
        entry = int(run["exit_lo"]) + int(run["step"]) * (entry - int(run["entry_lo"]))
        base += int(run["chunks"])
    return pd.DataFrame(rows, columns=[f.name for f in _ENTRY_SCHEMA.fields])


_COUNT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("chunks", T.LongType()),
])


def _count_total(pdf: pd.DataFrame) -> pd.DataFrame:
    """Step 2 variant: only the total chunk count of one source."""
    entries = _compose(pdf)
    last = entries.iloc[-1]
    runs = pdf[pdf["pblock"] == last["pblock"]].sort_values("entry_lo")
    idx = int(np.searchsorted(runs["entry_lo"].to_numpy(), last["entry"], side="right")) - 1
    inside = idx >= 0 and last["entry"] <= int(runs["entry_hi"].iloc[idx])
    total = int(last["base"]) + (int(runs["chunks"].iloc[idx]) if inside else 0)
    return pd.DataFrame([(pdf["source"].iloc[0], total)], columns=["source", "chunks"])


def _large_texts(table):
    """The table with 64-bit text offsets, so that more than 2 GiB of text can be put in order."""
    import pyarrow as pa

    return table.set_column(table.schema.get_field_index("text"), "text", table.column("text").cast(pa.large_string()))


class _Chunk:
    """A chunk while its records arrive; only its own bytes are held, and only if they are wanted whole."""

    def __init__(self, chunk_id: int, head: bytes, sep: bytes, keep: bool):
        self.chunk_id, self.sep = chunk_id, sep
        self.count = self.weight = 0
        self.md5, self.data = hashlib.md5(), io.BytesIO() if keep else None
        self.add(head)

    def add(self, data) -> None:
        self.md5.update(data)
        if self.data is not None:
            self.data.write(data)

    def take(self, seqs, keys, weight: int, texts) -> None:
        """Records that follow; ``texts`` are their bytes, each text ending with the separator."""
        if not self.count:
            self.first_seq, self.first_key = int(seqs[0]), int(keys[0])
        if texts is not None:
            self.add(self.sep if self.count else b"")
            self.add(texts[:len(texts) - len(self.sep)])
        self.last_seq, self.last_key = int(seqs[-1]), int(keys[-1])
        self.count += len(seqs)
        self.weight += weight


def _stream_labeler(sep: str, suffix: str, with_text: bool, default_prefix: str,
                    write_root: str | None, file_ext: str, deliver, as_rows: bool):
    import pyarrow as pa

    separator, tail = sep.encode("utf-8"), suffix.encode("utf-8")
    schema = pa.schema([pa.field(f.name, pa.string() if isinstance(f.dataType, T.StringType) else pa.int64())
                        for f in _CHUNK_SCHEMA.fields])

    def finish(source: str, chunk: _Chunk, rows: dict) -> dict:
        digest = receipt = None
        if with_text:
            chunk.add(tail)
            digest = chunk.md5.hexdigest()
        if with_text and chunk.data is not None:
            blob = chunk.data.getvalue()
            if as_rows:
                if not rows:
                    rows["file"] = writers.ChunkRows(write_root, source, chunk.chunk_id)
                rows["file"].write([chunk.chunk_id], pa.array([blob], pa.large_binary()))
            elif write_root is not None:
                fs, base = writers.filesystem(write_root)
                writers.write_atomic(fs, writers.inside(base, f"{source}/{writers.chunk_file_name('p', chunk.chunk_id, file_ext)}"), blob)
            if deliver is not None:
                receipt = deliver(source, chunk.chunk_id, blob)
        return dict(zip(schema.names, (source, chunk.chunk_id, chunk.first_seq, chunk.last_seq, chunk.count, chunk.weight,
                                       chunk.first_key, chunk.last_key, digest, receipt)))

    def label(batches):
        """Step 3 for blocks whose rows arrive in order: entry and prefix, own records, then the halo."""
        keep = write_root is not None or deliver is not None
        block = chunk = entry = None
        rows = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            done = []
            sources = batch.column("source").dictionary_encode()
            blocks, roles, seqs, weights, keys, caps, counts = (
                batch.column(name).to_numpy() for name in ("pblock", "role", "seq", "weight", "key", "cap", "maxi"))
            if with_text:
                texts = batch.column("text").cast(pa.large_string())
                offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
                data = memoryview(texts.buffers()[2] or b"")
            changes = (np.diff(sources.indices.to_numpy()) != 0) | (np.diff(blocks) != 0)
            bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), len(blocks)]
            for pos, stop in zip(bounds, bounds[1:]):
                name = (sources[pos].as_py(), int(blocks[pos]))
                if name != block:
                    if chunk is not None:
                        done.append(finish(block[0], chunk, rows))
                    if rows:
                        rows.pop("file").close()
                    block, chunk, entry, head = name, None, None, default_prefix.encode("utf-8")
                while pos < stop and roles[pos] >= ROLE_PREFIX:
                    if roles[pos] == ROLE_ENTRY:
                        entry, number = int(seqs[pos]), int(weights[pos])
                    elif with_text:
                        head = texts[pos].as_py().encode("utf-8")
                    pos += 1
                if entry is None:
                    continue
                pos += int(np.searchsorted(seqs[pos:stop], entry))
                sums = np.cumsum(weights[pos:stop])
                first = pos
                while pos < stop:
                    if chunk is None:
                        if roles[pos] != ROLE_OWN:
                            break
                        chunk = _Chunk(number, head if with_text else b"", separator, keep)
                        number += 1
                    before = int(sums[pos - first - 1]) if pos > first else 0
                    end = first + int(np.searchsorted(sums, before + int(caps[pos]) - chunk.weight, side="right"))
                    end = min(max(end, pos + (not chunk.count)), pos + int(counts[pos]) - chunk.count)
                    if end > pos:
                        chunk.take(seqs[pos:end], keys[pos:end], int(sums[end - first - 1]) - before,
                                   data[int(offsets[pos]):int(offsets[end])] if with_text else None)
                    pos = end
                    if pos < stop:
                        done.append(finish(block[0], chunk, rows))
                        chunk = None
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
        if chunk is not None:
            yield pa.RecordBatch.from_pylist([finish(block[0], chunk, rows)], schema=schema)
        if rows:
            rows.pop("file").close()
    return label


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(limit_value(value))


def pack(records: DataFrame, capacity=None, max_items=None, *, key: str = "seq",
         prefixes: DataFrame | None = None, prefix: str = "", sep: str = "\n", suffix: str = "\n",
         with_text: bool = False, block_bytes: int = BLOCK_BYTES,
         block_records: int = BLOCK_RECORDS, materialized: bool = False,
         write_root: str | None = None, file_ext: str = "", deliver=None,
         texts: DataFrame | None = None, as_rows: bool = False) -> DataFrame:
    """Greedy chunks of ``records`` (``source``, ``seq``, ``weight``, ``weight_before``
    and, with ``with_text``, ``text``). ``key`` names a long column (default ``seq``)
    whose first and last value per chunk are returned as ``first_key`` and ``last_key``,
    so callers get back their own row ids without a join.

    ``capacity`` and ``max_items`` are ints (0 or None means off) or column names/Columns
    holding one internal limit per source (``OFF`` when off). ``seq`` must be dense from
    0 per source and ``weight_before`` the running weight before each record (see
    :func:`chunkmill.operators.ordering.number_rows`). Weights must be at least 1.

    The checksum of a chunk is the MD5 of ``prefix + sep.join(texts) + suffix``, where
    ``prefixes`` holds an optional ``(source, prefix)`` per source (
    for a CSV header line), or the constant ``prefix`` (``[`` for JSON arrays).

    With ``write_root`` (needs ``with_text``) every chunk is also written as the file
    ``<write_root>/<source>/p_NNNNN<file_ext>`` holding exactly the checksummed bytes;
    with ``as_rows`` a block's chunks are the rows of one Parquet file there instead.

    With ``deliver`` (needs ``with_text``), ``deliver(source, chunk_id, data)`` is called
    once per whole chunk inside the task that builds it, and its string result is the
    chunk's ``receipt``. A retried task calls it again with the same key, so it must be
    idempotent per ``(source, chunk_id)``.

    With ``texts`` (``source``, the ``key`` column and ``text``), ``records`` may be
    narrow: record text is joined in by ``(source, key)`` only for the final labelling,
    so the numbering and block tables never carry text.

    ``records`` is scanned several times; unless ``materialized`` says it is already a
    cheap scan of written data, it is checkpointed first. The per-block tables and entry
    points are small and are checkpointed as well.

    Returns ``source, chunk_id, first_seq, last_seq, n_items, weight_sum, first_key,
    last_key, content_md5, receipt``.
    """
    if isinstance(capacity, (int, type(None))) and isinstance(max_items, (int, type(None))):
        check_limits(capacity, max_items)
    ship_package(records.sparkSession)
    cap, maxi = _as_col(capacity).cast("long"), _as_col(max_items).cast("long")
    cols = ["source", "seq", "weight", "weight_before"] + (["text"] if with_text and texts is None else [])
    recs = records.select(*cols, F.col(key).cast("long").alias("key"), cap.alias("cap"), maxi.alias("maxi"))
    width = F.greatest(F.col("cap") * 2, F.lit(block_bytes))
    count_width = F.greatest(F.col("maxi") * 2, F.lit(block_records))
    recs = recs.withColumn(
        "pblock",
        F.when(F.col("cap") < OFF, F.floor(F.col("weight_before") / width))
        .otherwise(F.floor(F.col("seq") / count_width)))

    if not materialized:
        recs = materialize(recs)

    blocks = recs.groupBy("source", "pblock").agg(
        F.min("seq").alias("s0"), F.min("weight_before").alias("g0"),
        F.max("cap").alias("cap"), F.max("maxi").alias("maxi"))
    blocks = blocks.withColumn(
        "prev", F.lag("pblock").over(Window.partitionBy("source").orderBy("pblock")))
    blocks = materialize(blocks)
    head = (recs.join(blocks.drop("cap", "maxi"), ["source", "pblock"])
            .where((F.col("weight_before") - F.col("g0") < F.col("cap"))
                   & (F.col("seq") - F.col("s0") < F.col("maxi"))
                   & F.col("prev").isNotNull()))

    def rows(df: DataFrame, role: int, block: str, text: bool) -> DataFrame:
        out = [F.col("source"), F.col(block).alias("pblock"), F.lit(role).alias("role"),
               "seq", "weight", "cap", "maxi"]
        if text:
            out.append("key")
            out.append(F.concat(F.col("text"), F.lit(sep)).alias("text") if with_text
                       else F.lit(None).cast("string").alias("text"))
        return df.select(*out)

    # A source held in one block enters it at its first record with no chunks before;
    # only sources spread over several blocks need their block tables composed.
    spread = blocks.groupBy("source").agg(F.count(F.lit(1)).alias("n_blocks")).where(F.col("n_blocks") > 1)
    single = blocks.join(spread, "source", "left_anti").select(
        "source", "pblock", F.col("s0").alias("entry"), F.lit(0).cast("long").alias("base"))
    if spread.limit(1).count() == 0:
        entries = single
    else:
        spread_keys = spread.select("source")
        narrow = (rows(recs, ROLE_OWN, "pblock", False).unionByName(rows(head, ROLE_HALO, "prev", False))
                  .join(spread_keys, "source", "left_semi"))
        tables = narrow.groupBy("source", "pblock").applyInPandas(_tabulate, _TABLE_SCHEMA)
        composed = tables.groupBy("source").applyInPandas(_compose, _ENTRY_SCHEMA)
        entries = materialize(single.unionByName(composed))

    limits = blocks.select("source", "pblock", "cap", "maxi")
    no_text = F.lit(None).cast("string").alias("text")
    entry_rows = entries.join(limits, ["source", "pblock"]).select(
        "source", "pblock", F.lit(ROLE_ENTRY).alias("role"), F.col("entry").alias("seq"),
        F.col("base").alias("weight"), "cap", "maxi", F.lit(0).cast("long").alias("key"), no_text)
    if texts is not None and with_text:
        keyed = texts.select("source", F.col(key).cast("long").alias("key"), "text")
        own_src, halo_src = recs.join(keyed, ["source", "key"]), head.join(keyed, ["source", "key"])
    else:
        own_src, halo_src = recs, head
    parts = [rows(own_src, ROLE_OWN, "pblock", True), rows(halo_src, ROLE_HALO, "prev", True), entry_rows]
    if prefixes is not None and with_text:
        parts.append(
            prefixes.join(limits, "source").select(
                "source", "pblock", F.lit(ROLE_PREFIX).alias("role"), F.lit(-1).cast("long").alias("seq"),
                F.lit(0).cast("long").alias("weight"), "cap", "maxi", F.lit(0).cast("long").alias("key"),
                F.col("prefix").alias("text")))
    full = parts[0]
    for part in parts[1:]:
        full = full.unionByName(part)
    # Streamed in order, a block takes the memory of one chunk, not that of all its text.
    ordered = full.repartition("source", "pblock").sortWithinPartitions("source", "pblock", F.col("role") < ROLE_PREFIX, "seq")
    return ordered.mapInArrow(
        _stream_labeler(sep, suffix, with_text, prefix, write_root, file_ext, deliver, as_rows), _CHUNK_SCHEMA)


def count_chunks(records: DataFrame, capacity, max_items=None, *,
                 block_bytes: int = BLOCK_BYTES, block_records: int = BLOCK_RECORDS) -> DataFrame:
    """Number of greedy chunks per source (steps 1 and 2 only, no labelling).

    Same inputs as :func:`pack`; ``records`` should already be a cheap scan.
    Returns ``source, chunks``.
    """
    ship_package(records.sparkSession)
    cap, maxi = _as_col(capacity).cast("long"), _as_col(max_items).cast("long")
    recs = records.select("source", "seq", "weight", "weight_before", cap.alias("cap"), maxi.alias("maxi"))
    width = F.greatest(F.col("cap") * 2, F.lit(block_bytes))
    count_width = F.greatest(F.col("maxi") * 2, F.lit(block_records))
    recs = recs.withColumn(
        "pblock",
        F.when(F.col("cap") < OFF, F.floor(F.col("weight_before") / width))
        .otherwise(F.floor(F.col("seq") / count_width)))
    blocks = recs.groupBy("source", "pblock").agg(
        F.min("seq").alias("s0"), F.min("weight_before").alias("g0"))
    blocks = blocks.withColumn(
        "prev", F.lag("pblock").over(Window.partitionBy("source").orderBy("pblock")))
    head = (recs.join(blocks, ["source", "pblock"])
            .where((F.col("weight_before") - F.col("g0") < F.col("cap"))
                   & (F.col("seq") - F.col("s0") < F.col("maxi"))
                   & F.col("prev").isNotNull()))
    cols = ["seq", "weight", "cap", "maxi"]
    narrow = recs.select("source", "pblock", F.lit(ROLE_OWN).alias("role"), *cols).unionByName(
        head.select("source", F.col("prev").alias("pblock"), F.lit(ROLE_HALO).alias("role"), *cols))
    tables = narrow.groupBy("source", "pblock").applyInPandas(_tabulate, _TABLE_SCHEMA)
    return tables.groupBy("source").applyInPandas(_count_total, _COUNT_SCHEMA)


def pack_locally(weights: list[int], capacity: int | None, max_items: int | None) -> list[tuple[int, int]]:
    """The greedy rule run sequentially on one list of weights: ``[(first, last), ...]`` positions."""
    cap, maxi = limit_value(capacity), limit_value(max_items)
    out, i, n = [], 0, len(weights)
    while i < n:
        j, total = i, 0
        while j < n and (j == i or (total + weights[j] <= cap and j - i < maxi)):
            total += weights[j]
            j += 1
        out.append((i, j - 1))
        i = j
    return out


_WHOLE_SCHEMA = T.StructType(_CHUNK_SCHEMA.fields + [T.StructField("header_bytes", T.LongType())])


def _whole_arrow_labeler(header, sep: str, suffix: str, default_prefix: str, with_text: bool,
                         write_root: str | None, file_ext: str, deliver):
    import pyarrow as pa
    import pyarrow.compute as pc

    sep_len = len(sep.encode("utf-8"))
    tail = suffix.encode("utf-8")
    names = [f.name for f in _WHOLE_SCHEMA.fields]

    def label(table: pa.Table) -> pa.Table:
        """One whole (small) source in Arrow form. Each text already ends with ``sep``,
        so a chunk's bytes are one contiguous slice of the sorted text buffer."""
        table = _large_texts(table)
        table = table.take(pc.sort_indices(table, [("key", "ascending")]))
        source = table.column("source")[0].as_py()
        cap, maxi = table.column("cap")[0].as_py(), table.column("maxi")[0].as_py()
        weights = table.column("weight").to_numpy()
        keys = table.column("key").to_numpy()
        texts = table.column("text").combine_chunks().cast(pa.large_string()) if with_text or header is True else None
        head, hbytes, start = default_prefix.encode("utf-8"), 0, 0
        if header is True:
            head, hbytes, start = texts[0].as_py().encode("utf-8"), int(weights[0]), 1
        elif isinstance(header, str):
            head = (header + "\n").encode("utf-8")
            hbytes = len(head)
        weights, keys = weights[start:], keys[start:]
        n = len(weights)
        if n == 0:
            return pa.Table.from_pylist([], schema=pa.schema(_WHOLE_SCHEMA_ARROW))
        if hbytes and cap < OFF:
            cap -= hbytes
        prefix, ends = next_starts(weights.astype(np.int64), n, cap, maxi)
        if with_text:
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1,
                                    offset=texts.offset * 8)[start:]
            data = memoryview(texts.buffers()[2])
        if write_root is not None:
            fs, base = writers.filesystem(write_root)
        out = {k: [] for k in names}
        pos, chunk_id = 0, 0
        while pos < n:
            end = int(ends[pos])
            digest = receipt = None
            if with_text:
                body = data[int(offsets[pos]):int(offsets[end]) - sep_len]
                md5 = hashlib.md5(head)
                md5.update(body)
                md5.update(tail)
                digest = md5.hexdigest()
                if write_root is not None or deliver is not None:
                    blob = b"".join((head, body, tail))
                    if write_root is not None:
                        writers.write_atomic(fs, writers.inside(base, f"{source}/{writers.chunk_file_name('p', chunk_id, file_ext)}"), blob)
                    if deliver is not None:
                        receipt = deliver(source, chunk_id, blob)
            for k, v in zip(names, (source, chunk_id, pos, end - 1, end - pos, int(prefix[end] - prefix[pos]),
                                    int(keys[pos]), int(keys[end - 1]), digest, receipt, hbytes)):
                out[k].append(v)
            chunk_id += 1
            pos = end
        return pa.Table.from_pydict(out, schema=pa.schema(_WHOLE_SCHEMA_ARROW))
    return label


def _arrow_fields():
    import pyarrow as pa
    kinds = {T.StringType: pa.string(), T.LongType: pa.int64()}
    return [pa.field(f.name, kinds[type(f.dataType)]) for f in _WHOLE_SCHEMA.fields]


_WHOLE_SCHEMA_ARROW = _arrow_fields()


def pack_whole_arrow(records: DataFrame, capacity=None, max_items=None, *, key: str = "seq",
                     header: bool | str | None = None, prefix: str = "", sep: str = "\n",
                     suffix: str = "\n", with_text: bool = False, write_root: str | None = None,
                     file_ext: str = "", deliver=None) -> DataFrame:
    """Greedy chunks for sources small enough to sit in one task: one group per source.

    ``records`` holds ``source``, the ordering column ``key``, ``weight`` and ``text``.
    ``header=True`` takes each source's first record as its header (its bytes come off
    the capacity and it opens every chunk); a string is a fixed header; otherwise the
    constant ``prefix`` opens each chunk. The separator is appended on the JVM side, so
    each chunk is hashed (and written) straight from the Arrow buffer. Same output as
    :func:`pack` plus ``header_bytes``. Callers route only sources below
    ``WHOLE_SOURCE_BYTES`` here.
    """
    ship_package(records.sparkSession)
    cap, maxi = _as_col(capacity).cast("long"), _as_col(max_items).cast("long")
    need_text = with_text or header is True
    text = F.concat(F.col("text"), F.lit(sep)) if need_text else F.lit(None).cast("string")
    recs = records.select("source", F.col(key).cast("long").alias("key"), "weight", text.alias("text"),
                          cap.alias("cap"), maxi.alias("maxi"))
    return recs.groupBy("source").applyInArrow(
        _whole_arrow_labeler(header, sep, suffix, prefix, with_text, write_root, file_ext, deliver),
        _WHOLE_SCHEMA)
