"""Chunking of line records (CSV) and JSON elements into self-contained chunks.

Inputs are narrow record tables:

* lines: ``source``, ``line_no`` (unique, increasing in file order, gaps allowed), ``text``;
* elements: ``source``, ``seq`` (dense from 0), ``value`` (compact JSON text).

A record weighs its UTF-8 bytes plus one (its LF, or its comma in a JSON array).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkmill.operators import packing
from chunkmill.operators.ordering import number_rows
from chunkmill.operators.shared_sources import cut_shared
from chunkmill.session import materialize

SHARED_SOURCE_BYTES = 1 << 30
"""Sources up to this many record bytes stream through one task for several cuts."""


def utf8_len(col: Column | str) -> Column:
    """UTF-8 byte length of a string column (not its character count)."""
    return F.octet_length(col).cast("long")


def is_csv_path(path: Column | str) -> Column:
    """Paths ending in ``.csv`` in any case."""
    return F.lower(F.col(path) if isinstance(path, str) else path).endswith(".csv")


def numbered_lines(lines: DataFrame, extra=()) -> DataFrame:
    """Add ``seq`` (dense from 0 per source), ``weight`` and ``weight_before``; ``extra``
    columns are carried along."""
    weighted = lines.select("source", "line_no", "text", (utf8_len("text") + 1).alias("weight"), *extra)
    return number_rows(weighted, ["source"], "line_no", sums=["weight"])


def split_header(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header (first line) per source as ``(source, header, header_bytes)``, and the other lines."""
    headers = numbered.where(F.col("seq") == 0).select(
        "source", F.col("text").alias("header"), F.col("weight").alias("header_bytes"))
    return headers, numbered.where(F.col("seq") > 0)


def _chunk_lines_blocks(lines: DataFrame, limit: int | None, max_items: int | None = None, *,
                header: bool | str = True, with_content: bool = True,
                write_root: str | None = None, deliver=None,
                block_bytes: int = packing.BLOCK_BYTES,
                block_records: int = packing.BLOCK_RECORDS, as_rows: bool = False) -> DataFrame:
    """Cut each source's lines into CSV chunks.

    With ``header`` the first line is repeated at the top of every chunk and the size
    budget for records is ``limit - (header bytes + 1)``; without it every line is a
    record. A string ``header`` is a fixed header line for every source, and then every
    line is a record. ``limit`` and ``max_items`` of 0 or None are off; both off is an
    error. A string ``limit`` or ``max_items`` names a column of ``lines`` holding one
    internal limit per source (``packing.OFF`` when off). With ``write_root`` each chunk
    is also written as ``<root>/<source>/p_NNNNN.csv``; ``deliver`` is passed to
    :func:`chunkmill.operators.packing.pack`.

    Returns ``source, chunk_id, first_line_no, last_line_no, n_items, n_bytes,
    content_md5`` where ``n_bytes`` is the size of the chunk text (header and records,
    each followed by LF) and ``content_md5`` its MD5 (null without ``with_content``).
    """
    per_source = isinstance(limit, str) or isinstance(max_items, str)
    if not per_source:
        packing.check_limits(limit, max_items)
    extra = [c for c in (limit, max_items) if isinstance(c, str)]
    weighted = lines.select("source", "line_no", (utf8_len("text") + 1).alias("weight"), *extra)
    numbered = materialize(number_rows(weighted, ["source"], "line_no", sums=["weight"]))
    texts = lines.select("source", "line_no", "text")
    budget = F.col(limit) if isinstance(limit, str) else F.lit(packing.limit_value(limit))
    if isinstance(header, str):
        headers = numbered.select("source").distinct().select(
            "source", F.lit(header).alias("header"),
            F.lit(len(header.encode("utf-8")) + 1).cast("long").alias("header_bytes"))
        records = numbered.withColumn("seq", F.col("seq") + 1)
    elif header:
        headers = numbered.where(F.col("seq") == 0).join(texts, ["source", "line_no"]).select(
            "source", F.col("text").alias("header"), F.col("weight").alias("header_bytes"))
        records = numbered.where(F.col("seq") > 0)
    else:
        headers = None
    if headers is not None:
        headers = materialize(headers)
        records = records.join(headers.select("source", "header_bytes"), "source")
        cap_col = F.when(budget < packing.OFF, budget - F.col("header_bytes")).otherwise(budget)
        records = records.withColumn("cap", cap_col)
        prefixes = headers.select("source", F.concat("header", F.lit("\n")).alias("prefix"))
    else:
        records = numbered.withColumn("cap", budget)
        headers = None
        prefixes = None
    chunks = packing.pack(records, "cap", max_items, key="line_no", prefixes=prefixes,
                          with_text=with_content or write_root is not None or deliver is not None,
                          block_bytes=block_bytes, block_records=block_records,
                          materialized=True, write_root=write_root, file_ext=".csv", deliver=deliver,
                          texts=texts, as_rows=as_rows)
    if headers is not None:
        chunks = chunks.join(headers.select("source", "header_bytes"), "source")
        size = F.col("header_bytes") + F.col("weight_sum")
    else:
        size = F.col("weight_sum")
    return chunks.select(
        "source", "chunk_id", F.col("first_key").alias("first_line_no"),
        F.col("last_key").alias("last_line_no"), "n_items", size.cast("long").alias("n_bytes"),
        "content_md5", "receipt")


def _chunk_elements_blocks(elements: DataFrame, limit: int | None, max_items: int | None = None, *,
                   with_content: bool = True, write_root: str | None = None, deliver=None,
                   block_bytes: int = packing.BLOCK_BYTES,
                   block_records: int = packing.BLOCK_RECORDS, as_rows: bool = False) -> DataFrame:
    """Cut each source's JSON elements into array chunks ``[e1,e2,...]``.

    An element weighs its UTF-8 bytes + 1, and the budget is the whole ``limit``: the
    closing bracket is not budgeted, so a chunk text is ``weight sum + 1`` bytes.

    Returns ``source, chunk_id, first_seq, last_seq, n_items, n_bytes, content_md5``.
    """
    extra = [c for c in (limit, max_items) if isinstance(c, str)]
    if not extra:
        packing.check_limits(limit, max_items)
    weighted = elements.select("source", F.col("seq").alias("position"),
                               (utf8_len("value") + 1).alias("weight"), *extra)
    numbered = materialize(number_rows(weighted, ["source"], "position", sums=["weight"]))
    texts = elements.select("source", F.col("seq").alias("position"), F.col("value").alias("text"))
    chunks = packing.pack(numbered, limit, max_items, key="position", prefix="[",
                          sep=",", suffix="]",
                          with_text=with_content or write_root is not None or deliver is not None,
                          block_bytes=block_bytes, block_records=block_records,
                          materialized=True, write_root=write_root, file_ext=".json", deliver=deliver,
                          texts=texts, as_rows=as_rows)
    return chunks.select(
        "source", "chunk_id", F.col("first_key").alias("first_seq"),
        F.col("last_key").alias("last_seq"), "n_items",
        (F.col("weight_sum") + 1).cast("long").alias("n_bytes"), "content_md5", "receipt")


def _large_sources(df: DataFrame, text: str, block_bytes: int) -> DataFrame | None:
    """Sources whose records weigh more than ``block_bytes``, or None when there are none.

    One partially aggregated pass; only the largest total reaches the driver, and the
    keys of large sources are written out only when there are any."""
    totals = df.groupBy("source").agg(F.sum(utf8_len(text) + 1).alias("_total"))
    largest = totals.agg(F.max("_total")).first()[0]
    if largest is None or largest <= block_bytes:
        return None
    return materialize(totals.where(F.col("_total") > block_bytes).select("source"))


def _limits(cuts: DataFrame, limit: str, max_items: str) -> DataFrame:
    return cuts.select("source", "cut", F.col(limit).alias("cap"), F.col(max_items).alias("maxi"))


def _shared_sources(records: DataFrame, text: str, cuts: DataFrame,
                    whole_bytes: int | None) -> tuple[DataFrame, DataFrame | None]:
    """Records of the sources to cut: those of sources that are read once for many cuts, and
    those of larger sources, copied for each cut and named after it (None without any)."""
    wanted = records.join(cuts.select("source").distinct(), "source", "left_semi")
    large = _large_sources(wanted, text, SHARED_SOURCE_BYTES if whole_bytes is None else whole_bytes)
    if large is None:
        return wanted, None
    copies = wanted.join(large, "source", "left_semi").join(cuts, "source").drop("source").withColumnRenamed("cut", "source")
    return wanted.join(large, "source", "left_anti"), materialize(copies)


def chunk_lines(lines: DataFrame, limit, max_items=None, *, header: bool | str = True,
                with_content: bool = True, write_root: str | None = None, deliver=None,
                block_bytes: int = packing.BLOCK_BYTES,
                block_records: int = packing.BLOCK_RECORDS, whole_bytes: int | None = None,
                cuts: DataFrame | None = None) -> DataFrame:
    """Cut each source's lines into CSV chunks.

    With ``header`` the first line is repeated at the top of every chunk and the size
    budget for records is ``limit - (header bytes + 1)``; without it every line is a
    record. A string ``header`` is a fixed header line for every source, and then every
    line is a record. ``limit`` and ``max_items`` of 0 or None are off; both off is an
    error. A string ``limit`` or ``max_items`` names a column of ``lines`` holding one
    internal limit per source (``packing.OFF`` when off). With ``write_root`` each chunk
    is also written as ``<root>/<source>/p_NNNNN.csv``; ``deliver(source, chunk_id,
    data)`` is called once per whole chunk (see :func:`chunkmill.operators.packing.pack`).

    Sources up to ``whole_bytes`` (default ``packing.WHOLE_SOURCE_BYTES``) are chunked
    whole, one task each; larger sources go through the block-parallel packing with
    blocks of ``block_bytes``, so no task ever holds more than a block.

    With ``cuts`` (``source``, ``cut`` and the two limit columns) each source is cut once
    for every row of it, and the result's ``source`` is ``cut``. The chunks are written
    as rows of Parquet files under ``<root>/<cut>/``; sources up to ``whole_bytes``
    (default ``SHARED_SOURCE_BYTES``) are read once for many cuts.

    Returns ``source, chunk_id, first_line_no, last_line_no, n_items, n_bytes,
    content_md5, receipt`` where ``n_bytes`` is the size of the chunk text (header and
    records, each followed by LF) and ``content_md5`` its MD5 (null without
    ``with_content``).
    """
    if not (isinstance(limit, str) or isinstance(max_items, str)):
        packing.check_limits(limit, max_items)
    if cuts is not None:
        if write_root is None or deliver is not None or isinstance(header, str):
            raise ValueError("cuts need a folder to write to, and take neither a fixed header nor a delivery")
        shared, big = _shared_sources(lines, "text", cuts, whole_bytes)
        out = cut_shared(shared.select("source", F.col("line_no").alias("key"), "text"), _limits(cuts, limit, max_items),
                         write_root, header=header, digests=with_content).select(
            "source", "chunk_id", F.col("first_key").alias("first_line_no"), F.col("last_key").alias("last_line_no"),
            "n_items", "n_bytes", "content_md5", "receipt")
        return out if big is None else out.unionByName(_chunk_lines_blocks(
            big, limit, max_items, header=header, with_content=with_content, write_root=write_root,
            block_bytes=block_bytes, block_records=block_records, as_rows=True))
    large = _large_sources(lines, "text", packing.WHOLE_SOURCE_BYTES if whole_bytes is None else whole_bytes)
    text_needed = with_content or write_root is not None or deliver is not None
    extra = [c for c in (limit, max_items) if isinstance(c, str)]
    small = lines if large is None else lines.join(large, "source", "left_anti")
    weighted = small.select("source", "line_no", "text", (utf8_len("text") + 1).alias("weight"), *extra)
    cap = limit if isinstance(limit, str) else packing.limit_value(limit)
    whole = packing.pack_whole_arrow(weighted, cap, max_items, key="line_no", header=header,
                               with_text=text_needed, write_root=write_root, file_ext=".csv",
                               deliver=deliver)
    out = whole.select(
        "source", "chunk_id", F.col("first_key").alias("first_line_no"),
        F.col("last_key").alias("last_line_no"), "n_items",
        (F.col("header_bytes") + F.col("weight_sum")).cast("long").alias("n_bytes"),
        "content_md5", "receipt")
    if large is None:
        return out
    big = materialize(lines.join(large, "source", "left_semi"))
    return out.unionByName(_chunk_lines_blocks(
        big, limit, max_items, header=header, with_content=with_content, write_root=write_root,
        deliver=deliver, block_bytes=block_bytes, block_records=block_records))


def chunk_elements(elements: DataFrame, limit, max_items=None, *, with_content: bool = True,
                   write_root: str | None = None, deliver=None,
                   block_bytes: int = packing.BLOCK_BYTES,
                   block_records: int = packing.BLOCK_RECORDS, whole_bytes: int | None = None,
                   cuts: DataFrame | None = None) -> DataFrame:
    """Cut each source's JSON elements into array chunks ``[e1,e2,...]``.

    An element weighs its UTF-8 bytes + 1, and the budget is the whole ``limit``: the
    closing bracket is not budgeted, so a chunk text is ``weight sum + 1`` bytes.
    Limits may be per-source columns, and sources cut several times by ``cuts``, as in
    :func:`chunk_lines`; small sources are chunked whole, large ones block-parallel.

    Returns ``source, chunk_id, first_seq, last_seq, n_items, n_bytes, content_md5, receipt``.
    """
    if not (isinstance(limit, str) or isinstance(max_items, str)):
        packing.check_limits(limit, max_items)
    if cuts is not None:
        if write_root is None or deliver is not None:
            raise ValueError("cuts need a folder to write to, and take no delivery")
        shared, big = _shared_sources(elements, "value", cuts, whole_bytes)
        out = cut_shared(shared.select("source", F.col("seq").alias("key"), F.col("value").alias("text")),
                         _limits(cuts, limit, max_items), write_root, prefix="[", sep=",", suffix="]",
                         digests=with_content).select(
            "source", "chunk_id", F.col("first_key").alias("first_seq"), F.col("last_key").alias("last_seq"),
            "n_items", "n_bytes", "content_md5", "receipt")
        return out if big is None else out.unionByName(_chunk_elements_blocks(
            big, limit, max_items, with_content=with_content, write_root=write_root,
            block_bytes=block_bytes, block_records=block_records, as_rows=True))
    large = _large_sources(elements, "value", packing.WHOLE_SOURCE_BYTES if whole_bytes is None else whole_bytes)
    text_needed = with_content or write_root is not None or deliver is not None
    extra = [c for c in (limit, max_items) if isinstance(c, str)]
    small = elements if large is None else elements.join(large, "source", "left_anti")
    weighted = small.select("source", "seq", F.col("value").alias("text"),
                            (utf8_len("value") + 1).alias("weight"), *extra)
    cap = limit if isinstance(limit, str) else packing.limit_value(limit)
    whole = packing.pack_whole_arrow(weighted, cap, max_items, key="seq", prefix="[", sep=",", suffix="]",
                               with_text=text_needed, write_root=write_root, file_ext=".json",
                               deliver=deliver)
    out = whole.select(
        "source", "chunk_id", F.col("first_key").alias("first_seq"), F.col("last_key").alias("last_seq"),
        "n_items", (F.col("weight_sum") + 1).cast("long").alias("n_bytes"), "content_md5", "receipt")
    if large is None:
        return out
    big = materialize(elements.join(large, "source", "left_semi"))
    return out.unionByName(_chunk_elements_blocks(
        big, limit, max_items, with_content=with_content, write_root=write_root, deliver=deliver,
        block_bytes=block_bytes, block_records=block_records))
