"""Binary slicing for download and reassembly for upload, as column expressions.

Slicing explodes one content value into fixed-size base64 slices; reassembly decodes the
slices of one file and joins them in order. Both stay on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def b64(data: Column) -> Column:
    """Standard base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(data), "[\r\n]", "")


def slice_blobs(blobs: DataFrame, key: str, content: str, chunk_bytes: int = 10 * 1024 * 1024,
                encode: bool = True) -> DataFrame:
    """One row per slice: ``key, chunk_id, read, offset, done, content``.

    Slice k holds bytes ``[k*chunk_bytes, (k+1)*chunk_bytes)``; ``offset`` is the position
    after it; the last slice is ``done``. Empty content gives one empty, done slice.
    """
    if chunk_bytes <= 0:
        raise ValueError("chunk_bytes must be positive")
    size = F.octet_length(content)
    n = F.greatest(F.lit(1), F.ceil(size / F.lit(chunk_bytes)).cast("int"))
    out = blobs.select(key, F.col(content).alias("_c"), size.alias("_size"),
                       F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk_id"))
    piece = F.substring(F.col("_c"), F.col("chunk_id") * chunk_bytes + 1, chunk_bytes)
    offset = F.least(F.col("_size"), (F.col("chunk_id") + 1) * chunk_bytes)
    out = out.select(key, F.col("chunk_id").cast("long").alias("chunk_id"), piece.alias("_p"),
                     offset.cast("long").alias("offset"), "_size")
    return out.select(key, "chunk_id", F.octet_length("_p").cast("long").alias("read"), "offset",
                      (F.col("offset") == F.col("_size")).alias("done"),
                      (b64(F.col("_p")) if encode else F.col("_p")).alias("content"))


def assemble(slices: DataFrame, keys: list[str], order: str, content: str,
             decode: bool = True) -> DataFrame:
    """Join each key's slices in ``order``: ``keys..., slices, data`` (binary)."""
    data = F.unbase64(content) if decode else F.col(content)
    parts = slices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("slices"),
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), data.alias("d")))).alias("_p"))
    joined = F.unhex(F.array_join(F.transform("_p", lambda p: F.hex(p["d"])), ""))
    return parts.select(*keys, "slices", joined.alias("data"))
