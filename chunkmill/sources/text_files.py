"""Raw text files read back as ordered line records, and folder listings.

Files are listed first, hidden and empty ones included, and then read in byte ranges, so a
file of any size is spread over tasks. A line belongs to the range that it starts in; LF,
CR and CRLF end a line, and an unterminated last line counts. Positions in a file are a
two-level prefix sum over its ranges.
"""

from __future__ import annotations

import codecs
import posixpath
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkmill.operators.writers import filesystem
from chunkmill.session import materialize, ship_package

RANGE_BYTES = 32 * 1024 * 1024
BLOCK_BYTES = 1024 * 1024
BATCH_LINES = 20_000
TAIL_BYTES = 64 * 1024
_LINE_END = re.compile(rb"\r\n|\r|\n")


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt over all cores by ``columns``.

    Names of files are few bytes, but the files behind them aren't. With a fixed number of
    partitions, Spark doesn't merge them into one for their small size.
    """
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, *columns)


def file_ranges(spark: SparkSession, root: str, size: int, files: DataFrame | None = None) -> DataFrame:
    """``path, start`` of every ``size`` bytes of every file under ``root`` (one for an empty file).

    ``files`` (path, size) names the files if only some are wanted."""
    if files is None:
        files = list_tree(spark, root).where(~F.col("is_dir"))
    last = F.greatest(F.col("size") - 1, F.lit(0))
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(size).cast("long"))).alias("start"))
    return spread(ranges, "path", "start")


def whole_lines(file, start: int, end: int) -> bytes:
    """The lines of a file that start at ``start`` or later and before ``end``, with their endings."""
    size = file.size()
    end = min(end, size)
    if start >= end:
        return b""
    low = max(start - 1, 0)
    file.seek(low)
    data = file.read(end - low)
    if start:
        first = _LINE_END.search(data)
        if first is None or low + first.end() >= end:
            return b""
        # The line before goes to the range that it starts in.
        data = data[first.end():]
    # The last line may go on after the range, and a CR there may belong to a CRLF.
    at = end
    while at < size and not data.endswith(b"\n"):
        more = file.read(BLOCK_BYTES)
        if not more:
            break
        if data.endswith(b"\r"):
            data += b"\n" if more.startswith(b"\n") else b""
            break
        stop = _LINE_END.search(more)
        if stop and (stop.end() < len(more) or more.endswith(b"\n")):
            data += more[:stop.end()]
            break
        data, at = data + more, at + len(more)
    return data


def lines_from(file, start: int, end: int) -> list[bytes]:
    """The lines of a file that start at ``start`` or later and before ``end``, without endings."""
    return whole_lines(file, start, end).splitlines()


def line_texts(data: bytes) -> pa.Array:
    """The lines of ``data`` without their endings; fails on bytes that are not UTF-8."""
    found = np.frombuffer(data, np.uint8)
    last = (found == 10) | (found == 13)
    # A CR before LF doesn't end the line yet.
    last[:-1] &= (found[:-1] != 13) | (found[1:] != 10)
    ends = np.flatnonzero(last) + 1
    widths = 1 + ((ends > 1) & (found[ends - 1] == 10) & (found[ends - 2] == 13))
    if len(data) and not last[-1]:
        ends, widths = np.append(ends, len(data)), np.append(widths, 0)
    # Every CR and LF belongs to an ending, so the texts are what remains without them.
    offsets = np.concatenate([[0], ends - np.cumsum(widths)]).astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data.translate(None, b"\r\n")))
    texts.validate(full=True)
    return texts


def read_lines(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES, files: DataFrame | None = None) -> DataFrame:
    """All files under ``root``, or those in ``files`` (path, size), as ``path`` (relative), ``seq`` (0-based, dense per file)
    and ``value`` (the line without its ending; a byte order mark stays). Fails on bytes
    that are not UTF-8."""
    ship_package(spark)

    def ranges(batches, take):
        fs, base = filesystem(root)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(posixpath.join(base, row["path"])) as file:
                    data = take(file, row["start"], row["start"] + range_bytes)
                yield row, data

    def count(batches):
        for row, lines in ranges(batches, lines_from):
            yield pa.RecordBatch.from_pylist([{**row, "n": len(lines)}])

    def read(batches):
        for row, data in ranges(batches, whole_lines):
            try:
                texts = line_texts(data)
            except pa.ArrowInvalid as error:
                raise ValueError(f"invalid UTF-8 in {row['path']}") from error
            for first in range(0, len(texts), BATCH_LINES):
                values = texts.slice(first, BATCH_LINES).cast(pa.string())
                seq = np.arange(row["before"] + first, row["before"] + first + len(values))
                yield pa.RecordBatch.from_arrays([pa.repeat(row["path"], len(values)), pa.array(seq, pa.int64()), values], ["path", "seq", "value"])

    # Counting first leaves only the small table of ranges to be joined and summed, never the lines.
    counted = materialize(file_ranges(spark, root, range_bytes, files).mapInArrow(count, "path string, start long, n long"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("path", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return spread(offsets, "path", "start").mapInArrow(read, "path string, seq long, value string")


LISTING_SCHEMA = T.StructType([
    T.StructField("dir", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("is_dir", T.BooleanType()),
    T.StructField("size", T.LongType()),
])


def _lister(root: str):
    from pyarrow.fs import FileSelector, FileType

    def run(batches):
        fs, base = filesystem(root)
        base = base.rstrip("/")
        for pdf in batches:
            rows = []
            for folder in pdf["folder"]:
                for info in fs.get_file_info(FileSelector(posixpath.join(base, folder) if folder else base)):
                    rel = info.path[len(base) + 1:]
                    parent, name = posixpath.split(rel)
                    is_dir = info.type == FileType.Directory
                    rows.append((parent, name, rel, is_dir, 0 if is_dir else int(info.size)))
            yield pd.DataFrame(rows, columns=[f.name for f in LISTING_SCHEMA.fields])
    return run


def list_tree(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Every file and folder below ``root`` (hidden and empty files included).

    Folders are listed level by level, those of one level in parallel, so a tree with a
    single top folder is spread over tasks as well.
    """
    ship_package(spark)
    folders = spark.createDataFrame([("",)], "folder string")
    levels = []
    while True:
        levels.append(materialize(folders.mapInPandas(_lister(root), LISTING_SCHEMA)))
        folders = spread(levels[-1].where("is_dir").select(F.col("path").alias("folder")), "folder")
        if not recursive or levels[-1].where("is_dir").isEmpty():
            break
    listing = levels[0]
    for level in levels[1:]:
        listing = listing.unionByName(level)
    return listing


def _case_fold_key(name: str) -> bytes:
    """Names compared ignoring case unit by unit (UTF-16 units, upper- then lower-cased)."""
    raw = name.encode("utf-16-be", "surrogatepass")
    out = bytearray()
    for i in range(0, len(raw), 2):
        unit = int.from_bytes(raw[i:i + 2], "big")
        if not 0xD800 <= unit <= 0xDFFF:
            ch = chr(unit)
            up = ch.upper() if len(ch.upper()) == 1 else ch
            unit = ord(up.lower()[0])
        out += unit.to_bytes(2, "big")
    return bytes(out)


@F.pandas_udf(T.BinaryType())
def case_fold(names: pd.Series) -> pd.Series:
    """Sort key for names ignoring case, as a file browser orders them."""
    return pd.Series([None if n is None else _case_fold_key(n) for n in names])


def file_inventory(spark: SparkSession, root: str, recursive: bool = True, files_only: bool = False,
                   order: str | None = "name") -> DataFrame:
    """Listing of ``root`` as ``dir, name, path, is_dir, size`` plus ``position`` within
    each folder: ``order="name"`` ranks by name in UTF-16 order; ``"browser"`` puts
    folders first, then names ignoring case; ``None`` leaves the listing unranked."""
    entries = list_tree(spark, root, recursive)
    if files_only:
        entries = entries.where(~F.col("is_dir"))
    if order is None:
        return entries
    utf16 = F.encode(F.col("name"), "UTF-16BE")
    if order == "name":
        rank = Window.partitionBy("dir").orderBy(utf16)
    elif order == "browser":
        rank = Window.partitionBy("dir").orderBy(F.desc("is_dir"), case_fold(F.col("name")), utf16)
    else:
        raise ValueError("order is 'name', 'browser' or None")
    return entries.withColumn("position", F.row_number().over(rank).cast("long"))


def _utf8_part(file, start: int, end: int) -> tuple[int, int, bool]:
    """Bytes and LF bytes of a range, and whether the characters that start in it are valid UTF-8.

    Bytes that continue a character belong to the range where it starts, so those at the range's
    beginning are left out and those right after its end are read too. A range has 4 bytes or more.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    size = feeds = 0
    valid = True
    file.seek(start)
    while start + size < end and (block := file.read(min(end - start - size, BLOCK_BYTES))):
        text = block[_continued(block[:4]):] if start and not size else block
        size, feeds = size + len(block), feeds + block.count(b"\n")
        try:
            decoder.decode(text)
        except UnicodeDecodeError:
            valid = False
            decoder.reset()
    after = file.read(4)
    try:
        decoder.decode(after[:_continued(after)], final=True)
    except UnicodeDecodeError:
        valid = False
    return size, feeds, valid


def _continued(data: bytes) -> int:
    """How many bytes at the start of ``data`` continue a character."""
    return next((i for i, byte in enumerate(data) if byte & 0xC0 != 0x80), len(data))


def count_raw_lines(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES, files: DataFrame | None = None) -> DataFrame:
    """Raw bytes and LF bytes of every file under ``root`` or in ``files``, and whether it is valid
    UTF-8 (``path, bytes, lines, valid_utf8``).

    Files of any size are read in ranges, a block at a time; the count is bytewise, so
    an unterminated last line and CR endings add none.
    """
    ship_package(spark)

    def count(batches):
        fs, base = filesystem(root)
        for pdf in batches:
            rows = []
            for path, start in zip(pdf["path"], pdf["start"]):
                with fs.open_input_file(posixpath.join(base, path)) as file:
                    rows.append((path, *_utf8_part(file, start, start + range_bytes)))
            yield pd.DataFrame(rows, columns=["path", "bytes", "lines", "valid_utf8"])

    counted = file_ranges(spark, root, range_bytes, files).mapInPandas(count, "path string, bytes long, lines long, valid_utf8 boolean")
    return counted.groupBy("path").agg(F.sum("bytes").alias("bytes"), F.sum("lines").alias("lines"), F.bool_and("valid_utf8").alias("valid_utf8"))


def last_lines(file, lines: int) -> list[tuple[int, bytes]]:
    """(byte position, text) of a file's last ``lines`` lines, in file order, read from its end.

    Four times as much is read each time until enough lines start in it, so lines stay whole.
    """
    size = file.size()
    low, starts, data = size, [], b""
    while low and len(starts) < lines:
        low = max(0, size - max(TAIL_BYTES, 4 * (size - low)))
        file.seek(low)
        data = file.read(size - low)
        starts = [0] * (low == 0) + [end.end() for end in _LINE_END.finditer(data) if end.end() < len(data)]
    starts = starts[-lines:]
    return [(low + start, data[start:end].removesuffix(b"\n").removesuffix(b"\r") if data[start:end].endswith(b"\n")
             else data[start:end].removesuffix(b"\r")) for start, end in zip(starts, [*starts[1:], len(data)])]


def read_tails(spark: SparkSession, root: str, lines: int = 100) -> DataFrame:
    """The last ``lines`` lines of every file under ``root``, without reading the files from the start.

    Returns path, from_end (1 for the last line), byte_offset, text (bytes that aren't UTF-8 are
    replaced) and returned (lines of the file that are returned). Zero or less lines give no rows.
    """
    ship_package(spark)
    files = spread(list_tree(spark, root).where(~F.col("is_dir")).select("path"), "path")

    def read(batches):
        fs, base = filesystem(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with fs.open_input_file(posixpath.join(base, path)) as file:
                    found = last_lines(file, lines) if lines > 0 else []
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(found), pa.string()), "from_end": pa.array(range(len(found), 0, -1), pa.int64()),
                    "byte_offset": pa.array([at for at, _ in found], pa.int64()),
                    "text": pa.array([text.decode("utf-8", "replace") for _, text in found], pa.string()),
                    "returned": pa.array([len(found)] * len(found), pa.int64())})

    return files.mapInArrow(read, "path string, from_end long, byte_offset long, text string, returned long")
