"""JSON array files of any size, read element by element in parallel.

Where an element starts depends on all bytes before it: on whether they leave a string or a
bracket open. So each byte range first reports what it does to both possible states, inside a
string and outside. A running sum over the ranges then tells each one the state that it really
starts in, and all ranges read their elements at once. An element belongs to the range that it
starts in; reading goes on past the range's end until the element is whole.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.functions.jsontext import JSON_WS, compact, value_end
from chunkmill.operators.ordering import number_rows
from chunkmill.operators.writers import filesystem
from chunkmill.session import materialize, ship_package
from chunkmill.sources.text_files import file_ranges

RANGE_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_STEPS = {"[": 1, "{": 1, "]": -1, "}": -1, ",": 0}
_STEP = np.zeros(256, dtype=np.int64)
_MARK = np.zeros(256, dtype=bool)
for _char, _step in _STEPS.items():
    _STEP[ord(_char)], _MARK[ord(_char)] = _step, True
_SPACE = JSON_WS.encode()


def _escaped(file, start: int) -> bool:
    """Whether an odd number of backslashes stands right before ``start``."""
    count = 0
    while start:
        low = max(0, start - 4096)
        file.seek(low)
        block = file.read(start - low)
        run = len(block) - len(block.rstrip(b"\\"))
        count += run
        if run < len(block):
            break
        start = low
    return count % 2 == 1


def _marks(data: bytes, escaped: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Positions of unescaped quotes and of brackets and commas; whether the next byte is escaped."""
    codes = np.frombuffer(data, np.uint8)
    quotes, slashes = np.flatnonzero(codes == 34), np.flatnonzero(codes == 92)
    hidden = [0] if escaped and codes[0] != 92 else []
    if len(slashes):
        first = slashes[np.diff(slashes, prepend=-2) != 1]
        after = slashes[np.diff(slashes, append=len(codes) + 2) != 1] + 1
        hidden = np.concatenate([hidden, after[(after - first - (escaped & (first == 0))) % 2 == 1]])
    return quotes[~np.isin(quotes, hidden)], np.flatnonzero(_MARK[codes]), len(hidden) > 0 and hidden[-1] == len(codes)


def _blocks(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    file.seek(start)
    while start < end and (data := file.read(min(BLOCK_BYTES, end - start))):
        yield start, data
        start += len(data)
        file.seek(start)


def range_effect(file, start: int, end: int) -> tuple[int, int, int, int, int]:
    """What a range does: unescaped quotes, then bracket steps and opening brackets if it starts
    outside a string, then the same if it starts inside one."""
    quotes_seen, totals, escaped = 0, np.zeros(4, np.int64), _escaped(file, start)
    for _, data in _blocks(file, start, end):
        quotes, marks, escaped = _marks(data, escaped)
        steps = _STEP[np.frombuffer(data, np.uint8)[marks]]
        odd = (np.searchsorted(quotes, marks) + quotes_seen) % 2 == 1
        totals += [steps[~odd].sum(), (steps[~odd] > 0).sum(), steps[odd].sum(), (steps[odd] > 0).sum()]
        quotes_seen += len(quotes)
    return quotes_seen, *totals.tolist()


def _element(text: bytes) -> str:
    value = text.decode("utf-8").strip(JSON_WS)
    if not value or value_end(value, 0) != len(value):
        raise ValueError("not JSON")
    return compact(value)


def range_elements(file, start: int, end: int, inside: bool, depth: int, opened: bool) -> Iterator[tuple[int, str]]:
    """(byte position, compact text) of the array elements that start in a range.

    The range starts ``inside`` a string or not, below ``depth`` open brackets, and after the
    array's opening bracket if ``opened``. Raises ``ValueError`` where the file isn't one array.
    """
    escaped, begun, kept, empty = _escaped(file, start), None, bytearray(), False
    position = start
    while position < end or begun is not None:
        block = next(_blocks(file, position, end if position < end else position + BLOCK_BYTES), None)
        if block is None:
            break
        data = block[1]
        own = position < end
        quotes, marks, escaped = _marks(data, escaped)
        marks = marks[(np.searchsorted(quotes, marks) + inside) % 2 == 0]
        steps = _STEP[np.frombuffer(data, np.uint8)[marks]]
        levels = depth + np.cumsum(steps)
        top = ((levels == 1) & (steps >= 0)) | ((levels <= 0) & (steps <= 0))
        inside, outside = (inside + len(quotes)) % 2 == 1, 0 if depth == 0 and own else None
        depth = int(levels[-1]) if len(levels) else depth
        taken = 0
        for at, step, level in zip(marks[top].tolist(), steps[top].tolist(), levels[top].tolist()):
            if level < 0 or (level == 0 and data[at:at + 1] != b"]"):
                raise ValueError("brackets don't match")
            if begun is not None:
                text = bytes(kept) + data[taken:at]
                if not (empty and step < 0 and not text.strip(_SPACE)):
                    yield begun, _element(text)
                begun = None
                kept.clear()
            if not own:
                break
            if step > 0:
                if opened or data[at:at + 1] != b"[" or data[outside:at].strip(_SPACE):
                    raise ValueError("not one array")
                opened, outside = True, None
            if step < 0:
                outside = at + 1
            else:
                begun, taken, empty = position + at + 1, at + 1, step > 0
        if outside is not None and data[outside:].strip(_SPACE):
            raise ValueError("text beside the array")
        if begun is not None:
            kept += data[taken:]
        position += len(data)
    if begun is not None:
        raise ValueError("the array isn't closed")


def read_json_arrays(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES,
                     files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All JSON array files under ``root``, or those in ``files`` (path, size): their elements, and the files that aren't arrays.

    Elements are ``source`` (path below ``root``), ``seq`` (dense from 0) and ``value`` (compact
    text as written: number spelling, escapes, key order and repeated keys stay). The other table
    names each file that is not one valid JSON array in UTF-8 (``source``, ``problem``); some of
    its elements may still be in the first.
    """
    ship_package(spark)
    ranges = file_ranges(spark, root, range_bytes, files)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        names = ["quotes", "steps_out", "opens_out", "steps_in", "opens_in"]
        for batch in batches:
            paths, starts = batch.column("path").to_pylist(), batch.column("start").to_pylist()
            effects = []
            for path, start in zip(paths, starts):
                with fs.open_input_file(posixpath.join(base, path)) as file:
                    effects.append(range_effect(file, start, start + range_bytes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("start"), *[pa.array(c, pa.int64()) for c in zip(*effects)]], names=["path", "start", *names])

    effects = materialize(ranges.mapInArrow(
        measure, "path string, start long, quotes long, steps_out long, opens_out long, steps_in long, opens_in long"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = effects.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    states = materialize(inside.select(
        "path", "start", "inside", *[F.when(F.col("inside"), F.col(f"{c}_in")).otherwise(F.col(f"{c}_out")).alias(c) for c in ("steps", "opens")]))
    placed = states.select("path", "start", "inside", F.coalesce(F.sum("steps").over(before), F.lit(0)).alias("depth"),
                           (F.coalesce(F.sum("opens").over(before), F.lit(0)) > 0).alias("opened"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                with fs.open_input_file(posixpath.join(base, row["path"])) as file:
                    try:
                        for at, value in range_elements(file, row["start"], row["start"] + range_bytes, row["inside"], row["depth"], row["opened"]):
                            rows.append((at, value, None))
                            size += len(value)
                            if size > BATCH_BYTES:
                                yield _element_rows(row["path"], rows)
                                rows, size = [], 0
                    except (ValueError, IndexError) as error:
                        rows.append((row["start"], None, "not UTF-8" if isinstance(error, UnicodeDecodeError) else str(error)))
                yield _element_rows(row["path"], rows)

    found = materialize(placed.repartition("path", "start").mapInArrow(read, "source string, at long, value string, problem string"))
    unopened = states.groupBy(F.col("path").alias("source")).agg(F.sum("opens").alias("opens")).where("opens = 0").select(
        "source", F.lit("no array").alias("problem"))
    problems = found.where("problem IS NOT NULL").select("source", "problem").unionByName(unopened)
    elements = number_rows(found.where("problem IS NULL").select("source", "at", "value"), ["source"], "at")
    return elements.select("source", "seq", "value"), problems.groupBy("source").agg(F.min("problem").alias("problem"))


def _element_rows(path: str, rows: list[tuple]) -> pa.RecordBatch:
    at, values, problems = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array([path] * len(rows), pa.string()), pa.array(at, pa.int64()), pa.array(values, pa.string()),
                                       pa.array(problems, pa.string())], names=["source", "at", "value", "problem"])
