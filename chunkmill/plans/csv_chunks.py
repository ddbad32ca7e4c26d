"""CSV chunking jobs over landed text files (``file_lines``).

A file's lines are its rows in ``line_no`` order. The first line of a CSV file is its
header, repeated at the top of every chunk, and each chunk is a self-contained CSV
document bounded in bytes and/or records, ready for a size-limited bulk import.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.operators import packing
from chunkmill.operators.chunking import chunk_lines, is_csv_path, numbered_lines, split_header, utf8_len
from chunkmill.operators.packing import count_chunks
from chunkmill.operators.ordering import number_rows
from chunkmill.operators.quoted_csv import csv_records
from chunkmill.session import attempt_dir, materialize, publish, ship_package
from chunkmill.sources.tables import load
from chunkmill.sources.text_files import count_raw_lines, list_tree, read_lines

CHUNK_COLUMNS = ["path", "chunk_id", "first_line_no", "last_line_no", "n_items", "n_bytes",
                 "content_md5"]


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every CSV file (path ending in ``.csv``, any case) as ``source, line_no, text``."""
    lines = load(spark, data_dir, "file_lines")
    return lines.where(is_csv_path("path")).select(
        F.col("path").alias("source"), "line_no", "text")


def _chunks(spark: SparkSession, data_dir: str, limit, max_items=None, header=True) -> DataFrame:
    out = chunk_lines(csv_lines(spark, data_dir), limit, max_items, header=header)
    return out.withColumnRenamed("source", "path").select(*CHUNK_COLUMNS)


def chunk_csv_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of at most 16 KB, header repeated in each."""
    return _chunks(spark, data_dir, 16384)


def chunk_csv_by_size_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of at most 16 KB that never cut a record at a quoted line break; items are records."""
    records = materialize(csv_records(csv_lines(spark, data_dir)))
    chunks = chunk_lines(records.select("source", "line_no", "text"), 16384)
    ends = records.where("last_line_no > line_no").select("source", F.col("line_no").alias("last_line_no"), F.col("last_line_no").alias("_end"))
    out = chunks.join(ends, ["source", "last_line_no"], "left").withColumn("last_line_no", F.coalesce("_end", "last_line_no"))
    return out.withColumnRenamed("source", "path").select(*CHUNK_COLUMNS)


def chunk_csv_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of at most 1,000 records, header repeated, no size limit."""
    return _chunks(spark, data_dir, None, 1000)


def chunk_csv_by_size_and_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks bounded by 64 KB and 500 records, whichever closes a chunk first."""
    return _chunks(spark, data_dir, 65536, 500)


def chunk_csv_no_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of at most 8 KB where every line, the first included, is a record."""
    return _chunks(spark, data_dir, 8192, header=False)


def csv_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and line count (header included) of each 1 KB chunk, numbered from 1."""
    out = chunk_lines(csv_lines(spark, data_dir), 1024, with_content=False)
    return out.select(
        F.col("source").alias("path"), (F.col("chunk_id") + 1).alias("chunk_index"),
        F.col("n_bytes").alias("size_bytes"), (F.col("n_items") + 1).alias("lines"))


def csv_chunk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: number of 50 MB chunks, their total bytes and lines; zeros when none."""
    lines = csv_lines(spark, data_dir)
    chunks = chunk_lines(lines, 50 * 1024 * 1024, with_content=False)
    totals = chunks.groupBy("source").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n_bytes").alias("total_bytes"),
        F.sum(F.col("n_items") + 1).alias("total_lines"))
    files = lines.select("source").distinct()
    out = files.join(totals, "source", "left")
    return out.select(
        F.col("source").alias("path"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("partitions", "total_bytes", "total_lines")])


def chunk_largest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 MB header-repeating chunks of the CSV file with the most lines (ties: smallest path)."""
    lines = csv_lines(spark, data_dir)
    largest = (lines.groupBy("source").count()
               .orderBy(F.desc("count"), F.asc("source")).limit(1).select("source"))
    chosen = lines.join(F.broadcast(largest), "source")
    out = chunk_lines(chosen, 1024 * 1024)
    return out.withColumnRenamed("source", "path").select(*CHUNK_COLUMNS)


ORDERS_HEADER = "o_orderkey,o_custkey,o_orderstatus,o_totalprice,o_orderdate,o_orderpriority"


def orders_csv_lines(orders: DataFrame) -> DataFrame:
    """Render orders as CSV lines keyed by ``o_orderkey``: decimals with two places,
    dates as ``yyyy-MM-dd``, nulls as empty fields, never quoted."""
    fields = [
        F.col("o_orderkey").cast("string"),
        F.col("o_custkey").cast("string"),
        F.col("o_orderstatus"),
        F.col("o_totalprice").cast("decimal(18,2)").cast("string"),
        F.date_format("o_orderdate", "yyyy-MM-dd"),
        F.col("o_orderpriority"),
    ]
    text = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    return orders.select(F.lit("orders").alias("source"),
                         F.col("o_orderkey").alias("line_no"), text.alias("text"))


def export_orders_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders as 16 KB CSV chunks with the header in each; rows and bytes per chunk."""
    lines = orders_csv_lines(load(spark, data_dir, "orders"))
    out = chunk_lines(lines, 16384, header=ORDERS_HEADER)
    return out.select("chunk_id", F.col("first_line_no").alias("first_orderkey"),
                      F.col("last_line_no").alias("last_orderkey"),
                      F.col("n_items").alias("n_rows"), "n_bytes", "content_md5")


def chunks_splitting_quoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 KB chunks whose last record leaves a quoted field open (odd running quote count).

    The running count starts at the first record (the header is not counted) and is a
    two-level prefix sum, so no task holds a whole file.
    """
    lines = csv_lines(spark, data_dir)
    chunks = chunk_lines(lines, 16384, with_content=False)
    quotes = lines.select("source", "line_no",
                          (F.length("text") - F.length(F.regexp_replace("text", '"', ""))
                           ).cast("long").alias("quotes"))
    running = number_rows(quotes, ["source"], "line_no", sums=["quotes"])
    open_at = running.where(F.col("seq") > 0).select(
        "source", F.col("line_no").alias("last_line_no"),
        (F.col("quotes_before") + F.col("quotes")).alias("through"), "seq")
    header_quotes = running.where(F.col("seq") == 0).select("source", F.col("quotes").alias("hq"))
    out = (chunks.join(open_at, ["source", "last_line_no"]).join(header_quotes, "source")
           .select(F.col("source").alias("path"), "chunk_id", "last_line_no",
                   (F.col("through") - F.col("hq")).alias("open_quotes")))
    return out.where(F.col("open_quotes") % 2 == 1)


def write_csv_chunk_files(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Write each 16 KB chunk as ``<attempt>/<path>/p_NNNNN.csv`` and return the manifest.

    Files are written from the tasks through a temporary name and a rename, so
    failed tasks leave nothing partial. ``_current`` in the run's folder names the attempt
    whose files count, which a rerun with the same ``run_id`` replaces as a whole.
    """
    root = attempt_dir(spark, "csv_chunks", run_id)
    out = chunk_lines(csv_lines(spark, data_dir), 16384, write_root=root)
    out = materialize(out)
    publish(root)
    return out.select(
        F.col("source").alias("path"), "chunk_id",
        F.format_string("p_%05d.csv", F.col("chunk_id")).alias("file_name"),
        "n_items", "n_bytes", "content_md5")


def chunk_csv_folder(spark: SparkSession, root: str, limit: int = 1024 * 1024, run_id: str | None = None) -> DataFrame:
    """Cut every CSV file below ``root`` into chunks of up to ``limit`` bytes, header in each.

    Chunks are written as ``<attempt>/<path>/p_NNNNN.csv``, and the raw bytes and line feeds
    of every file, those without chunks included, under ``<attempt>/_files``.
    """
    target = attempt_dir(spark, "csv_folder", run_id)
    files = list_tree(spark, root).where(~F.col("is_dir")).select("path", "size")
    count_raw_lines(spark, root, files=files).write.parquet(f"{target}/_files")
    lines = read_lines(spark, root, files=files.where(is_csv_path("path"))).select(
        F.col("path").alias("source"), F.col("seq").alias("line_no"), F.col("value").alias("text"))
    chunks = materialize(chunk_lines(lines, limit, write_root=target))
    publish(target)
    return chunks.select(F.col("source").alias("path"), "chunk_id", "n_items", "n_bytes", "content_md5")


_LIMIT_SCHEMA = "source string, min_limit_bytes long, chunks long"


def smallest_limit(ends: np.ndarray, head: int, max_chunks: int, low: int, high: int) -> tuple[int, int]:
    """Bisection of ``low`` to ``high`` for the smallest limit with at most ``max_chunks`` chunks, and their number.

    ``ends`` are ascending running weights at the ends of records, at least of those where a
    chunk may end, and of the last one. A probe walks at most ``max_chunks + 1`` chunks.
    """
    def chunks(limit: int) -> int:
        at = count = 0
        while at < ends[-1] and count <= max_chunks:
            reached = int(np.searchsorted(ends, at + limit - head, side="right")) - 1
            at = int(ends[max(reached, int(np.searchsorted(ends, at, side="right")))])
            count += 1
        return count

    while low < high:
        middle = (low + high) // 2
        if chunks(middle) <= max_chunks:
            high = middle
        else:
            low = middle + 1
    return low, chunks(low)


def _limit_row(source: str, limit: int, chunks: int) -> pa.Table:
    return pa.table({"source": pa.array([source], pa.string()), "min_limit_bytes": pa.array([limit], pa.int64()), "chunks": pa.array([chunks], pa.int64())})


def _min_limit_in_task(max_chunks: int):
    def search(table: pa.Table) -> pa.Table:
        """Bisection for one whole file."""
        table = table.take(pc.sort_indices(table, [("line_no", "ascending")]))
        weights = table.column("weight").to_numpy().astype(np.int64)
        source, head, ends = table.column("source")[0].as_py(), int(weights[0]), np.cumsum(weights[1:])
        if not len(ends):
            return _limit_row(source, 0, 0).slice(1)
        high = head + int(-(-int(ends[-1]) // ((max_chunks + 1) // 2)))
        return _limit_row(source, *smallest_limit(ends, head, max_chunks, 1, high))
    return search


def min_chunk_limit(lines: DataFrame, max_chunks: int = 10, whole_bytes: int | None = None) -> DataFrame:
    """Per source with at least one record: the smallest whole-byte limit at which
    header-repeating chunking yields at most ``max_chunks`` chunks, and that count.

    Files up to ``whole_bytes`` (default ``packing.WHOLE_SOURCE_BYTES``) are searched inside one
    Arrow task each. Larger files need only the records near possible chunk ends, see
    :func:`_min_limit_near_ends`, unless single records are very long: a parallel bisection over
    all such files at once then counts chunks for every file at its own midpoint.
    """
    ship_package(lines.sparkSession)
    whole_bytes = packing.WHOLE_SOURCE_BYTES if whole_bytes is None else whole_bytes
    weighted = lines.select("source", "line_no", (utf8_len("text") + 1).alias("weight"))
    totals = materialize(weighted.groupBy("source").agg(F.sum("weight").alias("_total"), F.max("weight").alias("_longest")))
    small = weighted.join(totals.where(F.col("_total") <= whole_bytes).select("source"), "source", "left_semi") \
        .groupBy("source").applyInArrow(_min_limit_in_task(max_chunks), _LIMIT_SCHEMA)
    large = totals.where(F.col("_total") > whole_bytes)
    # All places where a chunk may end span less than this many times the longest record.
    few = F.col("_longest") * (max_chunks + 1) ** 2 <= whole_bytes
    if not large.where(few).isEmpty():
        small = small.unionByName(_min_limit_near_ends(weighted.join(large.where(few).select("source", "_longest"), "source"), max_chunks))
    if not large.where(~few).isEmpty():
        small = small.unionByName(_min_limit_bisect(lines.join(large.where(~few).select("source"), "source", "left_semi"), max_chunks))
    return small


def _min_limit_near_ends(weighted: DataFrame, max_chunks: int) -> DataFrame:
    """:func:`min_chunk_limit` for large sources whose longest record ``_longest`` is far below a chunk.

    The room for records in a chunk must be at least ``even``, the total over ``max_chunks``.
    ``even + _longest`` is always enough, since only the last chunk can leave ``_longest`` or more
    of it free. So chunk ``i`` ends between ``i * (even - _longest)`` and ``i * (even + _longest)``,
    and only records that end there are compared.
    """
    numbered = materialize(number_rows(weighted, ["source"], "line_no", sums=["weight"]))
    heads = numbered.where(F.col("seq") == 0).select("source", F.col("weight").alias("head"))
    sums = numbered.where(F.col("seq") > 0).groupBy("source").agg(F.sum("weight").alias("total"))
    bounds = heads.join(sums, "source").withColumn("even", F.ceil(F.col("total") / F.lit(max_chunks)))
    ends = numbered.where(F.col("seq") > 0).join(F.broadcast(bounds), "source").withColumn("end", F.col("weight_before") + F.col("weight") - F.col("head"))
    chunk = F.ceil(F.col("end") / (F.col("even") + F.col("_longest")))
    near = ends.where(F.col("end") >= chunk * (F.col("even") - F.col("_longest"))).select("source", "end", "head", "even", "_longest")

    def search(table: pa.Table) -> pa.Table:
        source, head, even, longest = (table.column(name)[0].as_py() for name in ("source", "head", "even", "_longest"))
        ends = np.sort(table.column("end").to_numpy())
        return _limit_row(source, *smallest_limit(ends, head, max_chunks, head + even, head + even + longest))

    return near.groupBy("source").applyInArrow(search, _LIMIT_SCHEMA)


def _min_limit_bisect(lines: DataFrame, max_chunks: int) -> DataFrame:
    numbered = materialize(numbered_lines(lines))
    headers, records = split_header(numbered)
    records = materialize(records.join(headers.select("source", "header_bytes"), "source"))
    stats = records.groupBy("source").agg(F.sum("weight").alias("total"), F.first("header_bytes").alias("h"))
    span = F.ceil(F.col("total") / F.lit((max_chunks + 1) // 2))
    state = materialize(stats.select("source", F.lit(1).cast("long").alias("lo"),
                                     (F.col("h") + span).cast("long").alias("hi"), "h"))
    while state.where(F.col("lo") < F.col("hi")).limit(1).count() > 0:
        probe = state.select("source", "h", "lo", "hi",
                             F.floor((F.col("lo") + F.col("hi")) / 2).cast("long").alias("mid"))
        probe_recs = records.join(probe.where(F.col("lo") < F.col("hi")).select("source", "h", "mid"), "source") \
            .withColumn("cap", F.col("mid") - F.col("h"))
        counts = count_chunks(probe_recs, "cap", None)
        state = materialize(probe.join(counts, "source", "left").select(
            "source", "h",
            F.when(F.col("chunks").isNull(), F.col("lo"))
             .when(F.col("chunks") <= max_chunks, F.col("lo")).otherwise(F.col("mid") + 1).alias("lo"),
            F.when(F.col("chunks").isNull(), F.col("hi"))
             .when(F.col("chunks") <= max_chunks, F.col("mid")).otherwise(F.col("hi")).alias("hi")))
    final = records.join(state.select("source", "h", F.col("lo").alias("limit")), "source") \
        .withColumn("cap", F.col("limit") - F.col("h"))
    counts = count_chunks(final, "cap", None)
    return state.join(counts, "source").select("source", F.col("lo").alias("min_limit_bytes"), "chunks")


def min_chunk_limit_for_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file, the smallest byte limit giving at most ten header-repeating chunks."""
    return min_chunk_limit(csv_lines(spark, data_dir)).withColumnRenamed("source", "path")


# Reference SQL (DuckDB, tables registered as views) for the count-limited chunking,
# whose boundaries need no sequential pass: chunk k holds records 1000k+1 .. 1000k+1000.

CHUNK_CSV_BY_ITEMS_SQL = """
WITH l AS (
  SELECT path, line_no, text, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS seq
  FROM file_lines WHERE lower(path) LIKE '%.csv'),
h AS (SELECT path, text AS header FROM l WHERE seq = 0),
r AS (SELECT l.*, (seq - 1) // 1000 AS chunk_id FROM l WHERE seq > 0)
SELECT r.path, chunk_id::BIGINT AS chunk_id, MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no,
       COUNT(*)::BIGINT AS n_items,
       (strlen(any_value(h.header)) + 1 + SUM(strlen(text) + 1))::BIGINT AS n_bytes,
       md5(any_value(h.header) || chr(10) || string_agg(text || chr(10), '' ORDER BY line_no)) AS content_md5
FROM r JOIN h USING (path) GROUP BY r.path, chunk_id
"""
