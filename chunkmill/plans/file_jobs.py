"""Jobs over landed text files (``file_lines``): counting, profiling, paging, log tails.

A file's bytes are its lines in ``line_no`` order, each text in UTF-8 followed by its
original line ending (``eol``). All jobs aggregate per path with partial (map-side)
aggregation or bounded windows, so one very large file never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.operators.chunking import is_csv_path, utf8_len
from chunkmill.operators.logs import last_per_group
from chunkmill.operators.ordering import number_rows, running_max
from chunkmill.functions.times import parse_utc_millis
from chunkmill.sources.tables import load

BOM = "﻿"


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "file_lines")


def count_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bytes and LF count per file, as a line counter reports them.

    A CR-only ending and an unterminated last line add no count.
    """
    lines = file_lines(spark, data_dir)
    return lines.groupBy("path").agg(
        F.sum(utf8_len("text") + utf8_len("eol")).alias("bytes"),
        F.count(F.when(F.col("eol").isin("\n", "\r\n"), 1)).alias("lines"))


def file_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: BOM, line-ending mix, unterminated last line, blank lines, longest line."""
    lines = file_lines(spark, data_dir)
    agg = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by("text", "line_no").startswith(BOM).alias("has_bom"),
        F.count(F.when(F.col("eol") == "\n", 1)).alias("lf_lines"),
        F.count(F.when(F.col("eol") == "\r\n", 1)).alias("crlf_lines"),
        F.count(F.when(F.col("eol") == "\r", 1)).alias("cr_lines"),
        (F.max_by("eol", "line_no") == "").alias("unterminated"),
        F.count(F.when(F.col("text") == "", 1)).alias("blank_lines"),
        F.max(utf8_len("text")).alias("max_line_bytes"))
    kinds = sum((F.col(c) > 0).cast("int") for c in ("lf_lines", "crlf_lines", "cr_lines"))
    return agg.withColumn("mixed_endings", kinds > 1)


def line_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 line sizes (UTF-8 bytes + 1) per file, from a mergeable sketch.

    ``percentile_approx`` returns sizes that occur in the file, with rank error at most
    1/accuracy of the line count; 1/1000 is well inside the 1% the job needs.
    """
    lines = file_lines(spark, data_dir)
    size = (utf8_len("text") + 1).alias("size")
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], 1000)
    agg = lines.select("path", size).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), q.alias("q"), F.max("size").alias("max_bytes"))
    return agg.select("path", "n_lines", F.col("q")[0].alias("p50_bytes"),
                      F.col("q")[1].alias("p90_bytes"), F.col("q")[2].alias("p99_bytes"),
                      "max_bytes")


def csv_fields(text) -> "F.Column":
    """Split at every comma (quotes ignored) and drop trailing empty fields.

    ``'a,b,,'`` gives ``['a','b']``, an empty line ``['']`` and an all-comma line ``[]``.
    """
    stripped = F.regexp_replace(text, r",+\z", "")
    return (F.when((text != "") & (stripped == ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ",", -1)))


def page_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV line as comma-separated fields, in pages of 10,000 lines per file."""
    lines = file_lines(spark, data_dir).where(is_csv_path("path"))
    numbered = number_rows(lines.select("path", "line_no", "text"), ["path"], "line_no")
    return numbered.select("path", F.floor(F.col("seq") / 10000).cast("long").alias("page"),
                           "seq", "line_no", csv_fields(F.col("text")).alias("fields"))


def log_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_lines(spark, data_dir).where(F.col("path").startswith("logs/"))


def tail_log_files(spark: SparkSession, data_dir: str, lines: int = 100) -> DataFrame:
    """The last ``lines`` lines of every log file and how many were returned."""
    rows = log_file_lines(spark, data_dir).select("path", "line_no", "text")
    return last_per_group(rows, ["path"], "line_no", lines)


def search_log_files(spark: SparkSession, data_dir: str, pattern: str = "error",
                     lines: int = 50) -> DataFrame:
    """Per log file, the last ``lines`` lines containing ``pattern`` in any case."""
    rows = log_file_lines(spark, data_dir).select("path", "line_no", "text")
    if pattern:
        rows = rows.where(F.lower("text").contains(pattern.lower()))
    return last_per_group(rows, ["path"], "line_no", lines)


LOG_START = (r"(?s)^(TRACE|DEBUG|INFO|WARN|ERROR|FATAL) +"
             r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) "
             r"\[(.*?)\] \[processor: (.*?); event: (.*?)\] (.*?): (.*)")
"""A log start line: level, time, [thread] [processor: P; event: E] logger: message."""


def parse_log_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured events from raw log lines; continuation lines (stack traces) join the
    event above them, LF-separated. Blank lines and lines before a file's first event
    are skipped."""
    lines = log_file_lines(spark, data_dir).select("path", "line_no", "text")
    first = lines.groupBy("path").agg(F.min("line_no").alias("_first"))
    text = F.when(F.col("line_no") == F.col("_first"),
                  F.regexp_replace("text", "^" + BOM, "")).otherwise(F.col("text"))
    lines = lines.join(first, "path").select("path", "line_no", text.alias("text"))
    is_start = F.col("text").rlike(LOG_START)
    marked = lines.withColumn("_start", F.when(is_start, F.col("line_no")))
    owned = running_max(marked, ["path"], "line_no", "_start", "event_line")
    starts = F.col("_start").isNotNull()
    events = (owned.where(F.col("event_line").isNotNull() & (starts | (F.col("text") != "")))
              .groupBy("path", "event_line")
              .agg(F.max(F.when(starts, F.col("text"))).alias("text"),
                   F.array_sort(F.collect_list(F.when(~starts, F.struct("line_no", "text")))).alias("_more"))
              .withColumnRenamed("event_line", "line_no"))

    def group(i: int):
        return F.regexp_extract("text", LOG_START, i)

    return events.select(
        "path", "line_no", group(1).alias("level"),
        parse_utc_millis(group(2), "yyyy-MM-dd HH:mm:ss,SSS").alias("epoch_millis"),
        group(3).alias("thread"), group(4).alias("processor"), group(5).alias("event_id"),
        group(6).alias("logger"), group(7).alias("message"),
        F.when(F.size("_more") > 0, F.array_join(F.col("_more.text"), "\n")).alias("exception"))


# Reference SQL (DuckDB, tables registered as views) stating what the jobs above return.

COUNT_FILE_LINES_SQL = """
SELECT path, SUM(strlen(text) + strlen(eol))::BIGINT AS bytes,
       COUNT(*) FILTER (WHERE eol IN (chr(10), chr(13) || chr(10)))::BIGINT AS lines
FROM file_lines GROUP BY path
"""

FILE_FORMAT_AUDIT_SQL = """
SELECT path, COUNT(*)::BIGINT AS lines,
       starts_with(arg_min(text, line_no), chr(65279)) AS has_bom,
       COUNT(*) FILTER (WHERE eol = chr(10))::BIGINT AS lf_lines,
       COUNT(*) FILTER (WHERE eol = chr(13) || chr(10))::BIGINT AS crlf_lines,
       COUNT(*) FILTER (WHERE eol = chr(13))::BIGINT AS cr_lines,
       arg_max(eol, line_no) = '' AS unterminated,
       COUNT(*) FILTER (WHERE text = '')::BIGINT AS blank_lines,
       MAX(strlen(text))::BIGINT AS max_line_bytes,
       (COUNT(*) FILTER (WHERE eol = chr(10)) > 0)::INT
         + (COUNT(*) FILTER (WHERE eol = chr(13) || chr(10)) > 0)::INT
         + (COUNT(*) FILTER (WHERE eol = chr(13)) > 0)::INT > 1 AS mixed_endings
FROM file_lines GROUP BY path
"""

PAGE_CSV_ROWS_SQL = """
WITH l AS (
  SELECT path, line_no, text,
         (row_number() OVER (PARTITION BY path ORDER BY line_no) - 1)::BIGINT AS seq
  FROM file_lines WHERE lower(path) LIKE '%.csv')
SELECT path, (seq // 10000)::BIGINT AS page, seq, line_no,
       CASE WHEN text <> '' AND regexp_replace(text, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS fields
FROM l
"""

TAIL_LOG_FILES_SQL = """
WITH r AS (
  SELECT path, line_no, text, row_number() OVER (PARTITION BY path ORDER BY line_no DESC) AS rn
  FROM file_lines WHERE starts_with(path, 'logs/'))
SELECT path, line_no, text, COUNT(*) OVER (PARTITION BY path)::BIGINT AS returned
FROM r WHERE rn <= 100
"""

SEARCH_LOG_FILES_SQL = """
WITH r AS (
  SELECT path, line_no, text, row_number() OVER (PARTITION BY path ORDER BY line_no DESC) AS rn
  FROM file_lines WHERE starts_with(path, 'logs/') AND contains(lower(text), 'error'))
SELECT path, line_no, text, COUNT(*) OVER (PARTITION BY path)::BIGINT AS returned
FROM r WHERE rn <= 50
"""
