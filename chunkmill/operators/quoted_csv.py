"""CSV records that may span lines: lines joined where a quoted field holds a line break.

Whether a line starts a record depends on all quotes before it. Each line is therefore reduced to
what it does to both states, outside and inside a quoted field: keep the state, swap it, or end in
a fixed one. Running sums and maxima over the lines give the state that each really starts in, so
a file of any size is spread over tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chunkmill.operators.ordering import number_rows, running_max
from chunkmill.session import materialize, ship_package

BYTE_ORDER_MARK = "\ufeff"


def ends_quoted(text: str, inside: bool) -> bool:
    """Whether a line that starts ``inside`` a quoted field, or else at a record's start, ends in one.

    A quote opens a field only as its first character; inside, two quotes are text and one closes it.
    """
    at = 0
    while True:
        if not inside and text.startswith('"', at):
            inside, at = True, at + 1
        if inside:
            at = text.find('"', at)
            while at >= 0 and text.startswith('"', at + 1):
                at = text.find('"', at + 2)
            if at < 0:
                return True
            inside = False
        at = text.find(",", at) + 1
        if not at:
            return False


@F.pandas_udf(LongType())
def _effects(texts: pd.Series) -> pd.Series:
    """Per line, 2 if it ends quoted when it starts quoted, plus 1 if it does when it starts outside."""
    return pd.Series([2 if t is None else 2 * ends_quoted(t, True) + ends_quoted(t, False) for t in texts], dtype="int64")


def csv_records(lines: DataFrame) -> DataFrame:
    """CSV records of lines (source, line_no, text): source, line_no, last_line_no and text.

    A record's lines are joined by LF and numbered by the first; ``closed`` is false for a record
    whose quote is never closed, which runs to the file's end. A byte order mark before a file's
    first line is no part of its first field, but stays in the text. Only files in which some
    quoted field is left open at a line's end are examined further.
    """
    ship_package(lines.sparkSession)
    marked = lines.where(F.col("text").startswith(BYTE_ORDER_MARK)).select("source").distinct()
    firsts = lines.join(marked, "source", "left_semi").groupBy("source").agg(F.min("line_no").alias("line_no")).withColumn("first", F.lit(True))
    bare = F.when(F.col("first") & F.col("text").startswith(BYTE_ORDER_MARK), F.expr("substring(text, 2)")).otherwise(F.col("text"))
    effects = materialize(lines.join(firsts, ["source", "line_no"], "left").select(
        "source", "line_no", _effects(F.when(F.col("text").contains('"'), bare)).alias("effect")))
    spanning = materialize(effects.where(F.col("effect") % 2 == 1).select("source").distinct())
    simple = lines.join(spanning, "source", "left_anti").select("source", "line_no", F.col("line_no").alias("last_line_no"), "text", F.lit(True).alias("closed"))
    if spanning.isEmpty():
        return simple
    # Effect 1 swaps the state, 2 keeps it, 0 and 3 fix it at outside and inside.
    steps = effects.join(spanning, "source", "left_semi").withColumn("swap", (F.col("effect") == 1).cast("long"))
    counted = number_rows(steps, ["source"], "line_no", sums=["swap"]).withColumn("swaps", F.col("swap_before") + F.col("swap"))
    fixed = F.when(F.col("effect").isin(0, 3), F.col("seq") * 2 + (F.col("effect").bitwiseAND(1) + F.col("swaps")) % 2)
    known = running_max(counted.withColumn("fixed", fixed), ["source"], "seq", "fixed", "since")
    ended = ((F.coalesce("since", F.lit(0)) + F.col("swaps")) % 2 == 0).cast("long")
    records = number_rows(known.select("source", "line_no", ended.alias("ended")), ["source"], "line_no", sums=["ended"])
    whole = records.select("source", "line_no", "ended", F.col("ended_before").alias("record")).join(lines, ["source", "line_no"]).groupBy(
        "source", "record").agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"), F.max("ended").alias("ended"))
    return simple.unionByName(whole.select(
        "source", F.col("parts")[0]["line_no"].alias("line_no"), F.element_at("parts", -1)["line_no"].alias("last_line_no"),
        F.array_join("parts.text", "\n").alias("text"), (F.col("ended") == 1).alias("closed")))
