"""Dense per-source numbering and running sums without a whole-source window.

A window over ``partitionBy(source)`` would put a whole file in one task, and one file
may hold a third of all rows. Instead rows are cut into ranges of the ordering column,
each range is numbered by a bounded window, and a small table of per-range counts and
sums is prefix-summed per source and joined back (the classic two-level scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_SPAN = 1 << 16


def _range_offsets(per_range: DataFrame, keys: list[str], cols: list[str], span: int,
                   how: str = "sum") -> DataFrame:
    """For each ``(keys, _range)`` row, ``_before_<c>``: the sum (or max) of ``c`` over
    earlier ranges of the same key; 0 (or null) when there are none.

    Ranges are grouped again into super-ranges of ``span`` ranges, so every window here
    holds at most ``span`` rows as long as order values stay below ``span ** 3``.
    """
    agg = F.sum if how == "sum" else F.max
    level = per_range.withColumn("_super", F.floor(F.col("_range") / F.lit(span)))
    per_super = level.groupBy(*keys, "_super").agg(*[agg(c).alias(f"_t_{c}") for c in cols])
    earlier_super = Window.partitionBy(*keys).orderBy("_super").rowsBetween(Window.unboundedPreceding, -1)
    super_offsets = per_super.select(
        *keys, "_super", *[agg(f"_t_{c}").over(earlier_super).alias(f"_u_{c}") for c in cols])
    earlier = Window.partitionBy(*keys, "_super").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    joined = level.join(super_offsets, keys + ["_super"])
    if how == "sum":
        combined = [(F.coalesce(F.col(f"_u_{c}"), F.lit(0)) + F.coalesce(F.sum(c).over(earlier), F.lit(0)))
                    .alias(f"_before_{c}") for c in cols]
    else:
        combined = [F.greatest(F.col(f"_u_{c}"), F.max(c).over(earlier)).alias(f"_before_{c}") for c in cols]
    return joined.select(*keys, "_range", *combined)


def number_rows(df: DataFrame, keys: Sequence[str], order: str,
                sums: Sequence[str] = (), span: int = RANGE_SPAN,
                seq_col: str = "seq") -> DataFrame:
    """Add ``seq`` (0-based dense position by ``order`` within ``keys``) and, for each
    column ``c`` in ``sums``, ``c_before``: the sum of ``c`` over the rows before it.

    ``order`` must be unique within a key. Rows are grouped by ``floor(order / span)``,
    so no window partition holds more than ``span`` distinct order values; the per-range
    counts are prefix-summed the same way one level up, so no window over them grows
    with the data either.
    """
    keys = list(keys)
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(span)))
    per_range = ranged.groupBy(*keys, "_range").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums])
    offsets = _range_offsets(per_range, keys, ["_n", *[f"_s_{c}" for c in sums]], span)
    offsets = offsets.withColumnRenamed("_before__n", "_n0")
    for c in sums:
        offsets = offsets.withColumnRenamed(f"_before__s_{c}", f"_o_{c}")
    joined = ranged.join(offsets.select(*keys, "_range", "_n0", *[f"_o_{c}" for c in sums]),
                         keys + ["_range"])
    inside = Window.partitionBy(*keys, "_range").orderBy(order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    cols: list[Column] = [(F.col("_n0") + F.row_number().over(inside) - 1).cast("long").alias(seq_col)]
    for c in sums:
        cols.append((F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(before), F.lit(0)))
                    .cast("long").alias(f"{c}_before"))
    out = joined.select("*", *cols)
    return out.drop("_range", "_n0", *[f"_o_{c}" for c in sums])


def running_max(df: DataFrame, keys: Sequence[str], order: str, col: str,
                out: str, span: int = RANGE_SPAN) -> DataFrame:
    """Add ``out``: the greatest non-null ``col`` over rows up to and including this one.

    With ``col`` set only on marker rows (and increasing with ``order``), this is "the
    latest marker at or before each row", computed two-level like :func:`number_rows`.
    """
    keys = list(keys)
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(span)))
    per_range = ranged.groupBy(*keys, "_range").agg(F.max(col).alias("_m"))
    carry = _range_offsets(per_range, keys, ["_m"], span, how="max").withColumnRenamed("_before__m", "_carry")
    inside = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    joined = ranged.join(carry, keys + ["_range"])
    value = F.coalesce(F.max(col).over(inside), F.col("_carry"))
    return joined.withColumn(out, value).drop("_range", "_carry")


def top_n(rows: DataFrame, keys: Sequence[str], order: str, n: int,
          span: int = 1 << 12, rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the highest ``order`` per key, with their 1-based ``rank``.

    ``order`` must be unique within a key. Exact without a whole-key window: rows are
    counted per range of ``order`` (a small table), ranges entirely above the n-th row
    are kept whole, and only rows inside kept ranges are ranked, by a window bounded by
    ``span`` rows.
    """
    keys = list(keys)
    ranged = rows.withColumn("_range", F.floor(F.col(order) / F.lit(span)))
    counts = ranged.groupBy(*keys, F.col("_range").alias("_up")).agg(F.count(F.lit(1)).alias("_n"))
    above = _range_offsets(counts.withColumn("_range", -F.col("_up")), keys, ["_n"], span)
    counts = above.select(*keys, (-F.col("_range")).alias("_range"), F.col("_before__n").alias("_above"))
    counts = counts.where(F.col("_above") < n)
    kept = ranged.join(counts, keys + ["_range"])
    inside = Window.partitionBy(*keys, "_range").orderBy(F.desc(order))
    ranked = kept.withColumn(rank_col, F.col("_above") + F.row_number().over(inside))
    return ranked.where(F.col(rank_col) <= n).drop("_range", "_above")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  span: int, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each of ``cols``: the values of the previous row
    by ``order`` within ``keys`` (null for the first row).

    Rows are grouped into ranges of ``order`` ``span`` wide. Inside a range this is a
    plain ``lag``; the first row of a range takes the last row of the nearest earlier
    range from a small per-range table, so no window spans a whole key.
    """
    keys = list(keys)
    fields = [order, *cols]
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(span)))
    inside = Window.partitionBy(*keys, "_range").orderBy(order)
    lagged = ranged.select("*", *[F.lag(c).over(inside).alias(f"_lag_{c}") for c in fields])
    last = ranged.groupBy(*keys, "_range").agg(F.max(F.struct(*fields)).alias("_last"))
    carry = _range_offsets(last, keys, ["_last"], span, how="max").withColumnRenamed("_before__last", "_carry")
    joined = lagged.join(carry, keys + ["_range"])
    first_in_range = F.col(f"_lag_{order}").isNull()
    out = joined.select(
        *df.columns,
        *[F.when(first_in_range, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
          for c in fields])
    return out
