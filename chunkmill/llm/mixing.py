"""Mix sources to target weights, in equal blocks of words.

Each source gets a target from its weight and size. The blocks of the whole mix are dealt to the
sources by highest quotients (the Sainte-Laguë method), and a source's blocks to its shards in
the same way. The words of a shard's documents, in a seeded order, form a line that is cut into
equal blocks; a seeded choice of them fills the shard's quota. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkmill.llm.positions import numbered
from chunkmill.session import materialize

#: Small blocks keep small sources near their targets; larger ones keep longer passages together.
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
#: A prime above any shard's number of blocks: in steps of it, every block comes up once.
_STEP = 2_147_483_647


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Add ``source_no`` and ``target`` to a table of sources (source, source_size and others).

    ``weights`` repeat over the sources in code point order, null last. Together the targets are
    ``share`` times all words. None is above ``most`` times its source's size: what a source can't
    take goes to the others by weight.
    """
    ordered = numbered(sizes, [], [F.col("source").asc_nulls_last()])
    weight = F.array(*map(F.lit, weights))[(F.col("position") % len(weights)).cast("int")]
    weighed = materialize(ordered.select(*sizes.columns, F.col("position").alias("source_no"), weight.alias("weight"),
                                         (F.col("source_size") * most).alias("room")))
    wanted, free = weighed.agg(F.sum("source_size") * share, F.sum("weight")).first()
    rate, n_full, before = (wanted / free if free else 0.0), 0, None
    while n_full != before:
        full = F.col("weight") * rate >= F.col("room")
        before = n_full
        n_full, held, free = weighed.agg(F.count_if(full), F.sum(F.when(full, F.col("room"))), F.sum(F.when(~full, F.col("weight")))).first()
        rate = (wanted - (held or 0)) / free if free else rate
    return weighed.select(*sizes.columns, "source_no", F.least("room", F.col("weight") * rate).cast("double").alias("target"))


def apportion(parties: DataFrame, group: str, votes: str, seats: str) -> DataFrame:
    """Deal ``seats`` (one number for all rows of a group) to a group's parties: adds ``quota``.

    Seats go to the highest quotients: votes / 1, votes / 3, votes / 5 and so on; equal ones in the
    order of the other columns. Most of a party's seats follow from its share of the votes, so only
    a few around that share are ranked, however many seats there are. Rows must differ.
    """
    parties, columns = materialize(parties), parties.columns
    totals = parties.groupBy(group).agg(F.sum(votes).alias("_votes"), F.count(F.lit(1)).alias("_parties"))
    share = F.when(F.col("_votes") > 0, F.col(votes) / F.col("_votes") * F.col(seats)).otherwise(0)
    margin = F.when(F.col(seats) > 0, F.col("_parties") / F.col(seats) / 2).otherwise(0)
    # One seat more on both sides makes up for rounding.
    ranges = materialize(parties.join(totals, group).select(
        *columns, F.greatest(F.lit(0), F.floor(share * (1 - margin) + 0.5) - 1).alias("_sure"),
        F.when(share > 0, F.floor(share * (1 + margin) + 0.5) + 1).otherwise(0).alias("_possible")))
    open_seats = ranges.where(F.col("_possible") > F.col("_sure")).select(
        *columns, F.explode(F.sequence(F.col("_sure") + 1, F.col("_possible"))).alias("_seat"))
    ranked = numbered(open_seats, [group], [-F.col(votes) / (2 * F.col("_seat") - 1), *[c for c in columns if c != group], "_seat"])
    dealt = ranges.groupBy(group).agg(F.sum("_sure").alias("_dealt"))
    won = ranked.join(dealt, group).where(F.col("position") < F.col(seats) - F.col("_dealt")).select(*columns, F.lit(1).alias("_sure"))
    return ranges.drop("_possible").unionByName(won).groupBy(*columns).agg(F.sum("_sure").alias("quota"))


def mix(docs: DataFrame, weights: Sequence[int], share: float, most: int = 2, seed: int = 0,
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """Say what a mix takes of every document (doc_id, source, size in words).

    Adds ``source_size`` and ``target`` (those of the source), ``spans`` (first_word, words,
    copies: the document's parts by block) and ``taken`` (words, repeats counted). No word is
    taken more than ``most`` times. The same rows and seed give the same mix. Documents without
    words have no spans; a null source is a source of its own; other columns are ignored.
    """
    rows = materialize(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = source_targets(sizes, weights, share, most)
    total = targets.agg(F.sum("target")).first()[0] or 0
    quotas = apportion(targets.select("source_no", "target", F.lit(0).alias("mix"), F.lit(round(total / block_words)).alias("blocks")),
                       "mix", "target", "blocks").select("source_no", F.col("quota").alias("source_quota"))
    named = targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target",
                           F.ceil((F.col("source_size") + F.col("source_rows")) / SHARD_WORDS).alias("shards"))
    placed = materialize(rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        *rows.columns, "source_no", "source_size", "target",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards")).alias("shard")))
    shards = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size")).join(quotas, "source_no")
    filled = apportion(shards, "source_no", "shard_size", "source_quota").select(
        "source_no", "shard", "shard_size", "quota", F.greatest(F.lit(1), F.round(F.col("shard_size") / block_words).cast("long")).alias("blocks"))
    line = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    lined = placed.join(filled, ["source_no", "shard"]).withColumn(
        "start", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).withColumn(
        "turn", F.pmod(F.xxhash64(F.lit(seed + 2), "source_no", "shard"), F.col("blocks")))
    spans = F.expr(f"""IF(size > 0, transform(
        sequence(((start + 1) * blocks - 1) div shard_size, ((start + size) * blocks - 1) div shard_size),
        b -> named_struct(
          'first_word', greatest(b * shard_size div blocks - start, 0L),
          'words', least((b + 1) * shard_size div blocks - start, size) - greatest(b * shard_size div blocks - start, 0L),
          'copies', least({most}L, quota div blocks + IF((b * {_STEP} + turn) % blocks < quota % blocks, 1, 0)))), array())""")
    return lined.withColumn("spans", spans).select(
        *rows.columns, "source_size", "target", "spans",
        F.expr("aggregate(spans, 0L, (sum, s) -> sum + s.words * s.copies)").alias("taken"))
