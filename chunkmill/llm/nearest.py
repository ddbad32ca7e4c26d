"""Approximate nearest neighbours by largest inner product: a forest of random-projection trees.

The trees are fitted on a bounded sample, so their size is fixed; every vector is then
routed to one leaf per tree. A query walks all trees through one shared priority queue,
nearest split first, until it has visited its number of leaves, and the vectors of those
leaves are ranked by the exact inner product. Routing, leaves and ranking run as Spark
tasks; equal vectors are handled as one, so many copies neither fill a leaf nor repeat work.
Leaves grow with the table, so they are ranked in parts of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkmill.session import materialize

SAMPLE_VECTORS = 20_000
TREES = 4
LEAF_VECTORS = 800
VISITED_LEAVES = 36
#: Numbers that one side of a ranking task holds, and scores that it computes at a time.
PART_VALUES = 1 << 24
BLOCK_SCORES = 1 << 22
#: What a row's keys and results take besides its vector, in numbers.
ROW_VALUES = 300


@dataclass(frozen=True)
class Forest:
    """Split planes of all trees in one table; a negative child ``-1 - leaf`` is a leaf."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    roots: list[int]
    reach: float


def lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Add one coordinate that gives all vectors the norm ``reach``, so that the largest
    inner product with a query is also the smallest angle to it."""
    rest = np.sqrt(np.maximum(reach * reach - np.einsum("ij,ij->i", vectors, vectors), 0.0))
    return np.hstack([vectors, rest[:, None]])


def plant(sample: np.ndarray, reach: float, trees: int = TREES, leaf: int = LEAF_VECTORS, seed: int = 7) -> Forest:
    """Fit ``trees`` trees: each node separates two random points' surroundings at the median."""
    rng = np.random.default_rng(seed)
    points = lifted(sample, reach)
    normals: list[np.ndarray] = []
    cuts: list[float] = []
    children: list[list[int]] = []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf:
            ends = points[rng.choice(rows, 2, replace=False)]
            near = points[rows]
            for _ in range(3):
                side = near @ (ends[0] - ends[1]) > (ends[0] @ ends[0] - ends[1] @ ends[1]) / 2
                if side.all() or not side.any():
                    break
                ends = np.stack([near[side].mean(axis=0), near[~side].mean(axis=0)])
            normal = ends[0] - ends[1]
            length = np.linalg.norm(normal)
            if length > 0:
                normal = normal / length
                heights = near @ normal
                cut = float(np.median(heights))
                low = heights < cut
                if low.any():
                    node = len(normals)
                    normals.append(normal)
                    cuts.append(cut)
                    children.append([0, 0])
                    children[node] = [grow(rows[low]), grow(rows[~low])]
                    return node
        leaves += 1
        return -leaves

    roots = [grow(np.arange(len(points))) for _ in range(trees)]
    return Forest(np.array(normals).reshape(-1, points.shape[1]), np.array(cuts),
                  np.array(children, dtype=np.int64).reshape(-1, 2), roots, reach)


def route(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree (rows: vectors, columns: trees)."""
    points = lifted(vectors, forest.reach)
    leaves = np.empty((len(points), len(forest.roots)), dtype=np.int64)
    for tree, root in enumerate(forest.roots):
        at = np.full(len(points), root)
        while (inner := np.flatnonzero(at >= 0)).size:
            nodes = at[inner]
            heights = np.einsum("ij,ij->i", points[inner], forest.normals[nodes])
            at[inner] = forest.children[nodes, (heights >= forest.cuts[nodes]).astype(np.int64)]
        leaves[:, tree] = -1 - at
    return leaves


def search_leaves(forest: Forest, query: np.ndarray, count: int) -> list[int]:
    """The first ``count`` leaves that a query reaches through the queue shared by all trees."""
    query = np.append(query / (np.linalg.norm(query) or 1.0) * forest.reach, 0.0)
    margins = (forest.normals @ query - forest.cuts).tolist()
    queue = [(-np.inf, root) for root in forest.roots]
    heapq.heapify(queue)
    found: list[int] = []
    while queue and len(found) < count:
        cost, node = heapq.heappop(queue)
        if node < 0:
            found.append(-1 - node)
            continue
        low, high = forest.children[node]
        heapq.heappush(queue, (max(cost, margins[node]), int(low)))
        heapq.heappush(queue, (max(cost, -margins[node]), int(high)))
    return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector, same) that can take part; ``same`` is equal for equal vectors.

    Left out: null ids, vectors that are null, zero or hold a null or non-finite component,
    and vectors whose length isn't the most common one.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"),
                        F.transform(vector_col, lambda x: x + F.lit(0.0).cast("float")).alias("vector")
                        if dict(table.dtypes)[vector_col] == "array<float>" else
                        F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0)).alias("vector"),
                        finite.alias("_finite"), F.exists(vector_col, lambda x: x != 0).alias("_any"))
    rows = rows.where("id IS NOT NULL AND _finite AND _any").drop("_finite", "_any")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("vector") == (common["n"] if common else 0))
    return rows.withColumn("same", F.concat_ws(":", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))


def in_parts(stored: DataFrame, asked: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with the columns ``part`` and ``turn``, which cut each cell into tasks.

    A task (cell, part, turn) has about ``size`` rows of each table at most, and every row of
    ``stored`` meets every row of ``asked`` in its cell exactly once. Cells that only one of
    the tables has are left out.
    """
    def pieces(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias(name))

    cells = F.broadcast(materialize(pieces(stored, "parts").join(pieces(asked, "turns"), "cell")))

    def deal(table: DataFrame, key: str, own: str, count: str, other: str, others: str) -> DataFrame:
        return (table.join(cells, "cell").withColumn(own, F.pmod(F.xxhash64(key), F.col(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1))).drop("parts", "turns"))

    return deal(stored, "same", "part", "parts", "turn", "turns"), deal(asked, "query", "turn", "turns", "part", "parts")


def neighbours(table: DataFrame, is_query: F.Column, k: int = 20, id_col: str = "vec_id",
               vector_col: str = "embedding", sample: int = SAMPLE_VECTORS, trees: int = TREES,
               leaf: int = LEAF_VECTORS, visit: int = VISITED_LEAVES) -> DataFrame:
    """Per query row its ``k`` nearest other rows found: query_id, rank, vec_id, score.

    ``is_query`` is a condition on a column named ``id``. ``score`` is the inner product in
    double precision; ties go to the smaller id; a query with fewer candidates gets them
    all. Repeated rows with one id count once. Other columns of ``table`` are ignored.
    """
    rows = materialize(usable_vectors(table, id_col, vector_col))
    spark = table.sparkSession
    norms = rows.select(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x).alias("n"))
    reach = float(np.sqrt(norms.agg(F.max("n")).first()[0] or 0.0))
    by_id = Window.partitionBy("same").orderBy("id")
    first_ids = (rows.dropDuplicates(["same", "id"]).withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1)
                 .groupBy("same").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector")))
    distinct = materialize(first_ids)
    drawn = distinct.orderBy(F.xxhash64("same"), "same").limit(sample).select("vector").toArrow()["vector"]
    forest = plant(_matrix(drawn) if len(drawn) else np.zeros((0, 1)), reach, trees, leaf)
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = route(shared.value, _matrix(batch.column("vector"))).tolist() if len(batch) else []
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.list_(pa.int64())), *batch.columns], ["cells", *batch.schema.names])

    def visit_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [search_leaves(shared.value, one, visit) for one in _matrix(batch.column("vector"))] if len(batch) else []
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), *batch.columns], ["cells", *batch.schema.names])

    def rank_leaf(stored: pa.Table, asked: pa.Table) -> pa.Table:
        """Exact inner products of a part of a leaf's vectors with queries that visit the leaf."""
        names, ids = stored["same"].combine_chunks(), stored["ids"].combine_chunks()
        keys = asked["query"].combine_chunks()
        out = []
        if len(names) and len(keys):
            base, queries = _matrix(stored["vector"]), _matrix(asked["vector"])
            step = max(1, BLOCK_SCORES // len(base))
            for start in range(0, len(queries), step):
                scores = queries[start:start + step] @ base.T
                keep = min(k + 1, scores.shape[1])
                # All that tie with the last kept score stay too, so ties are settled by id later.
                least = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1]
                which, item = np.nonzero(scores >= least[:, None])
                out.append(pa.table({"query": keys.take(pa.array(which + start)), "same": names.take(pa.array(item)),
                                     "ids": ids.take(pa.array(item)), "score": scores[which, item]}))
        return pa.concat_tables(out) if out else pa.table(
            {"query": pa.array([], pa.string()), "same": pa.array([], pa.string()),
             "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})

    kind = dict(distinct.dtypes)["vector"]
    asked_rows = rows.where(is_query).select("id", "same").distinct()
    asked = (rows.where(is_query).groupBy(F.col("same").alias("query")).agg(F.first("vector").alias("vector"))
             .mapInArrow(visit_leaves, f"cells array<long>, query string, vector {kind}"))
    stored = distinct.mapInArrow(place, f"cells array<long>, same string, ids array<long>, vector {kind}")
    size = max(1, PART_VALUES // (forest.normals.shape[1] + ROW_VALUES))
    stored, asked = in_parts(stored.select(F.explode("cells").alias("cell"), "same", "ids", "vector"),
                             materialize(asked).select(F.explode("cells").alias("cell"), "query", "vector"), size)
    task = ("cell", "part", "turn")
    found = (stored.groupBy(*task).cogroup(asked.groupBy(*task))
             .applyInArrow(rank_leaf, "query string, same string, ids array<long>, score double")
             .groupBy("query", "same").agg(F.max("score").alias("score"), F.first("ids").alias("ids")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    nearest = (found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
               .select("query", "score", F.explode("ids").alias("id")).groupBy("query")
               .agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, k + 1).alias("near")))
    others = F.slice(F.filter("near", lambda one: one["id"] != F.col("id")), 1, k)
    return (asked_rows.join(nearest, asked_rows["same"] == nearest["query"])
            .select(F.col("id").alias("query_id"), F.posexplode(others).alias("_at", "one"))
            .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("one.id").alias("vec_id"),
                    (-F.col("one.less")).alias("score")))
