"""A Merkle manifest of a dataset: one root for all rows, and a proof for each of them.

Leaves are ordered within their group. Three neighbours at a time are hashed into a node until
one is left, the group's subroot; subroots are hashed in the same way into the root.

The built levels are stored as node rows. Each row is linked to its ancestor ``STRIDE`` levels
up (or at the top of its tree, if that is nearer) and holds the siblings on the way there. A
recursive query starts from every leaf and follows these links: it appends the siblings to the
leaf's proof and folds them into the hash that the leaf is claimed to have. A row is intact if
the root comes out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkmill.llm.positions import numbered
from chunkmill.session import materialize

FANOUT = 3
STRIDE = 6
#: Node rows that may be broadcast, about 50 MB.
BROADCAST_NODES = 100_000
#: Strides of both kinds of tree together, for up to 3 ** (6 * 8) rows.
_MOST_STRIDES = 8
_GROUPS_TREE = -1

_FOLD = """aggregate(n.path, {start}, (hash, siblings) ->
    sha2(concat(lower(hex(siblings.before)), hash, lower(hex(siblings.after))), 256))"""
_COLLECT = "aggregate(n.path, {start}, (all, siblings) -> concat(all, siblings.before, siblings.after))"
_SUBROOT = f"IF(n.id.tree <> {_GROUPS_TREE} AND (n.up IS NULL OR n.up.tree = {_GROUPS_TREE}), n.top, {{start}})"

FIRST_STEP_SQL = f"""
SELECT n.leaf, n.hash, n.up, {_FOLD.format(start="n.claimed")} AS folded, {_COLLECT.format(start="unhex('')")} AS siblings,
       {_SUBROOT.format(start="CAST(NULL AS STRING)")} AS subroot, CAST(NULL AS STRING) AS root
FROM {{leaves}} n
"""

CLIMB_SQL = f"""
WITH RECURSIVE climb(leaf, hash, up, folded, siblings, subroot, root) AS (
  SELECT leaf, hash, up, folded, siblings, subroot, root FROM {{climbers}}
  UNION ALL
  SELECT /*+ HINT(n) */ c.leaf, c.hash, n.up, {_FOLD.format(start="c.folded")}, {_COLLECT.format(start="c.siblings")},
         {_SUBROOT.format(start="c.subroot")}, IF(n.up IS NULL, n.top, NULL)
  FROM climb c JOIN {{nodes}} n ON n.id = c.up
  WHERE c.up.leaves BETWEEN {{least}} AND {{most}}
)
SELECT * FROM (SELECT * FROM climb LIMIT ALL) WHERE up IS NULL OR up.leaves > {{most}}
"""


def field(column: str) -> Column:
    """A value as text for hashing: ``-`` for null, else its length in UTF-8 bytes, a colon and itself."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def _node_id(tree: Column, stride: Column, position: Column, leaves: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), stride.cast("int").alias("stride"),
                    position.cast("long").alias("position"), leaves.cast("long").alias("leaves"))


def _link(nodes: DataFrame, stride: int) -> DataFrame:
    """Link nodes (tree, position, key_rows, leaves, hash and others) to an ancestor.

    ``key_rows`` is the number of nodes in this row of the tree, ``leaves`` that of leaves below
    the node. Adds ``id``, ``up`` (the ancestor's id, null at the root), ``top`` (its hash)
    and ``path`` (per level, the siblings before and after). One group holds at most
    ``FANOUT ** STRIDE`` nodes, however large the tree.
    """
    width = FANOUT ** STRIDE
    others = [c for c in nodes.columns if c not in ("tree", "position")]
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / width).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", *others))).alias("nodes"))
    levels = F.expr(f"""aggregate(sequence(1, {STRIDE}), array(nodes.hash), (levels, i) ->
        IF(nodes[0].key_rows > {width} OR size(element_at(levels, -1)) > 1,
           concat(levels, array(transform(sequence(0, (size(element_at(levels, -1)) - 1) div {FANOUT}),
             run -> sha2(array_join(slice(element_at(levels, -1), {FANOUT} * run + 1, {FANOUT}), ''), 256)))),
           levels))""")
    places = f"transform(sequence(1, size(levels)), i -> at div CAST(power({FANOUT}, i - 1) AS INT))"
    path = F.expr(f"""slice(zip_with(levels, {places}, (hashes, place) -> named_struct(
        'before', unhex(array_join(slice(hashes, place - place % {FANOUT} + 1, place % {FANOUT}), '')),
        'after', unhex(array_join(slice(hashes, place + 2, {FANOUT} - 1 - place % {FANOUT}), '')))), 1, size(levels) - 1)""")
    below = F.expr("aggregate(nodes.leaves, 0L, (sum, n) -> sum + n)")
    # Selected before the nodes are unpacked, so that they are computed once a block.
    rows = blocks.select("tree", "block", "nodes", levels.alias("levels"), below.alias("below")).select(
        "tree", "block", "levels", "below", F.posexplode("nodes").alias("at", "node"))
    up = (F.when(F.col("node.key_rows") > width, _node_id(F.col("tree"), F.lit(stride + 1), F.col("block"), F.col("below")))
          .when(F.col("tree") != _GROUPS_TREE, _node_id(F.lit(_GROUPS_TREE), F.lit(0), F.col("tree"), F.col("below"))))
    return rows.select(
        _node_id(F.col("tree"), F.lit(stride), F.col("node.position"), F.col("node.leaves")).alias("id"), up.alias("up"),
        F.element_at("levels", -1)[0].alias("top"), path.alias("path"), *[F.col(f"node.{c}").alias(c) for c in others])


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All node rows of the trees over ``nodes``, stride by stride, and the trees' tops by tree."""
    rows = [materialize(_link(nodes, 0))]
    left = rows[0].agg(F.max("key_rows")).first()[0] or 0
    tops = []
    while True:
        last = rows[-1]
        done = F.col("up").isNull() | (F.col("up.tree") != F.col("id.tree"))
        tops.append(last.where(done).groupBy("id.tree").agg(F.min("top").alias("hash"), F.sum("leaves").alias("leaves")))
        width = FANOUT ** STRIDE
        if left <= width:
            return rows, _union(tops)
        left = -(-left // width)
        above = last.where(~done).groupBy("up").agg(
            F.min("top").alias("hash"), F.max(F.ceil(F.col("key_rows") / width)).alias("key_rows"))
        rows.append(materialize(_link(above.select("up.tree", "up.position", "up.leaves", "hash", "key_rows"), len(rows))))


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def build(rows: DataFrame, group: str, order: str) -> tuple[DataFrame, DataFrame]:
    """Leaf rows and the node rows above them for ``rows``, which have a column ``hash``.

    A column ``claimed``, if any, holds the hash to verify instead (null: the same). The leaf rows
    keep all columns as the struct ``leaf``. Groups are ordered by UTF-8 bytes, null first, leaves by
    ``order``, null first, then by hash, so repeated rows are leaves of their own.
    """
    rows = materialize(rows)
    claimed = F.coalesce("claimed", "hash") if "claimed" in rows.columns else F.col("hash")
    leaves = numbered(rows.select(F.col(group).alias("group"), F.col(order).alias("order"), "hash", claimed.alias("claimed"),
                                  F.struct(*[c for c in rows.columns if c not in ("hash", "claimed")]).alias("leaf")),
                      ["group"], ["order", "hash"])
    groups = numbered(leaves.groupBy("group").agg(F.count(F.lit(1)).alias("_")), [], ["group"])
    trees = materialize(groups.select(F.col("group").alias("named"), F.col("position").alias("tree")))
    placed = leaves.join(trees, F.col("group").eqNullSafe(F.col("named"))).select(
        "tree", "position", "key_rows", F.lit(1).cast("long").alias("leaves"), "hash", "claimed", "leaf")
    lower, subroots = _grow(placed)
    upper, _ = _grow(subroots.select(F.lit(_GROUPS_TREE).cast("long").alias("tree"), F.col("tree").alias("position"), "leaves",
                                     "hash", F.lit(trees.count()).cast("long").alias("key_rows")))
    stored = ["id", "up", "top", "path"]
    return lower[0], materialize(_union([one.select(*stored) for one in lower[1:] + upper]))


def prove(leaves: DataFrame, nodes: DataFrame, broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Climb from every leaf to the root: its columns, siblings (raw bytes), subroot, root and folded root.

    Many leaves meet in the few nodes near the root. Nodes above more than ``most`` leaves are
    broadcast: no row of a tree has more than rows / most of them, so their number is bounded by
    ``broadcast_nodes``. Nodes below are joined by shuffles, where ``most`` bounds each key.
    """
    spark = leaves.sparkSession
    most = leaves.count() * _MOST_STRIDES // broadcast_nodes if nodes.count() > broadcast_nodes else 0
    climbers = spark.sql(FIRST_STEP_SQL, leaves=leaves)
    if most:
        climbers = spark.sql(_climb("MERGE", 0, most), climbers=climbers, nodes=nodes.where(F.col("id.leaves") <= most))
    risen = spark.sql(_climb("BROADCAST", most + 1, (1 << 63) - 1), climbers=climbers, nodes=nodes.where(F.col("id.leaves") > most))
    return risen.select("leaf.*", "hash", "siblings", "subroot", "root", F.col("folded").alias("folded_root"))


def _climb(hint: str, least: int, most: int) -> str:
    return CLIMB_SQL.replace("HINT", hint).replace("{least}", f"{least}L").replace("{most}", f"{most}L")
