"""A hash tree over a dataset, and a proof for every row that climbs it.

Rows are leaves of their group's tree, and the groups' roots are leaves of one more
tree. A node is the hash of up to three neighbours of the level below. Stored rows hold
six levels of a subtree each and link to the subtree above, so that a recursive query
climbs from a leaf to the root in few steps, collecting the neighbours it passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeforge.llm.common import stored
from rangeforge.llm.ordered_numbers import numbered

#: Nodes hashed together, and levels of a stored subtree with the number of its leaves.
FANOUT = 3
LEVELS = 6
SUBTREE = FANOUT**LEVELS
#: Leaves that look up the same stored row. Subtrees over more leaves are stored once per block.
BLOCK = 9 * SUBTREE
#: Number of the tree above the groups' trees, which are numbered from 0.
TOP = -1

#: Climb from every leaf to the root. ``path`` holds the place among the subtree's nodes, the
#: recomputed hash and the neighbours so far; a leaf whose next tree is null has arrived.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT leaf_number, tree, height, at, path, subroot FROM {starts}
  UNION ALL
  SELECT c.leaf_number, n.next_tree, n.next_height, n.next_at,
    aggregate(n.levels, named_struct('at', c.at % {width}, 'hash', c.path.hash, 'proof', c.path.proof),
      (s, level) -> named_struct(
        'at', s.at div 3,
        'hash', sha2(CAST(concat_ws('', slice(level, CAST(s.at - s.at % 3 + 1 AS INT), CAST(s.at % 3 AS INT)), s.hash,
                                    slice(level, CAST(s.at + 2 AS INT), CAST(2 - s.at % 3 AS INT))) AS BINARY), 256),
        'proof', concat(s.proof, unhex(concat_ws('', slice(level, CAST(s.at - s.at % 3 + 1 AS INT), CAST(s.at % 3 AS INT)),
                                                 slice(level, CAST(s.at + 2 AS INT), CAST(2 - s.at % 3 AS INT))))))),
    CASE WHEN n.tree >= 0 THEN unhex(n.top) ELSE c.subroot END
  FROM climb c JOIN {nodes} n
    ON n.tree = c.tree AND n.height = c.height AND n.at = c.at div {width} AND n.block = c.leaf_number div {block}
)
SELECT leaf_number, path.hash AS folded_root, path.proof AS proof, lower(hex(subroot)) AS subroot FROM climb WHERE tree IS NULL
"""


def record_hash(columns: list[Column]) -> Column:
    """Hash of a row: every value as ``<bytes>:<value>``, null as ``-``, one after the other."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Build the trees over ``leaves`` and climb from every leaf to the root.

    ``leaves`` has the columns ``group`` and ``order``, the hash ``leaf`` and ``offered``,
    the hash to be verified in its place. Leaves of a group follow ``order``; groups follow
    their names, null first. Returns those columns and ``subroot``, ``root``, ``proof`` (the
    neighbours' hashes from leaf to root, as bytes) and ``folded_root`` (the root that
    follows from ``offered`` and the proof). Rows that repeat are leaves of their own;
    without any rows the result is empty.
    """
    rows = stored(leaves.select(F.col(group).alias("g"), F.col(order).alias("o"), "leaf", "offered").withColumn("row", F.monotonically_increasing_id()), "leaves")
    rows = numbered(rows, ["g", "o", "leaf", "row"], "leaf_number")
    groups = rows.groupBy("g").agg(F.min("leaf_number").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = numbered(groups, ["g", "first"], "tree")
    block = F.explode(F.sequence(F.expr(f"first div {BLOCK}"), F.expr(f"(first + n - 1) div {BLOCK}")))
    groups = groups.select(F.col("g").alias("of"), "first", "n", "tree", block.alias("part"))
    rows = rows.join(groups, F.col("g").eqNullSafe(F.col("of")) & (F.expr(f"leaf_number div {BLOCK}") == F.col("part")))
    rows = stored(rows.select("g", "o", "leaf", "offered", "leaf_number", "tree", "n", (F.col("leaf_number") - F.col("first")).alias("at")), "placed-leaves")

    own = rows.select("tree", "at", "n", F.col("leaf").alias("hash"), F.col("leaf_number").alias("low"), F.col("leaf_number").alias("high"))
    subtrees, roots = _build(own)
    trees = roots.count()
    top = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("n"), "hash", "low", "high")
    above, root = _build(top)
    last = root.first()
    up = F.lit(None if trees < 2 else TOP).cast("long")
    nodes = [s.withColumn("next_tree", F.when(~F.col("arrived"), F.col("tree")).when(F.col("tree") != TOP, up)) for s in [*subtrees, *above]]
    starts = rows.select(
        "leaf_number",
        F.when(F.col("n") > 1, F.col("tree")).otherwise(up).alias("tree"),
        F.lit(0).alias("height"),
        F.when(F.col("n") > 1, F.col("at")).otherwise(F.col("tree")).alias("at"),
        F.struct(F.lit(0).cast("long").alias("at"), F.col("offered").alias("hash"), F.lit(b"").alias("proof")).alias("path"),
        F.when(F.col("n") == 1, F.unhex("leaf")).alias("subroot"),
    )
    climbed = _climb(starts, _per_block(nodes) if nodes else None)
    found = rows.join(climbed, "leaf_number").select(F.col("g").alias(group), F.col("o").alias(order), "leaf", "offered", "subroot", F.lit(last["hash"] if last else None).cast("string").alias("root"), "proof", "folded_root")
    return found


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees from (tree, at, n, hash, low, high): the node's place among its tree's ``n``
    nodes, and the first and last leaf below it.

    Returns the stored subtrees, lowest first, and the root of every tree.
    """
    most = nodes.agg(F.max("n")).first()[0] or 0
    subtrees, roots, height = [], [nodes.where("n = 1")], 0
    while most > 1:
        group = nodes.where("n > 1").groupBy("tree", F.expr(f"at div {SUBTREE}").alias("at"), "n")
        below = group.agg(F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("below"), F.min("low").alias("low"), F.max("high").alias("high"))
        levels = _levels(F.col("below.hash"), F.col("n")).alias("levels")
        built = below.select("tree", "at", F.ceil(F.col("n") / SUBTREE).cast("long").alias("n"), "low", "high", levels)
        built = built.select("tree", F.lit(height).alias("height"), "at", "n", "low", "high", F.expr("slice(levels, 1, size(levels) - 1)").alias("levels"), F.expr("levels[size(levels) - 1][0]").alias("hash"))
        built = stored(built, f"subtrees-{height}")
        subtrees.append(built.withColumn("arrived", F.col("n") == 1))
        nodes = built.select("tree", "at", "n", "hash", "low", "high")
        roots.append(nodes.where("n = 1"))
        most = -(-most // SUBTREE)
        height += 1
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return subtrees, every


def _levels(hashes: Column, n: Column) -> Column:
    """The levels of a subtree from its lowest up, the last one with a single node. ``n`` is the
    number of nodes of the whole level, which says how far the tree still rises."""
    steps = sum([(n > FANOUT**i).cast("int") for i in range(LEVELS)], F.lit(0))

    def above(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
        return F.transform(runs, lambda i: F.sha2(F.concat_ws("", F.slice(level, i * FANOUT + 1, F.lit(FANOUT))).cast("binary"), 256))

    return F.aggregate(F.sequence(F.lit(1), steps), F.array(hashes), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _per_block(subtrees: list[DataFrame]) -> DataFrame:
    """All subtrees with their links upwards, once for every block of leaves below them."""
    every = subtrees[0]
    for more in subtrees[1:]:
        every = every.unionByName(more)
    leaving = F.col("arrived")
    block = F.explode(F.sequence(F.expr(f"low div {BLOCK}"), F.expr(f"high div {BLOCK}")))
    linked = every.select(
        "tree",
        "height",
        "at",
        "levels",
        F.col("hash").alias("top"),
        "next_tree",
        F.when(leaving, 0).otherwise(F.col("height") + 1).alias("next_height"),
        F.when(leaving, F.col("tree")).otherwise(F.col("at")).alias("next_at"),
        block.alias("block"),
    )
    return stored(linked, "nodes")


def _climb(starts: DataFrame, nodes: DataFrame | None) -> DataFrame:
    """Run the recursive query without Spark's limit on its rows.

    No lookup has more than ``BLOCK`` leaves, so splitting skewed joins is off meanwhile: the
    pieces would add up from step to step.
    """
    if nodes is None:
        return starts.select("leaf_number", F.col("path.hash").alias("folded_root"), F.col("path.proof").alias("proof"), F.lower(F.hex("subroot")).alias("subroot"))
    spark = starts.sparkSession
    settings = {"spark.sql.cteRecursionRowLimit": "-1", "spark.sql.adaptive.skewJoin.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return stored(spark.sql(CLIMB, starts=starts, nodes=nodes, width=SUBTREE, block=BLOCK), "proofs")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
