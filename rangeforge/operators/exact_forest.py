"""A random forest with exact splits and no depth limit, grown level by level on all rows.

Every row's input values are given their block of the input's value range once. A table
of (row, tree, node) says where each row stands. For each level, rows are summed per
node and distinct value, running sums are taken inside each block and shifted by the
sums of the blocks before it, so no task needs a whole node or a whole input. Rows to
be predicted walk down with the others and end with the mean of their last node, so the
trees themselves are never gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.functions.columns import named
from rangeforge.operators.forest import complete
from rangeforge.session import cut_lineage
from rangeforge.spec import KEYS

#: Rows whose values share a block, and the most blocks of an input; larger blocks are sorted on disk.
BLOCK_ROWS = 100_000
MOST_BLOCKS = 512
#: A row is drawn at most this often for a tree; more has a chance below 1e-10.
MOST_DRAWS = 12
_ROW = ("scored", *KEYS)


def draws(seed: int, tree: Column) -> Column:
    """How often a tree draws a row: Poisson with mean 1, fixed by seed, tree and the row's keys."""
    chance = F.pmod(F.xxhash64(F.lit(seed), tree, *KEYS), F.lit(1 << 32)) / float(1 << 32)
    reached, times = 0.0, F.lit(0)
    for k in range(MOST_DRAWS):
        reached += math.exp(-1) / math.factorial(k)
        times = times + (chance >= reached).cast("int")
    return times


def exact_forest_forecast(
    table: DataFrame,
    inputs: list[str],
    seed: int = spec.DEFAULT_SEED,
    num_trees: int = 300,
    fit_split: str = "train",
    score_split: str = "validation",
    bootstrap: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit on the complete ``fit_split`` rows and predict every ``score_split`` row:
    ``model_id, sub_ID, d0_date, value, actual``.

    A node is split while its labels differ and some input does, at the place that lowers
    the squared error most; if several places part the rows alike, the first input wins. Sums are
    taken over whole numbers, so the order and the partitions of the rows don't matter.
    Missing input values of predicted rows count as larger than all others. A row has a
    null value if no tree drew any row. ``bootstrap=False`` lets every tree see each row once.
    """
    fit = complete(table.where(F.col("split") == fit_split), [*inputs, "label"])
    count, largest = fit.agg(F.count(F.lit(1)), F.max(F.abs(F.col("label").cast("double")))).first()
    if not count:
        raise ValueError(f"the {fit_split} split has no complete rows to fit a forest on")
    # Labels as whole numbers, as fine as sums over all draws allow in 64 bits.
    unit = 2.0 ** (math.ceil(math.log2(max(largest, 1e-300))) + math.ceil(math.log2(count * MOST_DRAWS)) - 61)
    score = table.where(F.col("split") == score_split)
    values = [F.coalesce(named(c).cast("double"), F.lit(float("nan"))) for c in inputs]
    placed = F.array(*[F.struct(_block(v, cuts).alias("block"), v.alias("value")) for v, cuts in zip(values, _cuts(fit, inputs, count, block_rows), strict=True)])
    label = F.col("label").cast("double")
    fit_rows = fit.select(F.lit(False).alias("scored"), *KEYS, F.round(label / unit).cast("long").alias("y"), placed.alias("x"))
    rows = cut_lineage(fit_rows.unionByName(score.select(F.lit(True).alias("scored"), *KEYS, F.lit(None).cast("long").alias("y"), placed.alias("x"))))

    trees = rows.select(*_ROW, "y", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1))).alias("tree"))
    drawn = F.when(F.col("scored"), 0).otherwise(draws(seed, F.col("tree")) if bootstrap else F.lit(1))
    trees = trees.withColumn("times", drawn).where("scored OR times > 0")
    roots = trees.where("NOT scored").groupBy("tree").agg((F.sum(F.col("times") * F.col("y")) / F.sum("times")).alias("mean"))
    standing = cut_lineage(trees.drop("y").join(roots, "tree").withColumn("node", F.lit(0).cast("long")))
    ended = []
    while True:
        splits = cut_lineage(_best_splits(standing, rows))
        moved = standing.join(splits, ["tree", "node"], "left")
        ended.append(moved.where("scored AND split_id IS NULL").select(*KEYS, "tree", "mean"))
        if splits.isEmpty():
            break
        right = F.element_at("x", F.col("input") + 1)["value"] > F.col("threshold")
        inner = moved.where("split_id IS NOT NULL").join(rows.drop("y"), list(_ROW))
        standing = cut_lineage(
            inner.select(
                *_ROW, "tree", "times",
                F.when(right, F.col("right_mean")).otherwise(F.col("left_mean")).alias("mean"),
                (2 * F.col("split_id") + right.cast("long")).alias("node"),
            )
        )
    leaves = ended[0]
    for part in ended[1:]:
        leaves = leaves.unionByName(part)
    # At most one value per tree is gathered, and sorted so that the mean is always summed alike.
    found = leaves.groupBy(*KEYS).agg(F.array_sort(F.collect_list("mean")).alias("means"))
    mean = F.aggregate("means", F.lit(0.0), lambda total, m: total + m) / F.size("means") * unit
    return score.select(*KEYS, label.alias("actual")).join(found, list(KEYS), "left").select(F.lit(spec.POINT_MODEL).alias("model_id"), *KEYS, mean.alias("value"), "actual")


def _cuts(fit: DataFrame, inputs: list[str], count: int, block_rows: int) -> list[list[float]]:
    """Values that part each input's range into blocks of about ``block_rows`` rows."""
    blocks = min(math.ceil(count / block_rows), MOST_BLOCKS)
    if blocks == 1:
        return [[] for _ in inputs]
    shares = [i / blocks for i in range(1, blocks)]
    found = fit.agg(*[F.percentile_approx(named(c).cast("double"), shares, 10 * blocks).alias(f"x{i}") for i, c in enumerate(inputs)]).first()
    return [sorted(set(cuts)) for cuts in found]


def _block(value: Column, cuts: list[float]) -> Column:
    if not cuts:
        return F.lit(0)
    limits = F.split(F.lit(",".join(map(repr, cuts))), ",").cast("array<double>")
    return F.size(F.filter(limits, lambda cut: cut < value))


def _best_splits(standing: DataFrame, rows: DataFrame) -> DataFrame:
    """The best split of every node that has one, with the means of both sides."""
    node = ["tree", "node"]
    entries = standing.where("NOT scored").join(rows.where("NOT scored"), list(_ROW)).select(*node, "times", "y", F.posexplode("x").alias("input", "at"))
    values = entries.groupBy(*node, "input", F.col("at.block").alias("block"), F.col("at.value").alias("value")).agg(
        F.sum("times").alias("n"), F.sum(F.col("times") * F.col("y")).alias("s"), F.min("y").alias("low"), F.max("y").alias("high")
    )
    blocks = values.groupBy(*node, "input", "block").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("value").alias("first")
    )
    whole = Window.partitionBy(*node, "input")
    in_order = whole.orderBy("block")
    to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.select(
        *node, "input", "block",
        *[(F.sum(c).over(to_here) - F.col(c)).alias(f"{c}_before") for c in ("n", "s")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "s")],
        (F.min("low").over(whole) < F.max("high").over(whole)).alias("mixed"),
        F.lead("first").over(in_order).alias("next_first"),
    ).where("mixed")
    inside = Window.partitionBy(*node, "input", "block").orderBy("value")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = values.select(
        *node, "input", "block", "value", F.lead("value").over(inside).alias("next_value"), F.sum("n").over(running).alias("n"), F.sum("s").over(running).alias("s")
    )
    left_n, left_s = F.col("n_before") + F.col("n"), F.col("s_before") + F.col("s")
    following = F.coalesce("next_value", "next_first")
    places = sums.join(blocks, [*node, "input", "block"]).select(
        *node, "input", "value", following.alias("following"), left_n.alias("left_n"), (F.col("n_all") - left_n).alias("right_n"),
        (left_s / left_n).alias("left_mean"), ((F.col("s_all") - left_s) / F.nullif(F.col("n_all") - left_n, F.lit(0))).alias("right_mean"),
    ).where("following IS NOT NULL")
    middle = F.col("value") / 2 + F.col("following") / 2
    threshold = F.when((middle >= F.col("value")) & (middle < F.col("following")), middle).otherwise(F.col("value"))
    gain = F.pow(F.col("left_mean") - F.col("right_mean"), 2) * F.col("left_n") * F.col("right_n")
    best = places.groupBy(*node).agg(
        F.max_by(F.struct("input", threshold.alias("threshold"), "left_mean", "right_mean"), F.struct(gain, -F.col("input"), -F.col("value"))).alias("best")
    )
    return best.select(*node, "best.*", F.monotonically_increasing_id().alias("split_id"))
