"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, the ends of each link; direction, repeats,
    self-links and links with a null end do not matter. Returns ``node`` and
    ``component``, one row for each node that has a link to another node.

    Every round points larger neighbours, then smaller ones, at the smallest
    node around, so the number of rounds grows with the logarithm of the longest
    chain. Neighbour lists are never gathered: a round is two minimum aggregates
    joined back to the links, and each round's links are written out.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = stored(pairs.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        pairs = stored(_small_star(_large_star(pairs)), "links")


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
