"""Ranges with a promised coverage: offsets from some workers' errors, checked on the others."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.functions.columns import clip_bound
from rangeforge.operators.prepare import split_by_entity
from rangeforge.session import cut_lineage

#: Values gathered to pick one of them; above that, approximate percentiles narrow the search first.
FEW = 10_000


def value_at_rank(rows: DataFrame, value: Column, rank: int) -> float:
    """The ``rank``-th smallest value (from 1), exact at any size.

    Approximate percentiles around the rank give a bracket that holds it. Each pass over the
    rows narrows the bracket by a factor of about a thousand, until few values or only one
    distinct value are left.
    """
    inside = rows.select(value.alias("v"))
    n = inside.count()
    if not 1 <= rank <= n:
        raise ValueError(f"there is no rank {rank} among {n} values")
    while n > FEW:
        around = [min(max(rank / n + step, 0.0), 1.0) for step in (-5 / FEW, 5 / FEW)]
        low, high = inside.agg(F.percentile_approx("v", around, FEW)).first()[0]
        below, held = inside.agg(F.count_if(F.col("v") < low), F.count_if(F.col("v").between(low, high))).first()
        if not below < rank <= below + held:
            raise ArithmeticError("approximate percentiles missed the rank they were asked for")
        if low == high:
            return low
        inside, rank = inside.where(F.col("v").between(low, high)), rank - below
        if held == n:
            break
        n = held
    # Values may repeat very often, so they are counted first.
    counted = inside.groupBy("v").count().orderBy("v")
    for row in counted.toLocalIterator():
        rank -= row["count"]
        if rank <= 0:
            return row["v"]
    raise ArithmeticError("values changed while they were counted")


def promised_coverage_ranges(forecasts: DataFrame, promises: tuple[float, ...] = (0.5, 0.9), seed: int = spec.DEFAULT_SEED) -> DataFrame:
    """Offsets around the point forecast that keep each promised coverage, and what they keep.

    ``forecasts`` has ``sub_ID, d0_date, t, y``; rows without a forecast are left out. Half of the
    workers, in the order of ``split_by_entity``, calibrate: each side's offset is the smallest
    error that all but half of the allowed misses stay within. The other workers' rows show
    the coverage, the misses on both sides and the mean width.
    """
    known = cut_lineage(forecasts.where(F.col("t").isNotNull() & ~F.isnan("t")))
    order = split_by_entity(known, seed)
    workers = order.count()
    if workers < 2:
        raise ValueError(f"promised coverage needs at least two workers with forecasts; there are {workers}")
    rows = cut_lineage(known.join(order.select("sub_ID", (F.col("rank") <= workers // 2).alias("calibrates")), "sub_ID"))
    calibration, check = rows.where("calibrates"), rows.where("NOT calibrates")
    error = F.col("y") - F.col("t")
    n = calibration.count()
    offsets = []
    for promise in promises:
        rank = math.ceil((1 + Fraction(str(promise))) / 2 * n)
        offsets.append((promise, value_at_rank(calibration, error, rank), value_at_rank(calibration, -error, rank)))
    kinds = [F.struct(*[F.lit(float(v)).alias(name) for name, v in zip(("promised", "ceiling_offset", "floor_offset"), o, strict=True)]) for o in offsets]
    ranges = check.select("t", "y", F.inline(F.array(*kinds))).select(
        "promised", "ceiling_offset", "floor_offset", "y",
        clip_bound(F.col("t") + F.col("ceiling_offset")).alias("c"), clip_bound(F.col("t") - F.col("floor_offset")).alias("f"),
    )
    y, c, f = F.col("y"), F.col("c"), F.col("f")
    rows_checked = F.count(F.lit(1))
    return ranges.groupBy("promised", "ceiling_offset", "floor_offset").agg(
        rows_checked.alias("check_rows"),
        (F.count_if((f <= y) & (y <= c)) / rows_checked).alias("coverage"),
        (F.count_if(y > c) / rows_checked).alias("above"),
        (F.count_if(y < f) / rows_checked).alias("below"),
        F.avg(c - f).alias("mean_width"),
    ).select("promised", F.lit(n).cast("long").alias("calibration_rows"), "check_rows", "ceiling_offset", "floor_offset", "coverage", "above", "below", "mean_width")
