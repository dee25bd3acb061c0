"""How far a leaderboard depends on which workers were validated.

All rows of a worker stay together, so workers are resampled, not rows. Every metric is a
function of sums over rows; these sums are taken once per worker and model, and a
resample adds them up with the worker's number of draws.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.operators import bounds as B
from rangeforge.operators import metrics as M
from rangeforge.operators import ranges as R
from rangeforge.plans import leaderboard as LB
from rangeforge.session import cut_lineage

SUMS = ("rows", "_v", "_ko", "_so", "_ki", "_si")
#: Workers whose sums one task holds, and those drawn for at once.
BUCKET_WORKERS = 10_000
CHUNK_WORKERS = 500
#: Models closer than this are tied.
TIE = 1e-9


def worker_sums(bs: LB.BoundSet, best_k: int = 5) -> DataFrame:
    """``sub_ID, model_id, model_type`` and ``SUMS`` of every leaderboard model. Forecasts keep
    their summed absolute error in ``_so``, ranges their summed deviation."""
    group = ("model_id", "sub_ID")
    bounds = cut_lineage(M.bound_sums(LB.all_bounds(bs), group))
    whole = bounds.groupBy("model_id", "_type").agg(*[F.sum(c).alias(c) for c in SUMS])
    error = sum(M.bound_error_terms()[1:])
    best = None
    if bs.networks is not None:
        best = cut_lineage(R.best_bounds(whole.select("model_id", error.alias("OCE"), error.alias("OFE")), best_k))
    y, c, f = F.col("actual_target"), F.col("predicted_ceiling"), F.col("predicted_floor")
    outside, deviation = F.count_if((y > c) | (y < f)), F.sum(F.abs(y - c) + F.abs(y - f))
    ranges = LB.all_ranges(bs, best).groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), outside.alias("_v"), deviation.alias("_so"))
    t = F.col("t")
    points = bs.points.where(t.isNotNull() & ~F.isnan(t)).groupBy("sub_ID").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.abs(F.col("y") - t)).alias("_so"))
    parts = [
        bounds.withColumnRenamed("_type", "model_type"),
        ranges.withColumn("model_type", F.lit(spec.JOINT_RANGE)),
        points.withColumns({"model_id": F.lit(bs.point_model), "model_type": F.lit(spec.BASE_TARGET)}),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.select("sub_ID", "model_id", "model_type", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SUMS])


def draw_workers(rng: np.random.Generator, draws: np.ndarray, workers: int):
    """Deal each resample's ``draws`` to ``workers`` with equal chances, some workers at a time:
    yields (first, counts), counts having a row per resample."""
    for first in range(0, workers, CHUNK_WORKERS):
        size, left = min(CHUNK_WORKERS, workers - first), workers - first
        here = draws if size == left else rng.binomial(draws, size / left)
        yield first, rng.multinomial(here, np.full(size, 1 / size))
        draws = draws - here


def _resampled(sizes: list[int], models: int, resamples: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sums per resample and model over one bucket of workers.

    Each task deals the draws to all buckets from the same seed, so buckets agree on their
    shares, and a task that runs again finds the same draws.
    """

    def resample(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iloc[0])
        shares = np.random.default_rng(seed).multinomial(sum(sizes), np.array(sizes) / sum(sizes), size=resamples)
        _, at = np.unique(rows["sub_ID"].to_numpy(), return_inverse=True)
        sums = np.zeros((sizes[bucket], models, len(SUMS)))
        sums[at, rows["model"].to_numpy()] = rows[list(SUMS)].to_numpy()
        total = np.zeros((resamples, models * len(SUMS)))
        for first, counts in draw_workers(np.random.default_rng((seed, bucket)), shares[:, bucket], sizes[bucket]):
            total += counts @ sums[first : first + counts.shape[1]].reshape(counts.shape[1], -1)
        found = pd.DataFrame(total.reshape(-1, len(SUMS)), columns=list(SUMS))
        found.insert(0, "model", np.tile(np.arange(models, dtype=np.int32), resamples))
        found.insert(0, "resample", np.repeat(np.arange(resamples, dtype=np.int32), models))
        return found

    return resample


def _main_metric(sums: DataFrame, *keep: str) -> DataFrame:
    """MAE of forecasts, OCE or OFE of bounds and ORP of ranges, as ``value``."""
    mean = F.col("_so") / F.col("rows")
    kind = F.col("model_type")
    value = F.when(kind == spec.BASE_TARGET, mean).when(kind == spec.JOINT_RANGE, M.range_quality(F.col("_v") / F.col("rows"), mean)).otherwise(sum(M.bound_error_terms()[1:]))
    return sums.where("rows > 0").select(*keep, "model_id", "model_type", value.alias("value"))


def leaderboard_uncertainty(bs: LB.BoundSet, resamples: int = 4000, seed: int = spec.DEFAULT_SEED) -> DataFrame:
    """Each model's main metric with the 2.5th and 97.5th percentile over resampled workers, and
    the share of resamples in which it is the best of its type.

    A resample draws as many workers as there are, with replacement. The predictions, the
    MAE offset and the choice of networks stay as they are. A resample without any row of a
    model says nothing about that model.
    """
    per_worker = cut_lineage(worker_sums(bs))
    found = per_worker.groupBy("model_id", "model_type").agg(*[F.sum(c).alias(c) for c in SUMS])
    names = cut_lineage(found.withColumn("model", (F.row_number().over(Window.orderBy("model_id")) - 1).cast("int")))
    models = names.count()
    workers = per_worker.select("sub_ID").distinct()
    buckets = max(math.ceil(workers.count() / BUCKET_WORKERS), 1)
    bucket = F.pmod(F.xxhash64("sub_ID"), F.lit(buckets)).cast("int")
    held = {r["bucket"]: r["count"] for r in workers.groupBy(bucket.alias("bucket")).count().collect()}
    sizes = [held.get(b, 0) for b in range(buckets)]
    rows = per_worker.join(F.broadcast(names.select("model_id", "model")), "model_id").select(bucket.alias("bucket"), "sub_ID", "model", *SUMS)
    schema = "resample int, model int, " + ", ".join(f"{c} double" for c in SUMS)
    sums = rows.groupBy("bucket").applyInPandas(_resampled(sizes, models, resamples, seed), schema)
    sums = sums.groupBy("resample", "model").agg(*[F.sum(c).alias(c) for c in SUMS]).join(F.broadcast(names.select("model", "model_id", "model_type")), "model")
    drawn = _main_metric(sums, "resample")

    # Lower is better but for ranges.
    loss = F.when(F.col("model_type") == spec.JOINT_RANGE, -F.col("value")).otherwise(F.col("value"))
    field = Window.partitionBy("resample", "model_type")
    least = F.min("loss").over(field)
    tied = (F.col("loss") == least) | (F.col("loss") <= least + TIE)
    ranked = drawn.withColumn("loss", loss).withColumn("tied", tied)
    ranked = ranked.withColumn("best", F.col("model_id") == F.min(F.when(F.col("tied"), F.col("model_id"))).over(field))
    spread = ranked.groupBy("model_id").agg(F.percentile_approx("value", [0.025, 0.975], 10 * resamples).alias("ends"), (F.count_if("best") / resamples).alias("best_share"))
    kind = F.col("model_type")
    metric = F.when(kind == spec.BASE_TARGET, "MAE").when(kind == spec.CEILING, "OCE").when(kind == spec.FLOOR, "OFE").otherwise("ORP")
    return _main_metric(names).join(spread, "model_id").select("model_id", "model_type", metric.alias("metric"), "value", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"), "best_share")
