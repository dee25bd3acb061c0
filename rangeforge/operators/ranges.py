"""Pairing floors with ceilings into ranges, picking the best network bounds, and the leaderboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.functions.columns import clip_bound
from rangeforge.operators.bounds import with_global_mae
from rangeforge.spec import CEILING, FLOOR, JOINT_RANGE, KEYS, METRIC_COLUMNS

RANGE_COLUMNS = ("model_id", *KEYS, "predicted_ceiling", "predicted_target", "actual_target", "predicted_floor")
MAX_BEST = 100


def _explode_ranges(points: DataFrame, items: list[tuple[Column, Column, Column]]) -> DataFrame:
    arr = F.array(
        *[F.struct(m.alias("model_id"), c.alias("predicted_ceiling"), f.alias("predicted_floor")) for m, c, f in items]
    )
    return points.select(*KEYS, F.col("t").alias("predicted_target"), F.col("y").alias("actual_target"), F.inline(arr)).select(
        *RANGE_COLUMNS
    )


def pair_bounds(points: DataFrame, multipliers=spec.SD_MULTIPLIERS, mae: float | None = None) -> DataFrame:
    """Like with like: ``jnt_rng_MAE`` (MAE floor and ceiling) and ``jnt_rng_SD_<k>`` (the
    same multiple on both sides). Both bounds come from the same point row, so pairing is a
    projection and a generator, not a join."""
    p = with_global_mae(points, mae)
    t, offset, spread = F.col("t"), F.col("mae"), F.col("spread")
    items = [(F.lit("jnt_rng_MAE"), clip_bound(t + offset), clip_bound(t - offset))]
    for k in multipliers:
        kk = F.lit(float(k))
        items.append((F.lit(f"jnt_rng_SD_{k}"), clip_bound(t + kk * spread), clip_bound(t - kk * spread)))
    return _explode_ranges(p, items)


def best_bounds(metrics: DataFrame, k: int = 5, tag: str = spec.NETWORK_TAG) -> DataFrame:
    """Among models whose id contains ``tag``, the ``k`` ceilings with the lowest OCE and the
    ``k`` floors with the lowest OFE (ties by model id; infinity after every number)."""
    cand = metrics.where(F.col("model_id").contains(tag)).select(
        F.when(F.col("model_id").startswith(spec.CEILING_PREFIX), F.lit(CEILING)).otherwise(F.lit(FLOOR)).alias("model_type"),
        "model_id",
        F.when(F.col("model_id").startswith(spec.CEILING_PREFIX), F.col("OCE")).otherwise(F.col("OFE")).alias("error"),
    )
    w = Window.partitionBy("model_type").orderBy(F.col("error").asc_nulls_last(), F.col("model_id"))
    return (
        cand.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("model_type", "rank", "model_id", "error")
    )


def cross_range_id(i: int, j: int) -> str:
    return f"{spec.RANGE_PREFIX}cstm_F{i}_C{j}"


def cross_best_bounds(points: DataFrame, network_bounds: DataFrame, best: DataFrame) -> DataFrame:
    """Every best floor (rank i) with every best ceiling (rank j): ``jnt_rng_cstm_F<i>_C<j>``,
    one row per range and point row; a bound missing on a row is 0.

    The chosen networks' rows are pivoted to one row per key (a ``groupBy`` on the
    row keys that also collapses copies), joined to the point rows on the same keys,
    and expanded to at most k x k ranges per row by a generator.
    """
    chosen = best.collect()
    if len(chosen) > MAX_BEST:
        raise ValueError("too many best bounds to pair")
    ceil_ranks = sorted(r["rank"] for r in chosen if r["model_type"] == CEILING)
    floor_ranks = sorted(r["rank"] for r in chosen if r["model_type"] == FLOOR)
    picked = network_bounds.join(F.broadcast(best.select("model_id", "model_type", "rank")), ["model_id", "model_type"])
    aggs = [
        F.max(F.when((F.col("model_type") == CEILING) & (F.col("rank") == j), F.col("predicted"))).alias(f"_c{j}") for j in ceil_ranks
    ]
    aggs += [
        F.max(F.when((F.col("model_type") == FLOOR) & (F.col("rank") == i), F.col("predicted"))).alias(f"_f{i}") for i in floor_ranks
    ]
    if not aggs:
        return points.sparkSession.createDataFrame([], _range_schema())
    wide = picked.groupBy(*KEYS).agg(*aggs)
    joined = points.join(wide, list(KEYS), "left")
    items = [
        (F.lit(cross_range_id(i, j)), F.coalesce(F.col(f"_c{j}"), F.lit(0.0)), F.coalesce(F.col(f"_f{i}"), F.lit(0.0)))
        for i in floor_ranks
        for j in ceil_ranks
    ]
    return _explode_ranges(joined, items)


def _range_schema() -> str:
    return "model_id string, sub_ID bigint, d0_date date, predicted_ceiling double, predicted_target double, actual_target double, predicted_floor double"


def cross_range_labels(best: DataFrame, catalog: DataFrame) -> DataFrame:
    """``model_id, model_type, model_parameters_description`` of the cross ranges:
    'C: <ceiling description>, F: <floor description>'. Built on the driver from the
    best lists (at most k per side)."""
    desc = catalog.select("model_id", "model_parameters_description")
    chosen = best.join(desc, "model_id", "left").collect()
    if len(chosen) > MAX_BEST:
        raise ValueError("too many best bounds to pair")
    ceilings = sorted((r["rank"], r["model_parameters_description"] or "") for r in chosen if r["model_type"] == CEILING)
    floors = sorted((r["rank"], r["model_parameters_description"] or "") for r in chosen if r["model_type"] == FLOOR)
    rows = [(cross_range_id(i, j), JOINT_RANGE, f"C: {cd}, F: {fd}") for i, fd in floors for j, cd in ceilings]
    return catalog.sparkSession.createDataFrame(rows, "model_id string, model_type string, model_parameters_description string")


def leaderboard(metric_rows: list[DataFrame], labels: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Stack metric rows of every model into one table and rank them.

    ``labels`` gives ``model_id, model_type, model_parameters_description``. Metrics not
    applying to a model are null. ``rank`` orders rows by ORP descending, then OFE and OCE
    ascending (nulls last in each, infinity largest), then model id; it restarts per ``group``.
    The table holds one row per model, so the final ordering window is small.
    """
    stacked = None
    for m in metric_rows:
        cols = [*group, "model_id", *[F.col(c).cast("double").alias(c) if c in m.columns else F.lit(None).cast("double").alias(c) for c in METRIC_COLUMNS]]
        part = m.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    lab = labels.select(*group, "model_id", "model_type", "model_parameters_description")
    joined = stacked.join(lab, [*group, "model_id"], "left")
    order = Window.partitionBy(*group).orderBy(
        F.col("ORP").desc_nulls_last(), F.col("OFE").asc_nulls_last(), F.col("OCE").asc_nulls_last(), F.col("model_id")
    ) if group else Window.orderBy(
        F.col("ORP").desc_nulls_last(), F.col("OFE").asc_nulls_last(), F.col("OCE").asc_nulls_last(), F.col("model_id")
    )
    return joined.select(
        *group, "model_id", "model_type", "model_parameters_description", *METRIC_COLUMNS, F.row_number().over(order).cast("int").alias("rank")
    )
