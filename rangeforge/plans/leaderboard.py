"""Composed job: point rows + bounds -> metrics -> best network bounds -> ranges -> ranked leaderboard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.operators import bounds as B
from rangeforge.operators import metrics as M
from rangeforge.operators import ranges as R
from rangeforge.session import cut_lineage


@dataclass
class BoundSet:
    """Everything one leaderboard is computed from."""

    points: DataFrame  # sub_ID, d0_date, t, y, spread
    networks: DataFrame | None  # long bound rows of network ceilings and floors, clipped
    point_model: str = spec.POINT_MODEL


def store_bound_set(predictions: DataFrame, panel: DataFrame, task_id: str, materialize: bool = True) -> BoundSet:
    """Point rows and network bounds of one task from stored predictions."""
    points = B.point_rows_from_store(predictions, panel, task_id)
    networks = B.network_bounds_from_store(predictions, task_id)
    if materialize:
        points, networks = cut_lineage(points), cut_lineage(networks)
    return BoundSet(points, networks)


def all_bounds(bs: BoundSet) -> DataFrame:
    """The 20 derived bounds and the stored network bounds in one long table."""
    derived = B.derived_bounds(bs.points)
    return derived if bs.networks is None else derived.unionByName(bs.networks)


def all_ranges(bs: BoundSet, best: DataFrame | None, mae: float | None = None) -> DataFrame:
    """The 10 derived ranges and those of the ``best`` networks; ``mae`` replaces the rows' own error."""
    like = R.pair_bounds(bs.points, mae=mae)
    if bs.networks is None or best is None:
        return like
    return like.unionByName(R.cross_best_bounds(bs.points, bs.networks, best))


def build_leaderboard(bs: BoundSet, catalog: DataFrame, point_label: tuple[str, str] | None = None, as_coded: bool = False, k: int = 5) -> DataFrame:
    """The ranked table of every model: point, 30 ceilings, 30 floors, 35 ranges (fewer
    without networks).

    Bound metrics are computed once for all bounds in one aggregate and materialised
    (one row per model), then used both to pick the best network bounds and in the
    final table, so the k x k cross ranges are built only for the chosen networks.
    """
    bmetrics = cut_lineage(M.bound_metrics(all_bounds(bs), as_coded=as_coded))
    best = None
    if bs.networks is not None:
        best = cut_lineage(R.best_bounds(bmetrics, k))
    rmetrics = M.range_metrics(all_ranges(bs, best), as_coded=as_coded)
    pmetrics = M.point_metrics(B.point_as_bound_rows(bs.points, bs.point_model))
    labels = catalog.select("model_id", "model_type", "model_parameters_description")
    if best is not None:
        labels = labels.unionByName(R.cross_range_labels(best, catalog))
    if point_label is not None:
        spark = catalog.sparkSession
        extra = spark.createDataFrame([(bs.point_model, point_label[0], point_label[1])], "model_id string, model_type string, model_parameters_description string")
        labels = labels.where(F.col("model_id") != bs.point_model).unionByName(extra)
    return R.leaderboard([pmetrics, bmetrics, rmetrics], labels)
