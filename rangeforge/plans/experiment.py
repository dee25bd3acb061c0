"""Composed job: stored panel -> model table -> forest, networks, bounds -> ranked leaderboard.

Every stage writes its result to the run folder before the next reads it, so
the long lineage (panel windows, split, forest, network rounds) is cut at each
step and an executor lost late in the run does not recompute the early stages.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.functions.columns import clip_bound, named
from rangeforge.operators import bounds as B
from rangeforge.operators import network as N
from rangeforge.operators import prepare as P
from rangeforge.operators import metrics as M
from rangeforge.operators import ranges as R
from rangeforge.operators.forest import fit_forest, predict
from rangeforge.plans import leaderboard as LB
from rangeforge.plans.prepare import prepare_model_table, split_rows
from rangeforge.session import cut_lineage, side_by_side
from rangeforge.sources import sinks
from rangeforge.spec import KEYS, TaskPreset


@dataclass(frozen=True)
class ExperimentConfig:
    seed: int = spec.DEFAULT_SEED
    num_trees: int = 300
    max_depth: int = 12
    max_bins: int = 64
    train: N.TrainConfig = field(default_factory=N.TrainConfig)
    partitions: int | None = None
    best_k: int = 5


def write_model_table(panel: DataFrame, preset: TaskPreset, path: str, seed: int, split_table: DataFrame | None = None) -> DataFrame:
    """Write the task's model table (partitioned by split) and read it back. ``split_table``
    is a stored panel already filled, filtered and split (shared by all tasks of a run)."""
    if split_table is None:
        table = prepare_model_table(panel, preset, seed)
    else:
        table = P.select_task(split_table, preset, extra=("split",))
    table.write.mode("errorifexists").partitionBy("split").parquet(path)
    return panel.sparkSession.read.parquet(path).select(*[named(c) for c in table.columns])


def write_split_table(panel: DataFrame, presets: list[TaskPreset], path: str, seed: int) -> DataFrame:
    """Kept rows with their split and every column any of ``presets`` reads, written once
    so several tasks share one null policy and one split."""
    rows = split_rows(panel, seed)
    cols = {"split", *spec.KEYS}
    for p in presets:
        cols |= set(P.task_inputs(rows.columns, p)) | {p.target, p.spread, p.naive_mean, p.naive_persistence}
    rows.select(*[named(c) for c in rows.columns if c in cols]).write.mode("errorifexists").partitionBy("split").parquet(path)
    return panel.sparkSession.read.parquet(path)


def require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"{what} is empty; there are too few workers to split")


def network_predictions(valid: DataFrame, weights) -> DataFrame:
    """Scored validation rows of fitted networks in the long bound layout (clipped);
    ``weights`` are rows in the network-weights layout."""
    scored = N.score_networks(valid, weights, carry=("label",))
    side = F.when(F.col("model_id").startswith(spec.CEILING_PREFIX), F.lit(spec.CEILING)).otherwise(F.lit(spec.FLOOR))
    return scored.select(
        "model_id", side.alias("model_type"), *KEYS, clip_bound(F.col("value")).alias("predicted"), F.col("label").alias("actual")
    )


@dataclass(frozen=True)
class FittedModels:
    """The forest and the networks of one run, ready for rows of any split."""

    inputs: list[str]
    spread: str
    forest: tuple
    networks: list


def fit_models(table: DataFrame, preset: TaskPreset, run_dir: str, cfg: ExperimentConfig) -> FittedModels:
    """Fit the forest and all 40 networks on the train rows; the weights are stored under ``run_dir``."""
    inputs = P.task_inputs(table.columns, preset)
    train = table.where(F.col("split") == "train")
    forest, weights = side_by_side(
        table.sparkSession,
        [
            lambda: fit_forest(train, inputs, cfg.seed, cfg.num_trees, cfg.max_depth, cfg.max_bins),
            lambda: N.train_networks(train, inputs, N.network_specs(), preset.task_id, cfg.train, cfg.partitions),
        ],
    )
    weights.write.mode("errorifexists").parquet(f"{run_dir}/network_weights")
    return FittedModels(inputs, preset.spread, forest, table.sparkSession.read.parquet(f"{run_dir}/network_weights").collect())


def apply_models(fitted: FittedModels, rows: DataFrame) -> LB.BoundSet:
    """Point forecasts and network bounds of ``rows``."""
    point = predict(fitted.forest, rows, fitted.inputs)
    spread = rows.select(*KEYS, F.col(fitted.spread).cast("double").alias("spread"))
    points = point.join(spread, list(KEYS)).select(*KEYS, F.col("value").alias("t"), F.col("actual").alias("y"), "spread")
    networks = network_predictions(rows, fitted.networks)
    return LB.BoundSet(*side_by_side(rows.sparkSession, [lambda: cut_lineage(points), lambda: cut_lineage(networks)]))


def base_predictions(bs: LB.BoundSet, mae: float | None = None) -> DataFrame:
    """Every base model's predictions with the actuals: the forest, its 20 bounds and the networks."""
    return B.point_as_bound_rows(bs.points, spec.POINT_MODEL).unionByName(B.derived_bounds(bs.points, mae=mae)).unionByName(bs.networks)


def run_experiment(
    panel: DataFrame,
    preset: TaskPreset,
    catalog: DataFrame,
    run_dir: str,
    cfg: ExperimentConfig = ExperimentConfig(),
    split_table: DataFrame | None = None,
) -> DataFrame:
    """The full run of one task: 96 ranked models. Writes under ``run_dir``: the model
    table, the fitted network weights, every base model's validation predictions (one
    folder per model type) and the leaderboard as one CSV file."""
    spark = panel.sparkSession
    table = write_model_table(panel, preset, f"{run_dir}/model_table", cfg.seed, split_table)
    valid = table.where(F.col("split") == "validation")
    require_rows(valid, "the validation split")
    bs = apply_models(fit_models(table, preset, run_dir, cfg), valid)
    _, board = side_by_side(
        spark,
        [
            lambda: sinks.save_predictions(base_predictions(bs), f"{run_dir}/predictions"),
            lambda: cut_lineage(LB.build_leaderboard(bs, catalog, k=cfg.best_k)),
        ],
    )
    sinks.export_csv(board, f"{run_dir}/leaderboard.csv", order_by=["rank"])
    return board


def run_all_presets(panel: DataFrame, presets: list[TaskPreset], catalog: DataFrame, run_dir: str, cfg: ExperimentConfig = ExperimentConfig()) -> DataFrame:
    """``run_experiment`` for every preset on one shared split; leaderboards stacked with
    ``task_id`` in front, ranks per task."""
    ordered = sorted(presets, key=lambda p: p.task_id)
    shared = write_split_table(panel, ordered, f"{run_dir}/split_rows", cfg.seed)

    def ranked(preset: TaskPreset) -> DataFrame:
        b = run_experiment(panel, preset, catalog, f"{run_dir}/{preset.task_id}", cfg, split_table=shared)
        return b.select(F.lit(preset.task_id).alias("task_id"), *b.columns)

    boards = side_by_side(panel.sparkSession, [partial(ranked, preset) for preset in ordered])
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


def holdout_range_check(panel: DataFrame, preset: TaskPreset, run_dir: str, cfg: ExperimentConfig = ExperimentConfig()) -> DataFrame:
    """Score the ranges of a run on the test workers, whom neither training nor selection has seen.

    The MAE offset and the best networks come from the validation rows and are applied to
    the test rows unchanged. One row per range with its metrics on both splits, ranked by
    validation quality. The base models' test predictions are stored under ``run_dir``.
    """
    table = write_model_table(panel, preset, f"{run_dir}/model_table", cfg.seed)
    held_out = {split: table.where(F.col("split") == split) for split in ("validation", "test")}
    for split, rows in held_out.items():
        require_rows(rows, f"the {split} split")
    fitted = fit_models(table, preset, run_dir, cfg)
    valid, test = side_by_side(table.sparkSession, [partial(apply_models, fitted, rows) for rows in held_out.values()])
    mae = B.global_mae(valid.points)
    best = cut_lineage(R.best_bounds(M.bound_metrics(LB.all_bounds(valid)), cfg.best_k))
    sinks.save_predictions(base_predictions(test, mae), f"{run_dir}/test_predictions")

    def metrics(bs: LB.BoundSet, split: str) -> DataFrame:
        found = M.range_metrics(LB.all_ranges(bs, best, mae))
        return found.select("model_id", *[F.col(c).alias(f"{split}_{c}") for c in ("rows", "PATOR", "MSADRE", "ORP")])

    both = metrics(valid, "validation").join(metrics(test, "test"), "model_id")
    quality = Window.orderBy(F.col("validation_ORP").desc_nulls_last(), "model_id")
    shown = [f"{split}_{c}" for split in ("validation", "test") for c in ("PATOR", "MSADRE", "ORP")]
    return cut_lineage(both.select("model_id", F.row_number().over(quality).cast("int").alias("validation_rank"), "validation_rows", "test_rows", *shown))
