"""Point forecasts and the floors and ceilings built around them.

Shapes used throughout:

* point rows: ``sub_ID, d0_date, t`` (point forecast), ``y`` (actual), ``spread``;
* bound rows (long): ``model_id, model_type, sub_ID, d0_date, predicted, actual``.

Every bound is clipped: null, NaN and negative become 0. The point forecast
itself is never clipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.functions.columns import clip_bound
from rangeforge.spec import CEILING, FLOOR, KEYS, POINT_MODEL, TaskPreset


def stored_forecasts(predictions: DataFrame, task_id: str, point_model: str = POINT_MODEL) -> DataFrame:
    """``sub_ID, d0_date, t, y`` of the stored point model of a task, without copies."""
    return (
        predictions.where((F.col("task_id") == task_id) & (F.col("model_id") == point_model))
        .select(*KEYS, F.col("value").alias("t"), F.col("actual").alias("y"))
        .dropDuplicates(list(KEYS))
    )


def point_rows_from_store(predictions: DataFrame, panel: DataFrame, task_id: str, point_model: str = POINT_MODEL, spread_col: str = "career_eff_rec_sd") -> DataFrame:
    """The stored point model's rows of a task, with the row's spread from the panel.

    Copies in either table collapse on ``(sub_ID, d0_date)``; both sides are then
    hash-partitioned on those keys, so the join adds no further exchange.
    """
    point = stored_forecasts(predictions, task_id, point_model)
    spread = panel.select(*KEYS, F.col(spread_col).alias("spread")).dropDuplicates(list(KEYS))
    return point.join(spread, list(KEYS), "left")


def point_rows_from_table(rows: DataFrame, point_col: str, spread_col: str = "career_eff_rec_sd", label_col: str = "label") -> DataFrame:
    """Point rows where the forecast is a column of the rows themselves (naive baselines)."""
    return rows.select(
        *KEYS,
        F.col(point_col).cast("double").alias("t"),
        F.col(label_col).cast("double").alias("y"),
        F.col(spread_col).cast("double").alias("spread"),
    )


def global_mae(points: DataFrame) -> float | None:
    """Mean |y - t| over all rows (one aggregate; a single number reaches the driver)."""
    return points.agg(F.avg(F.abs(F.col("y") - F.col("t")))).first()[0]


def with_global_mae(points: DataFrame, mae: float | None = None) -> DataFrame:
    """Add ``mae``, the global mean absolute error, as a literal column. Pass the one found
    on other rows to apply it unchanged."""
    return points.withColumn("mae", F.lit(global_mae(points) if mae is None else mae).cast("double"))


def _mae_bounds(t: Column, mae: Column) -> list[tuple[str, str, Column]]:
    return [
        ("clng_MAE", CEILING, clip_bound(t + mae)),
        ("flr_MAE", FLOOR, clip_bound(t - mae)),
    ]


def _sd_bounds(t: Column, spread: Column, multipliers=spec.SD_MULTIPLIERS) -> list[tuple[str, str, Column]]:
    out = []
    for k in multipliers:
        out.append((f"clng_SD_{k}", CEILING, clip_bound(t + F.lit(float(k)) * spread)))
    for k in multipliers:
        out.append((f"flr_SD_{k}", FLOOR, clip_bound(t - F.lit(float(k)) * spread)))
    return out


def _explode(points: DataFrame, items: list[tuple[str, str, Column]]) -> DataFrame:
    arr = F.array(
        *[F.struct(F.lit(m).alias("model_id"), F.lit(kind).alias("model_type"), v.alias("predicted")) for m, kind, v in items]
    )
    return points.select(*KEYS, F.col("y").alias("actual"), F.inline(arr)).select(
        "model_id", "model_type", *KEYS, "predicted", "actual"
    )


def mae_bounds(points: DataFrame) -> DataFrame:
    """``clng_MAE`` = max(0, t + MAE) and ``flr_MAE`` = max(0, t - MAE), one global MAE."""
    p = with_global_mae(points)
    return _explode(p, _mae_bounds(F.col("t"), F.col("mae")))


def sd_bounds(points: DataFrame, multipliers=spec.SD_MULTIPLIERS) -> DataFrame:
    """``clng_SD_<k>`` = max(0, t + k * spread) and ``flr_SD_<k>`` = max(0, t - k * spread)."""
    return _explode(points, _sd_bounds(F.col("t"), F.col("spread"), multipliers))


def derived_bounds(points: DataFrame, multipliers=spec.SD_MULTIPLIERS, mae: float | None = None) -> DataFrame:
    """All 20 MAE and SD bounds in one pass (one generator over each point row)."""
    p = with_global_mae(points, mae)
    items = _mae_bounds(F.col("t"), F.col("mae"))[:1] + _sd_bounds(F.col("t"), F.col("spread"), multipliers)[: len(multipliers)]
    items += _mae_bounds(F.col("t"), F.col("mae"))[1:] + _sd_bounds(F.col("t"), F.col("spread"), multipliers)[len(multipliers):]
    return _explode(p, items)


def network_bounds_from_store(predictions: DataFrame, task_id: str) -> DataFrame:
    """Stored network ceilings and floors of a task, clipped, one row per model and key."""
    return (
        predictions.where((F.col("task_id") == task_id) & F.col("model_id").contains(spec.NETWORK_TAG))
        .select("model_id", "model_type", *KEYS, clip_bound(F.col("value")).alias("predicted"), "actual")
        .dropDuplicates(["model_id", *KEYS])
    )


def point_as_bound_rows(points: DataFrame, model_id: str, model_type: str = spec.BASE_TARGET) -> DataFrame:
    """The point forecast in the long layout (unclipped)."""
    return points.select(
        F.lit(model_id).alias("model_id"), F.lit(model_type).alias("model_type"), *KEYS, F.col("t").alias("predicted"), F.col("y").alias("actual")
    )


def naive_forecast(panel: DataFrame, presets: list[TaskPreset]) -> DataFrame:
    """Persistence and mean baselines: each preset's named feature as the prediction on every row."""
    items = []
    for p in presets:
        for model_id, col in (("naive_persistence", p.naive_persistence), ("naive_mean", p.naive_mean)):
            items.append(
                F.struct(
                    F.lit(p.task_id).alias("task_id"),
                    F.lit(model_id).alias("model_id"),
                    F.col(col).cast("double").alias("value"),
                    F.col(p.target).cast("double").alias("actual"),
                )
            )
    return panel.select(*KEYS, F.inline(F.array(*items))).select("task_id", "model_id", *KEYS, "value", "actual")


def mae_ceiling(points: DataFrame) -> DataFrame:
    """``clng_MAE`` rows: max(0, t + MAE)."""
    return mae_bounds(points).where(F.col("model_id") == "clng_MAE")


def mae_floor(points: DataFrame) -> DataFrame:
    """``flr_MAE`` rows: max(0, t - MAE)."""
    return mae_bounds(points).where(F.col("model_id") == "flr_MAE")


def sd_ceiling(points: DataFrame, multipliers=spec.SD_MULTIPLIERS) -> DataFrame:
    """``clng_SD_<k>`` rows: max(0, t + k * spread)."""
    return sd_bounds(points, multipliers).where(F.col("model_type") == CEILING)


def sd_floor(points: DataFrame, multipliers=spec.SD_MULTIPLIERS) -> DataFrame:
    """``flr_SD_<k>`` rows: max(0, t - k * spread)."""
    return sd_bounds(points, multipliers).where(F.col("model_type") == FLOOR)


def attach_predictions(predictions: DataFrame, panel: DataFrame, targets: dict[str, str], spread_col: str = "career_eff_rec_sd") -> DataFrame:
    """Stored predictions (one row per model, task and key) with the panel row's spread and
    the panel's own target of the task (``targets`` maps task id to target column); both
    null when no panel row matches. Copies on either side collapse on their keys."""
    preds = predictions.dropDuplicates(["model_id", "task_id", *KEYS])
    target_cols = sorted(set(targets.values()))
    side = panel.select(*KEYS, spread_col, *target_cols).dropDuplicates(list(KEYS))
    target = F.lit(None).cast("double")
    for task, col in sorted(targets.items(), reverse=True):
        target = F.when(F.col("task_id") == task, F.col(col).cast("double")).otherwise(target)
    return preds.join(side, list(KEYS), "left").select(
        "model_id", "task_id", *KEYS, "value", "actual", F.col(spread_col).alias("spread"), target.alias("panel_target")
    )
