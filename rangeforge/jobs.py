"""Runnable jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet
tables ``behavior_records``, ``person_days``, ``model_predictions``,
``model_catalog``, ``network_weights`` and ``task_presets``, and returns a
DataFrame. Jobs that write tables write under the session's shared checkpoint
folder (see ``rangeforge.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.functions.columns import named, text_list
from rangeforge.operators import bounds as B
from rangeforge.operators import diagnostics as D
from rangeforge.operators import metrics as M
from rangeforge.operators import prepare as P
from rangeforge.operators import ranges as R
from rangeforge.operators import windows as W
from rangeforge.operators import calibration as CA
from rangeforge.operators import exact_forest as XF
from rangeforge.operators import forest as FO
from rangeforge.operators import losses as LO
from rangeforge.operators import network as N
from rangeforge.operators.encode import encode_record_types as _encode_types
from rangeforge.operators.encode import one_hot_all as one_hot_encode
from rangeforge.operators.rollup import daily_rollup as daily_rollup_of
from rangeforge.operators.rollup import rollup_log_records
from rangeforge.plans import leaderboard as LB
from rangeforge.plans import panel as PN
from rangeforge.plans import panel_store as PS
from rangeforge.plans import experiment as EX
from rangeforge.plans import prepare as PR
from rangeforge.plans import uncertainty as UN
from rangeforge.plans.resumable import resumable_leaderboard
from rangeforge.session import cut_lineage, fresh_work_path
from rangeforge.sources import event_log as EL
from rangeforge.sources import sinks
from rangeforge.sources import tables as TB
from rangeforge.spec import KEYS

TASK = spec.DEFAULT_TASK
SEED = spec.DEFAULT_SEED


# ---------------------------------------------------------------- inputs


def _log(spark: SparkSession, d: str) -> DataFrame:
    return EL.read_event_log(spark, TB.table_path(d, "behavior_records"))


def _rollup(spark: SparkSession, d: str) -> DataFrame:
    """The daily rollup of the usable records of the stored log."""
    log = _log(spark, d)
    typed = EL.typed_records(log)
    return rollup_log_records(typed.where(F.col("quarantine_reason").isNull()), at_most=log.count())


def _panel(spark: SparkSession, d: str) -> DataFrame:
    return TB.load_panel(spark, TB.table_path(d, "person_days"))


def _raw_panel(spark: SparkSession, d: str) -> DataFrame:
    return TB.read_table(spark, d, "person_days")


def _predictions(spark: SparkSession, d: str) -> DataFrame:
    return TB.read_table(spark, d, "model_predictions")


def _catalog(spark: SparkSession, d: str) -> DataFrame:
    return TB.load_model_catalog(spark, TB.table_path(d, "model_catalog"))


def _preset(spark: SparkSession, d: str, task_id: str = TASK) -> spec.TaskPreset:
    return TB.load_task_preset(spark, TB.table_path(d, "task_presets"), task_id)


def _presets(spark: SparkSession, d: str) -> list[spec.TaskPreset]:
    return list(TB.load_task_presets(spark, TB.table_path(d, "task_presets")).values())


def _store(spark: SparkSession, d: str, task_id: str = TASK) -> LB.BoundSet:
    return LB.store_bound_set(_predictions(spark, d), _raw_panel(spark, d), task_id)


def _store_points(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    """The stored point forecast alone, for bounds that are derived from it."""
    return cut_lineage(B.point_rows_from_store(_predictions(spark, d), _raw_panel(spark, d), task_id))


# ---------------------------------------------------------------- log and panel


def normalize_events(spark: SparkSession, d: str) -> DataFrame:
    return EL.normalize_events(_log(spark, d))


def encode_record_types(spark: SparkSession, d: str) -> DataFrame:
    log = _log(spark, d).select("seq", "record_comptype")
    return _encode_types(log, "record_comptype")


def ingest_event_log(spark: SparkSession, d: str) -> DataFrame:
    return record_table(spark, _log(spark, d))


def record_table(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Validate a log, write the typed record table and its quarantine, return the table."""
    good, bad = EL.ingest_event_log(log)
    root = fresh_work_path(spark, "ingest_event_log")
    EL.write_record_tables(good, bad, f"{root}/records", f"{root}/quarantine")
    return EL.read_record_table(spark, f"{root}/records")


def event_log_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return D.event_log_quality_report(_log(spark, d))


def daily_rollup(spark: SparkSession, d: str) -> DataFrame:
    return _rollup(spark, d)


def calendar_parts(spark: SparkSession, d: str) -> DataFrame:
    return W.calendar_parts(_rollup(spark, d), keep=list(KEYS))


def calendar_lags(spark: SparkSession, d: str) -> DataFrame:
    return W.calendar_lags(_rollup(spark, d), keep=list(KEYS))


def trailing_window_7(spark: SparkSession, d: str) -> DataFrame:
    return W.trailing_window(_rollup(spark, d), 7, keep=list(KEYS))


def trailing_window_30(spark: SparkSession, d: str) -> DataFrame:
    return W.trailing_window(_rollup(spark, d), 30, keep=list(KEYS))


def career_stats(spark: SparkSession, d: str) -> DataFrame:
    return W.career_stats(_rollup(spark, d), keep=list(KEYS))


def career_rates(spark: SparkSession, d: str) -> DataFrame:
    return W.career_rates(_rollup(spark, d), keep=list(KEYS))


def next_day_targets(spark: SparkSession, d: str) -> DataFrame:
    return W.next_day_targets(_rollup(spark, d), keep=list(KEYS))


def forward_window_7(spark: SparkSession, d: str) -> DataFrame:
    return W.forward_window(_rollup(spark, d), 7, keep=list(KEYS))


def forward_window_30(spark: SparkSession, d: str) -> DataFrame:
    return W.forward_window(_rollup(spark, d), 30, keep=list(KEYS))


def build_task_panel(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    preset = _preset(spark, d, task_id)
    return P.select_task(PN.build_panel(_rollup(spark, d), rolled=True, attributes=PN.task_attributes(preset)), preset)


def career_band_check(spark: SparkSession, d: str, seed: int = SEED) -> DataFrame:
    """Career mean +/- one career SD as a range for each unseen worker's next-30-day mean efficacy."""
    panel = PN.build_panel(_rollup(spark, d), rolled=True, with_dummies=False)
    columns = [*KEYS, "career_eff_rec_mean", "career_eff_rec_sd", "nxt_30_d_eff_rec_mean"]
    rows = PR.split_rows(panel, seed, materialize=True, columns=columns).where(F.col("split") == "validation")
    points = B.point_rows_from_table(rows, "career_eff_rec_mean", label_col="nxt_30_d_eff_rec_mean")
    return band_summary(points, "jnt_rng_SD_1.0")


def band_summary(points: DataFrame, range_id: str) -> DataFrame:
    """Workers, rows, MAE and the range metrics of one spread range over ``points``;
    fails clearly when there are no rows."""

    points = cut_lineage(points)
    if points.limit(1).count() == 0:
        raise ValueError("the validation split is empty; there are too few workers to split")
    rng = R.pair_bounds(points).where(F.col("model_id") == range_id)
    rm = M.range_metrics(rng).select("PATOR", "MSADRE", "ORP").first()
    head = points.agg(
        F.count_distinct("sub_ID").alias("workers"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("y") - F.col("t"))).alias("MAE"),
    ).first()
    return points.sparkSession.createDataFrame(
        [(head["workers"], head["rows"], head["MAE"], rm["PATOR"], rm["MSADRE"], rm["ORP"])],
        "workers bigint, rows bigint, MAE double, PATOR double, MSADRE double, ORP double",
    )


# ---------------------------------------------------------------- stored panel


def fill_sentinel(spark: SparkSession, d: str) -> DataFrame:
    return P.fill_sentinel(_panel(spark, d)).select(*KEYS, *spec.sentinel_columns())


def drop_incomplete(spark: SparkSession, d: str, mode: str = "strict", task_id: str = TASK) -> DataFrame:
    preset = _preset(spark, d, task_id) if mode == "task" else None
    return P.drop_incomplete(_panel(spark, d), P.null_policy_columns(mode, preset)).select(*KEYS)


def select_task(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return P.select_task(_panel(spark, d), _preset(spark, d, task_id))


def column_helpers(spark: SparkSession, d: str) -> DataFrame:
    rows = P.filter_equals(_raw_panel(spark, d), "d0_weekday_num", 0)
    keep = ["sub_ID", "d0_date", "d0_eff_rec_val", "sub_sex_M"]
    return P.drop_columns(P.keep_columns(rows, keep + ["d0_weekday_num"]), ["d0_weekday_num"])


def sort_descending(spark: SparkSession, d: str) -> DataFrame:
    rows = _panel(spark, d).select(*KEYS, "career_eff_rec_mean")
    return P.sort_descending(rows, "career_eff_rec_mean").select("position", *KEYS, "career_eff_rec_mean")


def split_by_entity(spark: SparkSession, d: str, seed: int = SEED) -> DataFrame:
    return P.split_by_entity(PR.kept_rows(_raw_panel(spark, d)), seed)


def prepare_model_table(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    """Write the model table of a task to the work folder and return it."""
    table = PR.prepare_model_table(_raw_panel(spark, d), _preset(spark, d, task_id), seed)
    path = fresh_work_path(spark, "prepare_model_table")
    table.write.mode("errorifexists").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*[named(c) for c in table.columns])


def split_summary(spark: SparkSession, d: str, seed: int = SEED) -> DataFrame:
    return P.split_summary(PR.split_rows(_raw_panel(spark, d), seed))


def standardize(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    preset = _preset(spark, d, task_id)
    table = PR.prepare_model_table(_raw_panel(spark, d), preset, seed)
    inputs = P.task_inputs(table.columns, preset)
    return P.standardize(table, inputs)


# ---------------------------------------------------------------- stored predictions


def attach_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Stored predictions with the panel's spread and the panel's own target of the task."""
    targets = {p.task_id: p.target for p in _presets(spark, d) if p.task_id in ("eff_7", "eff_30")}
    return B.attach_predictions(_predictions(spark, d), _raw_panel(spark, d), targets)


def naive_forecast(spark: SparkSession, d: str) -> DataFrame:
    return B.naive_forecast(_panel(spark, d), _presets(spark, d))


def naive_baseline_metrics(spark: SparkSession, d: str, seed: int = SEED) -> DataFrame:
    rows = PR.split_rows(_raw_panel(spark, d), seed).where(F.col("split") == "validation")
    preds = B.naive_forecast(rows, _presets(spark, d))
    return M.point_metrics(preds, group=("task_id", "model_id"), pred="value", actual="actual")


def _bound_rows(bounds: DataFrame) -> DataFrame:
    return bounds.select("model_id", *KEYS, "predicted", "actual")


def mae_ceiling(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return _bound_rows(B.mae_ceiling(_store_points(spark, d, task_id)))


def mae_floor(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return _bound_rows(B.mae_floor(_store_points(spark, d, task_id)))


def sd_ceiling(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return _bound_rows(B.sd_ceiling(_store_points(spark, d, task_id)))


def sd_floor(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return _bound_rows(B.sd_floor(_store_points(spark, d, task_id)))


def point_metrics(spark: SparkSession, d: str) -> DataFrame:
    bt = (
        _predictions(spark, d)
        .where(F.col("model_id") == spec.POINT_MODEL)
        .dropDuplicates(["task_id", *KEYS])
    )
    return M.point_metrics(bt, group=("task_id", "model_id"), pred="value", actual="actual")


def ceiling_metrics(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    bounds = LB.all_bounds(_store(spark, d, task_id))
    return M.ceiling_metrics(bounds.where(F.col("model_type") == spec.CEILING))


def _floor_metrics(spark: SparkSession, d: str, task_id: str, as_coded: bool) -> DataFrame:
    bounds = LB.all_bounds(_store(spark, d, task_id))
    return M.floor_metrics(bounds.where(F.col("model_type") == spec.FLOOR), as_coded=as_coded)


def floor_metrics(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return _floor_metrics(spark, d, task_id, False)


def floor_metrics_as_coded(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return _floor_metrics(spark, d, task_id, True)


def _best(bs: LB.BoundSet, as_coded: bool = False) -> DataFrame:
    return cut_lineage(R.best_bounds(M.bound_metrics(LB.all_bounds(bs), as_coded=as_coded)))


def best_bounds(spark: SparkSession, d: str, task_id: str = TASK, as_coded: bool = False) -> DataFrame:
    return _best(_store(spark, d, task_id), as_coded)


def pair_bounds(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return R.pair_bounds(_store_points(spark, d, task_id))


def cross_best_bounds(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    bs = _store(spark, d, task_id)
    return R.cross_best_bounds(bs.points, bs.networks, _best(bs))


def _range_metrics(spark: SparkSession, d: str, task_id: str, as_coded: bool) -> DataFrame:
    bs = _store(spark, d, task_id)
    return M.range_metrics(LB.all_ranges(bs, _best(bs, as_coded)), as_coded=as_coded)


def range_metrics(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return _range_metrics(spark, d, task_id, False)


def range_metrics_as_coded(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return _range_metrics(spark, d, task_id, True)


def leaderboard_from_store(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return LB.build_leaderboard(_store(spark, d, task_id), _catalog(spark, d))


def leaderboard(spark: SparkSession, d: str, seed: int = SEED) -> DataFrame:
    """Deterministic models on the stored panel: naive-mean point forecast, MAE and SD bounds, their ranges."""
    table = PR.prepare_model_table(_raw_panel(spark, d), _preset(spark, d, "eff_30"), seed)
    rows = table.where(F.col("split") == "validation")
    points = B.point_rows_from_table(rows, "career_eff_rec_mean")

    bs = LB.BoundSet(cut_lineage(points), None, point_model="naive_mean")
    return LB.build_leaderboard(bs, _catalog(spark, d), point_label=(spec.BASE_TARGET, "career mean efficacy"))


def point_diagnostics(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    bt = _predictions(spark, d).where((F.col("task_id") == task_id) & (F.col("model_id") == spec.POINT_MODEL))
    points = bt.select(*KEYS, F.col("value").alias("t"), F.col("actual").alias("y")).dropDuplicates(list(KEYS))
    return D.point_diagnostics(points)


def bound_diagnostics(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return D.bound_diagnostics(LB.all_bounds(_store(spark, d, task_id)))


def range_profile(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    bs = _store(spark, d, task_id)
    return D.range_profile(LB.all_ranges(bs, _best(bs)))


def deviation_extents(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    bs = _store(spark, d, task_id)
    ceilings = LB.all_bounds(bs).where(F.col("model_type") == spec.CEILING)
    return D.deviation_extents(bs.points, ceilings)


def coverage_by_multiplier(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    rng = R.pair_bounds(_store_points(spark, d, task_id)).where(F.col("model_id").startswith("jnt_rng_SD_"))
    return D.coverage_by_multiplier(rng)


# ---------------------------------------------------------------- losses and networks


def score_losses(spark: SparkSession, d: str) -> DataFrame:
    return LO.score_losses(_predictions(spark, d).dropDuplicates(["model_id", "task_id", *KEYS]))


def _weights(spark: SparkSession, d: str, task_id: str):
    return TB.load_network_weights(spark, TB.table_path(d, "network_weights"), task_id)


def score_networks(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    return N.score_networks(_panel(spark, d), _weights(spark, d, task_id))


def _bound_sweep_metrics(bounds: DataFrame) -> DataFrame:
    cols = ["model_id", "rows", "PATGTC", "AMORPDAC", "AMIRPDBC", "OCE", "PATLTF", "AMORPDBF", "AMIRPDAF", "OFE"]
    return M.bound_metrics(bounds).select(*cols)


def fixed_network_bound_metrics(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    """Ceiling and floor metrics of the stored networks of a task on the prepared validation rows."""
    table = PR.prepare_model_table(_raw_panel(spark, d), _preset(spark, d, task_id), seed)
    valid = table.where(F.col("split") == "validation")
    return _bound_sweep_metrics(EX.network_predictions(valid, _weights(spark, d, task_id)))




def _model_table(spark: SparkSession, d: str, task_id: str, seed: int, job: str):
    preset = _preset(spark, d, task_id)
    root = fresh_work_path(spark, job)
    table = EX.write_model_table(_raw_panel(spark, d), preset, f"{root}/model_table", seed)
    EX.require_rows(table.where(F.col("split") == "validation"), "the validation split")
    return table, P.task_inputs(table.columns, preset), root


def forest_forecast(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED, num_trees: int = 300, max_depth: int = 12) -> DataFrame:
    table, inputs, _ = _model_table(spark, d, task_id, seed, "forest_forecast")
    return FO.forest_forecast(table, inputs, seed, num_trees, max_depth)


def exact_forest_forecast(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED, num_trees: int = 10) -> DataFrame:
    """The point model with exact splits and no depth limit, by fewer trees than ``forest_forecast``."""
    table, inputs, _ = _model_table(spark, d, task_id, seed, "exact_forest_forecast")
    return XF.exact_forest_forecast(table, inputs, seed, num_trees)


def forest_point_metrics(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    preds = forest_forecast(spark, d, task_id, seed)
    return M.point_metrics(preds, group=(), pred="value", actual="actual").select(
        F.lit(task_id).alias("task_id"), "rows", "MAE", "MSE"
    )


def _train(spark: SparkSession, d: str, sides, job: str, task_id: str = TASK, seed: int = SEED):
    table, inputs, root = _model_table(spark, d, task_id, seed, job)
    cfg = N.TrainConfig(seed=seed)
    weights = N.train_networks(table.where(F.col("split") == "train"), inputs, N.network_specs(sides), task_id, cfg)
    weights.write.mode("errorifexists").parquet(f"{root}/network_weights")
    weights = spark.read.parquet(f"{root}/network_weights")
    valid = table.where(F.col("split") == "validation")
    preds = EX.network_predictions(valid, weights.collect())
    preds.write.mode("errorifexists").partitionBy("model_type").parquet(f"{root}/predictions")
    return spark.read.parquet(f"{root}/predictions").select("model_id", "model_type", *KEYS, "predicted", "actual")


def network_ceiling(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    preds = _train(spark, d, ("ceiling",), "network_ceiling", task_id, seed)
    return preds.select("model_id", *KEYS, F.col("predicted").alias("value"), "actual")


def network_floor(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    preds = _train(spark, d, ("floor",), "network_floor", task_id, seed)
    return preds.select("model_id", *KEYS, F.col("predicted").alias("value"), "actual")


def network_bound_sweep(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    return _bound_sweep_metrics(_train(spark, d, ("ceiling", "floor"), "network_bound_sweep", task_id, seed))


def sex_effect_audit(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    """How far each stored network's bound moves when only the worker's sex changes, and how
    often the bound fails men and women. Every network scores each validation row as it
    is, as a man's and as a woman's; rows of unknown sex count in the effects only."""
    table = PR.prepare_model_table(_raw_panel(spark, d), _preset(spark, d, task_id), seed)
    valid = table.where(F.col("split") == "validation").withColumn("male", F.col("sub_sex_M"))
    scored = N.score_networks(valid, _weights(spark, d, task_id), carry=("label", "male"), variants={"as_male": {"sub_sex_M": 1.0}, "as_female": {"sub_sex_M": 0.0}})
    effect = F.col("as_male") - F.col("as_female")
    above, below = F.col("label") > F.col("value"), F.col("label") < F.col("value")
    violated = F.when(F.col("model_id").startswith(spec.CEILING_PREFIX), above).otherwise(below).cast("double")
    return scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(effect).alias("mean_effect"),
        F.max(F.abs(effect)).alias("max_abs_effect"),
        F.avg(F.when(F.col("male") == 1, violated)).alias("violated_male"),
        F.avg(F.when(F.col("male") == 0, violated)).alias("violated_female"),
    )


def forecast_workers(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    """Each worker's likely range from their latest panel day, by the two stored networks
    whose range had the best quality (ORP) in validation. Without all inputs there is no
    forecast, and both bounds are null."""
    bs = _store(spark, d, task_id)
    best = _best(bs)
    quality = M.range_metrics(R.cross_best_bounds(bs.points, bs.networks, best))
    chosen = quality.orderBy(F.col("ORP").desc_nulls_last(), "model_id").first()["model_id"]
    ranked = best.collect()
    ceilings = {b["rank"]: b["model_id"] for b in ranked if b["model_type"] == spec.CEILING}
    floors = {b["rank"]: b["model_id"] for b in ranked if b["model_type"] == spec.FLOOR}
    ceiling, floor = {R.cross_range_id(i, j): (c, f) for i, f in floors.items() for j, c in ceilings.items()}[chosen]
    networks = [w for w in _weights(spark, d, task_id) if w["model_id"] in (ceiling, floor)]
    inputs = sorted({name for w in networks for name in w["input_names"]})
    panel = _raw_panel(spark, d)
    latest = panel.groupBy("sub_ID").agg(F.max_by(F.struct("d0_date", *inputs), "d0_date").alias("row")).select("sub_ID", "row.*")
    rows = P.fill_sentinel(latest)
    rows = rows.withColumn("complete", P.complete_rows(rows, inputs).cast("double"))
    scored = N.score_networks(rows, networks, carry=("complete",))
    value = F.when(F.col("complete") == 1, F.col("value"))
    return scored.groupBy(*KEYS).agg(
        F.lit(chosen).alias("model_id"),
        F.lit(ceiling).alias("ceiling_model"),
        F.lit(floor).alias("floor_model"),
        F.max(F.when(F.col("model_id") == ceiling, value)).alias("predicted_ceiling"),
        F.max(F.when(F.col("model_id") == floor, value)).alias("predicted_floor"),
    )


# ---------------------------------------------------------------- experiments and sinks


def run_experiment(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    return EX.run_experiment(_raw_panel(spark, d), _preset(spark, d, task_id), _catalog(spark, d), fresh_work_path(spark, "run_experiment"), EX.ExperimentConfig(seed=seed))


def holdout_range_check(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    """Whether the ranges chosen in validation keep their quality on the test workers."""
    return EX.holdout_range_check(_raw_panel(spark, d), _preset(spark, d, task_id), fresh_work_path(spark, "holdout_range_check"), EX.ExperimentConfig(seed=seed))


def run_all_presets(spark: SparkSession, d: str, seed: int = SEED) -> DataFrame:
    root = fresh_work_path(spark, "run_all_presets")
    return EX.run_all_presets(_raw_panel(spark, d), _presets(spark, d), _catalog(spark, d), root, EX.ExperimentConfig(seed=seed))


def run_from_event_log(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    """The upload path: validate the log, build and store the panel, run the experiment on it."""
    root = fresh_work_path(spark, "run_from_event_log")
    good, bad = EL.ingest_event_log(_log(spark, d))
    EL.write_record_tables(good, bad, f"{root}/records", f"{root}/quarantine")
    stored = PS.write_panel_store(daily_rollup_of(EL.read_record_table(spark, f"{root}/records")), f"{root}/panel")
    return EX.run_experiment(stored, _preset(spark, d, task_id), _catalog(spark, d), f"{root}/experiment", EX.ExperimentConfig(seed=seed))


def save_predictions(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    """Store BT (unclipped), the clipped networks and the 20 derived bounds, one folder per model type."""
    bs = _store(spark, d, task_id)
    base = B.point_as_bound_rows(bs.points, spec.POINT_MODEL).unionByName(B.derived_bounds(bs.points)).unionByName(bs.networks)
    path = fresh_work_path(spark, "save_predictions")
    sinks.save_predictions(base, path)
    return sinks.load_predictions(spark, path)


LEADERBOARD_SCHEMA = (
    "model_id string, model_type string, model_parameters_description string, "
    + ", ".join(f"{m} double" for m in spec.METRIC_COLUMNS)
    + ", rank int"
)


def export_leaderboard_csv(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    board = cut_lineage(leaderboard_from_store(spark, d, task_id))
    path = sinks.export_csv(board, fresh_work_path(spark, "export_leaderboard_csv") + ".csv", order_by=["rank"])
    return sinks.read_csv(spark, path, LEADERBOARD_SCHEMA)


def resume_leaderboard(spark: SparkSession, d: str, task_id: str = TASK, stop_after: int | None = None, run_dir: str | None = None) -> DataFrame:
    """The store-based leaderboard, resumable: finished models are recorded under a run
    folder named for the inputs, and a restart computes only the missing ones."""

    inputs = [TB.table_path(d, n) for n in ("model_predictions", "person_days", "model_catalog")]
    return resumable_leaderboard(spark, lambda: _store(spark, d, task_id), _catalog(spark, d), inputs, task_id, stop_after=stop_after, run_dir=run_dir)


PANEL_REPORT = (
    "sub_ID d0_date sub_colls_same_sex_prtn sup_ID d0_rec_comptype d0_eff_rec_val rcomp_Presence d0_day_of_month_num d0_month_of_year_num "
    "dm1_eff_rec_val dm4_eff_rec_val dm1_presence_yn dm3_ideas_rec_num prev_7_d_eff_rec_mean prev_7_d_eff_rec_sd prev_7_d_absences_num "
    "prev_30_d_eff_rec_mean prev_30_d_eff_rec_sd prev_30_d_ideas_rec_num career_eff_rec_mean career_eff_rec_sd career_absences_per_cal_d "
    "career_feats_rec_per_cal_d career_teamworks_rec_per_d_pres dp1_presence_yn dp1_eff_rec_val nxt_7_d_teamworks_rec_num nxt_7_d_eff_rec_mean "
    "nxt_30_d_resignation_yn nxt_30_d_teamworks_rec_num nxt_30_d_eff_rec_mean nxt_30_d_eff_rec_sd"
).split()


def build_panel(spark: SparkSession, d: str) -> DataFrame:
    """Build the full panel from the log, store it, and return a selection of its columns."""
    return PS.write_panel_store(_rollup(spark, d), fresh_work_path(spark, "panel")).select(*PANEL_REPORT)


def refresh_panel(spark: SparkSession, d: str, cutoff: str = "2021-12-01 00:00:00") -> DataFrame:
    """Store the panel of the records that had arrived before ``cutoff``, then merge all later
    ones into it, and return a selection of the refreshed panel's columns."""
    typed = EL.typed_records(_log(spark, d)).where(F.col("quarantine_reason").isNull())
    known = F.coalesce(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    root = fresh_work_path(spark, "refresh_panel")
    PS.write_panel_store(rollup_log_records(typed.where(known)), f"{root}/before")
    return PS.refresh_panel(spark, f"{root}/before", typed, typed.where(~known), f"{root}/after").select(*PANEL_REPORT)


def export_panel_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write the whole stored panel as a folder of CSV files and read it back."""
    panel = _raw_panel(spark, d)
    path = sinks.export_csv_folder(panel, fresh_work_path(spark, "panel-csv"))
    left_out = ("prev_7_d_eff_rec_sd", "nxt_7_d_eff_rec_mean")
    columns = [c for c in PANEL_REPORT if c not in left_out]
    at = columns.index("d0_day_of_month_num")
    return sinks.read_csv_folder(spark, path, panel.schema).select(*columns[:at], "sub_sex_M", "sup_role_Supervisor", *columns[at:])


def one_hot_all(spark: SparkSession, d: str, column: str = "sub_shift") -> DataFrame:
    """Flags of every value of a text column of the log, one row per record and flag."""
    flagged = one_hot_encode(_log(spark, d).select("seq", column), column)
    flags = flagged.columns[2:]
    # Names may differ only in case, so the flags are read by position.
    places = [f"flag_{i}" for i in range(len(flags))]
    values = F.array(*places).cast("array<int>")
    rows = flagged.toDF("seq", column, *places).select("seq", column, F.posexplode(values).alias("place", "value"))
    return rows.select("seq", column, F.get(text_list(flags), "place").alias("flag"), "value")


def prepare_model_table_task_policy(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    """The model table with every row that has the task's own features and target."""
    preset = _preset(spark, d, task_id)
    kept = PR.kept_rows(_raw_panel(spark, d), "task", preset)
    return P.select_task(P.assign_split(kept, P.split_by_entity(kept, seed)), preset, extra=("split",))


def network_bound_sweep_task(spark: SparkSession, d: str, seed: int = SEED) -> DataFrame:
    """Metrics of the trained networks of both teamwork presets against teamwork counts."""
    parts = []
    for task in ("tmw_7", "tmw_30"):
        found = _bound_sweep_metrics(_train(spark, d, ("ceiling", "floor"), "network_bound_sweep_task", task, seed))
        parts.append(found.select(F.lit(task).alias("task_id"), *[c for c in found.columns if c != "task_id"]))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- further reports

def store_leaderboards_by_task(spark: SparkSession, d: str) -> DataFrame:
    """The 96-model leaderboard of every task that has stored predictions, stacked with
    ``task_id`` in front; ranks restart per task."""
    tasks = [r["task_id"] for r in _predictions(spark, d).select("task_id").distinct().collect()]
    boards = []
    for task in sorted(tasks):
        b = LB.build_leaderboard(_store(spark, d, task), _catalog(spark, d))
        boards.append(b.select(F.lit(task).alias("task_id"), *b.columns))
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


def worker_coverage(spark: SparkSession, d: str, task_id: str = TASK) -> DataFrame:
    """Per worker of the stored validation rows: how often the MAE range and the one-SD
    range around the point forecast contain the actual, and the one-SD range's mean
    width. Low coverage marks workers whose futures the ranges bracket poorly."""
    ranges = R.pair_bounds(_store_points(spark, d, task_id)).where(F.col("model_id").isin("jnt_rng_MAE", "jnt_rng_SD_1.0"))
    y, c, f = F.col("actual_target"), F.col("predicted_ceiling"), F.col("predicted_floor")
    inside = (f <= y) & (y <= c)
    sd = F.col("model_id") == "jnt_rng_SD_1.0"
    mae = F.col("model_id") == "jnt_rng_MAE"
    return ranges.groupBy("sub_ID").agg(
        F.count_if(sd).alias("rows"),
        (F.count_if(sd & inside) / F.count_if(sd)).alias("sd_coverage"),
        (F.count_if(mae & inside) / F.count_if(mae)).alias("mae_coverage"),
        F.avg(F.when(sd, c - f)).alias("mean_sd_width"),
    )


def promised_coverage_ranges(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    """Offsets around the stored forecasts that promise 50% and 90% coverage, checked on other workers."""
    return CA.promised_coverage_ranges(B.stored_forecasts(_predictions(spark, d), task_id), seed=seed)


def leaderboard_uncertainty(spark: SparkSession, d: str, task_id: str = TASK, seed: int = SEED) -> DataFrame:
    """How far each stored model's main metric depends on which workers were validated."""
    return UN.leaderboard_uncertainty(_store(spark, d, task_id), seed=seed)
