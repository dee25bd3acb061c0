"""The full run on small tables: 96 models, the leaderboard's laws, and its written outputs."""

from __future__ import annotations

import math
import threading

from pyspark.sql import functions as F

from rangeforge import jobs, spec
from rangeforge.plans import experiment
from rangeforge.plans.experiment import ExperimentConfig, holdout_range_check, run_experiment
from rangeforge.session import fresh_work_path


def test_a_log_with_thousands_of_teams_reaches_the_experiment(spark, sf_small, monkeypatch):
    log = jobs._log(spark, sf_small).withColumn("sub_team", F.concat(F.lit("Team "), (F.col("seq") % 1200).cast("string")))
    monkeypatch.setattr(jobs, "_log", lambda *_: log)
    monkeypatch.setattr(jobs.EX, "run_experiment", lambda panel, *_: panel)
    panel = jobs.run_from_event_log(spark, sf_small)
    assert panel.count() > 1000
    assert "sub_sex_M" in panel.columns and sum(c.startswith("sub_team_Team_") for c in panel.columns) > 1000


def test_forest_and_networks_are_fitted_at_the_same_time(spark, monkeypatch):
    """Each fit waits for the other to begin; one after the other they would wait in vain."""
    both = threading.Barrier(2, timeout=20)
    table = spark.range(4).selectExpr("id AS sub_ID", "'train' AS split", "CAST(id AS double) AS a", "CAST(id AS double) AS label")
    weights = spark.createDataFrame([("clng", 1.0)], "model_id string, b_output double")
    preset = spec.TaskPreset("t", "label", 7, ("a",), (), "a", "a")
    monkeypatch.setattr(experiment, "fit_forest", lambda *_: both.wait() >= 0 and "forest")
    monkeypatch.setattr(experiment.N, "train_networks", lambda *_: both.wait() >= 0 and weights)
    fitted = experiment.fit_models(table, preset, fresh_work_path(spark, "test_fit_models"), ExperimentConfig())
    assert fitted.forest == "forest" and [r["model_id"] for r in fitted.networks] == ["clng"]
