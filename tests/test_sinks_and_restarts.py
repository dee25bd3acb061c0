"""Exports read back exactly; an interrupted leaderboard resumes to the same rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rangeforge import jobs
from rangeforge.plans.resumable import Interrupted
from rangeforge.session import fresh_work_path
from tests.frames import rows_of


def _same(a, b):
    ra, rb = sorted(rows_of(a), key=repr), sorted(rows_of(b), key=repr)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == v or (math.isnan(u) and math.isnan(v))
            else:
                assert u == v


def test_leaderboard_csv_round_trip(spark, sf_small):
    back = jobs.export_leaderboard_csv(spark, sf_small)
    direct = jobs.leaderboard_from_store(spark, sf_small)
    _same(back.collect(), direct.collect())
    assert [r["rank"] for r in back.collect()] == list(range(1, 97))


def test_saved_predictions_read_back_by_model_type(spark, sf_small):
    got = jobs.save_predictions(spark, sf_small)
    kinds = {r["model_type"]: r["n"] for r in got.groupBy("model_type").agg(F.countDistinct("model_id").alias("n")).collect()}
    assert kinds == {"Base Target": 1, "Ceiling": 30, "Floor": 30}
    assert got.where((F.col("model_type") != "Base Target") & (F.col("predicted") < 0)).count() == 0


def test_interrupted_leaderboard_resumes_to_the_same_rows(spark, sf_small):
    run = fresh_work_path(spark, "test_resume")
    with pytest.raises(Interrupted):
        jobs.resume_leaderboard(spark, sf_small, stop_after=2, run_dir=run)
    resumed = jobs.resume_leaderboard(spark, sf_small, run_dir=run)
    again = jobs.resume_leaderboard(spark, sf_small, run_dir=run)
    direct = jobs.leaderboard_from_store(spark, sf_small)
    _same(resumed.collect(), direct.collect())
    _same(again.collect(), direct.collect())
    assert resumed.select("model_id").distinct().count() == 96
