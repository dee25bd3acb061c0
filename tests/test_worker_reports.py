"""Reports on workers from the stored networks, and what derived bounds read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rangeforge import jobs
from rangeforge.operators import bounds as B


def _network(model_id: str, weight_of_sex: float):
    """A made-up network whose output is 1 + weight * sex."""
    hidden1 = [0.0] * 14
    hidden1[0] = weight_of_sex
    hidden2 = [0.0] * 28
    hidden2[0] = 1.0
    return {"model_id": model_id, "input_names": ["sub_sex_M", "x"], "w_hidden1": hidden1, "b_hidden1": [0.0] * 7, "w_hidden2": hidden2, "b_hidden2": [0.0] * 4, "w_output": [1.0, 0.0, 0.0, 0.0], "b_output": 1.0}


def test_every_worker_is_forecast_from_the_latest_day(spark, data_root):
    tables = os.path.join(data_root, "odd")
    latest = spark.read.parquet(f"{tables}/person_days.parquet").groupBy("sub_ID").agg(F.max("d0_date").alias("day"))
    found = jobs.forecast_workers(spark, tables)
    assert {(r["sub_ID"], r["d0_date"]) for r in found.collect()} == {(r["sub_ID"], r["day"]) for r in latest.collect()}


def test_derived_bounds_never_read_network_rows(spark, data_root, monkeypatch):
    def unwanted(*_):
        raise AssertionError("network rows were read")

    monkeypatch.setattr(B, "network_bounds_from_store", unwanted)
    tables = os.path.join(data_root, "odd")
    for job in (jobs.mae_ceiling, jobs.mae_floor, jobs.sd_ceiling, jobs.sd_floor, jobs.pair_bounds, jobs.coverage_by_multiplier, jobs.worker_coverage):
        assert job(spark, tables).columns
