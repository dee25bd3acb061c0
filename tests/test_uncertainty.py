"""Resampled workers and ranges with a promised coverage, against plain recomputation."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from rangeforge import jobs
from rangeforge.operators import calibration as CA
from rangeforge.plans import uncertainty as UN
from rangeforge.plans.leaderboard import BoundSet

DAY = dt.date(2022, 1, 1)


def test_values_are_those_of_the_leaderboard(spark, sf_tiny):
    board = {r["model_id"]: r for r in jobs.leaderboard_from_store(spark, sf_tiny).collect()}
    found = jobs.leaderboard_uncertainty(spark, sf_tiny).collect()
    assert {r["model_id"]: r["value"] for r in found} == pytest.approx({m: board[m][r["metric"]] for m, r in ((r["model_id"], r) for r in found)})
    assert len(found) == len(board) and all(r["low"] <= r["high"] for r in found)
    for kind in {r["model_type"] for r in found}:
        assert sum(r["best_share"] for r in found if r["model_type"] == kind) == pytest.approx(1)


@pytest.mark.parametrize("bucket_workers", [10_000, 2])
def test_forecast_error_spreads_as_over_all_resamples(spark, monkeypatch, bucket_workers):
    """Five made-up workers with one to five rows each; all 5^5 resamples are listed."""
    monkeypatch.setattr(UN, "BUCKET_WORKERS", bucket_workers)
    errors = {w: [w / 10 + i / 7 for i in range(w)] for w in range(1, 6)}
    rows = [(w, DAY + dt.timedelta(i), 1.0, 1.0 + e, 0.1) for w, es in errors.items() for i, e in enumerate(es)]
    points = spark.createDataFrame(rows, "sub_ID long, d0_date date, t double, y double, spread double")
    (found,) = UN.leaderboard_uncertainty(BoundSet(points, None)).where("metric = 'MAE'").collect()
    every = [np.mean(np.concatenate([errors[w] for w in drawn])) for drawn in itertools.product(errors, repeat=5)]
    assert found["best_share"] == 1
    assert np.quantile(every, 0.01) <= found["low"] <= np.quantile(every, 0.04)
    assert np.quantile(every, 0.96) <= found["high"] <= np.quantile(every, 0.99)


def test_every_draw_reaches_one_worker(monkeypatch):
    monkeypatch.setattr(UN, "CHUNK_WORKERS", 3)
    draws = np.full(20_000, 8)
    counts = np.concatenate([c for _, c in UN.draw_workers(np.random.default_rng(1), draws, 8)], axis=1)
    assert counts.shape == (20_000, 8) and (counts.sum(axis=1) == 8).all()
    assert counts.mean(axis=0) == pytest.approx(np.ones(8), abs=0.05)
    assert counts.var(axis=0) == pytest.approx(np.full(8, 7 / 8), abs=0.05)


@pytest.mark.parametrize("distinct", [3, 5_000])
def test_value_at_rank_narrows_to_the_exact_value(spark, monkeypatch, distinct):
    monkeypatch.setattr(CA, "FEW", 100)
    rows = spark.range(20_000).select((F.pmod(F.xxhash64("id"), F.lit(distinct)) / 7 - 100).alias("v")).cache()
    values = sorted(r[0] for r in rows.collect())
    for rank in (1, 77, 10_000, 19_999, 20_000):
        assert CA.value_at_rank(rows, F.col("v"), rank) == values[rank - 1]


def test_check_workers_do_not_move_the_offsets(spark):
    rows = [(w, DAY + dt.timedelta(i), 1.0, 1.0 + (w * 7 + i) % 11 / 10) for w in range(10) for i in range(4)]
    forecasts = spark.createDataFrame(rows, "sub_ID long, d0_date date, t double, y double")
    checks = [r["sub_ID"] for r in CA.split_by_entity(forecasts, 101).where("rank > 5").collect()]
    changed = forecasts.withColumn("y", F.when(F.col("sub_ID").isin(checks), 50.0).otherwise(F.col("y")))
    before, after = (sorted(CA.promised_coverage_ranges(f).collect()) for f in (forecasts, changed))
    assert [r[:5] for r in before] == [r[:5] for r in after]
    assert [r["above"] for r in after] == [1.0, 1.0]
    with pytest.raises(ValueError, match="two workers"):
        CA.promised_coverage_ranges(forecasts.where("sub_ID = 1"))
