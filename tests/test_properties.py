"""Laws the jobs must keep whatever the data: split sizes, causality, partitioning, monotone coverage."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from rangeforge import jobs, spec
from rangeforge.operators import prepare as P
from rangeforge.operators.rollup import daily_rollup


def test_split_is_disjoint_and_exactly_sized(spark, sf_small):
    rows = jobs.split_by_entity(spark, sf_small).collect()
    n = len(rows)
    counts = {s: sum(1 for r in rows if r["split"] == s) for s in ("train", "validation", "test")}
    assert counts["train"] == math.floor((1.0 - 0.333 - 0.333) * n)
    assert counts["validation"] == math.floor(0.333 * n)
    assert sum(counts.values()) == n == len({r["sub_ID"] for r in rows})
    assert sorted(r["rank"] for r in rows) == list(range(1, n + 1))


def test_split_of_three_entities_leaves_validation_empty(spark):
    df = spark.createDataFrame([(i,) for i in (1, 2, 3)], "sub_ID bigint")
    got = {r["split"] for r in P.split_by_entity(df).collect()}
    assert "validation" not in got


def test_split_rank_is_the_global_md5_order(spark):
    ids = list(range(7000, 7400))
    df = spark.createDataFrame([(i,) for i in ids], "sub_ID bigint").repartition(7)
    got = {r["sub_ID"]: r["rank"] for r in P.split_by_entity(df, seed=5).collect()}
    import hashlib

    order = sorted(ids, key=lambda i: hashlib.md5(f"5:{i}".encode()).hexdigest())
    assert [got[i] for i in order] == list(range(1, len(ids) + 1))


def _records(spark, rows):
    """Made-up log records: (seq, worker, day, type, efficacy)."""
    base = dt.date(2021, 1, 1)
    data = [(s, w, base + dt.timedelta(days=d), t, e, "F", 30) for s, w, d, t, e in rows]
    return spark.createDataFrame(
        data, "seq bigint, sub_ID bigint, d0_date date, d0_rec_comptype string, d0_eff_rec_val double, sub_sex string, sub_age int"
    )


def _log_rows():
    rows, seq = [], 0
    for w in (1, 2):
        for d in range(0, 60, 2):
            for t, e in (("Efficacy", 0.5 + 0.01 * d + 0.1 * w), ("Presence", None), ("Teamwork", None)):
                seq += 1
                rows.append((seq, w, d, t, e))
    return rows


def test_rollup_does_not_depend_on_partitioning(spark):
    recs = _records(spark, _log_rows())
    for c in spec.LAST_VALUE_COLUMNS:
        if c not in recs.columns:
            recs = recs.withColumn(c, F.lit(None).cast("string"))
    a = sorted(daily_rollup(recs.repartition(1)).collect())
    b = sorted(daily_rollup(recs.repartition(13, "seq")).collect())
    assert a == b


def test_coverage_never_falls_as_the_multiplier_rises(spark, sf_small):
    rows = sorted(jobs.coverage_by_multiplier(spark, sf_small).collect(), key=lambda r: r["multiplier"])
    cov = [r["coverage"] for r in rows]
    assert cov == sorted(cov)
    for r in rows:
        assert math.isclose(r["coverage"] + r["below"] + r["above"], 1.0)


def test_sd_bounds_are_monotone_in_the_multiplier(spark, sf_small):
    c = jobs.sd_ceiling(spark, sf_small).withColumn("k", F.regexp_extract("model_id", r"SD_(.*)$", 1).cast("double"))
    bad = (
        c.alias("a")
        .join(c.alias("b"), ["sub_ID", "d0_date"])
        .where((F.col("a.k") < F.col("b.k")) & (F.col("a.predicted") > F.col("b.predicted")))
        .count()
    )
    assert bad == 0


def test_floors_never_above_ceilings_in_like_pairs(spark, sf_small):
    assert jobs.pair_bounds(spark, sf_small).where(F.col("predicted_floor") > F.col("predicted_ceiling")).count() == 0


def test_leaderboard_has_96_ranked_models(spark, sf_small):
    rows = jobs.leaderboard_from_store(spark, sf_small).collect()
    assert len(rows) == 96 and sorted(r["rank"] for r in rows) == list(range(1, 97))
    kinds = {}
    for r in rows:
        kinds[r["model_type"]] = kinds.get(r["model_type"], 0) + 1
    assert kinds == {"Base Target": 1, "Ceiling": 30, "Floor": 30, "Joint Range": 35}


def test_split_summary_adds_up(spark, sf_small):
    rows = {r["split"]: r for r in jobs.split_summary(spark, sf_small).collect()}
    assert sum(rows[s]["workers"] for s in ("train", "validation", "test")) == rows["all"]["workers"]
    assert sum(rows[s]["rows"] for s in ("train", "validation", "test")) == rows["all"]["rows"]


def test_leaderboards_by_task_stack_the_single_task_boards(spark, sf_small):
    stacked = jobs.store_leaderboards_by_task(spark, sf_small)
    tasks = sorted(r["task_id"] for r in stacked.select("task_id").distinct().collect())
    assert tasks
    for task in tasks:
        one = stacked.where(F.col("task_id") == task).drop("task_id")
        direct = jobs.leaderboard_from_store(spark, sf_small, task)
        a = sorted(one.collect(), key=lambda r: r["model_id"])
        b = sorted(direct.collect(), key=lambda r: r["model_id"])
        assert [r["model_id"] for r in a] == [r["model_id"] for r in b]
        assert [r["rank"] for r in a] == [r["rank"] for r in b]
