"""Physical plans: the shape the jobs are meant to have on Spark."""

from __future__ import annotations

from pyspark.sql import functions as F

from rangeforge import jobs, spec
from rangeforge.operators import rollup
from rangeforge.operators.rollup import rollup_log_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_build_has_one_window_exchange_and_hash_aggregates(spark, sf_small):
    plan = _plan(jobs.build_task_panel(spark, sf_small))
    assert plan.count("Window ") + plan.count("Window [") >= 1
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("sub_ID" in e and "d0_date" not in e for e in exchanges) == 1
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan


def test_store_leaderboard_runs_without_python(spark, sf_small):
    plan = _plan(jobs.leaderboard_from_store(spark, sf_small))
    assert "PythonEval" not in plan and "MapInPandas" not in plan and "MapInArrow" not in plan


def test_log_scan_reads_only_used_columns(spark, sf_small):
    plan = _plan(jobs.daily_rollup(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("record_note" not in s and "actual_efficacy_h" not in s for s in scans)


def test_point_rows_are_filtered_at_the_scan(spark, sf_small):
    plan = _plan(jobs.point_diagnostics(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("PushedFilters" in s and "model_id" in s for s in scans)


def test_log_records_are_dealt_once_and_copies_count_once(spark):
    """Ten made-up records of five worker-days, each sent twice."""
    seq = F.col("id") % 10
    records = spark.range(20).select(
        seq.alias("seq"), (seq % 5).alias("sub_ID"), F.date_add(F.lit("2021-01-01"), (seq % 5).cast("int")).alias("d0_date"),
        *[F.lit("Idea").alias(c) for c in spec.LAST_VALUE_COLUMNS], seq.cast("double").alias(spec.EFFICACY),
    )
    rolled = rollup_log_records(records)
    assert _plan(rolled).count("Exchange ") == 1
    found = {r["sub_ID"]: (r["rcomp_Idea"], r[spec.EFFICACY]) for r in rolled.collect()}
    assert found == {i: (2, i + 2.5) for i in range(5)}


def test_a_larger_log_is_dealt_to_more_tasks(spark, monkeypatch):
    """Made-up records, four times as many as the shuffle setting alone has tasks for."""
    monkeypatch.setattr(rollup, "RECORDS_PER_TASK", 10)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = spark.range(10 * parts).select(
        F.col("id").alias("seq"), F.col("id").alias("sub_ID"), F.date_add(F.lit("2021-01-01"), F.col("id").cast("int")).alias("d0_date"),
        *[F.lit("Idea").alias(c) for c in spec.LAST_VALUE_COLUMNS], F.lit(1.0).alias(spec.EFFICACY),
    )
    rolled = rollup_log_records(records)
    assert rolled.rdd.getNumPartitions() == parts
    assert rolled.count() == 10 * parts
