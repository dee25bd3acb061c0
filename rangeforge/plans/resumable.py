"""The store-based leaderboard as a resumable job.

Metric rows are appended to a metric store under a run folder named for the
inputs (their files' sizes and modification times) and the task. Each append is
one committed Spark write, so an interrupted batch leaves nothing behind and a
restart recomputes exactly the models without a committed row. The leaderboard
is written once, after every model has its row, into its own attempt folder;
later runs read the committed one back. Nothing is ever overwritten.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.operators import bounds as B
from rangeforge.operators import metrics as M
from rangeforge.operators import ranges as R
from rangeforge.plans import leaderboard as LB
from rangeforge.session import cut_lineage, lasting_path, path_exists

MODELS_PER_BATCH = 16
#: Part of a run folder's name; raise it when the metrics of a model change.
METHOD_VERSION = 2


class Interrupted(RuntimeError):
    """Raised when a run is stopped on purpose after a number of batches."""


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for p in sorted(paths):
        jp = jvm.org.apache.hadoop.fs.Path(p)
        fs = jp.getFileSystem(conf)
        it = fs.listFiles(jp, True)
        files = []
        while it.hasNext():
            st = it.next()
            files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        for f in sorted(files):
            h.update(repr(f).encode())
    return h.hexdigest()[:24]


def _committed_attempt(spark: SparkSession, root: str) -> str | None:
    """A committed ``attempt=`` folder under ``root``, if any (all committed attempts are equal)."""
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in sorted(fs.listStatus(jroot), key=lambda s: s.getPath().getName()):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            return st.getPath().toString()
    return None


def _store_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "model_id",
        *[F.col(c).cast("double").alias(c) if c in df.columns else F.lit(None).cast("double").alias(c) for c in spec.METRIC_COLUMNS],
    )


def _finished(spark: SparkSession, metrics_path: str) -> set[str]:
    if not path_exists(spark, metrics_path):
        return set()
    return {r["model_id"] for r in spark.read.parquet(metrics_path).select("model_id").distinct().collect()}


def resumable_leaderboard(
    spark: SparkSession,
    make_bounds: Callable[[], LB.BoundSet],
    catalog: DataFrame,
    inputs: list[str],
    task_id: str,
    k: int = 5,
    stop_after: int | None = None,
    batch: int = MODELS_PER_BATCH,
    run_dir: str | None = None,
) -> DataFrame:
    """Same rows as ``build_leaderboard(make_bounds(), catalog)``, computed in committed batches.

    The run folder lies in the configured ``spark.checkpoint.dir``, so a new session with
    the same setting goes on where the last one stopped; a finished run is read back
    without making any bounds.

    ``stop_after`` stops the run with ``Interrupted`` after that many batches, to
    exercise a restart. ``run_dir`` overrides the run folder derived from the inputs.
    """
    run = run_dir or lasting_path(spark, "resume_leaderboard", f"v{METHOD_VERSION}-{task_id}-{k}-{input_fingerprint(spark, inputs)}")
    board_root, metrics_path = f"{run}/leaderboard", f"{run}/metrics"
    done_board = _committed_attempt(spark, board_root)
    if done_board:
        return spark.read.parquet(done_board)

    bs = make_bounds()
    batches_done = 0

    def append(metric_rows: DataFrame) -> None:
        nonlocal batches_done
        if stop_after is not None and batches_done >= stop_after:
            raise Interrupted(f"stopped after {batches_done} batches")
        _store_columns(metric_rows).write.mode("append").parquet(metrics_path)
        batches_done += 1

    bounds = LB.all_bounds(bs)
    bound_ids = sorted(r["model_id"] for r in bounds.select("model_id").distinct().collect())
    done = _finished(spark, metrics_path)
    if spec.POINT_MODEL not in done:
        append(M.point_metrics(B.point_as_bound_rows(bs.points, bs.point_model)))
    todo = [m for m in bound_ids if m not in done]
    for i in range(0, len(todo), batch):
        ids = todo[i : i + batch]
        append(M.bound_metrics(bounds.where(F.col("model_id").isin(ids))))

    stored = spark.read.parquet(metrics_path).dropDuplicates(["model_id"])
    best = cut_lineage(R.best_bounds(stored.where(F.col("model_id").isin(bound_ids)), k))
    ranges = LB.all_ranges(bs, best)
    chosen = best.collect()
    floors = sorted(r["rank"] for r in chosen if r["model_type"] == spec.FLOOR)
    ceilings = sorted(r["rank"] for r in chosen if r["model_type"] == spec.CEILING)
    like_ids = ["jnt_rng_MAE", *[f"jnt_rng_SD_{k}" for k in spec.SD_MULTIPLIERS]]
    range_ids = sorted(like_ids + [R.cross_range_id(i, j) for i in floors for j in ceilings])
    done = _finished(spark, metrics_path)
    todo = [m for m in range_ids if m not in done]
    for i in range(0, len(todo), batch):
        ids = todo[i : i + batch]
        append(M.range_metrics(ranges.where(F.col("model_id").isin(ids))))

    stored = spark.read.parquet(metrics_path).dropDuplicates(["model_id"])
    wanted = [spec.POINT_MODEL, *bound_ids, *range_ids]
    labels = catalog.select("model_id", "model_type", "model_parameters_description").unionByName(R.cross_range_labels(best, catalog))
    board = R.leaderboard([stored.where(F.col("model_id").isin(wanted))], labels)
    attempt = f"{board_root}/attempt={uuid.uuid4().hex}"
    board.write.mode("errorifexists").parquet(attempt)
    return spark.read.parquet(attempt)
