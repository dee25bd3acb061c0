"""Session settings and the shared work folder.

Intermediate tables (checkpoints, prepared training rows, stored predictions)
go under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

#: Independent steps whose Spark jobs run at the same time.
STEPS_AT_ONCE = 4

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rangeforge", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``rangeforge`` importable in Python workers, once per Spark context.

    Jobs with Arrow-batched Python steps need the package on every executor; the
    package folder is zipped on the driver and added with ``addPyFile``, which
    Spark distributes with the job's other files.
    """
    sc = spark.sparkContext
    if getattr(sc, "_rangeforge_shipped", False):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="rangeforge-code-"), "rangeforge.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._rangeforge_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rangeforge-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder; ``parts`` name the job and table."""
    return "/".join([checkpoint_root(spark), "rangeforge", *parts])


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A path that later sessions with the same ``spark.checkpoint.dir`` find again.

    Spark gives every session its own folder below that setting, so the setting itself
    is the root. Without it the path lasts as long as the session's work folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "rangeforge", *parts])


def fresh_work_path(spark: SparkSession, job: str) -> str:
    """A new, unused path for one run of ``job``."""
    return work_path(spark, job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss).

    The rows are cached while the checkpoint is written, so they are computed once
    (an eager checkpoint otherwise computes its input a second time to write it);
    the cache is dropped as soon as the checkpoint files exist. Partitioning and
    order are kept.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def side_by_side(spark: SparkSession, steps: list[Callable]) -> list:
    """The results of independent steps, run at the same time.

    A step of many short jobs leaves cores idle between them; the other steps use those.
    """
    # Both change the session once, so they come before the threads.
    ship_package(spark)
    checkpoint_root(spark)
    with ThreadPoolExecutor(min(len(steps), STEPS_AT_ONCE)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)
