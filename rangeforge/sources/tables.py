"""Loaders for stored tables: panels, predictions, presets, the model catalog and network weights.

Stored tables may repeat rows exactly (re-exports, restarted runs). Loaders
that return row data collapse those copies on the table's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeforge.spec import KEYS, TaskPreset

MAX_CONFIG_ROWS = 10_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def load_panel(spark: SparkSession, path: str) -> DataFrame:
    """A stored person-day panel, one row per worker and day."""
    return spark.read.parquet(path).dropDuplicates(list(KEYS))


def save_panel(panel: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Store a finished panel as Parquet so later runs skip the feature work."""
    w = panel.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def load_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Stored model predictions, one row per (model, task, worker, day)."""
    return spark.read.parquet(path).dropDuplicates(["model_id", "task_id", *KEYS])


def _small_table(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is meant to be a small configuration table")
    return rows


def load_task_presets(spark: SparkSession, path: str) -> dict[str, TaskPreset]:
    """All task presets by id (a configuration table, checked to be small)."""
    return {r["task_id"]: TaskPreset.from_row(r) for r in _small_table(spark.read.parquet(path), "task_presets")}


def load_task_preset(spark: SparkSession, path: str, task_id: str) -> TaskPreset:
    presets = load_task_presets(spark, path)
    if task_id not in presets:
        raise ValueError(f"unknown task {task_id!r}; known: {sorted(presets)}")
    return presets[task_id]


def load_model_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).dropDuplicates(["model_id"])


def load_network_weights(spark: SparkSession, path: str, task_id: str | None = None) -> list:
    """Fitted network weights (one row per model and task) as driver-side rows.

    A network has 7 x inputs + 44 parameters, and the table is checked to be small.
    """
    df = spark.read.parquet(path)
    if task_id is not None:
        df = df.where(F.col("task_id") == task_id)
    rows = _small_table(df.dropDuplicates(["model_id", "task_id"]), "network_weights")
    return sorted(rows, key=lambda r: (r["task_id"], r["model_id"]))
