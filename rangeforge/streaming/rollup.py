"""Keeping the person-day rollup current while records stream in.

The streaming aggregation keeps, per worker and day, the rollup's partial state
(last non-null value and its seq per attribute, efficacy sum and count, type
counts), after a stateful ``dropDuplicates("seq")`` so a re-sent copy changes
nothing. There is no watermark: a record may arrive any number of days late and
must still update its day, so the state covers every person-day (far fewer rows
than records) and lives in the RocksDB state store.

Each micro-batch emits only the person-days it changed, with their complete new
values (update mode). ``foreachBatch`` writes them to a change table, one folder
per batch id; a replayed batch adds an identical attempt folder, and readers keep
one row per key, so the sink is idempotent without overwriting anything.
Readers take the newest version of each key; ``compact_rollup`` folds the changes
into a new snapshot folder so reads stay cheap. Late records therefore update rows in place
from the reader's point of view, and "last" follows ``seq``, not batch order,
because the aggregation state orders by ``seq``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rangeforge.operators.rollup import daily_rollup
from rangeforge.session import path_exists
from rangeforge.spec import KEYS
from rangeforge.streaming.ingest import use_disk_state, usable_records


def start_rollup_stream(stream: DataFrame, rollup_path: str, checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the rollup query over a raw-log stream; changed person-days go to ``rollup_path``."""
    spark = stream.sparkSession
    use_disk_state(spark)
    rolled = daily_rollup(usable_records(stream))
    changes = f"{rollup_path}/changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes an identical second attempt; readers keep one row per key.
        batch.write.mode("errorifexists").parquet(f"{changes}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = rolled.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _latest(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc())
    rows = rows.drop("attempt")
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _latest_snapshot(spark: SparkSession, rollup_path: str) -> tuple[str, int] | None:
    """The newest committed snapshot folder and the last batch it covers."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(f"{rollup_path}/snapshots")
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    best = None
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            upto = int(name[len("upto=") :].split("-")[0])
            if best is None or upto > best[1]:
                best = (st.getPath().toString(), upto)
    return best


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """The current rollup: newest version of each worker-day across the newest snapshot
    and the changes after it.

    A window over each key's versions (one per batch that touched it), partitioned by
    the key, so no partition holds more than one person-day's versions.
    """
    parts = []
    snap = _latest_snapshot(spark, rollup_path)
    if snap is not None:
        parts.append(spark.read.parquet(snap[0]))
    if path_exists(spark, f"{rollup_path}/changes"):
        ch = spark.read.parquet(f"{rollup_path}/changes").drop("attempt")
        if snap is not None:
            ch = ch.where(F.col("batch_id") > snap[1])
        parts.append(ch)
    if not parts:
        raise FileNotFoundError(f"no rollup under {rollup_path}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest(rows)


def compact_rollup(spark: SparkSession, rollup_path: str) -> None:
    """Fold the changes into a new snapshot folder ``snapshots/upto=<last batch>``.

    Readers switch to it once it is committed; older snapshots and change folders
    stay as they are (a retention job may remove them).
    """
    current = read_rollup(spark, rollup_path)
    upto = current.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    snap = _latest_snapshot(spark, rollup_path)
    if snap is not None and snap[1] >= upto:
        return
    current.write.mode("errorifexists").parquet(f"{rollup_path}/snapshots/upto={upto}-{uuid.uuid4().hex}")


def rollup_columns(rows: DataFrame) -> DataFrame:
    """The rollup without the change-tracking column."""
    return rows.drop("batch_id")
