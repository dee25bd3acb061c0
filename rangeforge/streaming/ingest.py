"""Streaming ingest of an arriving behaviour log.

Records arrive in files (nightly uploads) in a landing folder. Two streaming
queries read it:

* the record query validates and types each record, drops copies with a stateful
  ``dropDuplicates("seq")`` (a copy arriving in any later batch adds nothing), and
  appends to the record table through the file sink;
* the quarantine query keeps unusable records, with their reason, the same way.

Both use checkpoints: a stopped query restarts from its checkpoint with no record
lost or repeated, because the file sink commits each batch exactly once. De-
duplication state holds one key per distinct seq; Spark's RocksDB state store is
used for new checkpoints so the state lives on disk, not on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rangeforge.sources import event_log as EL

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw log records (declared schema)."""
    reader = spark.readStream.schema(EL.RAW_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def usable_records(stream: DataFrame) -> DataFrame:
    """Typed, usable records, one per seq across the whole stream."""
    typed = EL.typed_records(stream)
    return typed.where(F.col("quarantine_reason").isNull()).dropDuplicates(["seq"]).select(*EL.RECORD_TABLE_COLUMNS)


def quarantined_records(stream: DataFrame) -> DataFrame:
    typed = EL.typed_records(stream)
    return typed.where(F.col("quarantine_reason").isNotNull()).dropDuplicates(["seq"]).select(
        "seq", "sub_ID", "event_date_raw", "d0_rec_comptype", "loaded_at", "quarantine_reason"
    )


def start_record_ingest(
    stream: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the record and quarantine queries; returns both handles.

    ``available_now`` processes everything that has arrived and stops (a scheduled
    catch-up run); otherwise the queries run continuously every ``processing_time``.
    """
    use_disk_state(stream.sparkSession)

    def trigger(w):
        if available_now:
            return w.trigger(availableNow=True)
        return w.trigger(processingTime=processing_time or "1 minute")

    good = trigger(
        usable_records(stream).writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint_dir}/records")
    ).start(table_path)
    bad = trigger(
        quarantined_records(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    ).start(quarantine_path)
    return [good, bad]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for catch-up queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The record table written by the ingest stream."""
    return spark.read.schema(_record_schema(spark)).parquet(table_path)


def _record_schema(spark: SparkSession):
    from pyspark.sql import types as T

    return T.StructType([f for f in _record_fields()])


def _record_fields():
    from pyspark.sql import types as T

    types = {f.name: f.dataType for f in EL.RAW_LOG_SCHEMA.fields}
    renamed = {v: k for k, v in EL.RENAMES.items()}
    out = []
    for c in EL.RECORD_TABLE_COLUMNS:
        if c == "loaded_at":
            out.append(T.StructField(c, T.TimestampType()))
        elif c == "type_known":
            out.append(T.StructField(c, T.BooleanType()))
        else:
            out.append(T.StructField(c, T.DateType() if c == "d0_date" else types[renamed.get(c, c)]))
    return out
