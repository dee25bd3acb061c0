"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge.session import fresh_work_path, ship_package

#: Documents are handled in slices of about this many bytes, so a task's memory
#: does not depend on how many documents Spark puts in one Arrow batch.
SLICE_BYTES = 4_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later steps read the files, so losing an executor never repeats this work.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, f"text-{label}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text columns alone, as ``doc_id`` (long) and ``text`` (null becomes empty)."""
    ship_package(docs.sparkSession)
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and UTF-8 texts of (doc_id, text) batches, in slices of bounded size."""
    for batch in batches:
        ids = batch.column(0)
        texts = batch.column(1).cast(pa.binary())
        start, size = 0, 0
        for i, n in enumerate(pa.compute.binary_length(texts).to_pylist()):
            size += n
            if size >= SLICE_BYTES:
                yield ids.slice(start, i + 1 - start).to_pylist(), texts.slice(start, i + 1 - start).to_pylist()
                start, size = i + 1, 0
        if start < len(ids):
            yield ids.slice(start).to_pylist(), texts.slice(start).to_pylist()
