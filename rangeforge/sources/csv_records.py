"""Records of large CSV files whose quoted fields span lines, read by many tasks.

A line break ends a record only outside quotes, which a task that starts in the middle
of a file can't see. A first pass therefore counts the quote signs of every block, so
each block knows whether it starts inside a quoted field. Records that cross blocks are
put together from their pieces, at most two for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeforge.session import cut_lineage

_PIECE = "file string, block long, part int, record string"
#: A whole record, the rest of a record from earlier blocks, and one that goes on in the next block.
_WHOLE, _REST, _OPEN = 0, 1, 2


def read_records(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, list[str]]:
    """The records of CSV files as text in column ``record``, without header lines and blank lines.

    Quote signs must come in pairs, as in fields that are quoted and double the signs inside.
    Files with an odd number of them are left out and returned as a list.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    signs = F.length("value") - F.length(F.replace("value", F.lit('"')))
    blocks = cut_lineage(lines.groupBy("file", "block").agg(F.sum(signs).alias("signs")))
    uneven = [r["file"] for r in blocks.groupBy("file").agg(F.sum("signs").alias("signs")).where("signs % 2 = 1").collect()]
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", (F.coalesce(F.sum("signs").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # One short row per block of the files, about a millionth of their size.
    known = lines.where(~F.col("file").isin(uneven)).join(F.broadcast(starts), ["file", "block"], "left")
    inside = F.coalesce("inside", F.raise_error(F.lit("the files were split differently in the second pass; read them again")).cast("boolean"))
    pieces = known.select("file", "block", inside.alias("inside"), "value").mapInArrow(_pieces, _PIECE)
    crossing = pieces.where(F.col("part") != _WHOLE)
    order = Window.partitionBy("file").orderBy("block", "part")
    crossing = crossing.withColumn("opened", F.count_if(F.col("part") == _OPEN).over(order))
    joined = crossing.groupBy("file", "opened").agg(F.array_sort(F.collect_list(F.struct("block", "part", "record"))).alias("pieces"))
    records = pieces.where(F.col("part") == _WHOLE).select("record").unionByName(joined.select(F.array_join("pieces.record", "\n").alias("record")))
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record <> ''"), uneven


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of every record; the rows of a block arrive together and in order."""
    place = None
    held: list[str] = []
    part, header = _WHOLE, False

    def rows(part_of: list[int], records: pa.Array) -> pa.RecordBatch:
        n = len(records)
        return pa.record_batch([pa.array([place[0]] * n, pa.string()), pa.array([place[1]] * n, pa.int64()), pa.array(part_of, pa.int32()), records], names=["file", "block", "part", "record"])

    def open_record() -> Iterator[pa.RecordBatch]:
        if held:
            # A block that lies in one field as a whole has only the middle of a record.
            yield rows([_REST if part == _REST else _OPEN], pa.array(["\n".join(held)], pa.string()))

    for batch in batches:
        files, blocks = batch.column(0).dictionary_encode().indices.to_numpy(), batch.column(1).to_numpy()
        changes = np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        for a, b in zip([0, *changes.tolist()], [*changes.tolist(), batch.num_rows]):
            if a == b:
                continue
            here = (batch.column(0)[a].as_py(), batch.column(1)[a].as_py())
            if here != place:
                yield from open_record()
                place, held, header = here, [], here[1] == 0
                part = _REST if batch.column(2)[a].as_py() else _WHOLE
            lines = batch.column(3).slice(a, b - a)
            odd = bool(held) or part == _REST
            after = (odd + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            ends = np.flatnonzero(after == 0) + 1
            if not len(ends):
                held += lines.to_pylist()
                continue
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends.tolist()], pa.int32()), lines.slice(0, ends[-1])), "\n")
            if held:
                joined = pa.concat_arrays([pa.array(["\n".join([*held, joined[0].as_py()])], pa.string()), joined.slice(1)])
            parts = [part] + [_WHOLE] * (len(joined) - 1)
            yield rows(parts[header:], joined.slice(int(header)))
            held, part, header = lines.slice(int(ends[-1])).to_pylist(), _WHOLE, False
    yield from open_record()
