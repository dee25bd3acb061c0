"""Number the rows of a large table in sorted order without gathering them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge.llm.common import stored

_PART_BITS = 33


def numbered(df: DataFrame, order: list[str], name: str = "number") -> DataFrame:
    """Add each row's place in the order, from 0, nulls first.

    Rows are sorted in ranges and stored with their place in their range; only one row
    count per range reaches Spark's driver. ``order`` should tell rows apart: equal
    rows share one range.
    """
    local = F.monotonically_increasing_id()
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, local), "numbered")
    part = F.shiftright(name, _PART_BITS)
    before, offsets = 0, []
    for row in sorted(placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()):
        offsets.append((row["part"], before))
        before += row["n"]
    starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "range_part long, rows_before long"))
    number = F.col("rows_before") + F.col(name) - F.shiftleft("range_part", _PART_BITS)
    return placed.join(starts, part == F.col("range_part")).select(*df.columns, number.alias(name))
