"""Daily rollup of the behaviour log: one row per worker and day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeforge.spec import EFFICACY, ENTITY, DATE, LAST_VALUE_COLUMNS, RECORD_TYPES

#: Records that one task sorts, on average, when a log is rolled up.
RECORDS_PER_TASK = 1_000_000


def last_non_null(col: str, order_col: str = "seq") -> Column:
    """Value of ``col`` on the row with the highest ``order_col`` among rows where ``col`` is set."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order_col))).alias(col)


def daily_rollup(
    records: DataFrame,
    entity: str = ENTITY,
    date: str = DATE,
    order_col: str = "seq",
    last_value_columns=LAST_VALUE_COLUMNS,
    measure: str = EFFICACY,
    type_col: str = "d0_rec_comptype",
    types=RECORD_TYPES,
) -> DataFrame:
    """Roll records up to one row per ``(entity, date)``.

    Attributes take the last non-null value by ``order_col``; ``measure`` is the
    mean of the day's non-null values; each record type gets its exact-match
    count. Records lacking the entity or the date are left out.

    Expects usable records, one row per record (see ``ingest_event_log``). A single
    ``groupBy`` with map-side partial aggregation: a hot worker-day collapses on the
    map side before the shuffle.
    """
    rows = records.where(F.col(entity).isNotNull() & F.col(date).isNotNull())
    aggs = [last_non_null(c, order_col) for c in last_value_columns]
    aggs.append(F.avg(F.col(measure)).alias(measure))
    aggs += [F.count_if(F.col(type_col) == F.lit(t)).alias(f"rcomp_{t}") for t in types]
    return rows.groupBy(entity, date).agg(*aggs)


def rollup_log_records(typed: DataFrame, key: str = "seq", last_value_columns=LAST_VALUE_COLUMNS, at_most: int | None = None) -> DataFrame:
    """Usable typed records -> daily rollup, with copies collapsed on ``key``.

    Copies are exact, so they share their worker and day. Records are dealt by both once:
    copies are collapsed and days rolled up where they are. There are at least
    ``spark.sql.shuffle.partitions`` partitions, and more for a large log, so the memory of a
    task does not grow with it. ``at_most`` is an upper bound of the number of records, for
    callers that know one; without it they are counted.
    """
    rows = typed.select(key, ENTITY, DATE, *last_value_columns, EFFICACY).where(F.col(ENTITY).isNotNull() & F.col(DATE).isNotNull())
    records = typed.count() if at_most is None else at_most
    parts = max(int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(records / RECORDS_PER_TASK))
    distinct = rows.repartition(parts, ENTITY, DATE).dropDuplicates([key, ENTITY, DATE])
    return daily_rollup(distinct, order_col=key, last_value_columns=last_value_columns)
