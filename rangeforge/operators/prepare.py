"""From a finished panel to model-ready rows: null policy, entity split, task columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangeforge import spec
from rangeforge.functions.columns import named
from rangeforge.session import cut_lineage
from rangeforge.spec import DATE, ENTITY, KEYS, TaskPreset

SPLITS = ("train", "validation", "test")
HASH_PREFIX_CHARS = 3  # 16^3 = 4096 rank buckets, a fixed bound whatever the entity count


def distinct_panel(panel: DataFrame, keys=KEYS) -> DataFrame:
    """One row per key: stored panels may hold exact re-exported copies."""
    return panel.dropDuplicates(list(keys))


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def fill_sentinel(panel: DataFrame, cols=None, value: int = -1) -> DataFrame:
    """Replace null (and NaN) with ``value`` in ``cols`` (default: same-day efficacy and the 30 lags).

    Runs after the windows, so the sentinel never enters a mean.
    """
    cols = set(spec.sentinel_columns() if cols is None else cols)
    types = dict((f.name, f.dataType) for f in panel.schema.fields)
    return panel.withColumns({name: F.when(is_missing(named(name), types[name]), F.lit(value).cast(types[name])).otherwise(named(name)) for name in panel.columns if name in cols})


def complete_rows(panel: DataFrame, cols) -> Column:
    """True when none of ``cols`` is null or NaN."""
    types = dict((f.name, f.dataType) for f in panel.schema.fields)
    cond = F.lit(True)
    for name in cols:
        if name not in types:
            raise ValueError(f"panel has no column {name}")
        cond = cond & ~is_missing(named(name), types[name])
    return cond


def null_policy_columns(mode: str = "strict", preset: TaskPreset | None = None) -> list[str]:
    """Columns that must be present: all 65 trailing and target columns (``strict``) or only
    those the task reads (``task``)."""
    if mode == "strict":
        return spec.strict_null_policy_columns()
    if mode == "task":
        if preset is None:
            raise ValueError("mode 'task' needs a task preset")
        return list(preset.features) + [preset.target]
    raise ValueError(f"unknown null policy mode {mode!r}")


def drop_incomplete(panel: DataFrame, cols) -> DataFrame:
    """Keep rows whose ``cols`` are all present."""
    return panel.where(complete_rows(panel, cols))


def split_by_entity(
    rows: DataFrame,
    seed: int = spec.DEFAULT_SEED,
    valid: float = spec.VALID_SHARE,
    test: float = spec.TEST_SHARE,
    entity: str = ENTITY,
) -> DataFrame:
    """Assign each entity to train, validation or test.

    Entities are ordered by the hex MD5 of ``"<seed>:<entity>"``. The first
    ``floor((1 - valid - test) * N)`` are train, the next ``floor(valid * N)``
    validation, the rest test. Returns ``entity, split, rank, rows``.

    The global rank is built without a single-partition window: entities are
    ranked inside 4096 hash-prefix buckets, and each bucket's offset comes from
    the cumulative counts of a 4096-row table. The entity counts (one row per entity)
    are stored first, so ``rows`` is read once.
    """
    per_entity = cut_lineage(
        rows.groupBy(entity)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(entity).cast("string"))))
        .withColumn("_bucket", F.substring("_h", 1, HASH_PREFIX_CHARS))
    )
    buckets = per_entity.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = buckets.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    ).fillna(0, subset=["_offset"])
    ranked = per_entity.join(F.broadcast(offsets), "_bucket").withColumn(
        "rank",
        (F.col("_offset") + F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", entity))).cast("long"),
    )
    share_train = F.lit(1.0 - valid - test)
    n_train = F.floor(share_train * F.col("_total"))
    n_valid = F.floor(F.lit(float(valid)) * F.col("_total"))
    split = (
        F.when(F.col("rank") <= n_train, F.lit("train"))
        .when(F.col("rank") <= n_train + n_valid, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.select(F.col(entity), split.alias("split"), "rank", "rows")


def assign_split(rows: DataFrame, entities: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Attach each row's split (an equi-join on the entity; adaptive execution broadcasts
    the entity table when its measured size allows)."""
    return rows.join(entities.select(entity, "split"), entity)


def select_task(panel: DataFrame, preset: TaskPreset, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keys, ``extra`` columns, the preset's features in order, its dummy columns
    (``<prefix>_<level>``) and ``label`` (the target). A missing column is an error."""
    cols = set(panel.columns)
    missing = [c for c in list(preset.features) + [preset.target] if c not in cols]
    if missing:
        raise ValueError(f"panel lacks columns named by task {preset.task_id}: {missing}")
    return panel.select(*KEYS, *extra, *preset.features, *[named(c) for c in task_dummy_columns(panel.columns, preset)], F.col(preset.target).alias("label"))


def task_dummy_columns(columns, preset: TaskPreset) -> list[str]:
    return [c for c in columns if any(c.startswith(p + "_") for p in preset.dummy_prefixes)]


def task_inputs(columns, preset: TaskPreset) -> list[str]:
    """The model inputs of a task: features then dummy columns."""
    return list(preset.features) + task_dummy_columns(columns, preset)


def standardize(rows: DataFrame, cols, split_col: str = "split", fit_split: str = "train") -> DataFrame:
    """Z-score ``cols`` with the mean and population SD of the ``fit_split`` rows
    ((x - m) / s, or x - m when s is 0). The statistics are one aggregate (two numbers
    per column reach the driver) and enter the projection as literals."""
    stats = rows.where(F.col(split_col) == fit_split).agg(
        *[F.avg(named(c).cast("double")).alias(f"_m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(named(c).cast("double")).alias(f"_s_{i}") for i, c in enumerate(cols)],
    ).first()
    out = []
    for name in rows.columns:
        if name in cols:
            i = list(cols).index(name)
            centred = named(name).cast("double") - F.lit(stats[f"_m_{i}"]).cast("double")
            s = stats[f"_s_{i}"]
            out.append((centred if s == 0 else centred / F.lit(s)).alias(name))
        else:
            out.append(named(name))
    return rows.select(*out)


def split_summary(rows: DataFrame, entity: str = ENTITY, split_col: str = "split") -> DataFrame:
    """Workers and rows per split and overall; a split without rows still appears with zeros.

    Every worker is in one split only, so the overall counts are the sums of the splits.
    """
    per_entity = rows.groupBy(split_col, entity).agg(F.count(F.lit(1)).alias("n"))
    per = cut_lineage(per_entity.groupBy(split_col).agg(F.count(F.lit(1)).alias("workers"), F.sum("n").alias("rows")))
    total = per.agg(F.coalesce(F.sum("workers"), F.lit(0)).alias("workers"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).select(
        F.lit("all").alias(split_col), "workers", "rows"
    )
    spark = rows.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], [split_col])
    filled = names.join(F.broadcast(per), split_col, "left").select(
        split_col,
        F.coalesce("workers", F.lit(0)).cast("long").alias("workers"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )
    return filled.unionByName(total)


def keep_columns(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols)


def drop_columns(df: DataFrame, cols) -> DataFrame:
    return df.drop(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def sort_descending(df: DataFrame, col: str, tie_breakers=KEYS) -> DataFrame:
    """Order by ``col`` descending with null and NaN last, ties by ``tie_breakers``; adds
    a 1-based ``position``. The ordering is a range-partitioned global sort; positions
    come from per-partition counts, not from a single-partition window."""
    key = F.when(F.isnan(F.col(col)), F.lit(None)).otherwise(F.col(col))
    ordered = df.withColumn("_k", key).orderBy(F.col("_k").desc_nulls_last(), *[F.col(c).asc() for c in tie_breakers])
    return with_position(ordered).drop("_k")


def with_position(ordered: DataFrame, name: str = "position") -> DataFrame:
    """1-based position of each row of an ordered DataFrame.

    Counts rows per partition, turns them into offsets on the driver (one number
    per partition) and adds the offset to a row's index inside its partition.
    The ordered rows are checkpointed first, so both passes read the same rows.
    """
    spark = ordered.sparkSession
    # Materialised once so that both passes see the same partitions and row order.
    indexed = cut_lineage(ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()))
    counts = indexed.groupBy("_pid").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")).collect()
    offsets = []
    running = 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], r["_first"], running))
        running += r["_n"]
    table = spark.createDataFrame(offsets, "_pid int, _first long, _offset long")
    return (
        indexed.join(F.broadcast(table), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mono", "_first", "_offset")
    )
