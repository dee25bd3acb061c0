"""Reading, validating and storing the behaviour log.

The log arrives as nightly uploads: one row per behaviour record, attributes
repeated on every record, a delivery position ``seq`` that decides which record
is "last" within a day, and some dirt (re-sent copies, missing keys, dates with
a time part, misspelt types, NaN efficacy).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangeforge.functions.columns import quoted
from rangeforge.session import fresh_work_path
from rangeforge.sources.csv_records import read_records
from rangeforge.spec import RECORD_TYPES

# Declared schema of the raw log, in delivery column order.
RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sub_ID", T.LongType()),
        T.StructField("sub_age", T.IntegerType()),
        T.StructField("sub_sex", T.StringType()),
        T.StructField("sub_shift", T.StringType()),
        T.StructField("sub_team", T.StringType()),
        T.StructField("sub_role", T.StringType()),
        T.StructField("sub_colls_same_sex_prtn", T.DoubleType()),
        T.StructField("sub_workstyle_h", T.StringType()),
        T.StructField("sup_ID", T.LongType()),
        T.StructField("sup_age", T.IntegerType()),
        T.StructField("sup_sub_age_diff", T.IntegerType()),
        T.StructField("sup_sex", T.StringType()),
        T.StructField("sup_role", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_week_in_series", T.IntegerType()),
        T.StructField("event_day_in_series", T.IntegerType()),
        T.StructField("event_weekday_num", T.IntegerType()),
        T.StructField("actual_efficacy_h", T.DoubleType()),
        T.StructField("record_comptype", T.StringType()),
        T.StructField("recorded_efficacy", T.DoubleType()),
        T.StructField("record_note", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Log column -> name used from the record table on.
RENAMES = {
    "event_date": "d0_date",
    "event_week_in_series": "d0_week_in_series",
    "event_day_in_series": "d0_day_in_series",
    "event_weekday_num": "d0_weekday_num",
    "actual_efficacy_h": "d0_eff_act_val",
    "record_comptype": "d0_rec_comptype",
    "recorded_efficacy": "d0_eff_rec_val",
    "sub_workstyle_h": "sub_workstyle",
}

# The 20 log columns the jobs use, in record-table order (seq is added in front).
USED_COLUMNS = (
    "sub_ID",
    "event_date",
    "sub_age",
    "sub_sex",
    "sub_shift",
    "sub_team",
    "sub_role",
    "sub_colls_same_sex_prtn",
    "sub_workstyle_h",
    "sup_ID",
    "sup_age",
    "sup_sub_age_diff",
    "sup_sex",
    "sup_role",
    "event_week_in_series",
    "event_day_in_series",
    "event_weekday_num",
    "actual_efficacy_h",
    "record_comptype",
    "recorded_efficacy",
)

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def read_behavior_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet behaviour log with the declared schema."""
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path)


def read_event_log(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a behaviour log in the raw-log schema: CSV with headers (``fmt="csv"``, a ``.csv``
    path or a folder of ``.csv`` files) or Parquet."""
    fmt = fmt or ("csv" if _is_csv(spark, path) else "parquet")
    return read_event_log_csv(spark, path) if fmt == "csv" else read_behavior_log(spark, path)


def _is_csv(spark: SparkSession, path: str) -> bool:
    if path.lower().endswith((".csv", ".parquet")):
        return path.lower().endswith(".csv")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return any(f.getPath().getName().lower().endswith(".csv") for f in files)


#: Stands for a blank CSV field, so that quoted empty text stays text.
_BLANK = "\x00blank"


def read_event_log_csv(spark: SparkSession, path: str, notes_span_lines: bool = True) -> DataFrame:
    """Read a CSV behaviour log, one file or a folder of files with a header line each.

    Columns are found by name in each file's own header, so files may order them
    differently. A blank field is null and a quoted empty one is empty text; a value that
    does not fit its column is null. Quoted notes may span lines; large files are read by many
    tasks all the same, after a pass that counts quote signs. ``notes_span_lines=False`` saves
    that pass where no note does. Only a file with an odd number of quote signs stays in one task.

    The parsed log is stored once as Parquet in the work folder, since text is slow to read
    and the record table and its quarantine each read the log.

    A log without ``seq`` is numbered by file name, then by position in the file, so
    "last in the day" stays defined; its files are never split.
    """
    headers = _first_lines(spark, path)
    by_name = sorted(headers, key=lambda file: (file.rsplit("/", 1)[-1], file))
    order = {file: i for i, file in enumerate(by_name)}
    parts = [_read_alike(spark, [f for f in by_name if headers[f] == header], order, notes_span_lines) for header in sorted(set(headers.values()))]
    if not parts:
        return spark.createDataFrame([], RAW_LOG_SCHEMA)
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    stored = fresh_work_path(spark, "csv-log")
    log.write.mode("errorifexists").parquet(stored)
    return read_behavior_log(spark, stored)


def _first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The header line of every file (one row per file reaches the driver)."""
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value", place.alias("place"))
    return {r["file"]: r["header"] for r in lines.groupBy("file").agg(F.min_by("value", "place").alias("header")).collect()}


def _read_alike(spark: SparkSession, files: list[str], order: dict[str, int], notes_span_lines: bool) -> DataFrame:
    """Read files that share one header."""
    options = {"header": True, "escape": '"', "nullValue": _BLANK, "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    reader = spark.read.options(**options)
    paths = [unquote(f) for f in files]
    columns = reader.csv(paths[0]).columns
    numbered = "seq" in columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    if numbered and notes_span_lines:
        records, uneven = read_records(spark, paths)
        fields = ", ".join(f"{quoted(c)} string" for c in columns)
        parsed = {k: str(v).lower() if isinstance(v, bool) else v for k, v in options.items() if k != "header"}
        raw = records.select(F.from_csv("record", fields, parsed).alias("row")).select("row.*")
        if uneven:
            raw = raw.unionByName(reader.schema(schema).option("multiLine", True).csv([unquote(f) for f in uneven]))
    else:
        raw = reader.schema(schema).option("multiLine", not numbered).csv(paths)
    if not numbered:
        # The lower 33 bits count the rows of a partition, and a whole file is in one.
        position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        raw = raw.select("*", F.col("_metadata.file_path").alias("_file"), position.alias("_position"))
        numbers = spark.createDataFrame([(f, order[f]) for f in files], "_file string, _number long")
        raw = raw.join(F.broadcast(numbers), "_file").withColumn("seq", F.shiftleft("_number", 33) + F.col("_position"))
    present = set(raw.columns)
    return raw.select(*[(F.col(f.name) if f.name in present else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in RAW_LOG_SCHEMA.fields])


def parse_log_date(event_date: Column) -> Column:
    """The date in the first ten characters of ``event_date``; null unless they form a valid date."""
    head = F.substring(event_date, 1, 10)
    return F.when(event_date.rlike(_DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))


def normalize_events(log: DataFrame) -> DataFrame:
    """Keep seq and the 20 used log columns, rename eight and type the date.

    One row per input row: repeats, null keys and NaN values pass unchanged.
    """
    cols = [F.col("seq")]
    for name in USED_COLUMNS:
        if name == "event_date":
            cols.append(parse_log_date(F.col(name)).alias("d0_date"))
        else:
            cols.append(F.col(name).alias(RENAMES.get(name, name)))
    return log.select(*cols)


def type_is_known(type_col: Column, types=RECORD_TYPES) -> Column:
    """True when the record type equals one of ``types`` exactly; false for null."""
    return F.coalesce(type_col.isin(*types), F.lit(False))


def quarantine_reason(sub_id: Column, parsed_date: Column) -> Column:
    """Why a record cannot be used, or null when it can."""
    return (
        F.when(sub_id.isNull() & parsed_date.isNull(), F.lit("missing worker and date"))
        .when(sub_id.isNull(), F.lit("missing worker"))
        .when(parsed_date.isNull(), F.lit("missing or invalid date"))
    )


RECORD_TABLE_COLUMNS = (
    "seq",
    "sub_ID",
    "d0_date",
    "sub_age",
    "sub_sex",
    "sub_shift",
    "sub_team",
    "sub_role",
    "sub_colls_same_sex_prtn",
    "sub_workstyle",
    "sup_ID",
    "sup_age",
    "sup_sub_age_diff",
    "sup_sex",
    "sup_role",
    "d0_week_in_series",
    "d0_day_in_series",
    "d0_weekday_num",
    "d0_eff_act_val",
    "d0_rec_comptype",
    "d0_eff_rec_val",
    "loaded_at",
    "type_known",
)


def typed_records(log: DataFrame) -> DataFrame:
    """Renamed, typed records with a ``quarantine_reason`` column (null when usable).

    Row-local only: no shuffle, so it runs in one pass next to the scan.
    """
    renamed = log.select(
        "seq",
        *[
            (parse_log_date(F.col(n)) if n == "event_date" else F.col(n)).alias(RENAMES.get(n, n))
            for n in USED_COLUMNS
        ],
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        F.col("record_note"),
        F.col("event_date").alias("event_date_raw"),
    )
    return renamed.select(
        *[c for c in RECORD_TABLE_COLUMNS if c not in ("type_known", "d0_eff_rec_val")],
        F.when(~F.isnan("d0_eff_rec_val"), F.col("d0_eff_rec_val")).alias("d0_eff_rec_val"),
        type_is_known(F.col("d0_rec_comptype")).alias("type_known"),
        quarantine_reason(F.col("sub_ID"), F.col("d0_date")).alias("quarantine_reason"),
        "event_date_raw",
        "record_note",
    )


def collapse_copies(records: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``: re-sent copies are exact, so any one of them stands for all.

    Spark de-duplicates map-side before the shuffle on ``key``, so a group of
    many copies never reaches one task whole.
    """
    return records.dropDuplicates([key])


def ingest_event_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into (usable records, quarantined records).

    Usable records have a worker and a valid date, one row per distinct seq, in
    the record-table layout. Quarantined records keep their raw date text and a
    reason; they are also collapsed by seq so a re-sent bad record counts once.
    Copies are exact, so each side is filtered before its copies are collapsed and
    only its own rows are shuffled.
    """
    typed = typed_records(log)
    good = collapse_copies(typed.where(F.col("quarantine_reason").isNull())).select(*RECORD_TABLE_COLUMNS)
    bad = collapse_copies(typed.where(F.col("quarantine_reason").isNotNull())).select(
        "seq", "sub_ID", "event_date_raw", "d0_rec_comptype", "loaded_at", "quarantine_reason"
    )
    return good, bad


def clean_records(log: DataFrame) -> DataFrame:
    """Usable records of a raw log (see ``ingest_event_log``)."""
    return ingest_event_log(log)[0]


def write_record_tables(good: DataFrame, bad: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the record table (partitioned by month of the record date) and its quarantine.

    Rows are dealt by month first, and adaptive execution splits large months, so a month
    has few files of a good size.
    """
    (
        good.withColumn("d0_month", F.date_format("d0_date", "yyyy-MM"))
        .hint("rebalance", F.col("d0_month"))
        .write.mode("errorifexists")
        .partitionBy("d0_month")
        .parquet(table_path)
    )
    bad.write.mode("errorifexists").parquet(quarantine_path)


def read_record_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a record table written by ``write_record_tables`` in its column order."""
    return spark.read.parquet(table_path).select(*RECORD_TABLE_COLUMNS)
