"""Wide vocabularies in the panel, and merging new records into a stored panel."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rangeforge import jobs
from rangeforge.spec import DUMMY_COLUMNS, KEYS, LAST_VALUE_COLUMNS
from tests.frames import assert_same_rows

N_LEVELS = 3000


@pytest.fixture(scope="module")
def shifts(spark):
    """Made-up shifts: thousands of names, some that differ only in case, spaces or dots."""
    names = [f"Shift {i}" for i in range(N_LEVELS - 5)] + ["Day", "day", "DAY", "St. Ives", "a_b", "a b", None]
    return spark.createDataFrame(list(enumerate(names)), "seq long, sub_shift string"), names


def test_one_hot_job_names_each_flag(spark, tmp_path):
    """One output row per record and flag, also when names differ only in case."""
    rows = [(1, "Day"), (2, "day"), (2, "day"), (3, None)]
    log = spark.createDataFrame(rows, "seq long, sub_shift string")
    wide = log.select("seq", "sub_shift", *[F.lit(None).cast(f.dataType).alias(f.name) for f in jobs.EL.RAW_LOG_SCHEMA.fields if f.name not in ("seq", "sub_shift")])
    wide.write.parquet(os.path.join(tmp_path, "behavior_records.parquet"))
    got = jobs.one_hot_all(spark, str(tmp_path)).collect()
    expected = [(s, v, f"{level} (sub_shift)", int(v == level)) for s, v in rows for level in ("Day", "day")]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def records(spark, rows):
    """(seq, worker, day, team, type, efficacy) as usable typed records."""
    fixed = {"seq", "sub_ID", "d0_date", "sub_team", "d0_rec_comptype", "d0_eff_rec_val"}
    table = spark.createDataFrame([(s, w, dt.date(2021, 1, 1) + dt.timedelta(d), team, t, e) for s, w, d, team, t, e in rows], "seq long, sub_ID long, d0_date date, sub_team string, d0_rec_comptype string, d0_eff_rec_val double")
    text = {*DUMMY_COLUMNS, "d0_rec_comptype"}
    return table.select("*", *[F.lit(None).cast("string" if c in text else "int").alias(c) for c in LAST_VALUE_COLUMNS if c not in fixed])


@pytest.mark.parametrize("cutoff", ["2021-12-01 00:00:00", "2021-06-15 12:00:00"])
def test_refreshed_panel_does_not_depend_on_the_cutoff(spark, sf_tiny, cutoff):
    found = jobs.refresh_panel(spark, sf_tiny, cutoff)
    expected = jobs.build_panel(spark, sf_tiny)
    assert found.columns == expected.columns
    assert found.select(*KEYS).distinct().count() == found.count()
    assert_same_rows(found, expected, key=KEYS)
