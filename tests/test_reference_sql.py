"""Every job with reference SQL returns what the SQL returns, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import os

import pytest

from rangeforge import jobs
from rangeforge.reference_sql import BY_QUERY
from tests.frames import assert_same_rows, duckdb_over

KEYS = {
    "normalize_events": None,
    "encode_record_types": None,
    "column_helpers": None,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, tables)
    con = duckdb_over(tables)
    assert_same_rows(got, con.sql(BY_QUERY[name]))
