"""Comparing a Spark result with a DuckDB result, and running DuckDB over table folders."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view under its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat() if (v.hour or v.minute or v.second or v.microsecond) else v.date().isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat() if (v.hour or v.minute or v.second or v.microsecond) else v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in records]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6) if math.isfinite(v) else (1e300 if v > 0 else -1e300)))
        elif isinstance(v, (int, bool)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, duck_rel, key=None, rel: float = 1e-7, abs_: float = 1e-9, check_columns: bool = True):
    """A Spark DataFrame and a DuckDB relation or another Spark DataFrame hold the same rows (any order, floats within tolerance)."""
    s_cols = spark_df.columns
    d_cols = list(duck_rel.columns)
    if check_columns:
        assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    s_rows = rows_of(spark_df.collect())
    d_rows = rows_of(duck_rel.collect() if hasattr(duck_rel, "collect") else duck_rel.fetchall())
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)}, duck {len(d_rows)}"
    if key:
        idx = [s_cols.index(k) for k in key]

        def sk(r):
            return _sort_key([r[i] for i in idx])

    else:
        sk = _sort_key
    s_rows.sort(key=sk)
    d_rows.sort(key=sk)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        for c, x, y in zip(s_cols, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: spark {x!r} duck {y!r}\n spark row {a}\n duck row  {b}"
