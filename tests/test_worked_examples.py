"""Hand-worked examples: calendar windows over a panel with gaps, and every metric on six rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from rangeforge import spec
from rangeforge.operators import metrics as M

BASE = dt.date(2021, 1, 1)


def _panel(spark, rows):
    """Rollup-shaped rows from (worker, day, efficacy, teamworks); other counts are 0.

    The values are made up for the test.
    """
    out = []
    for worker, day, eff, tw in rows:
        rec = {"sub_ID": worker, "d0_date": BASE + dt.timedelta(days=day - 1), "d0_eff_rec_val": eff}
        for t in spec.RECORD_TYPES:
            rec[f"rcomp_{t}"] = tw if t == "Teamwork" else 0
        out.append(rec)
    schema = "sub_ID bigint, d0_date date, d0_eff_rec_val double, " + ", ".join(f"rcomp_{t} bigint" for t in spec.RECORD_TYPES)
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in out], schema)


WORKER = [(1, 1, 0.6, 1), (1, 2, None, 0), (1, 4, 0.8, 0), (1, 7, 1.0, 2), (1, 8, 0.5, 0), (1, 11, 0.9, 1)]
SECOND = [(2, 1, 0.7, 0), (2, 20, 0.9, 0)]

# day: lag 1, lag 3, prev 7 mean, prev 7 SD, career mean, career SD, teamworks per calendar day,
#      next-day efficacy, next 7 mean, next 7 teamworks
EXPECTED = {
    1: (None, None, None, None, 0.6, None, 1.0, None, 0.766667, 2),
    2: (0.6, None, None, None, 0.6, None, 0.5, None, 0.766667, 2),
    4: (None, 0.6, None, None, 0.7, 0.141421, 0.25, None, 0.8, 3),
    7: (None, 0.8, 0.8, 0.2, 0.8, 0.2, 0.428571, 0.5, None, None),
    8: (1.0, None, 0.766667, 0.251661, 0.725, 0.221736, 0.375, None, None, None),
    11: (None, 0.5, 0.8, 0.264575, 0.76, 0.207364, 0.363636, None, None, None),
}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=5e-7)


# actual, prediction, ceiling, floor
METRIC_ROWS = [
    (1.0, 1.0, 1.5, 0.5),
    (2.0, 1.5, 1.6, 1.0),
    (0.5, 1.0, 1.0, 0.8),
    (1.0, 1.0, 0.8, 1.25),
    (0.0, 0.0, 0.0, 0.0),
    (1.0, 0.5, 1.0, 0.25),
]


@pytest.fixture()
def metric_frame(spark):
    return spark.createDataFrame(
        [("m", 1, i, y, t, c, f) for i, (y, t, c, f) in enumerate(METRIC_ROWS)],
        "model_id string, sub_ID bigint, day int, y double, t double, c double, f double",
    )


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_point_metrics(metric_frame):
    r = _one(M.point_metrics(metric_frame, pred="t", actual="y"))
    assert math.isclose(r["MAE"], 0.25) and math.isclose(r["MSE"], 0.125)


def test_ceiling_metrics(metric_frame):
    r = _one(M.ceiling_metrics(metric_frame, pred="c", actual="y"))
    for name, want in zip(("PATGTC", "AMORPDAC", "AMIRPDBC", "OCE"), (0.333333, 0.041667, 0.173472, 0.215139)):
        assert math.isclose(r[name], want, abs_tol=5e-7), name


@pytest.mark.parametrize(
    "as_coded, want",
    [(False, (0.333333, 0.060208, 0.957427, 1.017635)), (True, (0.333333, 0.060208, 0.100173, 0.160382))],
)
def test_floor_metrics(metric_frame, as_coded, want):
    r = _one(M.floor_metrics(metric_frame, pred="f", actual="y", as_coded=as_coded))
    for name, w in zip(("PATLTF", "AMORPDBF", "AMIRPDAF", "OFE"), want):
        assert math.isclose(r[name], w, abs_tol=5e-7), name


@pytest.mark.parametrize("as_coded, pator, orp", [(False, 0.5, 0.291937), (True, 0.666667, 0.129750)])
def test_range_metrics(metric_frame, as_coded, pator, orp):
    r = _one(M.range_metrics(metric_frame, ceiling="c", floor="f", point="t", actual="y", as_coded=as_coded))
    assert math.isclose(r["MPRS"], 0.71, abs_tol=5e-7)
    assert math.isclose(r["IRP"], 0.166667, abs_tol=5e-7)
    assert math.isclose(r["MSADRE"], 0.733333, abs_tol=5e-7)
    assert math.isclose(r["PATOR"], pator, abs_tol=5e-7)
    assert math.isclose(r["ORP"], orp, abs_tol=5e-7)


def test_zero_ceilings_with_positive_actuals_are_infinitely_bad(spark):
    df = spark.createDataFrame([("m", 1.0, 0.0), ("m", 2.0, 0.0)], "model_id string, y double, c double")
    r = _one(M.ceiling_metrics(df, pred="c", actual="y"))
    assert r["PATGTC"] == 1.0 and math.isinf(r["AMORPDAC"]) and math.isinf(r["AMIRPDBC"]) and math.isinf(r["OCE"])


def test_never_violated_floor_is_finite_by_default_and_infinite_as_coded(spark):
    df = spark.createDataFrame([("m", 1.0, 0.5), ("m", 2.0, 1.0)], "model_id string, y double, f double")
    assert math.isfinite(_one(M.floor_metrics(df, pred="f", actual="y"))["OFE"])
    assert math.isinf(_one(M.floor_metrics(df, pred="f", actual="y", as_coded=True))["OFE"])


def test_perfect_range_has_infinite_orp(spark):
    df = spark.createDataFrame([("m", 1.0, 1.0, 1.0, 1.0)], "model_id string, y double, t double, c double, f double")
    r = _one(M.range_metrics(df, ceiling="c", floor="f", point="t", actual="y"))
    assert math.isinf(r["ORP"]) and r["MSADRE"] == 0.0
