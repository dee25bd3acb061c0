"""The exact forest against a plain recursive tree, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rangeforge.operators.exact_forest import draws, exact_forest_forecast

START = dt.date(2022, 1, 1)
SCHEMA = "split string, sub_ID long, d0_date date, a double, `b.c` double, d double, label double"


def made_up_rows(n: int, seed: int) -> list[tuple]:
    """Two inputs are on a coarse grid, so that values tie and inputs part the rows alike."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, d = rng.randrange(12) / 4, rng.randrange(3) - 1.0, rng.random()
        rows.append(("train" if i % 4 else "validation", i // 5, START + dt.timedelta(i % 5), a, b, d, a * b + rng.random()))
    return rows


def grow(rows: list[tuple[tuple, float, int]]):
    """(inputs, label, times) rows -> a function that predicts, by trying every split."""
    total = sum(t for _, _, t in rows)
    mean = sum(y * t for _, y, t in rows) / total
    best = None
    if len({y for _, y, _ in rows}) > 1:
        for i in range(len(rows[0][0])):
            values = sorted({x[i] for x, _, _ in rows})
            for low, high in zip(values, values[1:]):
                left = [(y, t) for x, y, t in rows if x[i] <= low]
                n = sum(t for _, t in left)
                s = sum(y * t for y, t in left)
                gain = (s / n - (mean * total - s) / (total - n)) ** 2 * n * (total - n)
                if best is None or gain > best[0] + 1e-9:
                    best = (gain, i, (low + high) / 2)
    if best is None:
        return lambda x: mean
    _, i, threshold = best
    sides = [grow([r for r in rows if (r[0][i] > threshold) == right]) for right in (False, True)]
    return lambda x: sides[x[i] > threshold](x)


@pytest.mark.parametrize("block_rows", [100_000, 7])
def test_one_tree_equals_a_plain_tree(spark, block_rows):
    rows = made_up_rows(60, 1)
    predict = grow([(r[3:6], r[6], 1) for r in rows if r[0] == "train"])
    want = {(r[1], r[2]): predict(r[3:6]) for r in rows if r[0] == "validation"}
    got = exact_forest_forecast(spark.createDataFrame(rows, SCHEMA), ["a", "b.c", "d"], num_trees=1, bootstrap=False, block_rows=block_rows).collect()
    assert {(r.sub_ID, r.d0_date): r.value for r in got} == pytest.approx(want)
    assert {(r.sub_ID, r.d0_date): r.actual for r in got} == {(r[1], r[2]): r[6] for r in rows if r[0] == "validation"}


def test_forest_is_the_mean_of_plain_trees_over_its_draws(spark):
    rows = made_up_rows(40, 2)
    table = spark.createDataFrame(rows, SCHEMA)
    drawn = table.select("sub_ID", "d0_date", *[draws(7, F.lit(t)).alias(f"t{t}") for t in range(3)]).collect()
    times = {(r.sub_ID, r.d0_date): r[2:] for r in drawn}
    trees = [grow([(r[3:6], r[6], times[r[1], r[2]][t]) for r in rows if r[0] == "train" and times[r[1], r[2]][t]]) for t in range(3)]
    want = {(r[1], r[2]): sum(tree(r[3:6]) for tree in trees) / 3 for r in rows if r[0] == "validation"}
    for parts in (1, 3):
        got = exact_forest_forecast(table.repartition(parts), ["a", "b.c", "d"], seed=7, num_trees=3).collect()
        assert {(r.sub_ID, r.d0_date): r.value for r in got} == pytest.approx(want)


def test_odd_rows(spark):
    """A constant label, missing inputs, a predicted row without a label, and no rows to fit."""
    rows = [("train", i, START, float(i), 0.0, 0.0, 0.7) for i in range(6)]
    rows += [("train", 9, START, None, 0.0, 0.0, 5.0), ("validation", 10, START, None, float("nan"), 0.0, None)]
    got = exact_forest_forecast(spark.createDataFrame(rows, SCHEMA), ["a", "b.c", "d"], num_trees=4).collect()
    assert [(r.sub_ID, r.actual) for r in got] == [(10, None)] and got[0].value == pytest.approx(0.7)
    with pytest.raises(ValueError, match="train"):
        exact_forest_forecast(spark.createDataFrame(rows[-1:], SCHEMA), ["a"])
