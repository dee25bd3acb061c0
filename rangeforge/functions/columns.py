"""Small column expressions shared by the operators."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def quoted(name: str) -> str:
    """A column name as SQL text, also when it holds dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """The column of exactly this name."""
    return F.col(quoted(name))


def text_list(values: list[str]) -> Column:
    """A constant array of strings, however long."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def clip_bound(c: Column) -> Column:
    """A bound as used everywhere: null, NaN and negative values become 0."""
    return F.greatest(F.when(~F.isnan(c), c), F.lit(0.0))


def bin_of(v: Column, top: Column, bins: int) -> Column:
    """Bin 1..bins of ``v`` on [0, top]; 0 below zero; 1 when top <= 0."""
    raw = F.least(F.lit(bins), (F.floor(F.lit(float(bins)) * v / top) + 1).cast("int"))
    return F.when(top <= 0, F.lit(1)).when(v < 0, F.lit(0)).otherwise(raw).cast("int")
