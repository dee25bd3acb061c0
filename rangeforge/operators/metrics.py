"""Evaluation metrics of point forecasts, bounds and ranges.

Each operator is one ``groupBy(model_id).agg(...)`` over a long table of all
models' rows, so every model is scored in the same scan with map-side partial
aggregation. Relative-error terms leave out rows whose bound is 0: for such a
set, ``K`` is its size and ``S`` its sum of ((y - p) / p)^2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeforge.functions.columns import INF


def _inf() -> Column:
    return F.lit(INF)


def _ks(cond: Column, p: Column, y: Column) -> tuple[Column, Column]:
    sel = cond & (p != 0)
    k = F.count_if(sel)
    s = F.sum(F.when(sel, F.pow((y - p) / p, 2)))
    return k, s


def point_metrics(rows: DataFrame, group=("model_id",), pred: str = "predicted", actual: str = "actual") -> DataFrame:
    """``rows`` (forecasts that are neither null nor NaN), ``MAE`` and ``MSE`` per group."""
    t, y = F.col(pred), F.col(actual)
    ok = rows.where(t.isNotNull() & ~F.isnan(t))
    return ok.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(y - t)).alias("MAE"),
        F.avg(F.pow(y - t, 2)).alias("MSE"),
    )


def _violation_metrics(rows: DataFrame, group, violated: Column, inside: Column, p: Column, y: Column, names) -> DataFrame:
    share_name, out_name, in_name, total_name = names
    k_out, s_out = _ks(violated, p, y)
    k_in, s_in = _ks(inside, p, y)
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(violated).alias("_v"),
        k_out.alias("_ko"),
        s_out.alias("_so"),
        k_in.alias("_ki"),
        s_in.alias("_si"),
    )
    n = F.col("rows").cast("double")
    share = F.col("_v") / n
    out_term = F.when(F.col("_ko") == 0, F.when(share == 1, _inf()).otherwise(F.lit(0.0))).otherwise(
        F.col("_ko") * F.col("_so") / n
    )
    in_term = F.when(F.col("_ki") == 0, _inf()).otherwise(F.sqrt(F.col("_ki") * F.col("_si")) / n)
    return agg.select(
        *group,
        "rows",
        share.alias(share_name),
        out_term.alias(out_name),
        in_term.alias(in_name),
        (out_term + in_term).alias(total_name),
    )


def ceiling_metrics(rows: DataFrame, group=("model_id",), pred: str = "predicted", actual: str = "actual") -> DataFrame:
    """PATGTC (share above the ceiling), AMORPDAC (K*S/n over rows above; when K = 0, infinity
    if every row is above, else 0), AMIRPDBC (sqrt(K*S)/n over rows at or below; infinity when
    K = 0) and OCE = AMORPDAC + AMIRPDBC, lower being better."""
    p, y = F.col(pred), F.col(actual)
    return _violation_metrics(rows, group, y > p, y <= p, p, y, ("PATGTC", "AMORPDAC", "AMIRPDBC", "OCE"))


def floor_metrics(rows: DataFrame, group=("model_id",), pred: str = "predicted", actual: str = "actual", as_coded: bool = False) -> DataFrame:
    """PATLTF, AMORPDBF, AMIRPDAF and OFE, mirroring the ceiling metrics below the floor.

    The in-range term is taken over rows at or above the floor; ``as_coded=True``
    takes it over the violating rows instead (an alternative definition), which makes a
    never-violated floor's OFE infinite.
    """
    p, y = F.col(pred), F.col(actual)
    inside = (y < p) if as_coded else (y >= p)
    return _violation_metrics(rows, group, y < p, inside, p, y, ("PATLTF", "AMORPDBF", "AMIRPDAF", "OFE"))


def range_metrics(
    ranges: DataFrame,
    group=("model_id",),
    as_coded: bool = False,
    ceiling: str = "predicted_ceiling",
    floor: str = "predicted_floor",
    point: str = "predicted_target",
    actual: str = "actual_target",
) -> DataFrame:
    """MPRS (mean |c - f| / t over rows with t != 0), IRP (share with c < f), PATOR (share
    outside the range; ``as_coded`` counts a row above the ceiling and below the floor
    twice), MSADRE (mean |y - c| + |y - f|) and ORP = (1 - PATOR)^2 / sqrt(MSADRE),
    infinity when MSADRE is 0; higher is better."""
    c, f, t, y = F.col(ceiling), F.col(floor), F.col(point), F.col(actual)
    if as_coded:
        outside = F.sum(F.when(y > c, 1).otherwise(0) + F.when(y < f, 1).otherwise(0))
    else:
        outside = F.count_if((y > c) | (y < f))
    agg = ranges.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(t != 0, F.abs(c - f) / t)).alias("MPRS"),
        F.count_if(c < f).alias("_inv"),
        outside.alias("_out"),
        F.avg(F.abs(y - c) + F.abs(y - f)).alias("MSADRE"),
    )
    n = F.col("rows").cast("double")
    pator = F.col("_out") / n
    orp = range_quality(pator, F.col("MSADRE"))
    return agg.select(*group, "rows", "MPRS", (F.col("_inv") / n).alias("IRP"), pator.alias("PATOR"), "MSADRE", orp.alias("ORP"))


def bound_sums(bounds: DataFrame, group=("model_id",), as_coded: bool = False, pred: str = "predicted", actual: str = "actual") -> DataFrame:
    """The sums that bound metrics are made of: ``rows``, violating rows ``_v``, and K and S of
    the violating (``_ko, _so``) and other rows (``_ki, _si``). Sums of parts can be added up."""
    p, y = F.col(pred), F.col(actual)
    is_ceiling = F.col("model_type") == "Ceiling"
    violated = F.when(is_ceiling, y > p).otherwise(y < p)
    floor_inside = (y < p) if as_coded else (y >= p)
    inside = F.when(is_ceiling, y <= p).otherwise(floor_inside)
    k_out, s_out = _ks(violated, p, y)
    k_in, s_in = _ks(inside, p, y)
    return bounds.groupBy(*group).agg(
        F.first("model_type").alias("_type"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(violated).alias("_v"),
        k_out.alias("_ko"),
        s_out.alias("_so"),
        k_in.alias("_ki"),
        s_in.alias("_si"),
    )


def bound_error_terms() -> tuple[Column, Column, Column]:
    """Share of violating rows, their error and the error of the others, from ``bound_sums``."""
    n = F.col("rows").cast("double")
    share = F.col("_v") / n
    out_term = F.when(F.col("_ko") == 0, F.when(share == 1, _inf()).otherwise(F.lit(0.0))).otherwise(F.col("_ko") * F.col("_so") / n)
    in_term = F.when(F.col("_ki") == 0, _inf()).otherwise(F.sqrt(F.col("_ki") * F.col("_si")) / n)
    return share, out_term, in_term


def range_quality(outside: Column, deviation: Column) -> Column:
    """ORP from the share of rows outside (PATOR) and the mean deviation (MSADRE)."""
    return F.when(deviation == 0, _inf()).otherwise(F.pow(1 - outside, 2) / F.sqrt(deviation))


def bound_metrics(bounds: DataFrame, group=("model_id",), as_coded: bool = False, pred: str = "predicted", actual: str = "actual") -> DataFrame:
    """Ceiling metrics for ``Ceiling`` rows and floor metrics for ``Floor`` rows, in one
    aggregate over all bounds (each model has one side), the other side's columns null."""
    agg = bound_sums(bounds, group, as_coded, pred, actual)
    share, out_term, in_term = bound_error_terms()
    c = F.col("_type") == "Ceiling"
    f = F.col("_type") == "Floor"
    return agg.select(
        *group,
        "rows",
        F.when(c, share).alias("PATGTC"),
        F.when(c, out_term).alias("AMORPDAC"),
        F.when(c, in_term).alias("AMIRPDBC"),
        F.when(c, out_term + in_term).alias("OCE"),
        F.when(f, share).alias("PATLTF"),
        F.when(f, out_term).alias("AMORPDBF"),
        F.when(f, in_term).alias("AMIRPDAF"),
        F.when(f, out_term + in_term).alias("OFE"),
    )
