"""Tables behind the review plots, calibration, and data-quality counts.

Nothing is drawn: each operator returns the binned or aggregated rows a plot
or a reviewer needs. Per-model extremes are aggregated to one row per model
and joined back by broadcast (one row per model is a fixed, small bound), so
no window ever spans all rows of a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge import spec
from rangeforge.functions.columns import bin_of
from rangeforge.sources.event_log import parse_log_date, type_is_known
from rangeforge.spec import CEILING, KEYS


def point_diagnostics(points: DataFrame, tol: float = 0.1, bins: int = 20) -> DataFrame:
    """Predicted against actual in ``bins`` bins on a shared axis, zoned 'above', 'within'
    or 'below' a band of ``tol`` around the actual. A row without a forecast counts in the
    last predicted bin, 'within'."""
    top = F.lit(points.agg(F.max(F.greatest("t", "y"))).first()[0]).cast("double")
    t, y = F.col("t"), F.col("y")
    zone = F.when(t > y + tol, F.lit("above")).when(t < y - tol, F.lit("below")).otherwise(F.lit("within"))
    return (
        points.select(bin_of(y, top, bins).alias("actual_bin"), bin_of(t, top, bins).alias("predicted_bin"), zone.alias("zone"))
        .groupBy("actual_bin", "predicted_bin", "zone")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def bound_diagnostics(bounds: DataFrame, bins: int = 20) -> DataFrame:
    """Each bound against the actual, binned per model, zoned 'safe' or 'violated'."""
    p, y = F.col("predicted"), F.col("actual")
    top = bounds.groupBy("model_id").agg(F.max(F.greatest(p, y)).alias("_top"))
    safe = F.when(F.col("model_type") == CEILING, p >= y).otherwise(p <= y)
    return (
        bounds.join(F.broadcast(top), "model_id")
        .select(
            "model_id",
            bin_of(y, F.col("_top"), bins).alias("actual_bin"),
            bin_of(p, F.col("_top"), bins).alias("bound_bin"),
            F.when(safe, F.lit("safe")).otherwise(F.lit("violated")).alias("zone"),
        )
        .groupBy("model_id", "actual_bin", "bound_bin", "zone")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


#: Widths of one range that differ by no more than this are one width.
WIDTH_NOISE = 1e-9


def range_profile(ranges: DataFrame, bins: int = 20) -> DataFrame:
    """Per range and width bucket: mean gaps of actual, ceiling and floor from the point.

    A range whose width is the same on every row (such as MAE +/- a constant) is one bin:
    its widths differ by floating-point noise alone.
    """
    w = F.col("predicted_ceiling") - F.col("predicted_floor")
    ext = ranges.groupBy("model_id").agg(F.min(w).alias("_lo"), F.max(w).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    width_bin = F.when(hi - lo <= WIDTH_NOISE, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor(F.lit(float(bins)) * (w - lo) / (hi - lo)) + 1).cast("int"))
    )
    t = F.col("predicted_target")
    return (
        ranges.join(F.broadcast(ext), "model_id")
        .select(
            "model_id",
            width_bin.cast("int").alias("width_bin"),
            (F.col("actual_target") - t).alias("_a"),
            (F.col("predicted_ceiling") - t).alias("_c"),
            (F.col("predicted_floor") - t).alias("_f"),
        )
        .groupBy("model_id", "width_bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("_a").alias("mean_actual_gap"),
            F.avg("_c").alias("mean_ceiling_gap"),
            F.avg("_f").alias("mean_floor_gap"),
        )
    )


def deviation_extents(points: DataFrame, ceilings: DataFrame, point_model: str = spec.POINT_MODEL) -> DataFrame:
    """Largest |t - y| of the point model, largest |c - t| per ceiling, their maximum
    ('all_ceilings', from a rollup) and the largest t or y ('axis')."""
    with_t = ceilings.join(points.select(*KEYS, "t"), list(KEYS))
    per_ceiling = (
        with_t.rollup("model_id")
        .agg(F.max(F.abs(F.col("predicted") - F.col("t"))).alias("max_abs_gap"))
        .select(F.coalesce("model_id", F.lit("all_ceilings")).alias("model_id"), "max_abs_gap")
    )
    point = points.agg(
        F.max(F.abs(F.col("t") - F.col("y"))).alias("_gap"),
        F.max(F.greatest("t", "y")).alias("_axis"),
    ).select(F.inline(F.array(
        F.struct(F.lit(point_model).alias("model_id"), F.col("_gap").alias("max_abs_gap")),
        F.struct(F.lit("axis").alias("model_id"), F.col("_axis").alias("max_abs_gap")),
    )))
    return point.unionByName(per_ceiling)


def coverage_by_multiplier(sd_ranges: DataFrame, multipliers=spec.SD_MULTIPLIERS) -> DataFrame:
    """Coverage, miss shares and mean width of each spread-multiple range."""
    c, f, y = F.col("predicted_ceiling"), F.col("predicted_floor"), F.col("actual_target")
    ids = sd_ranges.sparkSession.createDataFrame(
        [(float(k), f"{spec.RANGE_PREFIX}SD_{k}") for k in multipliers], "multiplier double, model_id string"
    )
    agg = sd_ranges.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((f <= y) & (y <= c)).alias("_in"),
        F.count_if(y < f).alias("_below"),
        F.count_if(y > c).alias("_above"),
        F.avg(c - f).alias("mean_width"),
    )
    n = F.col("rows").cast("double")
    return agg.join(F.broadcast(ids), "model_id").select(
        "multiplier",
        "model_id",
        "rows",
        (F.col("_in") / n).alias("coverage"),
        (F.col("_below") / n).alias("below"),
        (F.col("_above") / n).alias("above"),
        "mean_width",
    )


QUALITY_CHECKS = ("total", "resent_copy", "null_worker", "bad_date", "unknown_type", "null_type", "efficacy_missing", "efficacy_nan", "late")


def event_log_quality_report(log: DataFrame) -> DataFrame:
    """Rows flagged by each data check of a raw behaviour log.

    One shuffle: flags are counted per ``seq`` (map-side combined, so a seq with
    many copies never reaches a task whole), then summed into one row.
    """
    d = parse_log_date(F.col("event_date"))
    typ = F.col("record_comptype")
    eff = F.col("recorded_efficacy")
    flags = {
        "null_worker": F.col("sub_ID").isNull(),
        "bad_date": d.isNull(),
        "unknown_type": typ.isNotNull() & ~type_is_known(typ),
        "null_type": typ.isNull(),
        "efficacy_missing": (typ == "Efficacy") & (eff.isNull() | F.isnan(eff)),
        "efficacy_nan": F.isnan(eff),
        "late": d.isNotNull() & (F.col("loaded_at") >= F.date_add(d, 2).cast("timestamp_ntz")),
    }
    per_seq = log.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in flags.items()]
    )
    totals = per_seq.agg(
        F.sum("_n").alias("total"),
        F.sum(F.col("_n") - 1).alias("resent_copy"),
        *[F.sum(k).alias(k) for k in flags],
    )
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("check"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("rows")) for k in QUALITY_CHECKS]))
    )
