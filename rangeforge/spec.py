"""Fixed vocabulary of the range-forecasting pipeline.

Column names, record types, window lengths, multipliers and loss ids live here
so that every operator takes them as arguments with these values as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

ENTITY = "sub_ID"
DATE = "d0_date"
KEYS = (ENTITY, DATE)

# The 14 record types of the behaviour log, in sorted order. A record counts as
# a type only when its text equals one of these exactly (case and spaces count).
RECORD_TYPES = (
    "Absence",
    "Disruption",
    "Efficacy",
    "Feat",
    "Idea",
    "Lapse",
    "Onboarding",
    "Presence",
    "Resignation",
    "Sabotage",
    "Sacrifice",
    "Slip",
    "Teamwork",
    "Termination",
)

# The eight behaviours that get lags, windows and rates: panel name -> record type.
BEHAVIOURS = (
    ("ideas", "Idea"),
    ("lapses", "Lapse"),
    ("feats", "Feat"),
    ("slips", "Slip"),
    ("teamworks", "Teamwork"),
    ("disruptions", "Disruption"),
    ("sacrifices", "Sacrifice"),
    ("sabotages", "Sabotage"),
)

# Attributes carried from the log to the day as "last non-null by seq".
LAST_VALUE_COLUMNS = (
    "sub_age",
    "sub_sex",
    "sub_shift",
    "sub_team",
    "sub_role",
    "sub_colls_same_sex_prtn",
    "sup_ID",
    "sup_age",
    "sup_sub_age_diff",
    "sup_sex",
    "sup_role",
    "d0_week_in_series",
    "d0_day_in_series",
    "d0_weekday_num",
    "d0_rec_comptype",
)

# Categorical attributes that become 0/1 dummies (first sorted level dropped).
DUMMY_COLUMNS = ("sub_sex", "sub_shift", "sub_team", "sub_role", "sup_sex", "sup_role")

EFFICACY = "d0_eff_rec_val"

# Spread multipliers of the SD bounds, written as in the model ids; the two ends
# give 50% and 90% normal intervals.
SD_MULTIPLIERS = ("0.67449", "0.7", "0.8", "0.9", "1.0", "1.1", "1.2", "1.3", "1.644854")

# Custom asymmetric losses of the network bounds: (loss id, family, parameter).
# A: squared gap -/+ m * gap; B: squared gap; C: squared relative gap, 50x when
# unsafe; D: squared gap, m x when unsafe (D_5: absolute gap when safe, 100x
# squared when unsafe); E: squared gap when safe, 10 x gap^8 when unsafe.
LOSSES = (
    ("A_1", "A", 0.5),
    ("A_2", "A", 0.55),
    ("A_3", "A", 0.6),
    ("A_4", "A", 0.65),
    ("A_5", "A", 0.7),
    ("A_6", "A", 0.75),
    ("A_7", "A", 0.8),
    ("A_8", "A", 0.85),
    ("A_9", "A", 0.9),
    ("A_10", "A", 1.0),
    ("A_11", "A", 1.1),
    ("B_1", "B", 0.0),
    ("C_1", "C", 50.0),
    ("D_1", "D", 10.0),
    ("D_2", "D", 30.0),
    ("D_3", "D", 50.0),
    ("D_4", "D", 100.0),
    ("D_5", "D5", 100.0),
    ("D_6", "D", 200.0),
    ("E_1", "E", 10.0),
)

CEILING_PREFIX = "clng_"
FLOOR_PREFIX = "flr_"
RANGE_PREFIX = "jnt_rng_"
NETWORK_TAG = "_cstm_"
POINT_MODEL = "BT"

BASE_TARGET = "Base Target"
CEILING = "Ceiling"
FLOOR = "Floor"
JOINT_RANGE = "Joint Range"

METRIC_COLUMNS = (
    "MAE",
    "MSE",
    "PATGTC",
    "AMORPDAC",
    "AMIRPDBC",
    "OCE",
    "PATLTF",
    "AMORPDBF",
    "AMIRPDAF",
    "OFE",
    "MPRS",
    "IRP",
    "PATOR",
    "MSADRE",
    "ORP",
)
LEADERBOARD_COLUMNS = ("model_id", "model_type", "model_parameters_description") + METRIC_COLUMNS + ("rank",)

DEFAULT_SEED = 101
DEFAULT_TASK = "eff_30"
VALID_SHARE = 0.333
TEST_SHARE = 0.333


def lag_columns() -> list[str]:
    """The 30 lag columns, in panel order."""
    cols = [f"dm{k}_eff_rec_val" for k in range(1, 5)]
    cols += ["dm1_presence_yn", "dm1_absence_yn"]
    for k in range(1, 4):
        cols += [f"dm{k}_{b}_rec_num" for b, _ in BEHAVIOURS]
    return cols


def trailing_columns(days: int) -> list[str]:
    p = f"prev_{days}_d_"
    return [p + "eff_rec_mean", p + "eff_rec_sd", p + "presences_num", p + "absences_num"] + [
        f"{p}{b}_rec_num" for b, _ in BEHAVIOURS
    ]


def career_columns() -> list[str]:
    cols = ["career_eff_rec_mean", "career_eff_rec_sd", "career_presences_per_cal_d", "career_absences_per_cal_d"]
    for b, _ in BEHAVIOURS:
        cols += [f"career_{b}_rec_per_cal_d", f"career_{b}_rec_per_d_pres"]
    return cols


def next_day_columns() -> list[str]:
    return ["dp1_resignation_yn", "dp1_termination_yn", "dp1_presence_yn", "dp1_absence_yn", "dp1_eff_rec_val"] + [
        f"dp1_{b}_rec_num" for b, _ in BEHAVIOURS
    ]


def forward_columns(days: int) -> list[str]:
    p = f"nxt_{days}_d_"
    return (
        [p + "resignation_yn", p + "termination_yn", p + "presences_num", p + "absences_num"]
        + [f"{p}{b}_rec_num" for b, _ in BEHAVIOURS]
        + [p + "eff_rec_mean", p + "eff_rec_sd"]
    )


def strict_null_policy_columns() -> list[str]:
    """The 65 columns a row must have for the strict null policy: trailing, next day, forward."""
    return trailing_columns(7) + trailing_columns(30) + next_day_columns() + forward_columns(7) + forward_columns(30)


def sentinel_columns() -> list[str]:
    """Same-day efficacy and the 30 lags, filled with -1 after the windows."""
    return [EFFICACY] + lag_columns()


@dataclass(frozen=True)
class TaskPreset:
    """What one forecasting task reads and predicts."""

    task_id: str
    target: str
    horizon_days: int
    features: tuple[str, ...]
    dummy_prefixes: tuple[str, ...]
    naive_persistence: str
    naive_mean: str
    spread: str = "career_eff_rec_sd"
    extra: dict = field(default_factory=dict, compare=False)

    @classmethod
    def from_row(cls, row) -> "TaskPreset":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            task_id=d["task_id"],
            target=d["target"],
            horizon_days=int(d["horizon_days"]),
            features=tuple(d["features"]),
            dummy_prefixes=tuple(d["dummy_prefixes"]),
            naive_persistence=d["naive_persistence"],
            naive_mean=d["naive_mean"],
            spread=d["spread"],
        )


def sd_model_ids(side_prefix: str) -> list[tuple[str, float]]:
    return [(f"{side_prefix}SD_{k}", float(k)) for k in SD_MULTIPLIERS]
