"""Reference SQL (DuckDB dialect) for the deterministic jobs of ``rangeforge.jobs``.

Each constant states, in plain SQL over the tables registered as views under
their own names, what one job returns. The test suite runs both and compares.
They are written for clarity, not speed: lags are self-joins, windows are SQL
``RANGE`` frames, the split is one global ``row_number``.
"""

from __future__ import annotations

from rangeforge import spec

_TYPES = ", ".join(f"'{t}'" for t in spec.RECORD_TYPES)


def _clip(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan({x}) OR ({x}) < 0 THEN 0.0 ELSE ({x}) END)"


# ------------------------------------------------------------------ the log

_PARSED_DATE = (
    "CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(event_date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

_CLEAN_CTE = f"""
parsed AS (SELECT *, {_PARSED_DATE} AS parsed_date FROM behavior_records),
one_per_seq AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
clean AS (
  SELECT seq, sub_ID, parsed_date AS d0_date, sub_age, sub_sex, sub_shift, sub_team, sub_role,
         sub_colls_same_sex_prtn, sub_workstyle_h AS sub_workstyle, sup_ID, sup_age, sup_sub_age_diff,
         sup_sex, sup_role, event_week_in_series AS d0_week_in_series, event_day_in_series AS d0_day_in_series,
         event_weekday_num AS d0_weekday_num, actual_efficacy_h AS d0_eff_act_val, record_comptype AS d0_rec_comptype,
         CASE WHEN isnan(recorded_efficacy) THEN NULL ELSE recorded_efficacy END AS d0_eff_rec_val,
         loaded_at, coalesce(record_comptype IN ({_TYPES}), false) AS type_known
  FROM one_per_seq WHERE sub_ID IS NOT NULL AND parsed_date IS NOT NULL)
"""

_LAST = ",\n".join(f"  arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in spec.LAST_VALUE_COLUMNS)
_COUNTS = ",\n".join(
    f"  CAST(count(*) FILTER (WHERE d0_rec_comptype = '{t}') AS BIGINT) AS rcomp_{t}" for t in spec.RECORD_TYPES
)

_ROLLUP_CTE = f"""
{_CLEAN_CTE},
roll AS (
SELECT sub_ID, d0_date,
{_LAST},
  avg(d0_eff_rec_val) AS d0_eff_rec_val,
{_COUNTS}
FROM clean GROUP BY sub_ID, d0_date)
"""

_PANEL_CTE = f"""
{_ROLLUP_CTE},
p AS (SELECT *, datediff('day', DATE '1970-01-01', d0_date) AS day,
             min(datediff('day', DATE '1970-01-01', d0_date)) OVER (PARTITION BY sub_ID) AS first_day,
             max(datediff('day', DATE '1970-01-01', d0_date)) OVER (PARTITION BY sub_ID) AS last_day
      FROM roll)
"""

NORMALIZE_EVENTS = f"""
SELECT seq, sub_ID, {_PARSED_DATE} AS d0_date, sub_age, sub_sex, sub_shift, sub_team, sub_role,
       sub_colls_same_sex_prtn, sub_workstyle_h AS sub_workstyle, sup_ID, sup_age, sup_sub_age_diff, sup_sex, sup_role,
       event_week_in_series AS d0_week_in_series, event_day_in_series AS d0_day_in_series,
       event_weekday_num AS d0_weekday_num, actual_efficacy_h AS d0_eff_act_val, record_comptype AS d0_rec_comptype,
       recorded_efficacy AS d0_eff_rec_val
FROM behavior_records
"""

ENCODE_RECORD_TYPES = "SELECT seq, record_comptype, " + ", ".join(
    f"CAST(coalesce(record_comptype = '{t}', false) AS INTEGER) AS rcomp_{t}" for t in spec.RECORD_TYPES
) + " FROM behavior_records"

INGEST_EVENT_LOG = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

DAILY_ROLLUP = f"WITH {_ROLLUP_CTE} SELECT * FROM roll"

CALENDAR_PARTS = f"""WITH {_ROLLUP_CTE}
SELECT sub_ID, d0_date, CAST(dayofmonth(d0_date) AS INTEGER) AS d0_day_of_month_num,
       CAST(month(d0_date) AS INTEGER) AS d0_month_of_year_num FROM roll"""


def _lag_sql() -> str:
    cols, joins = [], []
    for k in range(1, 5):
        joins.append(f"LEFT JOIN p l{k} ON l{k}.sub_ID = p.sub_ID AND l{k}.day = p.day - {k}")
        cols.append(f"l{k}.d0_eff_rec_val AS dm{k}_eff_rec_val")
    cols += ["l1.rcomp_Presence AS dm1_presence_yn", "l1.rcomp_Absence AS dm1_absence_yn"]
    for k in range(1, 4):
        cols += [f"l{k}.rcomp_{t} AS dm{k}_{b}_rec_num" for b, t in spec.BEHAVIOURS]
    return f"WITH {_PANEL_CTE} SELECT p.sub_ID, p.d0_date, {', '.join(cols)} FROM p {' '.join(joins)}"


CALENDAR_LAGS = _lag_sql()


def _trailing_sql(days: int) -> str:
    gate = f"first_day <= day - {days - 1}"
    pre = f"prev_{days}_d_"
    parts = [
        f"CASE WHEN {gate} THEN avg(d0_eff_rec_val) OVER w END AS {pre}eff_rec_mean",
        f"CASE WHEN {gate} THEN stddev_samp(d0_eff_rec_val) OVER w END AS {pre}eff_rec_sd",
        f"CASE WHEN {gate} THEN CAST(sum(rcomp_Presence) OVER w AS BIGINT) END AS {pre}presences_num",
        f"CASE WHEN {gate} THEN CAST(sum(rcomp_Absence) OVER w AS BIGINT) END AS {pre}absences_num",
    ] + [f"CASE WHEN {gate} THEN CAST(sum(rcomp_{t}) OVER w AS BIGINT) END AS {pre}{b}_rec_num" for b, t in spec.BEHAVIOURS]
    return (
        f"WITH {_PANEL_CTE} SELECT sub_ID, d0_date, {', '.join(parts)} FROM p "
        f"WINDOW w AS (PARTITION BY sub_ID ORDER BY day RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    )


TRAILING_WINDOW_7 = _trailing_sql(7)
TRAILING_WINDOW_30 = _trailing_sql(30)

_CAREER_WINDOW = "WINDOW w AS (PARTITION BY sub_ID ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

CAREER_STATS = f"""WITH {_PANEL_CTE}
SELECT sub_ID, d0_date, avg(d0_eff_rec_val) OVER w AS career_eff_rec_mean,
       stddev_samp(d0_eff_rec_val) OVER w AS career_eff_rec_sd,
       sum(rcomp_Presence) OVER w / (day - first_day + 1) AS career_presences_per_cal_d,
       sum(rcomp_Absence) OVER w / (day - first_day + 1) AS career_absences_per_cal_d
FROM p {_CAREER_WINDOW}"""

CAREER_RATES = (
    f"WITH {_PANEL_CTE} SELECT sub_ID, d0_date, "
    + ", ".join(f"sum(rcomp_{t}) OVER w / (day - first_day + 1) AS career_{b}_rec_per_cal_d" for b, t in spec.BEHAVIOURS)
    + ", "
    + ", ".join(
        f"CASE WHEN sum(rcomp_Presence) OVER w <> 0 THEN sum(rcomp_{t}) OVER w / sum(rcomp_Presence) OVER w END AS career_{b}_rec_per_d_pres"
        for b, t in spec.BEHAVIOURS
    )
    + f" FROM p {_CAREER_WINDOW}"
)

NEXT_DAY_TARGETS = (
    f"WITH {_PANEL_CTE} SELECT p.sub_ID, p.d0_date, n.rcomp_Resignation AS dp1_resignation_yn, "
    "n.rcomp_Termination AS dp1_termination_yn, n.rcomp_Presence AS dp1_presence_yn, n.rcomp_Absence AS dp1_absence_yn, "
    "n.d0_eff_rec_val AS dp1_eff_rec_val, "
    + ", ".join(f"n.rcomp_{t} AS dp1_{b}_rec_num" for b, t in spec.BEHAVIOURS)
    + " FROM p LEFT JOIN p n ON n.sub_ID = p.sub_ID AND n.day = p.day + 1"
)


def _forward_sql(days: int) -> str:
    gate = f"last_day >= day + {days}"
    pre = f"nxt_{days}_d_"
    srcs = [("Resignation", "resignation_yn"), ("Termination", "termination_yn"), ("Presence", "presences_num"), ("Absence", "absences_num")]
    srcs += [(t, f"{b}_rec_num") for b, t in spec.BEHAVIOURS]
    parts = [f"CASE WHEN {gate} THEN CAST(coalesce(sum(rcomp_{t}) OVER w, 0) AS BIGINT) END AS {pre}{n}" for t, n in srcs]
    parts += [
        f"CASE WHEN {gate} THEN avg(d0_eff_rec_val) OVER w END AS {pre}eff_rec_mean",
        f"CASE WHEN {gate} THEN stddev_samp(d0_eff_rec_val) OVER w END AS {pre}eff_rec_sd",
    ]
    return (
        f"WITH {_PANEL_CTE} SELECT sub_ID, d0_date, {', '.join(parts)} FROM p "
        f"WINDOW w AS (PARTITION BY sub_ID ORDER BY day RANGE BETWEEN 1 FOLLOWING AND {days} FOLLOWING)"
    )


FORWARD_WINDOW_7 = _forward_sql(7)
FORWARD_WINDOW_30 = _forward_sql(30)


# The eff_30 columns of a panel built from the log, one row per panel row, plus
# the strict-policy flag; shared by build_task_panel and career_band_check.
_BUILT_PANEL_CTE = f"""
{_PANEL_CTE},
f AS (
  SELECT p.sub_ID, p.d0_date, p.d0_eff_rec_val, p.d0_weekday_num, p.d0_day_in_series,
         CAST(coalesce(p.sub_sex = 'M', false) AS INTEGER) AS sub_sex_M,
         avg(p.d0_eff_rec_val) OVER wc AS career_eff_rec_mean,
         stddev_samp(p.d0_eff_rec_val) OVER wc AS career_eff_rec_sd,
         sum(p.rcomp_Absence) OVER wc / (p.day - p.first_day + 1) AS career_absences_per_cal_d,
         CASE WHEN p.first_day <= p.day - 29 THEN CAST(sum(p.rcomp_Idea) OVER w30 AS BIGINT) END AS prev_30_d_ideas_rec_num,
         CASE WHEN p.first_day <= p.day - 29 THEN avg(p.d0_eff_rec_val) OVER w30 END AS prev_30_d_eff_rec_mean,
         CASE WHEN p.first_day <= p.day - 29 THEN stddev_samp(p.d0_eff_rec_val) OVER w30 END AS prev_30_d_eff_rec_sd,
         CASE WHEN p.first_day <= p.day - 6 THEN stddev_samp(p.d0_eff_rec_val) OVER w7 END AS prev_7_d_eff_rec_sd,
         CASE WHEN p.last_day >= p.day + 30 THEN avg(p.d0_eff_rec_val) OVER n30 END AS nxt_30_d_eff_rec_mean,
         CASE WHEN p.last_day >= p.day + 30 THEN stddev_samp(p.d0_eff_rec_val) OVER n30 END AS nxt_30_d_eff_rec_sd,
         CASE WHEN p.last_day >= p.day + 7 THEN stddev_samp(p.d0_eff_rec_val) OVER n7 END AS nxt_7_d_eff_rec_sd,
         (SELECT q.d0_eff_rec_val FROM p q WHERE q.sub_ID = p.sub_ID AND q.day = p.day + 1) AS dp1_eff_rec_val,
         EXISTS (SELECT 1 FROM p q WHERE q.sub_ID = p.sub_ID AND q.day = p.day + 1) AS has_next_day
  FROM p
  WINDOW wc AS (PARTITION BY p.sub_ID ORDER BY p.day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY p.sub_ID ORDER BY p.day RANGE BETWEEN 29 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY p.sub_ID ORDER BY p.day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW),
         n30 AS (PARTITION BY p.sub_ID ORDER BY p.day RANGE BETWEEN 1 FOLLOWING AND 30 FOLLOWING),
         n7 AS (PARTITION BY p.sub_ID ORDER BY p.day RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING))
"""
# A built-panel row passes the strict policy exactly when: the 30-day trailing gate
# holds and the last 7 days have two efficacy values (so every trailing mean and SD
# exists); the next day has a row with efficacy; the 30-day forward gate holds and
# the next 7 days have two efficacy values.
_STRICT_BUILT = (
    "prev_30_d_eff_rec_sd IS NOT NULL AND prev_7_d_eff_rec_sd IS NOT NULL AND has_next_day "
    "AND dp1_eff_rec_val IS NOT NULL AND nxt_30_d_eff_rec_sd IS NOT NULL AND nxt_7_d_eff_rec_sd IS NOT NULL"
)

BUILD_TASK_PANEL = f"""WITH {_BUILT_PANEL_CTE}
SELECT sub_ID, d0_date, d0_eff_rec_val, career_eff_rec_mean, career_eff_rec_sd, career_absences_per_cal_d,
       d0_weekday_num, d0_day_in_series, prev_30_d_ideas_rec_num, prev_30_d_eff_rec_mean, prev_30_d_eff_rec_sd,
       sub_sex_M, nxt_30_d_eff_rec_mean AS label
FROM f"""


def _split_cte(kept: str, seed: int = spec.DEFAULT_SEED) -> str:
    return f"""
workers AS (SELECT sub_ID, count(*) AS rows, md5('{seed}:' || CAST(sub_ID AS VARCHAR)) AS h FROM {kept} GROUP BY sub_ID),
ranked AS (SELECT *, row_number() OVER (ORDER BY h) AS rank, count(*) OVER () AS n FROM workers),
splits AS (
  SELECT sub_ID, CASE
      WHEN rank <= floor((1.0::DOUBLE - 0.333::DOUBLE - 0.333::DOUBLE) * n) THEN 'train'
      WHEN rank <= floor((1.0::DOUBLE - 0.333::DOUBLE - 0.333::DOUBLE) * n) + floor(0.333::DOUBLE * n) THEN 'validation'
      ELSE 'test' END AS split, CAST(rank AS BIGINT) AS rank, CAST(rows AS BIGINT) AS rows
  FROM ranked)
"""


CAREER_BAND_CHECK = f"""WITH {_BUILT_PANEL_CTE},
kept AS (SELECT * FROM f WHERE {_STRICT_BUILT}),
{_split_cte('kept')},
v AS (SELECT k.sub_ID, nxt_30_d_eff_rec_mean AS y, career_eff_rec_mean AS t,
             {_clip('career_eff_rec_mean + career_eff_rec_sd')} AS c, {_clip('career_eff_rec_mean - career_eff_rec_sd')} AS fl
      FROM kept k JOIN splits s ON s.sub_ID = k.sub_ID WHERE s.split = 'validation'),
m AS (SELECT count(DISTINCT sub_ID) AS workers, count(*) AS rows, avg(abs(y - t)) AS MAE,
             count(*) FILTER (WHERE y > c OR y < fl) / count(*) AS PATOR,
             avg(abs(y - c) + abs(y - fl)) AS MSADRE FROM v)
SELECT CAST(workers AS BIGINT) AS workers, CAST(rows AS BIGINT) AS rows, MAE, PATOR, MSADRE,
       CASE WHEN MSADRE = 0 THEN 'inf'::DOUBLE ELSE pow(1 - PATOR, 2) / sqrt(MSADRE) END AS ORP
FROM m"""


def _quality_sql() -> str:
    d = _PARSED_DATE
    checks = [
        ("total", "count(*)"),
        ("resent_copy", "count(*) - count(DISTINCT seq)"),
        ("null_worker", "count(*) FILTER (WHERE sub_ID IS NULL)"),
        ("bad_date", f"count(*) FILTER (WHERE ({d}) IS NULL)"),
        ("unknown_type", f"count(*) FILTER (WHERE record_comptype IS NOT NULL AND record_comptype NOT IN ({_TYPES}))"),
        ("null_type", "count(*) FILTER (WHERE record_comptype IS NULL)"),
        ("efficacy_missing", "count(*) FILTER (WHERE record_comptype = 'Efficacy' AND (recorded_efficacy IS NULL OR isnan(recorded_efficacy)))"),
        ("efficacy_nan", "count(*) FILTER (WHERE isnan(recorded_efficacy))"),
        ("late", f"count(*) FILTER (WHERE ({d}) IS NOT NULL AND loaded_at >= CAST(({d}) + INTERVAL 2 DAY AS TIMESTAMP))"),
    ]
    return " UNION ALL ".join(f"SELECT '{n}' AS \"check\", CAST({e} AS BIGINT) AS rows FROM behavior_records" for n, e in checks)


EVENT_LOG_QUALITY_REPORT = _quality_sql()

# ------------------------------------------------------------------ stored panel



def _MISSING(c: str) -> str:
    return f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"


_STRICT_STORED = " AND ".join(f"NOT {_MISSING(c)}" for c in spec.strict_null_policy_columns())
_PD = "pd AS (SELECT DISTINCT * FROM person_days)"


def _fill(c: str) -> str:
    return f"CASE WHEN {_MISSING(c)} THEN -1 ELSE {c} END AS {c}"


FILL_SENTINEL = f"WITH {_PD} SELECT sub_ID, d0_date, " + ", ".join(
    f"CAST({_fill(c).rsplit(' AS ', 1)[0]} AS {'DOUBLE' if 'eff' in c else 'BIGINT'}) AS {c}" for c in spec.sentinel_columns()
) + " FROM pd"

DROP_INCOMPLETE = f"WITH {_PD} SELECT sub_ID, d0_date FROM pd WHERE {_STRICT_STORED}"

_EFF30_COLUMNS = (
    "d0_eff_rec_val, career_eff_rec_mean, career_eff_rec_sd, career_absences_per_cal_d, d0_weekday_num, d0_day_in_series, "
    "prev_30_d_ideas_rec_num, prev_30_d_eff_rec_mean, prev_30_d_eff_rec_sd, sub_sex_M"
)

SELECT_TASK = f"WITH {_PD} SELECT sub_ID, d0_date, {_EFF30_COLUMNS}, nxt_30_d_eff_rec_mean AS label FROM pd"

COLUMN_HELPERS = "SELECT sub_ID, d0_date, d0_eff_rec_val, sub_sex_M FROM person_days WHERE d0_weekday_num = 0"

SORT_DESCENDING = f"""WITH {_PD}
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN isnan(career_eff_rec_mean) THEN NULL ELSE career_eff_rec_mean END DESC NULLS LAST,
                                sub_ID, d0_date) AS BIGINT) AS position,
       sub_ID, d0_date, career_eff_rec_mean FROM pd"""

_KEPT_STORED = f"{_PD}, kept AS (SELECT * FROM pd WHERE {_STRICT_STORED})"

SPLIT_BY_ENTITY = f"WITH {_KEPT_STORED}, {_split_cte('kept')} SELECT * FROM splits"

_PREPARED = f"""{_KEPT_STORED}, {_split_cte('kept')},
prepared AS (
  SELECT k.sub_ID, k.d0_date, s.split,
         CASE WHEN {_MISSING('k.d0_eff_rec_val')} THEN -1.0 ELSE k.d0_eff_rec_val END AS d0_eff_rec_val,
         k.career_eff_rec_mean, k.career_eff_rec_sd, k.career_absences_per_cal_d, k.d0_weekday_num, k.d0_day_in_series,
         k.prev_30_d_ideas_rec_num, k.prev_30_d_eff_rec_mean, k.prev_30_d_eff_rec_sd, k.sub_sex_M,
         k.nxt_30_d_eff_rec_mean AS label
  FROM kept k JOIN splits s ON s.sub_ID = k.sub_ID)"""

PREPARE_MODEL_TABLE = f"WITH {_PREPARED} SELECT * FROM prepared"

SPLIT_SUMMARY = f"""WITH {_PREPARED},
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) t(split))
SELECT n.split, CAST(count(DISTINCT p.sub_ID) AS BIGINT) AS workers, CAST(count(p.sub_ID) AS BIGINT) AS rows
FROM names n LEFT JOIN prepared p ON p.split = n.split GROUP BY n.split
UNION ALL SELECT 'all', CAST(count(DISTINCT sub_ID) AS BIGINT), CAST(count(*) AS BIGINT) FROM prepared"""


def _standardize_sql() -> str:
    feats = [c.strip() for c in _EFF30_COLUMNS.split(",")]
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}" for c in feats)
    cols = ", ".join(
        f"CASE WHEN s_{c} = 0 THEN CAST({c} AS DOUBLE) - m_{c} ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}" for c in feats
    )
    return f"WITH {_PREPARED}, st AS (SELECT {stats} FROM prepared WHERE split = 'train') SELECT sub_ID, d0_date, split, {cols}, label FROM prepared, st"


STANDARDIZE = _standardize_sql()

# ------------------------------------------------------------------ stored predictions

_STORE_CTE = f"""
mp AS (SELECT DISTINCT * FROM model_predictions),
spreads AS (SELECT DISTINCT sub_ID, d0_date, career_eff_rec_sd FROM person_days),
bt AS (SELECT m.sub_ID, m.d0_date, m.value AS t, m.actual AS y, s.career_eff_rec_sd AS spread
       FROM mp m LEFT JOIN spreads s ON s.sub_ID = m.sub_ID AND s.d0_date = m.d0_date
       WHERE m.task_id = 'eff_30' AND m.model_id = 'BT'),
mae AS (SELECT avg(abs(y - t)) AS mae FROM bt),
ks AS (SELECT * FROM (VALUES {', '.join(f"('{k}', {k}::DOUBLE)" for k in spec.SD_MULTIPLIERS)}) v(k, kv)),
derived AS (
  SELECT 'clng_MAE' AS model_id, 'Ceiling' AS model_type, sub_ID, d0_date, {_clip('t + mae')} AS p, y, t FROM bt, mae
  UNION ALL SELECT 'flr_MAE', 'Floor', sub_ID, d0_date, {_clip('t - mae')}, y, t FROM bt, mae
  UNION ALL SELECT 'clng_SD_' || k, 'Ceiling', sub_ID, d0_date, {_clip('t + kv * spread')}, y, t FROM bt, ks
  UNION ALL SELECT 'flr_SD_' || k, 'Floor', sub_ID, d0_date, {_clip('t - kv * spread')}, y, t FROM bt, ks),
net AS (SELECT model_id, model_type, sub_ID, d0_date, {_clip('value')} AS p, actual AS y FROM mp
        WHERE task_id = 'eff_30' AND contains(model_id, '_cstm_')),
bounds AS (SELECT model_id, model_type, sub_ID, d0_date, p, y FROM derived UNION ALL SELECT * FROM net)
"""


def _bound_metrics_cte(as_coded: bool) -> str:
    inside_floor = "y < p" if as_coded else "y >= p"
    return f"""
cm AS (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE y > p) AS v,
              count(*) FILTER (WHERE y > p AND p <> 0) AS ko, sum(CASE WHEN y > p AND p <> 0 THEN pow((y - p) / p, 2) END) AS so,
              count(*) FILTER (WHERE y <= p AND p <> 0) AS ki, sum(CASE WHEN y <= p AND p <> 0 THEN pow((y - p) / p, 2) END) AS si
       FROM bounds WHERE model_type = 'Ceiling' GROUP BY model_id),
ceil_m AS (SELECT model_id, n, v / n AS PATGTC,
              CASE WHEN ko = 0 THEN CASE WHEN v = n THEN 'inf'::DOUBLE ELSE 0.0 END ELSE ko * so / n END AS AMORPDAC,
              CASE WHEN ki = 0 THEN 'inf'::DOUBLE ELSE sqrt(ki * si) / n END AS AMIRPDBC FROM cm),
fm AS (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE y < p) AS v,
              count(*) FILTER (WHERE y < p AND p <> 0) AS ko, sum(CASE WHEN y < p AND p <> 0 THEN pow((y - p) / p, 2) END) AS so,
              count(*) FILTER (WHERE {inside_floor} AND p <> 0) AS ki, sum(CASE WHEN {inside_floor} AND p <> 0 THEN pow((y - p) / p, 2) END) AS si
       FROM bounds WHERE model_type = 'Floor' GROUP BY model_id),
floor_m AS (SELECT model_id, n, v / n AS PATLTF,
              CASE WHEN ko = 0 THEN CASE WHEN v = n THEN 'inf'::DOUBLE ELSE 0.0 END ELSE ko * so / n END AS AMORPDBF,
              CASE WHEN ki = 0 THEN 'inf'::DOUBLE ELSE sqrt(ki * si) / n END AS AMIRPDAF FROM fm),
best_c AS MATERIALIZED (SELECT model_id, row_number() OVER (ORDER BY AMORPDAC + AMIRPDBC, model_id) AS r FROM ceil_m
           WHERE contains(model_id, '_cstm_') QUALIFY r <= 5),
best_f AS MATERIALIZED (SELECT model_id, row_number() OVER (ORDER BY AMORPDBF + AMIRPDAF, model_id) AS r FROM floor_m
           WHERE contains(model_id, '_cstm_') QUALIFY r <= 5)
"""


def _ranges_cte() -> str:
    return f"""
like_ranges AS (
  SELECT 'jnt_rng_MAE' AS model_id, sub_ID, d0_date, {_clip('t + mae')} AS c, t, y, {_clip('t - mae')} AS fl FROM bt, mae
  UNION ALL SELECT 'jnt_rng_SD_' || k, sub_ID, d0_date, {_clip('t + kv * spread')}, t, y, {_clip('t - kv * spread')} FROM bt, ks),
cross_ranges AS (
  SELECT 'jnt_rng_cstm_F' || bf.r || '_C' || bc.r AS model_id, bt.sub_ID, bt.d0_date,
         coalesce(nc.p, 0.0) AS c, bt.t, bt.y, coalesce(nf.p, 0.0) AS fl
  FROM bt CROSS JOIN best_c bc CROSS JOIN best_f bf
  LEFT JOIN net nc ON nc.model_id = bc.model_id AND nc.sub_ID = bt.sub_ID AND nc.d0_date = bt.d0_date
  LEFT JOIN net nf ON nf.model_id = bf.model_id AND nf.sub_ID = bt.sub_ID AND nf.d0_date = bt.d0_date),
ranges AS (SELECT * FROM like_ranges UNION ALL SELECT * FROM cross_ranges)
"""


def _range_metrics_select(as_coded: bool) -> str:
    out = "count(*) FILTER (WHERE y > c) + count(*) FILTER (WHERE y < fl)" if as_coded else "count(*) FILTER (WHERE y > c OR y < fl)"
    return f"""
rm AS (SELECT model_id, count(*) AS n, avg(CASE WHEN t <> 0 THEN abs(c - fl) / t END) AS MPRS,
              count(*) FILTER (WHERE c < fl) / count(*) AS IRP, ({out}) / count(*) AS PATOR,
              avg(abs(y - c) + abs(y - fl)) AS MSADRE FROM ranges GROUP BY model_id),
range_m AS (SELECT model_id, n, MPRS, IRP, PATOR, MSADRE,
                   CASE WHEN MSADRE = 0 THEN 'inf'::DOUBLE ELSE pow(1 - PATOR, 2) / sqrt(MSADRE) END AS ORP FROM rm)
"""


def _store_sql(body: str, as_coded: bool = False, ranges: bool = False) -> str:
    sql = f"WITH {_STORE_CTE}, {_bound_metrics_cte(as_coded)}"
    if ranges:
        sql += f", {_ranges_cte()}, {_range_metrics_select(as_coded)}"
    return sql + "\n" + body


MAE_CEILING = _store_sql("SELECT model_id, sub_ID, d0_date, p AS predicted, y AS actual FROM derived WHERE model_id = 'clng_MAE'")
MAE_FLOOR = _store_sql("SELECT model_id, sub_ID, d0_date, p AS predicted, y AS actual FROM derived WHERE model_id = 'flr_MAE'")
SD_CEILING = _store_sql("SELECT model_id, sub_ID, d0_date, p AS predicted, y AS actual FROM derived WHERE model_id LIKE 'clng_SD_%'")
SD_FLOOR = _store_sql("SELECT model_id, sub_ID, d0_date, p AS predicted, y AS actual FROM derived WHERE model_id LIKE 'flr_SD_%'")

POINT_METRICS = """WITH mp AS (SELECT DISTINCT * FROM model_predictions)
SELECT task_id, model_id, CAST(count(*) AS BIGINT) AS rows, avg(abs(actual - value)) AS MAE, avg(pow(actual - value, 2)) AS MSE
FROM mp WHERE model_id = 'BT' AND value IS NOT NULL AND NOT isnan(value) GROUP BY task_id, model_id"""

CEILING_METRICS = _store_sql(
    "SELECT model_id, CAST(n AS BIGINT) AS rows, PATGTC, AMORPDAC, AMIRPDBC, AMORPDAC + AMIRPDBC AS OCE FROM ceil_m"
)
_FLOOR_BODY = "SELECT model_id, CAST(n AS BIGINT) AS rows, PATLTF, AMORPDBF, AMIRPDAF, AMORPDBF + AMIRPDAF AS OFE FROM floor_m"
FLOOR_METRICS = _store_sql(_FLOOR_BODY)
FLOOR_METRICS_AS_CODED = _store_sql(_FLOOR_BODY, as_coded=True)

BEST_BOUNDS = _store_sql(
    """SELECT 'Ceiling' AS model_type, CAST(r AS INTEGER) AS rank, b.model_id, AMORPDAC + AMIRPDBC AS error
       FROM best_c b JOIN ceil_m USING (model_id)
       UNION ALL
       SELECT 'Floor', CAST(r AS INTEGER), b.model_id, AMORPDBF + AMIRPDAF FROM best_f b JOIN floor_m USING (model_id)"""
)

_RANGE_ROWS = "SELECT model_id, sub_ID, d0_date, c AS predicted_ceiling, t AS predicted_target, y AS actual_target, fl AS predicted_floor"
PAIR_BOUNDS = _store_sql(f"{_RANGE_ROWS} FROM like_ranges", ranges=True)
CROSS_BEST_BOUNDS = _store_sql(f"{_RANGE_ROWS} FROM cross_ranges", ranges=True)

_RANGE_METRICS_BODY = "SELECT model_id, CAST(n AS BIGINT) AS rows, MPRS, IRP, PATOR, MSADRE, ORP FROM range_m"
RANGE_METRICS = _store_sql(_RANGE_METRICS_BODY, ranges=True)
RANGE_METRICS_AS_CODED = _store_sql(_RANGE_METRICS_BODY, as_coded=True, ranges=True)

_METRICS = ", ".join(spec.METRIC_COLUMNS)
_LEADERBOARD_BODY = f"""
, point_m AS (SELECT 'BT' AS model_id, avg(abs(y - t)) AS MAE, avg(pow(y - t, 2)) AS MSE FROM bt WHERE t IS NOT NULL AND NOT isnan(t)),
stacked AS (
  SELECT model_id, MAE, MSE, NULL::DOUBLE AS PATGTC, NULL::DOUBLE AS AMORPDAC, NULL::DOUBLE AS AMIRPDBC, NULL::DOUBLE AS OCE,
         NULL::DOUBLE AS PATLTF, NULL::DOUBLE AS AMORPDBF, NULL::DOUBLE AS AMIRPDAF, NULL::DOUBLE AS OFE,
         NULL::DOUBLE AS MPRS, NULL::DOUBLE AS IRP, NULL::DOUBLE AS PATOR, NULL::DOUBLE AS MSADRE, NULL::DOUBLE AS ORP FROM point_m
  UNION ALL SELECT model_id, NULL, NULL, PATGTC, AMORPDAC, AMIRPDBC, AMORPDAC + AMIRPDBC, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ceil_m
  UNION ALL SELECT model_id, NULL, NULL, NULL, NULL, NULL, NULL, PATLTF, AMORPDBF, AMIRPDAF, AMORPDBF + AMIRPDAF, NULL, NULL, NULL, NULL, NULL FROM floor_m
  UNION ALL SELECT model_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, MPRS, IRP, PATOR, MSADRE, ORP FROM range_m),
labels AS (
  SELECT model_id, model_type, model_parameters_description FROM model_catalog
  UNION ALL
  SELECT 'jnt_rng_cstm_F' || bf.r || '_C' || bc.r, 'Joint Range',
         'C: ' || cc.model_parameters_description || ', F: ' || cf.model_parameters_description
  FROM best_c bc JOIN model_catalog cc ON cc.model_id = bc.model_id, best_f bf JOIN model_catalog cf ON cf.model_id = bf.model_id)
SELECT s.model_id, l.model_type, l.model_parameters_description, {', '.join('s.' + m for m in spec.METRIC_COLUMNS)},
       CAST(row_number() OVER (ORDER BY s.ORP DESC NULLS LAST, s.OFE ASC NULLS LAST, s.OCE ASC NULLS LAST, s.model_id) AS INTEGER) AS rank
FROM stacked s LEFT JOIN labels l ON l.model_id = s.model_id
"""
LEADERBOARD_FROM_STORE = _store_sql(_LEADERBOARD_BODY, ranges=True)

ATTACH_PREDICTIONS = """WITH mp AS (SELECT DISTINCT * FROM model_predictions),
pd AS (SELECT DISTINCT sub_ID, d0_date, career_eff_rec_sd, nxt_30_d_eff_rec_mean, nxt_7_d_eff_rec_mean FROM person_days)
SELECT m.model_id, m.task_id, m.sub_ID, m.d0_date, m.value, m.actual, pd.career_eff_rec_sd AS spread,
       CASE m.task_id WHEN 'eff_30' THEN pd.nxt_30_d_eff_rec_mean WHEN 'eff_7' THEN pd.nxt_7_d_eff_rec_mean END AS panel_target
FROM mp m LEFT JOIN pd ON pd.sub_ID = m.sub_ID AND pd.d0_date = m.d0_date"""

NAIVE_FORECAST = """WITH pd AS (SELECT DISTINCT * FROM person_days)
SELECT 'eff_7' AS task_id, 'naive_persistence' AS model_id, sub_ID, d0_date, prev_7_d_eff_rec_mean AS value, nxt_7_d_eff_rec_mean AS actual FROM pd
UNION ALL SELECT 'eff_7', 'naive_mean', sub_ID, d0_date, career_eff_rec_mean, nxt_7_d_eff_rec_mean FROM pd
UNION ALL SELECT 'eff_30', 'naive_persistence', sub_ID, d0_date, prev_30_d_eff_rec_mean, nxt_30_d_eff_rec_mean FROM pd
UNION ALL SELECT 'eff_30', 'naive_mean', sub_ID, d0_date, career_eff_rec_mean, nxt_30_d_eff_rec_mean FROM pd
UNION ALL SELECT 'tmw_7', 'naive_persistence', sub_ID, d0_date, CAST(prev_7_d_teamworks_rec_num AS DOUBLE), CAST(nxt_7_d_teamworks_rec_num AS DOUBLE) FROM pd
UNION ALL SELECT 'tmw_7', 'naive_mean', sub_ID, d0_date, CAST(prev_7_d_teamworks_rec_num AS DOUBLE), CAST(nxt_7_d_teamworks_rec_num AS DOUBLE) FROM pd
UNION ALL SELECT 'tmw_30', 'naive_persistence', sub_ID, d0_date, CAST(prev_30_d_teamworks_rec_num AS DOUBLE), CAST(nxt_30_d_teamworks_rec_num AS DOUBLE) FROM pd
UNION ALL SELECT 'tmw_30', 'naive_mean', sub_ID, d0_date, CAST(prev_30_d_teamworks_rec_num AS DOUBLE), CAST(nxt_30_d_teamworks_rec_num AS DOUBLE) FROM pd"""

NAIVE_BASELINE_METRICS = f"""WITH {_KEPT_STORED}, {_split_cte('kept')},
v AS (SELECT k.* FROM kept k JOIN splits s ON s.sub_ID = k.sub_ID WHERE s.split = 'validation'),
f AS (
  SELECT 'eff_7' AS task_id, 'naive_persistence' AS model_id, prev_7_d_eff_rec_mean AS t, nxt_7_d_eff_rec_mean AS y FROM v
  UNION ALL SELECT 'eff_7', 'naive_mean', career_eff_rec_mean, nxt_7_d_eff_rec_mean FROM v
  UNION ALL SELECT 'eff_30', 'naive_persistence', prev_30_d_eff_rec_mean, nxt_30_d_eff_rec_mean FROM v
  UNION ALL SELECT 'eff_30', 'naive_mean', career_eff_rec_mean, nxt_30_d_eff_rec_mean FROM v
  UNION ALL SELECT 'tmw_7', 'naive_persistence', prev_7_d_teamworks_rec_num, nxt_7_d_teamworks_rec_num FROM v
  UNION ALL SELECT 'tmw_7', 'naive_mean', prev_7_d_teamworks_rec_num, nxt_7_d_teamworks_rec_num FROM v
  UNION ALL SELECT 'tmw_30', 'naive_persistence', prev_30_d_teamworks_rec_num, nxt_30_d_teamworks_rec_num FROM v
  UNION ALL SELECT 'tmw_30', 'naive_mean', prev_30_d_teamworks_rec_num, nxt_30_d_teamworks_rec_num FROM v)
SELECT task_id, model_id, CAST(count(*) AS BIGINT) AS rows, avg(abs(y - t)) AS MAE, avg(pow(y - t, 2)) AS MSE
FROM f WHERE t IS NOT NULL AND NOT isnan(t) GROUP BY task_id, model_id"""

POINT_DIAGNOSTICS = """WITH mp AS (SELECT DISTINCT * FROM model_predictions),
bt AS (SELECT value AS t, actual AS y FROM mp WHERE task_id = 'eff_30' AND model_id = 'BT'),
top AS (SELECT max(greatest(t, y)) AS m FROM bt),
b AS (SELECT CASE WHEN m <= 0 THEN 1 WHEN y < 0 THEN 0 ELSE least(20, CAST(floor(20 * y / m) AS INTEGER) + 1) END AS actual_bin,
             CASE WHEN m <= 0 THEN 1 WHEN t < 0 THEN 0 ELSE least(20, CAST(floor(20 * t / m) AS INTEGER) + 1) END AS predicted_bin,
             CASE WHEN t > y + 0.1 THEN 'above' WHEN t < y - 0.1 THEN 'below' ELSE 'within' END AS zone
      FROM bt, top)
SELECT CAST(actual_bin AS INTEGER) AS actual_bin, CAST(predicted_bin AS INTEGER) AS predicted_bin, zone, CAST(count(*) AS BIGINT) AS rows
FROM b GROUP BY ALL"""

BOUND_DIAGNOSTICS = _store_sql(
    """, top AS (SELECT model_id, max(greatest(p, y)) AS m FROM bounds GROUP BY model_id),
b AS (SELECT model_id,
             CASE WHEN m <= 0 THEN 1 WHEN y < 0 THEN 0 ELSE least(20, CAST(floor(20 * y / m) AS INTEGER) + 1) END AS actual_bin,
             CASE WHEN m <= 0 THEN 1 WHEN p < 0 THEN 0 ELSE least(20, CAST(floor(20 * p / m) AS INTEGER) + 1) END AS bound_bin,
             CASE WHEN (model_type = 'Ceiling' AND p >= y) OR (model_type = 'Floor' AND p <= y) THEN 'safe' ELSE 'violated' END AS zone
      FROM bounds JOIN top USING (model_id))
SELECT model_id, CAST(actual_bin AS INTEGER) AS actual_bin, CAST(bound_bin AS INTEGER) AS bound_bin, zone, CAST(count(*) AS BIGINT) AS rows
FROM b GROUP BY ALL"""
)

RANGE_PROFILE = _store_sql(
    """, wr AS (SELECT *, c - fl AS w FROM ranges),
ext AS (SELECT model_id, min(w) AS lo, max(w) AS hi FROM wr GROUP BY model_id),
b AS (SELECT wr.*, CASE WHEN hi - lo <= 1e-9 THEN 1 ELSE least(20, CAST(floor(20 * (w - lo) / (hi - lo)) AS INTEGER) + 1) END AS width_bin
      FROM wr JOIN ext USING (model_id))
SELECT model_id, CAST(width_bin AS INTEGER) AS width_bin, CAST(count(*) AS BIGINT) AS rows, avg(y - t) AS mean_actual_gap,
       avg(c - t) AS mean_ceiling_gap, avg(fl - t) AS mean_floor_gap
FROM b GROUP BY model_id, width_bin""",
    ranges=True,
)

DEVIATION_EXTENTS = _store_sql(
    """, ceil_rows AS (
  SELECT model_id, abs(p - t) AS g FROM derived WHERE model_type = 'Ceiling'
  UNION ALL SELECT n.model_id, abs(n.p - bt.t) FROM net n JOIN bt ON bt.sub_ID = n.sub_ID AND bt.d0_date = n.d0_date
  WHERE n.model_type = 'Ceiling'),
per AS (SELECT model_id, max(g) AS max_abs_gap FROM ceil_rows GROUP BY model_id)
SELECT 'BT' AS model_id, max(abs(t - y)) AS max_abs_gap FROM bt
UNION ALL SELECT 'axis', max(greatest(t, y)) FROM bt
UNION ALL SELECT * FROM per
UNION ALL SELECT 'all_ceilings', max(max_abs_gap) FROM per"""
)

COVERAGE_BY_MULTIPLIER = _store_sql(
    """, r AS (SELECT 'jnt_rng_SD_' || k AS model_id, kv, y, {c} AS c, {f} AS fl FROM bt, ks)
SELECT kv AS multiplier, model_id, CAST(count(*) AS BIGINT) AS rows,
       count(*) FILTER (WHERE fl <= y AND y <= c) / count(*) AS coverage,
       count(*) FILTER (WHERE y < fl) / count(*) AS below, count(*) FILTER (WHERE y > c) / count(*) AS above,
       avg(c - fl) AS mean_width
FROM r GROUP BY kv, model_id""".format(c=_clip("t + kv * spread"), f=_clip("t - kv * spread"))
)

def _score_losses_sql() -> str:
    rows = []
    for loss_id, fam, m in spec.LOSSES:
        for side, sign_a in (("Ceiling", "-"), ("Floor", "+")):
            safe = "p >= y" if side == "Ceiling" else "p <= y"
            if fam == "A":
                e = f"pow(p - y, 2) {sign_a} {m}::DOUBLE * (p - y)"
            elif fam == "B":
                e = "pow(p - y, 2)"
            elif fam == "C":
                e = f"CASE WHEN p = 0 THEN NULL WHEN {safe} THEN pow((p - y) / p, 2) ELSE 50 * pow((p - y) / p, 2) END"
            elif fam == "D":
                e = f"CASE WHEN {safe} THEN pow(p - y, 2) ELSE {m}::DOUBLE * pow(p - y, 2) END"
            elif fam == "D5":
                e = f"CASE WHEN {safe} THEN abs(p - y) ELSE 100 * pow(p - y, 2) END"
            else:
                e = f"CASE WHEN {safe} THEN pow(p - y, 2) ELSE 10 * pow(p - y, 8) END"
            rows.append(
                f"SELECT task_id, model_id, '{loss_id}' AS loss_id, CAST(count({e}) AS BIGINT) AS rows, avg({e}) AS mean_loss "
                f"FROM nb WHERE model_type = '{side}' GROUP BY task_id, model_id"
            )
    return (
        f"WITH mp AS (SELECT DISTINCT * FROM model_predictions), nb AS (SELECT task_id, model_id, model_type, "
        f"{_clip('value')} AS p, actual AS y FROM mp WHERE model_type IN ('Ceiling', 'Floor'))\n" + "\nUNION ALL ".join(rows)
    )


SCORE_LOSSES = _score_losses_sql()


def _network_scores_cte(source: str) -> str:
    """CTEs ending in ``scores(model_id, sub_ID, d0_date, value)``: the eff_30 networks on ``source`` rows."""
    x = "list_value(" + ", ".join(f"CAST(src.{c.strip()} AS DOUBLE)" for c in _EFF30_COLUMNS.split(",")) + ")"
    return f"""
nw AS (SELECT * FROM network_weights WHERE task_id = 'eff_30'),
xrows AS (SELECT src.sub_ID, src.d0_date, {x} AS x FROM {source} src),
h1 AS (SELECT nw.model_id, r.sub_ID, r.d0_date, r.x, nw.w_hidden2, nw.b_hidden2, nw.w_output, nw.b_output,
              list_transform(range(0, 7), lambda j: greatest(0.0, nw.b_hidden1[j + 1] +
                  list_sum(list_transform(range(0, len(r.x)), lambda i: r.x[i + 1] * nw.w_hidden1[7 * i + j + 1])))) AS h
       FROM xrows r, nw),
h2 AS (SELECT *, list_transform(range(0, 4), lambda k: greatest(0.0, b_hidden2[k + 1] +
                  list_sum(list_transform(range(0, 7), lambda j: h[j + 1] * w_hidden2[4 * j + k + 1])))) AS g FROM h1),
scores AS (
  SELECT model_id, sub_ID, d0_date,
         CASE WHEN list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v))) THEN 0.0
              ELSE greatest(0.0, b_output + list_sum(list_transform(range(0, 4), lambda k: g[k + 1] * w_output[k + 1]))) END AS value
  FROM h2)
"""


def _score_networks_sql() -> str:
    return f"WITH pd0 AS (SELECT DISTINCT * FROM person_days), {_network_scores_cte('pd0')} SELECT * FROM scores"


SCORE_NETWORKS = _score_networks_sql()

def _naive_leaderboard_sql() -> str:
    """The deterministic run on the stored panel: naive-mean point, MAE and SD bounds, like pairs."""
    store = _STORE_CTE.replace(
        """bt AS (SELECT m.sub_ID, m.d0_date, m.value AS t, m.actual AS y, s.career_eff_rec_sd AS spread
       FROM mp m LEFT JOIN spreads s ON s.sub_ID = m.sub_ID AND s.d0_date = m.d0_date
       WHERE m.task_id = 'eff_30' AND m.model_id = 'BT'),""",
        """bt AS (SELECT sub_ID, d0_date, career_eff_rec_mean AS t, label AS y, career_eff_rec_sd AS spread
       FROM prepared WHERE split = 'validation'),""",
    ).replace("net AS (SELECT", "net AS (SELECT * FROM (SELECT").replace(
        "WHERE task_id = 'eff_30' AND contains(model_id, '_cstm_')),", "WHERE task_id = 'eff_30' AND contains(model_id, '_cstm_')) WHERE false),"
    )
    body = _LEADERBOARD_BODY.replace("'BT' AS model_id", "'naive_mean' AS model_id").replace(
        "SELECT model_id, model_type, model_parameters_description FROM model_catalog\n  UNION ALL",
        "SELECT model_id, model_type, model_parameters_description FROM model_catalog\n  UNION ALL SELECT 'naive_mean', 'Base Target', 'career mean efficacy'\n  UNION ALL",
    )
    like_only = _ranges_cte().replace("ranges AS (SELECT * FROM like_ranges UNION ALL SELECT * FROM cross_ranges)", "ranges AS (SELECT * FROM like_ranges)")
    return f"WITH {_PREPARED}, {store}, {_bound_metrics_cte(False)}, {like_only}, {_range_metrics_select(False)}\n{body}"


LEADERBOARD = _naive_leaderboard_sql()

SAVE_PREDICTIONS = _store_sql(
    """SELECT 'BT' AS model_id, 'Base Target' AS model_type, sub_ID, d0_date, t AS predicted, y AS actual FROM bt
UNION ALL SELECT model_id, model_type, sub_ID, d0_date, p, y FROM bounds"""
)


def _fixed_network_metrics_sql() -> str:
    metrics = _bound_metrics_cte(False).split("best_c AS")[0].rstrip().rstrip(",")
    return f"""WITH {_PREPARED}, vrows AS (SELECT * FROM prepared WHERE split = 'validation'), {_network_scores_cte('vrows')},
bounds AS (
  SELECT s.model_id, CASE WHEN s.model_id LIKE 'clng_%' THEN 'Ceiling' ELSE 'Floor' END AS model_type, s.sub_ID, s.d0_date,
         {_clip('s.value')} AS p, v.label AS y
  FROM scores s JOIN vrows v ON v.sub_ID = s.sub_ID AND v.d0_date = s.d0_date),
{metrics}
SELECT model_id, CAST(n AS BIGINT) AS rows, PATGTC, AMORPDAC, AMIRPDBC, AMORPDAC + AMIRPDBC AS OCE,
       NULL::DOUBLE AS PATLTF, NULL::DOUBLE AS AMORPDBF, NULL::DOUBLE AS AMIRPDAF, NULL::DOUBLE AS OFE FROM ceil_m
UNION ALL
SELECT model_id, CAST(n AS BIGINT), NULL, NULL, NULL, NULL, PATLTF, AMORPDBF, AMIRPDAF, AMORPDBF + AMIRPDAF FROM floor_m"""


FIXED_NETWORK_BOUND_METRICS = _fixed_network_metrics_sql()


WORKER_COVERAGE = _store_sql(
    """, r AS (SELECT model_id, sub_ID, y, c, fl FROM like_ranges WHERE model_id IN ('jnt_rng_MAE', 'jnt_rng_SD_1.0'))
SELECT sub_ID, CAST(count(*) FILTER (WHERE model_id = 'jnt_rng_SD_1.0') AS BIGINT) AS rows,
       count(*) FILTER (WHERE model_id = 'jnt_rng_SD_1.0' AND fl <= y AND y <= c) / count(*) FILTER (WHERE model_id = 'jnt_rng_SD_1.0') AS sd_coverage,
       count(*) FILTER (WHERE model_id = 'jnt_rng_MAE' AND fl <= y AND y <= c) / count(*) FILTER (WHERE model_id = 'jnt_rng_MAE') AS mae_coverage,
       avg(CASE WHEN model_id = 'jnt_rng_SD_1.0' THEN c - fl END) AS mean_sd_width
FROM r GROUP BY sub_ID""",
    ranges=True,
)


def _nan_safe(sql: str) -> str:
    """Wrap every ``isnan(x)`` as ``isnan(CAST(CAST(x AS VARCHAR) AS DOUBLE))``.

    DuckDB folds ``isnan`` over a Parquet column to false when the file's
    statistics (which leave NaN out) show no NaN; the text round trip hides
    the statistics so NaN values are still seen.
    """
    out, i = [], 0
    while True:
        j = sql.find("isnan(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        k, depth = j + len("isnan("), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
        inner = _nan_safe(sql[j + len("isnan(") : k - 1])
        out.append(sql[i:j] + f"isnan(CAST(CAST({inner} AS VARCHAR) AS DOUBLE))")
        i = k


# Query name -> reference SQL, for every job stated here.
PROMISED_COVERAGE_RANGES = f"""WITH forecasts AS (
  SELECT DISTINCT sub_ID, d0_date, value AS t, actual AS y FROM model_predictions
  WHERE task_id = 'eff_30' AND model_id = 'BT' AND NOT {_MISSING('value')}),
{_split_cte('forecasts')},
halves AS (SELECT f.*, s.rank <= (SELECT count(*) FROM splits) // 2 AS calibrates FROM forecasts f JOIN splits s ON s.sub_ID = f.sub_ID),
ordered AS (
  SELECT t, y, row_number() OVER (ORDER BY y - t) AS up, row_number() OVER (ORDER BY t - y) AS down, count(*) OVER () AS n
  FROM halves WHERE calibrates),
promises AS (SELECT * FROM (VALUES (0.5, 75), (0.9, 95)) p(promised, percent)),
offsets AS (
  SELECT CAST(promised AS DOUBLE) AS promised, max(n) AS calibration_rows,
         min(y - t) FILTER (WHERE 100 * up >= percent * n) AS ceiling_offset,
         min(t - y) FILTER (WHERE 100 * down >= percent * n) AS floor_offset
  FROM ordered, promises GROUP BY promised),
ranges AS (SELECT o.*, h.y, greatest(0, h.t + ceiling_offset) AS c, greatest(0, h.t - floor_offset) AS f FROM offsets o, halves h WHERE NOT h.calibrates)
SELECT promised, calibration_rows, count(*) AS check_rows, ceiling_offset, floor_offset, avg(CAST(f <= y AND y <= c AS INT)) AS coverage,
       avg(CAST(y > c AS INT)) AS above, avg(CAST(y < f AS INT)) AS below, avg(c - f) AS mean_width
FROM ranges GROUP BY ALL"""

BY_QUERY = {
    "promised_coverage_ranges": PROMISED_COVERAGE_RANGES,
    "normalize_events": NORMALIZE_EVENTS,
    "encode_record_types": ENCODE_RECORD_TYPES,
    "ingest_event_log": INGEST_EVENT_LOG,
    "daily_rollup": DAILY_ROLLUP,
    "calendar_parts": CALENDAR_PARTS,
    "calendar_lags": CALENDAR_LAGS,
    "trailing_window_7": TRAILING_WINDOW_7,
    "trailing_window_30": TRAILING_WINDOW_30,
    "career_stats": CAREER_STATS,
    "career_rates": CAREER_RATES,
    "next_day_targets": NEXT_DAY_TARGETS,
    "forward_window_7": FORWARD_WINDOW_7,
    "forward_window_30": FORWARD_WINDOW_30,
    "build_task_panel": BUILD_TASK_PANEL,
    "career_band_check": CAREER_BAND_CHECK,
    "event_log_quality_report": EVENT_LOG_QUALITY_REPORT,
    "fill_sentinel": FILL_SENTINEL,
    "drop_incomplete": DROP_INCOMPLETE,
    "select_task": SELECT_TASK,
    "column_helpers": COLUMN_HELPERS,
    "sort_descending": SORT_DESCENDING,
    "split_by_entity": SPLIT_BY_ENTITY,
    "prepare_model_table": PREPARE_MODEL_TABLE,
    "split_summary": SPLIT_SUMMARY,
    "standardize": STANDARDIZE,
    "attach_predictions": ATTACH_PREDICTIONS,
    "naive_forecast": NAIVE_FORECAST,
    "naive_baseline_metrics": NAIVE_BASELINE_METRICS,
    "mae_ceiling": MAE_CEILING,
    "mae_floor": MAE_FLOOR,
    "sd_ceiling": SD_CEILING,
    "sd_floor": SD_FLOOR,
    "point_metrics": POINT_METRICS,
    "ceiling_metrics": CEILING_METRICS,
    "floor_metrics": FLOOR_METRICS,
    "floor_metrics_as_coded": FLOOR_METRICS_AS_CODED,
    "best_bounds": BEST_BOUNDS,
    "pair_bounds": PAIR_BOUNDS,
    "cross_best_bounds": CROSS_BEST_BOUNDS,
    "range_metrics": RANGE_METRICS,
    "range_metrics_as_coded": RANGE_METRICS_AS_CODED,
    "leaderboard_from_store": LEADERBOARD_FROM_STORE,
    "point_diagnostics": POINT_DIAGNOSTICS,
    "bound_diagnostics": BOUND_DIAGNOSTICS,
    "range_profile": RANGE_PROFILE,
    "deviation_extents": DEVIATION_EXTENTS,
    "coverage_by_multiplier": COVERAGE_BY_MULTIPLIER,
    "score_losses": SCORE_LOSSES,
    "score_networks": SCORE_NETWORKS,
    "leaderboard": LEADERBOARD,
    "save_predictions": SAVE_PREDICTIONS,
    "export_leaderboard_csv": LEADERBOARD_FROM_STORE,
    "resume_leaderboard": LEADERBOARD_FROM_STORE,
    "fixed_network_bound_metrics": FIXED_NETWORK_BOUND_METRICS,
    "worker_coverage": WORKER_COVERAGE,
}
BY_QUERY = {name: _nan_safe(sql) for name, sql in BY_QUERY.items()}
# The public constants carry the same NaN-safe text as BY_QUERY.
for _name, _sql in BY_QUERY.items():
    globals()[_name.upper()] = _sql
