"""Ingest and rollup on made-up log rows with the odd cases the real log has."""

from __future__ import annotations

import datetime as dt

from rangeforge.operators.rollup import daily_rollup
from rangeforge.sources import event_log as EL

NAN = float("nan")


def _log(spark, rows):
    """Made-up raw records: (seq, worker, date text, type, efficacy, sex)."""
    full = []
    for seq, w, date, typ, eff, sex in rows:
        rec = {f.name: None for f in EL.RAW_LOG_SCHEMA.fields}
        rec.update(seq=seq, sub_ID=w, event_date=date, record_comptype=typ, recorded_efficacy=eff, sub_sex=sex)
        rec.update(event_week_in_series=1, event_day_in_series=1, event_weekday_num=0, loaded_at=dt.datetime(2021, 1, 3))
        full.append(tuple(rec[f.name] for f in EL.RAW_LOG_SCHEMA.fields))
    return spark.createDataFrame(full, EL.RAW_LOG_SCHEMA)


ROWS = [
    (1, 10, "2021-01-01", "Efficacy", 0.5, "F"),
    (2, 10, "2021-01-01T09:00:00", "Efficacy", NAN, "M"),
    (3, 10, "2021-01-01", "Presence", None, None),
    (3, 10, "2021-01-01", "Presence", None, None),
    (4, 10, "2021-01-01", "presence", None, None),
    (5, 10, "2021-01-01", "Efficacy ", 0.9, None),
    (6, 10, "2021-01-01", None, None, None),
    (7, None, "2021-01-01", "Efficacy", 0.7, "F"),
    (8, 10, None, "Efficacy", 0.7, "F"),
    (9, 10, "2021-02-30", "Efficacy", 0.7, "F"),
    (10, 10, "garbage", "Efficacy", 0.7, "F"),
]


def test_ingest_collapses_copies_and_quarantines_unusable_records(spark):
    good, bad = EL.ingest_event_log(_log(spark, ROWS))
    good_rows = {r["seq"]: r for r in good.collect()}
    assert sorted(good_rows) == [1, 2, 3, 4, 5, 6]
    assert good_rows[2]["d0_date"] == dt.date(2021, 1, 1) and good_rows[2]["d0_eff_rec_val"] is None
    assert good_rows[4]["type_known"] is False and good_rows[6]["type_known"] is False
    assert good_rows[1]["type_known"] is True
    reasons = {r["seq"]: r["quarantine_reason"] for r in bad.collect()}
    assert set(reasons) == {7, 8, 9, 10}
    assert reasons[7] == "missing worker"


def test_rollup_takes_the_last_known_value_and_exact_type_counts(spark):
    good, _ = EL.ingest_event_log(_log(spark, ROWS))
    day = daily_rollup(good).collect()
    assert len(day) == 1
    r = day[0]
    assert r["sub_sex"] == "M"
    assert r["d0_rec_comptype"] == "Efficacy "
    # seq 1 (0.5) and the misspelt seq 5 (0.9) carry values; NaN became null
    assert abs(r["d0_eff_rec_val"] - 0.7) < 1e-12
    assert r["rcomp_Presence"] == 1 and r["rcomp_Efficacy"] == 2


def test_normalize_keeps_every_row_and_nan(spark):
    out = EL.normalize_events(_log(spark, ROWS)).collect()
    assert len(out) == len(ROWS)
    assert any(r["d0_eff_rec_val"] is not None and r["d0_eff_rec_val"] != r["d0_eff_rec_val"] for r in out)


def test_csv_log_reads_back_like_the_parquet_log(spark, sf_tiny):
    from rangeforge.session import fresh_work_path
    from tests.frames import rows_of

    log = EL.read_behavior_log(spark, f"{sf_tiny}/behavior_records.parquet")
    path = fresh_work_path(spark, "test_csv_log")
    (
        log.write.option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = EL.read_event_log_csv(spark, path)
    assert back.schema == log.schema
    assert sorted(rows_of(back.collect()), key=repr) == sorted(rows_of(log.collect()), key=repr)


def test_csv_log_without_seq_gets_file_order(spark, tmp_path):
    path = str(tmp_path / "log.csv")
    with open(path, "w") as fh:
        fh.write("sub_ID,event_date,record_comptype,sub_sex\n1,2021-01-01,Presence,F\n1,2021-01-01,Presence,M\n")
    back = EL.read_event_log_csv(spark, path).orderBy("seq").collect()
    assert [r["sub_sex"] for r in back] == ["F", "M"]
    assert back[0]["seq"] < back[1]["seq"]


def test_read_event_log_picks_the_format_from_the_path(spark, sf_tiny, tmp_path):
    parquet = EL.read_event_log(spark, f"{sf_tiny}/behavior_records.parquet")
    assert parquet.schema == EL.RAW_LOG_SCHEMA
    path = str(tmp_path / "upload.csv")
    with open(path, "w") as fh:
        fh.write("seq,sub_ID,event_date,record_comptype\n5,1,2021-01-02,Idea\n")  # made-up upload line
    row = EL.read_event_log(spark, path).first()
    assert row["seq"] == 5 and row["record_comptype"] == "Idea" and row["sub_sex"] is None


def test_csv_folder_binds_columns_by_name_and_numbers_files_by_name(spark, tmp_path):
    # Made-up upload: the later-named file is larger and orders its columns differently.
    first = 'sub_ID,event_date,record_comptype,sub_team,record_note\n1,2021-01-01,Idea,Team 1,"two\nlines, ""quoted"""\n'
    later = "record_comptype,sub_team,sub_ID,record_note,event_date\n" + 'Slip,Team 2,1,"",2021-01-01\n' * 500 + "Feat,Team 3,1,,2021-01-01\n"
    (tmp_path / "day 1.csv").write_text(first)
    (tmp_path / "day 2.csv").write_text(later)
    rows = EL.read_event_log(spark, str(tmp_path)).orderBy("seq").collect()
    assert len(rows) == len({r["seq"] for r in rows}) == 502
    assert [rows[i]["sub_team"] for i in (0, 1, -1)] == ["Team 1", "Team 2", "Team 3"]
    assert [rows[i]["record_note"] for i in (0, 1, -1)] == ['two\nlines, "quoted"', "", None]


def test_csv_values_that_do_not_fit_are_null(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text('seq,sub_ID,event_date,recorded_efficacy\n1,abc,2021-01-01,NaN\n2,"",2021-01-01,high\n')  # made-up faults
    a, b = EL.read_event_log(spark, str(path)).orderBy("seq").collect()
    assert a["sub_ID"] is None and b["sub_ID"] is None
    assert a["recorded_efficacy"] != a["recorded_efficacy"] and b["recorded_efficacy"] is None
