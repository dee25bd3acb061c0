"""Large CSV logs with notes that span lines, split into many blocks. The notes are made up."""

from __future__ import annotations

import csv
import random

import pytest

from rangeforge.sources.event_log import read_event_log_csv

NOTES = ["", "late", 'said "fine", left', "two\nlines", '"\n"\n', "\n\n,", 'a "quoted\nword" and, more', "é\n" * 40]


def write_log(path, rows, end="\n", seed=1):
    rng = random.Random(seed)
    notes = []
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(["seq", "record_note", "sub_ID"])
        for i in range(rows):
            notes.append("x\n" * 4000 + str(i) if i % 400 == 7 else rng.choice(NOTES))
            out.writerow([i, notes[-1], i % 9])
    return notes


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_split_file_has_the_same_rows(spark, tmp_path, small_blocks, end):
    folder = tmp_path / "log of day"
    folder.mkdir()
    notes = write_log(folder / "a.csv", 1500, end)
    log = read_event_log_csv(spark, str(folder))
    assert log.rdd.getNumPartitions() > 20
    rows = {r["seq"]: (r["record_note"] or "", r["sub_ID"]) for r in log.collect()}
    assert log.count() == len(notes)
    assert rows == {i: (note, i % 9) for i, note in enumerate(notes)}


def test_a_file_with_an_odd_sign_is_read_whole(spark, tmp_path, small_blocks):
    write_log(tmp_path / "a.csv", 50)
    (tmp_path / "b.csv").write_text('seq,record_note,sub_ID\n900,5" pipe,1\n901,"two\nlines",2\n')
    rows = {r["seq"]: r["record_note"] for r in read_event_log_csv(spark, str(tmp_path)).collect()}
    assert len(rows) == 52 and rows[900] == '5" pipe' and rows[901] == "two\nlines"


def test_a_log_is_parsed_once(spark, tmp_path):
    notes = write_log(tmp_path / "a.csv", 30)
    log = read_event_log_csv(spark, str(tmp_path))
    write_log(tmp_path / "a.csv", 3)
    assert log.count() == len(notes)
