"""ERP loads on hand-made landed records (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from classpulse.plans.erp import (attendance_rows, diary_rows, exam_averages, grade_rows,
                                  receivable_rows, student_rows)
from classpulse.sources import landing as L

SEM = "2026.1"
TODAY = "2026-03-20"


def frames(spark):
    classes = spark.createDataFrame([
        ("HP", 10, "01BGN1 - 2026.1", 1), ("HP", 11, "02ADV - 2026.1", 1),
        ("HP", 12, "03INT - 2025.2", 1), ("HP", 13, "04PST - 2026.1", 0),
        ("HP", 14, "05NUR - 2026.1", 1), ("HP", 15, "06TEE - 2026.1", 1)], L.CLASSES)
    details = spark.createDataFrame([
        ("HP", 10, "Prof A", [(1, "2026-02-10"), (2, "2026-02-01"), (0, None), (None, "x")],
         [(None,), ("",), ("BEGINNER 1",)]),
        ("HP", 11, None, [(3, "bad"), (4, None)], [("ADVANCED 1 (F)",)]),
        ("HP", 12, "Prof C", [(5, "2026-01-01")], [("INTERMEDIATE 1",)]),
        ("HP", 14, "Prof N", [(6, "2026-02-01")], [("NURSERY 2",)]),
        ("HP", 15, "Prof T", [(7, "2026-02-01")], [("UNKNOWN PHASE",)])], L.CLASS_DETAIL)
    phases = spark.createDataFrame([("HP", "BEGINNER 1", 100), ("HP", "ADVANCED 1 (F)", 101),
                                    ("HP", "NURSERY 2", 102)], L.PHASES)
    return classes, details, phases


def test_attendance_rows(spark):
    classes, details, phases = frames(spark)
    lessons = spark.createDataFrame([
        ("HP", 10, 1, 1, "2026-02-11", 1, None), ("HP", 10, 1, 1, "2026-02-12", 0, None),
        ("HP", 10, 1, 1, "2026-02-13", None, None), ("HP", 10, 1, 0, "2026-02-14", None, None),
        ("HP", 10, 1, 1, "2026-02-15", 1, "error")], L.LESSONS)
    got = {(r.class_id, r.student_id): (r.presences, r.absences, r.total_lessons, r.pct_presence)
           for r in attendance_rows(classes, details, phases, lessons, SEM, TODAY).collect()}
    assert got == {("10", "1"): (1, 1, 3, 33.3), ("10", "2"): (None, None, None, None),
                   ("11", "3"): (None, None, None, None), ("11", "4"): (None, None, None, None),
                   ("14", "6"): (None, None, None, None)}


def test_diary_rows(spark):
    classes, details, phases = frames(spark)
    lessons = spark.createDataFrame([
        ("HP", 10, 2, 1, "2026-02-11", 1, None), ("HP", 10, 2, 2, "12/02/2026", None, None),
        ("HP", 10, 2, 0, "2026-02-13", None, None), ("HP", 10, 2, 0, "2026-03-25", None, None),
        ("HP", 10, 1, 0, "2026-02-13", None, None), ("HP", 10, 2, 0, "junk", None, None)],
        L.LESSONS)
    got = {r.class_id: r for r in diary_rows(classes, details, lessons, SEM, TODAY).collect()}
    assert set(got) == {"10", "11", "14", "15"}
    r = got["10"]
    assert (r.professor, r.total_lessons, r.completed, r.pending, r.pct_complete) == \
        ("Prof A", 3, 2, 1, 66.7)
    assert r.last_completed_date == dt.date(2026, 2, 12)
    assert (got["11"].professor, got["11"].total_lessons, got["11"].pct_complete) == ("", 0, 100.0)


def test_student_and_receivable_rows(spark):
    classes, details, phases = frames(spark)
    students = spark.createDataFrame([
        ("HP", 1, "", "Alt Name", ("Ativo",), [(10, "", "350,50", None, "5"), (None, "x", None, None, None)]),
        ("HP", 2, "Bia", None, None, []),
        ("HP", 5, "Not active", None, None, None)], L.STUDENT_DETAIL)
    rows = {r.student_id: r for r in student_rows(classes, details, students, SEM, TODAY).collect()}
    assert set(rows) == {"1", "2"}
    a = rows["1"]
    assert (a.name, a.status, a.monthly_value, a.discount_percent, a.registered_class_ids) == \
        ("Alt Name", "Ativo", None, None, "10")
    assert (rows["2"].name, rows["2"].status, rows["2"].registered_class_ids) == ("Bia", "", "")
    recv = spark.createDataFrame([
        ("HP", 1, 1, 900, 1, "Mensalidade", None, "350,5", "10/03/2026", 0, None, None, None),
        ("HP", 1, 1, 901, 2, None, "Desc", "abc", "2026-04-10", 0, None, None, None),
        ("HP", 1, 1, 902, 3, None, None, "1", None, 0, "1", "2026-03-01", None),
        ("HP", 1, 1, 903, 4, None, None, "1", None, 1, None, None, None),
        ("HP", 1, 1, None, None, None, None, None, None, 0, None, None, "boom"),
        ("HP", 5, 1, 904, 1, None, None, "1", None, 0, None, None, None)], L.RECEIVABLES)
    got = {r.receivable_id: r for r in receivable_rows(classes, details, recv, SEM, TODAY).collect()}
    assert set(got) == {"900", "902"}
    assert (got["900"].value, got["900"].maturity, got["900"].description) == \
        (350.5, dt.date(2026, 3, 10), "Mensalidade")
    assert (got["902"].maturity, got["902"].value_paid, got["902"].payment_date) == \
        (None, 1.0, dt.date(2026, 3, 1))


def _scores(spark, rows):
    df = spark.createDataFrame(rows, "branch string, student_id bigint, class_id bigint, "
                               "g array<struct<test_name:string,test_weight:int,score:string,weight:int>>")
    return df.select("branch", "student_id", "class_id", F.transform("g", lambda x: F.struct(
        x["test_name"].alias("test_name"), x["test_weight"].alias("test_weight"),
        F.try_parse_json(x["score"]).alias("score"), x["weight"].alias("weight"))).alias("grades"))


def test_exam_and_overall_averages(spark):
    classes, details, phases = frames(spark)
    scores = _scores(spark, [
        ("HP", 1, 10, [("Progress Check", 1, "8", 2), ("Progress Check", 1, "6", 1),
                       ("Mid-term", 4, "0", 1), ("Mid-term", None, '"0"', 1),
                       ("Final", 4, '""', 1), ("Other", 1, "10", 1)]),
        ("HP", 2, 10, []),
        ("HP", 3, 11, [("Progress Check", 1, "9", 1)]),
    ])
    ex = {(r.student_id, r.exam): (r.avg, r.tw) for r in exam_averages(scores).collect()}
    assert ex == {(1, "Progress Check"): (7.33, 1), (1, "Mid-term"): (0.0, 4), (3, "Progress Check"): (9.0, 1)}
    rows = {(r.class_id, r.student_id): r
            for r in grade_rows(classes, details, phases, scores, SEM, TODAY).collect()}
    assert set(rows) == {("10", "1"), ("11", "3"), ("14", "6")}
    a = rows[("10", "1")]
    assert (a.grade_format, a.pc_average, a.midterm_average, a.final_average) == ("A", 7.33, 0.0, None)
    assert (a.overall_average, a.approved, a.provas_entered) == (1.47, False, "Progress Check,Mid-term")
    b = rows[("11", "3")]
    assert (b.grade_format, b.overall_average, b.approved, b.provas_entered) == ("B", None, None, "")
    assert rows[("14", "6")].grade_format == "NO_GRADE"
