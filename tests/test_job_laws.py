"""Write laws of the load jobs on small hand-made tables (names and ids are
made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from classpulse.operators.tables import read_stored
from classpulse.plans.contracts import ContractViolation, schema_contract_check
from classpulse.plans.cancellations import detect_cancellations
from classpulse.plans.milestones import day_as_of, milestone_frame, rows_on
from classpulse.plans.renewal import capture_baseline, check_status, renewal_baseline_capture, renewal_status_check
from classpulse.session import fresh_work_path
from classpulse.sources.schemas import struct_type

D = dt.date


def _students(spark, rows):
    schema = struct_type("students")
    full = [dict.fromkeys(schema.names) | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in full], schema)


def _root(spark, tables: dict):
    root = fresh_work_path(spark, "root")
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _diary(spark, rows):
    schema = struct_type("diary_checks")
    full = [dict.fromkeys(schema.names) | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in full], schema)


def test_baseline_once_and_status_keeps_outage_branches(spark):
    s = [{"date": D(2025, 11, 30), "branch": "A", "student_id": "1", "name": "Ana", "registered_class_ids": "10,20"},
         {"date": D(2025, 11, 30), "branch": "B", "student_id": "2", "name": "Bia", "registered_class_ids": "30"},
         {"date": D(2026, 6, 29), "branch": "A", "student_id": "1", "registered_class_ids": "20"},
         {"date": D(2026, 6, 29), "branch": "B", "student_id": "2", "registered_class_ids": "31"}]
    diary = [{"date": D(2026, 6, 1), "branch": "A", "class_id": "20", "semester": "2026.1"},
             {"date": D(2026, 6, 1), "branch": "B", "class_id": "30", "semester": "2026.1"}]
    root = _root(spark, {"students": _students(spark, s), "diary_checks": _diary(spark, diary)})
    bpath, spath = fresh_work_path(spark, "baseline"), fresh_work_path(spark, "status")
    first = capture_baseline(spark, root, bpath, "2025.2", "2026.1", "2025-12-01")
    assert first.count() == 2
    capture_baseline(spark, root, bpath, "2025.2", "2026.1", "2025-12-01")
    assert read_stored(spark, bpath, struct_type("renewal_baseline")).count() == 2
    with pytest.raises(RuntimeError):
        capture_baseline(spark, root, bpath, "2024.2", "2025.1", "2024-12-01")
    got = {r.student_id: (r.status, r.next_class_id)
           for r in check_status(spark, root, bpath, spath, "2025.2", "2026-06-30").collect()}
    assert got == {"1": ("Renovado", "20"), "2": ("Pendente", None)}
    # Branch B has no rows in the latest three load days: it is in outage.
    s2 = s + [{"date": D(2026, 6, 30), "branch": "A", "student_id": "1", "registered_class_ids": ""},
              {"date": D(2026, 7, 1), "branch": "A", "student_id": "1", "registered_class_ids": ""},
              {"date": D(2026, 7, 2), "branch": "A", "student_id": "9", "registered_class_ids": ""}]
    root2 = _root(spark, {"students": _students(spark, s2), "diary_checks": _diary(spark, diary)})
    again = {r.student_id: (r.status, r.branch)
             for r in check_status(spark, root2, bpath, spath, "2025.2", "2026-07-02").collect()}
    assert again == {"1": ("Pendente", "A"), "2": ("Pendente", "B")}


def test_contract_check_fails_the_run(spark):
    bad = spark.createDataFrame([(None, "x")], "date date, deal_id string")
    root = _root(spark, {"leads": bad})
    with pytest.raises(ContractViolation) as err:
        schema_contract_check(spark, root, tables=("leads",))
    kinds = {(c, k) for _, c, k, _ in err.value.findings}
    assert ("date", "required_null") in kinds and ("status", "missing") in kinds
    report = schema_contract_check(spark, root, tables=("leads",), fail=False)
    assert report.filter(F.col("kind") == "missing").count() == 24


def test_baseline_and_status_last_from_run_to_run(spark):
    s = [{"date": day, "branch": branch, "student_id": student, "registered_class_ids": "20"}
         for day in (D(2025, 11, 30), D(2026, 6, 29)) for branch, student in (("A", "1"), ("B", "2"))]
    diary = [{"date": D(2026, 6, 1), "branch": "A", "class_id": "20", "semester": "2026.1"}]
    root = _root(spark, {"students": _students(spark, s), "diary_checks": _diary(spark, diary)})
    want = {"1": "Renovado", "2": "Pendente"}
    assert {r.student_id: r.status for r in renewal_status_check(spark, root).collect()} == want
    # branch B is gone from the students table, its past included
    left = [{"date": day, "branch": "A", "student_id": "1", "registered_class_ids": "20"}
            for day in (D(2025, 11, 30), D(2026, 6, 28), D(2026, 6, 29), D(2026, 6, 30))]
    _students(spark, left).write.mode("overwrite").parquet(os.path.join(root, "students.parquet"))
    assert renewal_baseline_capture(spark, root).count() == 2
    assert {r.student_id: r.status for r in renewal_status_check(spark, root).collect()} == want


def test_cancellation_names_the_class_that_the_student_left(spark):
    s = [{"date": D(2026, 6, day), "branch": "A", "student_id": student, "class_id": room}
         for day, student, room in ((28, "1", "10"), (28, "2", "11"), (29, "2", "11"))]
    diary = [{"date": D(2026, 6, day), "branch": "A", "class_id": room, "class_name": name, "professor": teacher}
             for day, room, name, teacher in ((1, "10", "Old", "Ana"), (2, "10", "New", "Rui"), (2, "11", "Other", "Bia"))]
    attendance, grades = (spark.createDataFrame([], struct_type(name)) for name in ("attendance", "grades"))
    rows = detect_cancellations(_students(spark, s), _diary(spark, diary), attendance, grades).collect()
    assert [(r.student_id, r.class_name, r.teacher) for r in rows] == [("1", "New", "Rui")]


def test_milestones_read_their_own_days_only(spark):
    path = fresh_work_path(spark, "by-day")
    spark.range(40).withColumn("date", F.date_add(F.lit(D(2026, 1, 1)), F.col("id").cast("int"))) \
        .write.partitionBy("date").parquet(path)
    table = spark.read.parquet(path)
    m = milestone_frame(spark, [("2026.1", "start", "2026-01-01", "2026-01-05"), ("2026.1", "mid", "2026-01-01", "2026-03-01")])
    rows = rows_on(day_as_of(m, table, "day"), "day", table)
    assert sorted((r.ms_id, r.id) for r in rows.collect()) == [(0, 4), (1, 39)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*array_contains\(", plan), re.findall("PartitionFilters.{120}", plan)
