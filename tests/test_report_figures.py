"""Figures of single reports on small hand-made tables, worked out by hand
(names, ids and amounts are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from classpulse.plans.overview import exits_in_month
from classpulse.plans.quality import class_retention, quality_by_class, quality_by_teacher, quality_kpis, retention_by_stage
from classpulse.session import fresh_work_path
from classpulse.sources.schemas import struct_type

D = dt.date


def write_root(spark, **tables: list[dict]) -> str:
    """A folder with the given rows of declared tables; missing columns are null."""
    root = fresh_work_path(spark, "figures")
    for name, rows in tables.items():
        schema = struct_type(name)
        for field in schema.fields:
            field.nullable = True
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def school(spark):
    def grade(day, student, name, room="10"):
        return {"date": day, "branch": "Hillcrest", "student_id": student, "class_id": room, "class_name": name}

    def attended(student, room, name, pct):
        return {"date": D(2026, 6, 20), "branch": "Hillcrest", "student_id": student, "class_id": room, "class_name": name, "pct_presence": pct}

    def left(day, name, real, branch="HC", teacher="Ana"):
        return {"semester": "2026.1", "event_date": day, "branch": branch, "class_name": name, "teacher": teacher, "student_name": "x",
                "reason": "r", "is_real_churn": real, "is_turma_nao_formou": not real}

    old, new, other = "01BGN1 - 2026.1", "01BGN1B - 2026.1", "02ADV - 2026.1"
    return write_root(
        spark,
        grades=[grade(D(2026, 5, 1), "1", old), grade(D(2026, 5, 1), "2", old), grade(D(2026, 6, 1), "2", new), grade(D(2026, 6, 1), "3", new),
                grade(D(2026, 4, 1), "9", new), grade(D(2026, 6, 1), "4", other, "20")],
        attendance=[attended("1", "10", old, 80.0), attended("2", "10", old, 90.0), attended("4", "20", other, 50.0)],
        diary_checks=[{"date": D(2026, 6, 1), "branch": "Hillcrest", "class_id": room, "professor": "Ana"} for room in ("10", "20")],
        students=[{"date": D(2026, 6, 20), "branch": "Hillcrest", "student_id": s} for s in ("1", "2", "4", "5")],
        exit_events=[left(D(2026, 3, 1), old, True), left(D(2026, 3, 2), old, False), left(D(2026, 3, 3), other, True),
                     left(D(2026, 3, 4), other, True, "HP"), left(D(2025, 3, 3), other, True)])


def test_students_of_a_renamed_class_count_over_all_its_names(spark, school):
    rows = {r.class_name: r for r in quality_by_class(spark, school).collect()}
    assert {n[:6]: r.student_count for n, r in rows.items() if n[:5] == "02ADV"} == {"02ADV ": 1}
    assert [r.student_count for n, r in rows.items() if n[:5] == "01BGN"] == [3, 3]
    first = rows["01BGN1 - 2026.1"]
    assert (first.stage, first.teacher, first.avg_freq, first.total_cancels, first.real_churn) == ("BGN", "Ana", 85.0, 2, 1)
    assert rows["01BGN1B - 2026.1"].total_cancels == 0


def test_stage_and_teacher_figures(spark, school):
    stages = {r.stage: (r.quant_atual, r.quant_anterior, r.real_churn, r.retention_pct) for r in retention_by_stage(spark, school).collect()}
    assert stages == {"BGN": (2, 3, 1, 66.7), "ADV": (1, 3, 2, 33.3)}
    teacher = quality_by_teacher(spark, school).collect()
    assert [(r.teacher, r.class_count, r.student_count, r.total_cancels, r.real_churn) for r in teacher] == [("Ana", 2, 5, 4, 3)]
    # class 10 has five grade rows and class 20 one: (85 * 5 + 50) / 6
    assert teacher[0].avg_freq == 79.2


def test_exits_are_found_by_branch_name_and_code(spark, school):
    def total(branch):
        return exits_in_month(spark, school, "2026-03", branch).first().total_cancels

    assert (total("Hillcrest"), total("HC"), total("Harbor Point"), total(None), total("all")) == (3, 3, 1, 4, 4)


def test_headline_quality_and_retention_as_shown(spark, school):
    assert tuple(quality_kpis(spark, school).first()) == (3, 6, 50.0, 73.3, 4, 3)
    shown = {(r.level, r.name): r.retention_pct for r in class_retention(spark, school).collect()}
    assert shown == {("class", "01BGN1 - 2026.1"): 66.7, ("class", "01BGN1B - 2026.1"): 100.0, ("class", "02ADV - 2026.1"): 0.0,
                     ("teacher", "Ana"): 40.0}
