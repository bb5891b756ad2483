"""Dropout forecast: its rows, what it may know, its error, and odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from classpulse.plans.dropout import FORECAST, LEARNT, dropout_forecast, stored_weights
from classpulse.session import fresh_work_path
from classpulse.sources.schemas import struct_type
from tests.test_report_figures import write_root

D = dt.date


def errors(spark, path):
    return {r["semester"]: r for r in spark.read.schema(struct_type("dropout_errors")).parquet(f"{path}/runs/*/*").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_fair_where_it_learnt(spark, folder):
    root, model, off = os.path.join(os.environ["TEST_DATA_DIR"], folder), fresh_work_path(spark, "model"), fresh_work_path(spark, "errors")
    rows = dropout_forecast(spark, root, model_path=model, error_path=off).cache()
    assert rows.where("chance is null or chance < 0 or chance > 1 or left is null").isEmpty()
    assert rows.groupBy("semester", "student_id", "branch").count().where("count > 1").isEmpty()
    known = errors(spark, off)
    learnt = known[LEARNT.name]
    assert set(known) == {LEARNT.name, FORECAST.name} and len(stored_weights(spark, model, LEARNT.name)) == 8
    assert abs(learnt["mean_chance"] - learnt["left_share"]) <= 0.02 and learnt["squared_error"] <= 1.01 * learnt["share_error"]


def school(spark, later: bool):
    """Made-up students: those with low attendance leave; optionally with rows after the middle of the second semester."""
    students, attendance = [], []
    for start, middle, end in ((D(2025, 8, 4), D(2025, 9, 12), D(2025, 12, 19)), (D(2026, 2, 4), D(2026, 3, 13), D(2026, 6, 26))):
        for i in range(40):
            row = {"branch": "Hillcrest", "student_id": str(i)}
            leaves = i % 4 == 0
            days = [start, middle] + ([] if leaves or not later and end.year == 2026 else [end - dt.timedelta(n) for n in range(3)])
            students += [row | {"date": d} for d in days] * 2
            if i != 7:
                attendance += [row | {"date": middle, "class_id": "1", "pct_presence": 30.0 + i % 7 if leaves else 85.0 + i % 9}]
        if later:
            attendance += [{"branch": "Hillcrest", "student_id": "1", "class_id": "1", "date": end, "pct_presence": 0.0}]
    return write_root(spark, students=students, attendance=attendance, grades=[], financials=[])


def test_later_rows_change_outcomes_but_no_chance(spark):
    def forecast(later):
        return {(r.semester, r.student_id): (round(r.chance, 9), r.left) for r in dropout_forecast(spark, school(spark, later)).collect()}

    full, early = forecast(True), forecast(False)
    assert {k: c for k, (c, _) in full.items()} == {k: c for k, (c, _) in early.items()} and len(full) == 80
    assert all(left == (int(student) % 4 == 0) for (_, student), (_, left) in full.items())
    assert all((c > 0.5) == left for (_, student), (c, left) in full.items() if student != "7")


def test_nothing_to_learn_from(spark):
    empty = write_root(spark, students=[], attendance=[], grades=[], financials=[])
    assert dropout_forecast(spark, empty).isEmpty()
    only_new = write_root(spark, students=[{"date": D(2026, 3, 2), "branch": "Hillcrest", "student_id": "1"}], attendance=[], grades=[], financials=[])
    assert dropout_forecast(spark, only_new).select(F.col("chance"), "left").collect() == [(0.5, False)]
