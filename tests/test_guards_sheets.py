"""Page guard and sheet loads on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from classpulse.plans.sheets import load_sheet
from classpulse.session import fresh_work_path


def test_sheet_loads(spark, tmp_path):
    # Sheet rows are made up for the test.
    todo = tmp_path / "todos.csv"
    todo.write_text("week,branch,manager,task,due_date,done,extra\n"
                    "2026-06-01,HP,Ana,Call parents,2026-06-05,,x\n"
                    "2026-06-01,HP,Ana,Plan week,2026-06-02,true,y\n")
    table = fresh_work_path(spark, "todos")
    rows = {r.task: r for r in load_sheet(spark, str(todo), "todos", "2026-06-30", table).collect()}
    assert rows["Call parents"].done is False and rows["Plan week"].done is True
    assert rows["Call parents"].due_date == dt.date(2026, 6, 5)
    nps = tmp_path / "nps.csv"
    nps.write_text("branch,teacher,score,responses\nHP,Ana,9.5,12\n")
    ntable = fresh_work_path(spark, "nps")
    load_sheet(spark, str(nps), "nps", "2026-06-30", ntable)
    again = load_sheet(spark, str(nps), "nps", "2026-06-30", ntable).collect()
    assert len(again) == 1 and again[0].date == dt.date(2026, 6, 30) and again[0].score == 9.5
