"""The daily run: a source whose records are missing fails alone."""

from __future__ import annotations

from classpulse.plans.runs import daily_load_run, exit_code
from classpulse.session import fresh_work_path

TASKS = ("deal_id string, subject string, date string, done boolean, "
         "deal struct<id:string,name:string,deal_stage:struct<id:string,name:string>>, users array<struct<id:string,name:string>>")


def test_missing_endpoints_fail_only_their_loads(spark, sf001):
    # a made-up task
    tasks = spark.createDataFrame([("d1", "Call", "2026-06-28T10:00:00.000Z", False, ("d1", "Deal", None), [("u1", "Ana")])], TASKS)
    log = daily_load_run(spark, sf001, tables=fresh_work_path(spark, "daily"), landed={"crm_tasks": tasks}, exports={"goals": "/no/such/file.csv"})
    steps = {r.step: (r.status, r.rows) for r in log.collect()}
    assert {s for s, (status, _) in steps.items() if status == "ok"} == {"crm_deals", "funnels", "cancellations", "late_tasks"}
    assert {s for s, (status, _) in steps.items() if status == "failed"} == {"students", "financials", "attendance", "grades", "diary_checks", "goals"}
    assert steps["late_tasks"] == ("ok", 1) and exit_code(log) == 1
