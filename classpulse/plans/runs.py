"""Entry points that run several jobs for one day and report what happened.

Each step runs in isolation: a failing source is logged with its error and
the others still run; the run's outcome is non-zero when any step failed.
Branches are a column, so one job covers all branches of a source.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.operators.tables import read_stored, table_exists
from classpulse.plans import cancellations, crm, erp, finance, renewal, retention, sheets
from classpulse.session import tables_path
from classpulse.sources.schemas import struct_type

#: School snapshot loads, and the landed records that each takes besides classes and their details.
SCHOOL_LOADS = {
    "students": (erp.student_snapshot_load, "erp_students"),
    "financials": (erp.receivable_snapshot_load, "erp_receivables"),
    "attendance": (erp.attendance_snapshot_load, "erp_phases", "erp_lessons"),
    "grades": (erp.grades_snapshot_load, "erp_phases", "erp_scores"),
    "diary_checks": (erp.diary_snapshot_load, "erp_lessons"),
}

LOG_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("detail", T.StringType()),
])


def _run(log: list, step: str, target: str, fn) -> None:
    try:
        n = fn()
        log.append((step, target, "ok", None if n is None else int(n), None))
    except Exception as exc:
        log.append((step, target, "failed", None,
                    traceback.format_exc()))


def _log_frame(spark: SparkSession, log: list) -> DataFrame:
    failed = any(r[2] == "failed" for r in log)
    return spark.createDataFrame(log, LOG_SCHEMA).withColumn("outcome", F.lit(1 if failed else 0))


def exit_code(log: DataFrame) -> int:
    """0 when every step succeeded, 1 otherwise."""
    return 1 if log.filter(F.col("status") == "failed").limit(1).count() else 0


def daily_load_run(spark: SparkSession, root: str, today="2026-07-01",
                   tables: str | None = None, landed: Mapping[str, DataFrame] | None = None,
                   exports: Mapping[str, str] | None = None, semester="2026.1") -> DataFrame:
    """The day's loads of all sources, each for every branch: CRM deals, the
    funnel stage map, cancellations found in the student snapshots, and what
    else has come in.

    landed: records of the school system by endpoint (``erp_classes`` ...) and
    ``crm_tasks``; given these, the five school snapshots and the late tasks
    are loaded, and a missing endpoint fails only the loads that need it.
    exports: CSV files of the management sheets by table name, and ``contacts``.
    """
    base = tables or tables_path(spark, root, "daily")
    log: list = []
    _run(log, "crm_deals", f"{base}/leads",
         lambda: crm.crm_daily_load(spark, root, today, f"{base}/leads").count())

    def stage_map():
        m = crm.stage_funnel_map(spark, root)
        m.write.mode("overwrite").parquet(f"{base}/stage_funnel_map")
        return spark.read.parquet(f"{base}/stage_funnel_map").count()

    _run(log, "funnels", f"{base}/stage_funnel_map", stage_map)
    _run(log, "cancellations", f"{base}/cancellations",
         lambda: cancellations.cancellation_detection(spark, root, today,
                                                      f"{base}/cancellations").count())
    for name, (load, *needs) in SCHOOL_LOADS.items() if landed else ():
        _run(log, name, f"{base}/{name}", lambda load=load, needs=needs, name=name: load(
            spark, *(landed[n] for n in ("erp_classes", "erp_class_detail", *needs)), semester, today, f"{base}/{name}").count())
    if landed:
        _run(log, "late_tasks", f"{base}/tasks", lambda: crm.late_task_load(
            spark, landed["crm_tasks"], read_stored(spark, f"{base}/leads", struct_type("leads"), only={"date": today}),
            crm.stage_funnel_map(spark, root), today, f"{base}/tasks").count())
    for name, path in (exports or {}).items():
        _run(log, name, f"{base}/{name}", lambda name=name, path=path: (
            finance.load_contacts(spark, path, f"{base}/{name}") if name == "contacts"
            else sheets.load_sheet(spark, path, name, today, f"{base}/{name}")).count())
    return _log_frame(spark, log)


def _semester_end(semester: str) -> dt.date:
    year, half = semester.split(".")
    return dt.date(int(year), 6, 29) if half == "1" else dt.date(int(year), 12, 30)


def _next_semester(semester: str) -> str:
    year, half = semester.split(".")
    return f"{year}.2" if half == "1" else f"{int(year) + 1}.1"


def milestone_run(spark: SparkSession, root: str, today="2026-06-30", retry_days: int = 3,
                  status_window_days: int = 90, history_path: str | None = None,
                  baseline_path: str | None = None, status_path: str | None = None) -> DataFrame:
    """Calendar-driven run for ``today``.

    Retention: every milestone of the last ``retry_days`` days not yet in the
    history is captured (missed days are retried). Renewal: on a semester's
    last day, or within ``retry_days`` after it while no baseline exists, the
    baseline is frozen; for ``status_window_days`` after it the statuses are
    re-checked.
    """
    day = dt.date.fromisoformat(today) if isinstance(today, str) else today
    hist = history_path or tables_path(spark, root, "retention_history")
    bpath = baseline_path or tables_path(spark, root, "renewal_baseline")
    spath = status_path or tables_path(spark, root, "renewal_status")
    log: list = []

    for m in retention.semester_calendar(day.year - 1, day.year):
        age = (day - m["snapshot_date"]).days
        if not 0 <= age <= retry_days:
            continue
        stored = read_stored(spark, hist, struct_type("retention_history"))
        done = table_exists(spark, hist) and not stored.filter(
            (F.col("semester") == m["semester"])
            & (F.col("snapshot_date") == F.lit(m["snapshot_date"]))).isEmpty()
        if done:
            log.append(("retention_snapshot", f"{m['semester']} {m['snapshot_type']}", "skipped",
                        None, "already captured"))
            continue
        _run(log, "retention_snapshot", f"{m['semester']} {m['snapshot_type']}",
             lambda m=m: retention.retention_snapshot(
                 spark, root, m["semester"], m["snapshot_date"], m["snapshot_type"],
                 m["start_date"], hist).count())

    for year in (day.year - 1, day.year, day.year + 1):
        for half in (1, 2):
            sem = f"{year}.{half}"
            end = _semester_end(sem)
            age = (day - end).days
            if 0 <= age <= retry_days:
                _run(log, "renewal_baseline", sem,
                     lambda sem=sem, end=end: renewal.capture_baseline(
                         spark, root, bpath, sem, _next_semester(sem), end).count())
            if 0 <= age <= status_window_days and table_exists(spark, bpath):
                _run(log, "renewal_status", sem,
                     lambda sem=sem: renewal.check_status(spark, root, bpath, spath, sem,
                                                          day).count())
    if not log:
        log.append(("calendar", str(day), "skipped", None, "no milestone or window today"))
    return _log_frame(spark, log)
