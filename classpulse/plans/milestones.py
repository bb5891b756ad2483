"""Measures taken at several points in time in one pass.

A milestone frame lists points in time (``ms_id``, semester, kind, window
start, date). Each building block below computes its measure for every
milestone at once: the snapshot day valid at a milestone comes from joining
the (few) distinct load days to the milestone frame, and rows are then picked
with an equi-join on that day. The milestone frame is a small literal table,
so it is broadcast; every data table is scanned once however many milestones
are asked for. The semester-window quality reports use the same blocks with
a single milestone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.stages import class_code, sql_stage
from classpulse.functions.text import non_blank

MS_SCHEMA = "ms_id int, ms_semester string, ms_type string, ms_start date, ms_date date"


def _d(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)


def milestone_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (semester, kind, window start, date) per milestone."""
    data = [(i, sem, kind, _d(start), _d(day)) for i, (sem, kind, start, day) in enumerate(rows)]
    return spark.createDataFrame(data, MS_SCHEMA)


def _ms(milestones: DataFrame) -> DataFrame:
    return F.broadcast(milestones)


def day_as_of(milestones: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """(ms_id, name): the table's latest load day on or before each milestone;
    milestones before the first load day are absent."""
    days = table.select(F.col("date").alias(name)).distinct()
    j = days.join(_ms(milestones.select("ms_id", "ms_date")), F.col(name) <= F.col("ms_date"))
    return j.groupBy("ms_id").agg(F.max(name).alias(name))


def rows_on(days: DataFrame, name: str, table: DataFrame) -> DataFrame:
    """Table rows of each milestone's day, tagged with ``ms_id``.

    The days (one per milestone at most) also filter the table by themselves,
    so that a table partitioned by date is read on those days only.
    """
    picks = days.select("ms_id", F.col(name).alias("date"))
    wanted = picks.agg(F.collect_set("date")).scalar()
    return table.filter(F.array_contains(wanted, F.col("date"))).join(F.broadcast(picks), "date")


def exits_at(milestones: DataFrame, exit_events: DataFrame) -> DataFrame:
    """Exit events of each milestone's semester dated from its window start to
    its date (repeated rows kept), tagged with ``ms_id``."""
    m = _ms(milestones.select("ms_id", "ms_semester", "ms_start", "ms_date"))
    cond = (exit_events["semester"] == m["ms_semester"]) & \
        exit_events["event_date"].between(m["ms_start"], m["ms_date"])
    return exit_events.join(m, cond).drop("ms_semester", "ms_start", "ms_date")


def branch_name(code_col) -> F.Column:
    """Report branch code as branch name; unknown codes pass through."""
    out = code_col
    for code, name in reversed(list(K.BRANCH_CODES.items())):
        out = F.when(code_col == F.lit(code), F.lit(name)).otherwise(out)
    return out


def current_students(milestones, students, attendance) -> DataFrame:
    """(ms_id, student_id, branch, stage): students of the snapshot valid at the
    milestone; stage from the greatest class name among the student's
    attendance rows of the latest attendance day, '?' when none."""
    snap = day_as_of(milestones, students, "_snap")
    att_day = day_as_of(milestones, attendance, "_att")
    current = rows_on(snap, "_snap", students.select("date", "student_id", "branch")) \
        .select("ms_id", "student_id", "branch").distinct()
    att = rows_on(att_day, "_att", attendance.select("date", "student_id", "branch", "class_name"))
    stage = att.groupBy("ms_id", "student_id", "branch").agg(
        sql_stage(F.max("class_name")).alias("stage"))
    return current.join(stage, ["ms_id", "student_id", "branch"], "left") \
        .withColumn("stage", F.coalesce("stage", F.lit(K.UNKNOWN_STAGE)))


def class_frame(milestones, grades, attendance, diary_checks) -> DataFrame:
    """Per milestone and grades (class_id, class_name, branch, stage) seen up
    to its date: that row's latest grade day, distinct students of the
    (class, branch) over the latest grade days of all its names, mean attendance of the latest attendance
    day, and the greatest teacher name seen in the class diaries up to the
    date."""
    m = _ms(milestones.select("ms_id", "ms_date"))
    grade_days = grades.select("class_id", "class_name", "branch", "date").distinct()
    lg = grade_days.join(m, F.col("date") <= F.col("ms_date")).groupBy(
        "ms_id", "class_id", "class_name", "branch", sql_stage("class_name").alias("stage")) \
        .agg(F.max("date").alias("grade_date"))
    row_days = lg.select("ms_id", "class_id", "branch", F.col("grade_date").alias("date")).distinct()
    cs = grades.select("class_id", "branch", "date", "student_id") \
        .join(row_days, ["class_id", "branch", "date"]) \
        .groupBy("ms_id", "class_id", "branch") \
        .agg(F.countDistinct("student_id").alias("student_count"))
    att_day = day_as_of(milestones, attendance, "_att")
    cf = rows_on(att_day, "_att", attendance.select("date", "class_id", "branch", "pct_presence")) \
        .groupBy("ms_id", "class_id", "branch").agg(F.round(F.avg("pct_presence"), 1).alias("avg_freq"))
    first_seen = diary_checks.groupBy("class_id", "branch", "professor").agg(F.min("date").alias("_first"))
    ct = first_seen.join(m, F.col("_first") <= F.col("ms_date")) \
        .groupBy("ms_id", "class_id", "branch").agg(F.max("professor").alias("teacher"))
    keys = ["ms_id", "class_id", "branch"]
    return lg.join(cs, keys, "left").join(cf, keys, "left").join(ct, keys, "left") \
        .withColumn("class_code", class_code("class_name"))


def teacher_frame(milestones, grades, attendance, diary_checks) -> DataFrame:
    """Per milestone and teacher: classes taught up to the date, distinct
    students over all grade rows of those classes (any date), and class
    attendance averaged over those grade rows, so each class weighs by its
    grade-row count (one when it has none).

    The weighting uses per-class row counts instead of joining every grade
    row to every teacher of the class, so the shuffle follows classes and
    distinct students, not grade history.
    """
    m = _ms(milestones.select("ms_id", "ms_date"))
    first_seen = diary_checks.filter(non_blank("professor")).groupBy(
        F.col("professor").alias("teacher"), "class_id", "branch").agg(F.min("date").alias("_first"))
    tc = first_seen.join(m, F.col("_first") <= F.col("ms_date")) \
        .select("ms_id", "teacher", "class_id", "branch")
    att_day = day_as_of(milestones, attendance, "_att")
    la = rows_on(att_day, "_att", attendance.select("date", "class_id", "branch", "pct_presence")) \
        .groupBy("ms_id", "class_id", "branch").agg(F.avg("pct_presence").alias("class_pct"))
    weights = grades.groupBy("class_id", "branch").agg(F.count(F.lit(1)).alias("grade_rows"))
    roster = grades.select("class_id", "branch", "student_id").distinct()
    w = F.coalesce(F.col("grade_rows"), F.lit(1))
    per_class = tc.join(la, ["ms_id", "class_id", "branch"], "left") \
        .join(weights, ["class_id", "branch"], "left")
    stats = per_class.groupBy("ms_id", "teacher").agg(
        F.countDistinct("class_id").alias("class_count"),
        F.round(F.sum(F.col("class_pct") * w) / F.sum(F.when(F.col("class_pct").isNotNull(), w)), 1)
        .alias("avg_freq"))
    students = tc.join(roster, ["class_id", "branch"]).groupBy("ms_id", "teacher") \
        .agg(F.countDistinct("student_id").alias("student_count"))
    return stats.join(students, ["ms_id", "teacher"], "left") \
        .withColumn("student_count", F.coalesce("student_count", F.lit(0)).cast("bigint"))
