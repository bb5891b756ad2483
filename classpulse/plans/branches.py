"""Branches and teachers at a glance, from several sources at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.numbers import count_when
from classpulse.operators.snapshots import latest_snapshot
from classpulse.sources.tables import Tables

SEMESTER = "2026.1"


def branch_overview_of(students: DataFrame, financials: DataFrame, diary: DataFrame, sheets: DataFrame, semester=SEMESTER) -> DataFrame:
    """One row per branch with its figures on the latest day of its own in students."""
    days = students.groupBy("branch").agg(F.max("date").alias("date"))

    def on_day(rows: DataFrame) -> DataFrame:
        return rows.join(days, ["branch", "date"])

    each = on_day(students.select("branch", "date", "student_id", "discount_percent", "monthly_value")).groupBy("branch", "date", "student_id") \
        .agg(F.max("discount_percent").alias("discount"), F.max("monthly_value").alias("monthly"))
    enrolled = each.groupBy("branch", F.col("date").alias("snapshot_date")).agg(
        F.count("*").alias("active_students"), count_when(F.col("discount") > 0).alias("discounted_students"),
        F.avg("monthly").alias("avg_ticket"))
    owed = on_day(financials.select("branch", "date", "student_id", "value")).groupBy("branch").agg(
        F.countDistinct("student_id").alias("overdue_students"), F.sum("value").alias("overdue_value"))
    lessons = on_day(diary.select("branch", "date", "completed", "total_lessons")).groupBy("branch").agg(
        (F.sum("completed") / F.nullif(F.sum("total_lessons"), F.lit(0)) * 100).alias("diary_pct"))
    goals = sheets.filter((F.col("sheet") == "goals") & (F.col("semester") == F.lit(semester))) \
        .groupBy("branch").agg(F.max("enrollment_goal").alias("enrollment_goal"))
    rows = reduce(lambda a, b: a.join(b, "branch", "left"), [enrolled, owed, lessons, goals]).fillna(0, ["overdue_students", "overdue_value"])
    return rows.select("branch", "snapshot_date", "active_students", "discounted_students", "avg_ticket", "overdue_students",
                       "overdue_value", "diary_pct", "enrollment_goal",
                       (F.col("active_students") / F.nullif("enrollment_goal", F.lit(0)) * 100).alias("goal_pct"))


def branch_overview(spark: SparkSession, root: str, semester=SEMESTER) -> DataFrame:
    """Students, discounts, ticket, debts, diaries and enrolment goal of every branch."""
    t = Tables(spark, root)
    return branch_overview_of(t.students, t.financials, t.diary_checks, t.sheet_rows, semester)


def teacher_scorecard_of(diary: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per branch and teacher found in the latest diaries or in the
    attendance or survey sheet. Names compare without case and outer blanks;
    a figure without any value is null."""
    def named(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("teacher", F.upper(F.trim(name))).filter("teacher != ''")

    key = ["branch", "teacher"]
    classes = named(latest_snapshot(diary), "professor").groupBy(*key).agg(
        F.count("*").alias("classes"), F.sum("total_lessons").alias("total_lessons"), F.sum("completed").alias("completed"))
    by_sheet = named(sheets.filter(F.col("sheet").isin("teacher_attendance", "nps")), "teacher")
    presence = [F.sum(F.when(F.col("sheet") == "teacher_attendance", F.col(c))).alias(c)
                for c in ("classes_missed", "late_arrivals", "trainings_attended")]
    answered = (F.col("sheet") == "nps") & F.col("score").isNotNull() & (F.col("responses") > 0)
    surveys = by_sheet.groupBy(*key).agg(
        *presence, F.sum(F.when(answered, F.col("responses"))).alias("nps_responses"),
        F.sum(F.when(answered, F.col("score") * F.col("responses"))).alias("_points"))
    return classes.join(surveys, key, "full").select(
        *key, "classes", "total_lessons", "completed", (F.col("completed") / F.nullif("total_lessons", F.lit(0)) * 100).alias("diary_pct"),
        "classes_missed", "late_arrivals", "trainings_attended", (F.col("_points") / F.col("nps_responses")).alias("nps_score"), "nps_responses")


def teacher_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Diaries, absences, lateness, trainings and survey score of every teacher."""
    t = Tables(spark, root)
    return teacher_scorecard_of(t.diary_checks, t.sheet_rows)


BRANCH_OVERVIEW_SQL = """
WITH d AS (SELECT branch, max(date) AS date FROM students GROUP BY branch),
s AS (SELECT branch, date, student_id, max(discount_percent) AS discount, max(monthly_value) AS monthly FROM students JOIN d USING (branch, date) GROUP BY ALL)
SELECT *, active_students / nullif(enrollment_goal, 0) * 100 AS goal_pct FROM (SELECT d.branch, d.date AS snapshot_date, (SELECT count(*) FROM s WHERE s.branch = d.branch) AS active_students,
  (SELECT count(*) FROM s WHERE s.branch = d.branch AND discount > 0) AS discounted_students,
  (SELECT avg(monthly) FROM s WHERE s.branch = d.branch) AS avg_ticket,
  (SELECT count(DISTINCT student_id) FROM financials f WHERE f.branch = d.branch AND f.date = d.date) AS overdue_students,
  (SELECT coalesce(sum(value), 0.0) FROM financials f WHERE f.branch = d.branch AND f.date = d.date) AS overdue_value,
  (SELECT sum(completed) / nullif(sum(total_lessons), 0) * 100 FROM diary_checks c WHERE c.branch = d.branch AND c.date = d.date) AS diary_pct,
  (SELECT max(enrollment_goal) FROM sheet_rows g WHERE g.branch = d.branch AND sheet = 'goals' AND semester = '2026.1') AS enrollment_goal
FROM d)
"""

TEACHER_SCORECARD_SQL = """
WITH r AS (
  SELECT branch, upper(trim(professor)) AS teacher, 1 AS classes, total_lessons, completed, NULL AS missed, NULL AS late, NULL AS trained,
    NULL AS points, NULL AS answers FROM diary_checks WHERE date = (SELECT max(date) FROM diary_checks)
  UNION ALL SELECT branch, upper(trim(teacher)), NULL, NULL, NULL, classes_missed, late_arrivals, trainings_attended, NULL, NULL
  FROM sheet_rows WHERE sheet = 'teacher_attendance'
  UNION ALL SELECT branch, upper(trim(teacher)), NULL, NULL, NULL, NULL, NULL, NULL, if(responses > 0, score * responses, NULL),
    if(responses > 0 AND score IS NOT NULL, responses, NULL) FROM sheet_rows WHERE sheet = 'nps')
SELECT branch, teacher, sum(classes)::BIGINT AS classes, sum(total_lessons)::BIGINT AS total_lessons, sum(completed)::BIGINT AS completed,
  sum(completed) / nullif(sum(total_lessons), 0) * 100 AS diary_pct, sum(missed)::BIGINT AS classes_missed, sum(late)::BIGINT AS late_arrivals,
  sum(trained)::BIGINT AS trainings_attended, sum(points) / sum(answers) AS nps_score, sum(answers)::BIGINT AS nps_responses
FROM r WHERE teacher <> '' GROUP BY branch, teacher
"""
