"""Cancellations found by comparing the two latest student snapshots.

A (student, class, branch) present on the previous load day and absent on
the latest one is recorded as a cancellation. Keys compare null-safe:
student rows carry no class, so a null class matches a null class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.stages import word_stage
from classpulse.operators.lookup import first_source_wins
from classpulse.operators.snapshots import latest_per_key, rank_dates, recent_dates
from classpulse.operators.tables import read_stored, replace_slice
from classpulse.session import tables_path
from classpulse.sources.schemas import struct_type
from classpulse.sources.tables import Tables

TODAY = "2026-06-30"
KEYS = ["student_id", "class_id", "branch"]


def _latest_names(df: DataFrame, today, name_col: str, extra: list[str]) -> DataFrame:
    rows = df.filter(F.col("date") <= F.lit(today)) \
        .select("class_id", "branch", "date", F.col(name_col).alias("class_name"), *extra)
    return latest_per_key(rows, ["class_id", "branch"], "date").drop("date")


def detect_cancellations(students, diary_checks, attendance, grades, today=TODAY) -> DataFrame:
    """Cancellation rows of ``today`` from the two latest student snapshots, enriched with class, teacher and stage."""
    days = rank_dates(recent_dates(students, 2, "date", today))
    curr = days.filter(F.col("rank") == 1).select("date").withColumnRenamed("date", "curr")
    prev = days.filter(F.col("rank") == 2).select("date").withColumnRenamed("date", "prev")
    pair = F.broadcast(curr.crossJoin(prev))
    s = students.select("date", "student_id", "class_id", "branch", "name")
    before = s.join(pair, s["date"] == pair["prev"]).groupBy(*KEYS, "prev", "curr") \
        .agg(F.max("name").alias("student_name"))
    after = s.join(pair, s["date"] == pair["curr"]).select(*KEYS).distinct()
    cond = [before[k].eqNullSafe(after[k]) for k in KEYS]
    gone = before.join(after, cond, "left_anti")
    # only the histories of classes that lost a student are looked through
    classes = gone.select("class_id", "branch").distinct()
    diary_checks, attendance, grades = (source.join(classes, ["class_id", "branch"], "left_semi")
                                        for source in (diary_checks, attendance, grades))
    lookup = first_source_wins([
        _latest_names(diary_checks, today, "class_name", ["professor"]),
        _latest_names(attendance, today, "class_name", [F.lit(None).cast("string").alias("professor")]),
        _latest_names(grades, today, "class_name", [F.lit(None).cast("string").alias("professor")]),
    ], ["class_id", "branch"])
    j = gone.join(lookup, ["class_id", "branch"], "left")
    class_name = F.coalesce("class_name", F.lit(""))
    return j.select(
        F.col("curr").alias("cancellation_date"), "branch", "student_id", "student_name",
        "class_id", class_name.alias("class_name"),
        F.coalesce("professor", F.lit("")).alias("teacher"),
        word_stage(class_name).alias("stage"), F.col("prev").alias("last_seen_date"),
        F.lit(today).cast("date").alias("run_date"))


def cancellation_detection(spark: SparkSession, root: str, today=TODAY,
                           table: str | None = None) -> DataFrame:
    """Detect the day's cancellations, replace the run-date slice of the
    cancellations table and return the stored slice."""
    t = Tables(spark, root)
    target = table or tables_path(spark, root, "cancellations")
    rows = detect_cancellations(t.students, t.diary_checks, t.attendance, t.grades, today)
    schema = struct_type("cancellations")
    # a rerun without findings clears the day
    replace_slice(rows.select(*schema.names), target, ["run_date"], cleared=[{"run_date": today}])
    return read_stored(spark, target, schema, only={"run_date": today})


CANCELLATION_DETECTION_SQL = """
WITH d AS (SELECT DISTINCT date FROM students WHERE date <= DATE '2026-06-30' ORDER BY date DESC LIMIT 2),
p AS (SELECT max(date) AS curr, min(date) AS prev FROM d HAVING count(*) = 2),
b AS (SELECT student_id, class_id, branch, max(name) AS student_name FROM students, p
      WHERE date = p.prev GROUP BY 1, 2, 3),
a AS (SELECT DISTINCT student_id, class_id, branch FROM students, p WHERE date = p.curr),
g AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.student_id IS NOT DISTINCT FROM b.student_id
        AND a.class_id IS NOT DISTINCT FROM b.class_id AND a.branch IS NOT DISTINCT FROM b.branch))
SELECT p.curr AS cancellation_date, g.branch, g.student_id, g.student_name, g.class_id,
  '' AS class_name, '' AS teacher, '?' AS stage, p.prev AS last_seen_date, DATE '2026-06-30' AS run_date
FROM g, p
"""
