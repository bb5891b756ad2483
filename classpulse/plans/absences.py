"""Students who miss lesson after lesson."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.functions.dates import iso_prefix_date
from classpulse.functions.text import non_blank
from classpulse.sources.tables import Tables

TODAY = "2026-07-01"


def absence_streaks_of(lessons: DataFrame, today=TODAY) -> DataFrame:
    """Per student and class with a marked lesson before ``today``: lessons,
    absences, lessons missed since the last attended one, the most missed in a
    row, and the last attended day. Lessons not marked count for nothing, and
    several rows of one day are one lesson, attended if any row says so."""
    student = ["student_id", "class_id"]
    held = lessons.filter((F.col("situation") == 1) & F.col("presence").isin(0, 1)) \
        .select(*student, iso_prefix_date("class_date").alias("date"), (F.col("presence") == 1).alias("attended")) \
        .filter(F.col("date") < F.lit(today).cast("date"))
    # One shuffle by student and class serves the day, the run and the student.
    days = held.repartition(*student).groupBy(*student, "date").agg(F.max("attended").alias("attended"))
    since = F.sum(F.col("attended").cast("int")).over(Window.partitionBy(*student).orderBy("date"))
    runs = days.withColumn("run", since).groupBy(*student, "run").agg(
        F.count("*").alias("lessons"), F.count_if(~F.col("attended")).alias("missed"),
        F.max(F.when(F.col("attended"), F.col("date"))).alias("attended_on"))
    return runs.groupBy(*student).agg(
        F.sum("lessons").alias("lessons"), F.sum("missed").alias("absences"), F.max_by("missed", "run").alias("current_streak"),
        F.max("missed").alias("longest_streak"), F.max("attended_on").alias("last_attended"))


def absence_streaks(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Absence streaks with the latest names of student and class."""
    t = Tables(spark, root)
    names = t.students.filter(non_blank("name")).groupBy("student_id").agg(F.max(F.struct("date", "name"))["name"].alias("student_name"))
    classes = t.diary_checks.groupBy("class_id").agg(F.max(F.struct("date", "class_name", "branch")).alias("_c")) \
        .select("class_id", "_c.class_name", "_c.branch")
    rows = absence_streaks_of(t.erp_lessons, today).join(names, "student_id", "left").join(classes, "class_id", "left")
    return rows.select("student_id", "class_id", "student_name", "class_name", "branch", "lessons", "absences",
                       "current_streak", "longest_streak", "last_attended")


ABSENCE_STREAKS_SQL = """
WITH l AS (SELECT student_id, class_id, try_strptime(substr(class_date, 1, 10), '%Y-%m-%d')::DATE AS date, max(presence) AS present
           FROM erp_lessons WHERE situation = 1 AND presence IN (0, 1) GROUP BY ALL),
d AS (SELECT *, coalesce(max(CASE WHEN present = 1 THEN date END) OVER (PARTITION BY student_id, class_id ORDER BY date), DATE '0001-01-01') AS seen
      FROM l WHERE date < DATE '2026-07-01'),
r AS (SELECT student_id, class_id, seen, count(*) FILTER (present = 0) AS missed FROM d GROUP BY ALL),
n AS (SELECT student_id, arg_max(name, date) AS student_name FROM students WHERE name <> '' GROUP BY student_id),
c AS (SELECT DISTINCT ON (class_id) class_id, class_name, branch FROM diary_checks ORDER BY class_id, date DESC)
SELECT a.student_id, a.class_id, n.student_name, c.class_name, c.branch, a.lessons, a.absences, s.current_streak, s.longest_streak, a.last_attended
FROM (SELECT student_id, class_id, count(*) AS lessons, count(*) FILTER (present = 0) AS absences,
        max(date) FILTER (present = 1) AS last_attended FROM d GROUP BY ALL) a
JOIN (SELECT student_id, class_id, arg_max(missed, seen) AS current_streak, max(missed) AS longest_streak FROM r GROUP BY ALL) s
  USING (student_id, class_id)
LEFT JOIN n USING (student_id) LEFT JOIN c USING (class_id)
"""
