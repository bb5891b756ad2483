"""Renewal tracking from one semester to the next.

At the renewal milestone the enrolled students are frozen once as the
baseline. Afterwards every baseline student is classified from the latest
student snapshots: absent from all of the last three load days means
cancelled; a registration in a next-semester class of the branch means
renewed; otherwise pending. A branch with no snapshot rows in that window is
in outage and keeps its last stored status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.numbers import count_when, pct, ratio, round_half_up
from classpulse.operators.choices import of_branch
from classpulse.operators.snapshots import latest_per_key, recent_dates
from classpulse.operators.tables import read_stored, replace_slice, table_exists
from classpulse.session import tables_path
from classpulse.sources.schemas import struct_type
from classpulse.sources.tables import Tables

ENDING = "2025.2"
NEXT = "2026.1"
MILESTONE = "2025-12-01"
TODAY = "2026-06-30"
WINDOW_DAYS = 3

BASELINE_COLUMNS = ["ending_semester", "next_semester", "baseline_date", "student_id", "name",
                    "branch", "registered_class_ids_at_baseline"]
STATUS_COLUMNS = ["ending_semester", "next_semester", "baseline_date", "latest_check_date",
                  "student_id", "name", "branch", "status", "next_class_id"]


def baseline_rows(students: DataFrame, ending=ENDING, next_sem=NEXT,
                  milestone=MILESTONE) -> DataFrame:
    """Enrolled students on the latest snapshot on or before the milestone."""
    day = students.filter(F.col("date") <= F.lit(milestone)).select(F.max("date")).scalar()
    rows = students.filter(F.col("date") == day) \
        .select("student_id", "branch", "date", "name", "registered_class_ids")
    one = latest_per_key(rows, ["student_id", "branch"], "date")
    return one.select(F.lit(ending).alias("ending_semester"), F.lit(next_sem).alias("next_semester"),
                      F.col("date").alias("baseline_date"), "student_id", "name", "branch",
                      F.col("registered_class_ids").alias("registered_class_ids_at_baseline"))


def capture_baseline(spark: SparkSession, root: str, baseline_path: str, ending=ENDING,
                     next_sem=NEXT, milestone=MILESTONE) -> DataFrame:
    """Freeze the baseline once per ending semester.

    A semester already in the table is left as stored; an empty snapshot
    aborts without writing. Rows are stamped with ``captured_at``.
    """
    schema = struct_type("renewal_baseline")
    stored = read_stored(spark, baseline_path, schema)
    if table_exists(spark, baseline_path) and \
            not stored.filter(F.col("ending_semester") == F.lit(ending)).isEmpty():
        return stored.filter(F.col("ending_semester") == F.lit(ending)).select(*BASELINE_COLUMNS)
    rows = baseline_rows(Tables(spark, root).students, ending, next_sem, milestone) \
        .withColumn("captured_at", F.current_timestamp())
    if rows.isEmpty():
        raise RuntimeError(f"no student snapshot on or before {milestone}; baseline not captured")
    replace_slice(rows, baseline_path, ["ending_semester"])
    return read_stored(spark, baseline_path, schema) \
        .filter(F.col("ending_semester") == F.lit(ending)).select(*BASELINE_COLUMNS)


def status_rows(students: DataFrame, diary_checks: DataFrame, baseline: DataFrame,
                today=TODAY, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Renewal status of every baseline student of branches with fresh data."""
    dates = recent_dates(students, window_days, "date", today)
    latest_day = dates.select(F.max("date")).scalar()
    window = students.join(F.broadcast(dates), "date", "left_semi") \
        .select("student_id", "branch", "date", "registered_class_ids")
    healthy = window.select("branch").distinct()
    present = latest_per_key(window, ["student_id", "branch"], "date")
    next_sem = baseline.select("next_semester").distinct()
    next_classes = diary_checks.join(
        next_sem.withColumnRenamed("next_semester", "semester"), "semester", "left_semi") \
        .select("branch", "class_id").distinct()
    regs = present.select("student_id", "branch",
                          F.explode(F.split(F.coalesce("registered_class_ids", F.lit("")), ","))
                          .alias("class_id")) \
        .select("student_id", "branch", F.trim("class_id").alias("class_id")) \
        .filter(F.col("class_id") != "")
    matched = regs.join(next_classes, ["branch", "class_id"]) \
        .groupBy("student_id", "branch").agg(F.min("class_id").alias("next_class_id"))
    b = baseline.join(healthy, "branch", "left_semi")
    j = (b.join(present.select("student_id", "branch", F.lit(True).alias("_present")),
                ["student_id", "branch"], "left")
          .join(matched, ["student_id", "branch"], "left"))
    status = (F.when(F.col("_present").isNull(), F.lit(K.CANCELLED))
              .when(F.col("next_class_id").isNotNull(), F.lit(K.RENEWED))
              .otherwise(F.lit(K.PENDING)))
    return j.select("ending_semester", "next_semester", "baseline_date",
                    F.lit(latest_day).alias("latest_check_date"), "student_id", "name", "branch",
                    status.alias("status"),
                    F.when(F.col("_present").isNotNull(), F.col("next_class_id"))
                    .alias("next_class_id"))


def current_status(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                   milestone=MILESTONE, today=TODAY) -> DataFrame:
    """Status rows computed from the tables (baseline derived, nothing written)."""
    t = Tables(spark, root)
    base = baseline_rows(t.students, ending, next_sem, milestone)
    return status_rows(t.students, t.diary_checks, base, today)


def check_status(spark: SparkSession, root: str, baseline_path: str, status_path: str,
                 ending=ENDING, today=TODAY) -> DataFrame:
    """Classify the stored baseline and replace the semester's status rows of
    healthy branches only (slices keyed by semester and branch); branches in
    outage keep their stored rows, and no healthy branch writes nothing.
    Returns the stored status rows of the semester."""
    t = Tables(spark, root)
    base = read_stored(spark, baseline_path, struct_type("renewal_baseline")) \
        .filter(F.col("ending_semester") == F.lit(ending)).select(*BASELINE_COLUMNS)
    rows = status_rows(t.students, t.diary_checks, base, today) \
        .withColumn("checked_at", F.current_timestamp())
    replace_slice(rows, status_path, ["ending_semester", "branch"])
    return read_stored(spark, status_path, struct_type("renewal_status")) \
        .filter(F.col("ending_semester") == F.lit(ending)).select(*STATUS_COLUMNS)


# ---------------------------------------------------------------- jobs

def renewal_baseline_capture(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                             milestone=MILESTONE, baseline_path: str | None = None) -> DataFrame:
    """Freeze the renewal baseline of the ending semester (once) and return it.
    Without a path, the baseline table maintained for ``root`` is used."""
    path = baseline_path or tables_path(spark, root, "renewal_baseline")
    return capture_baseline(spark, root, path, ending, next_sem, milestone)


def renewal_status_check(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                         milestone=MILESTONE, today=TODAY, baseline_path: str | None = None,
                         status_path: str | None = None) -> DataFrame:
    """Capture the baseline if needed, classify it and store the statuses.
    Without paths, the tables maintained for ``root`` are used."""
    bpath = baseline_path or tables_path(spark, root, "renewal_baseline")
    spath = status_path or tables_path(spark, root, "renewal_status")
    capture_baseline(spark, root, bpath, ending, next_sem, milestone)
    return check_status(spark, root, bpath, spath, ending, today)


def renewal_summary(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                    milestone=MILESTONE, today=TODAY, branch: str | None = None) -> DataFrame:
    """Baseline students per status and the number of branches involved."""
    s = of_branch(current_status(spark, root, ending, next_sem, milestone, today), branch)
    return s.groupBy("status").agg(F.count(F.lit(1)).alias("students"),
                                   F.countDistinct("branch").alias("branches"))


def _counts(df: DataFrame, *keys):
    return df.groupBy(*keys).agg(
        count_when(F.col("status") == F.lit(K.RENEWED)).alias("renovado"),
        count_when(F.col("status") == F.lit(K.PENDING)).alias("pendente"),
        count_when(F.col("status") == F.lit(K.CANCELLED)).alias("cancelado"),
        F.count(F.lit(1)).alias("total"))


def renewal_by_branch(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                      milestone=MILESTONE, today=TODAY, branch: str | None = None) -> DataFrame:
    """Renewed, pending and cancelled students per branch with the renewal percent."""
    s = of_branch(current_status(spark, root, ending, next_sem, milestone, today), branch)
    return _counts(s, "branch").withColumn("renewal_pct", pct("renovado", "total"))


def renewal_detail(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                   milestone=MILESTONE, today=TODAY, branch: str | None = None) -> DataFrame:
    """Every baseline student with status and next class, ordered for follow-up."""
    s = of_branch(current_status(spark, root, ending, next_sem, milestone, today), branch)
    return s.select("student_id", "name", "branch", "status", "next_class_id",
                    "latest_check_date", "baseline_date") \
        .orderBy(F.col("status").asc_nulls_first(), F.col("branch").asc_nulls_first(),
                 F.col("name").asc_nulls_first())


def renewal_meta(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                 milestone=MILESTONE, today=TODAY, branch: str | None = None) -> DataFrame:
    """Last check date, baseline date and next semester (no row without status rows)."""
    s = of_branch(current_status(spark, root, ending, next_sem, milestone, today), branch)
    return s.agg(F.count(F.lit(1)).alias("_n"), F.max("latest_check_date").alias("last_checked"),
                 F.min("baseline_date").alias("baseline_date"),
                 F.max("next_semester").alias("next_semester")) \
        .filter(F.col("_n") > 0).drop("_n")


def renewal_counts(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                   milestone=MILESTONE, today=TODAY, branch: str | None = None) -> DataFrame:
    """Status counts with zero defaults and the rounded renewal percent."""
    s = of_branch(current_status(spark, root, ending, next_sem, milestone, today), branch)
    c = s.agg(count_when(F.col("status") == F.lit(K.RENEWED)).alias("renovado"),
              count_when(F.col("status") == F.lit(K.PENDING)).alias("pendente"),
              count_when(F.col("status") == F.lit(K.CANCELLED)).alias("cancelado"))
    total = F.col("renovado") + F.col("pendente") + F.col("cancelado")
    return c.select("renovado", "pendente", "cancelado", total.alias("total"),
                    F.coalesce(round_half_up(ratio("renovado", total) * 100), F.lit(0))
                    .cast("bigint").alias("renewal_pct"))


def renewal_by_teacher(spark: SparkSession, root: str, ending=ENDING, next_sem=NEXT,
                       milestone=MILESTONE, today=TODAY) -> DataFrame:
    """Renewal statuses per teacher of the ending semester: each baseline
    student counts for the teachers of the classes registered at the
    baseline (a class's teacher is the greatest non-blank professor in the
    class diaries of that semester), so follow-up can go through the teacher."""
    t = Tables(spark, root)
    base = baseline_rows(t.students, ending, next_sem, milestone)
    status = status_rows(t.students, t.diary_checks, base, today) \
        .select("student_id", "branch", "status")
    regs = base.select("student_id", "branch", F.explode(F.split(
        F.coalesce("registered_class_ids_at_baseline", F.lit("")), ",")).alias("class_id")) \
        .select("student_id", "branch", F.trim("class_id").alias("class_id")) \
        .filter(F.col("class_id") != "")
    teachers = t.diary_checks.filter((F.col("semester") == F.lit(ending))
                                     & F.col("professor").isNotNull() & (F.col("professor") != "")) \
        .groupBy("class_id", "branch").agg(F.max("professor").alias("teacher"))
    per = regs.join(teachers, ["class_id", "branch"]).join(status, ["student_id", "branch"]) \
        .select("teacher", "student_id", "branch", "status").distinct()
    return _counts(per, "teacher").withColumn("renewal_pct", pct("renovado", "total"))


# ---------------------------------------------------------------- SQL twins (tests)

RENEWAL_STATUS_SQL = """
WITH bd AS (SELECT max(date) AS d FROM students WHERE date <= DATE '2025-12-01'),
base AS (SELECT student_id, branch, any_value(name) AS name, (SELECT d FROM bd) AS baseline_date
         FROM students WHERE date = (SELECT d FROM bd) GROUP BY student_id, branch),
win AS (SELECT DISTINCT date FROM students WHERE date <= DATE '2026-06-30' ORDER BY date DESC LIMIT 3),
w AS (SELECT * FROM students WHERE date IN (SELECT date FROM win)),
pres AS (SELECT student_id, branch, registered_class_ids FROM w
         QUALIFY row_number() OVER (PARTITION BY student_id, branch ORDER BY date DESC,
                                    registered_class_ids DESC NULLS LAST) = 1),
nc AS (SELECT DISTINCT branch, class_id FROM diary_checks WHERE semester = '2026.1'),
regs AS (SELECT student_id, branch, trim(unnest(string_split(coalesce(registered_class_ids, ''), ','))) AS class_id FROM pres),
m AS (SELECT r.student_id, r.branch, min(r.class_id) AS next_class_id FROM regs r
      JOIN nc ON nc.branch = r.branch AND nc.class_id = r.class_id WHERE r.class_id <> '' GROUP BY 1, 2)
SELECT '2025.2' AS ending_semester, '2026.1' AS next_semester, b.baseline_date,
  (SELECT max(date) FROM win) AS latest_check_date, b.student_id, b.name, b.branch,
  CASE WHEN p.student_id IS NULL THEN 'Cancelado' WHEN m.next_class_id IS NOT NULL THEN 'Renovado'
       ELSE 'Pendente' END AS status,
  CASE WHEN p.student_id IS NOT NULL THEN m.next_class_id END AS next_class_id
FROM base b
LEFT JOIN pres p ON p.student_id = b.student_id AND p.branch = b.branch
LEFT JOIN m ON m.student_id = b.student_id AND m.branch = b.branch
WHERE b.branch IN (SELECT branch FROM w)
"""

RENEWAL_SUMMARY_SQL = f"""
SELECT status, count(*) AS students, count(DISTINCT branch) AS branches
FROM ({RENEWAL_STATUS_SQL}) GROUP BY status
"""

RENEWAL_BY_BRANCH_SQL = f"""
SELECT branch, count(*) FILTER (WHERE status = 'Renovado') AS renovado,
  count(*) FILTER (WHERE status = 'Pendente') AS pendente,
  count(*) FILTER (WHERE status = 'Cancelado') AS cancelado, count(*) AS total,
  round(count(*) FILTER (WHERE status = 'Renovado')::DOUBLE / count(*) * 100, 1) AS renewal_pct
FROM ({RENEWAL_STATUS_SQL}) GROUP BY branch
"""

RENEWAL_DETAIL_SQL = f"""
SELECT student_id, name, branch, status, next_class_id, latest_check_date, baseline_date
FROM ({RENEWAL_STATUS_SQL})
"""

RENEWAL_META_SQL = f"""
SELECT max(latest_check_date) AS last_checked, min(baseline_date) AS baseline_date,
  max(next_semester) AS next_semester FROM ({RENEWAL_STATUS_SQL}) HAVING count(*) > 0
"""

RENEWAL_COUNTS_SQL = f"""
SELECT r AS renovado, p AS pendente, c AS cancelado, r + p + c AS total,
  coalesce(floor(r::DOUBLE / nullif(r + p + c, 0) * 100 + 0.5), 0)::BIGINT AS renewal_pct
FROM (SELECT count(*) FILTER (WHERE status = 'Renovado') AS r,
        count(*) FILTER (WHERE status = 'Pendente') AS p,
        count(*) FILTER (WHERE status = 'Cancelado') AS c FROM ({RENEWAL_STATUS_SQL}))
"""

RENEWAL_BASELINE_CAPTURE_SQL = """
WITH bd AS (SELECT max(date) AS d FROM students WHERE date <= DATE '2025-12-01')
SELECT '2025.2' AS ending_semester, '2026.1' AS next_semester, (SELECT d FROM bd) AS baseline_date,
  student_id, name, branch, registered_class_ids AS registered_class_ids_at_baseline
FROM students WHERE date = (SELECT d FROM bd)
QUALIFY row_number() OVER (PARTITION BY student_id, branch ORDER BY name DESC NULLS LAST,
                           registered_class_ids DESC NULLS LAST) = 1
"""

RENEWAL_STATUS_CHECK_SQL = RENEWAL_STATUS_SQL

RENEWAL_BY_TEACHER_SQL = f"""
WITH bd AS (SELECT max(date) AS d FROM students WHERE date <= DATE '2025-12-01'),
regs AS (SELECT DISTINCT student_id, branch,
           trim(unnest(string_split(coalesce(registered_class_ids, ''), ','))) AS class_id
         FROM students WHERE date = (SELECT d FROM bd)),
t AS (SELECT class_id, branch, max(professor) AS teacher FROM diary_checks
      WHERE semester = '2025.2' AND professor IS NOT NULL AND professor <> '' GROUP BY 1, 2),
s AS ({RENEWAL_STATUS_SQL}),
p AS (SELECT DISTINCT t.teacher, s.student_id, s.branch, s.status FROM regs
      JOIN t ON t.class_id = regs.class_id AND t.branch = regs.branch
      JOIN s ON s.student_id = regs.student_id AND s.branch = regs.branch WHERE regs.class_id <> '')
SELECT teacher, count(*) FILTER (WHERE status = 'Renovado') AS renovado,
  count(*) FILTER (WHERE status = 'Pendente') AS pendente,
  count(*) FILTER (WHERE status = 'Cancelado') AS cancelado, count(*) AS total,
  round(count(*) FILTER (WHERE status = 'Renovado')::DOUBLE / count(*) * 100, 1) AS renewal_pct
FROM p GROUP BY teacher
"""
