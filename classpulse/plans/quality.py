"""Academic quality for a semester window: retention by stage, class and
teacher, and the enrolment-movement exits behind it.

Exits are the report events of the semester whose event date falls in
[start, end]; repeated rows count. Report branch codes are read as branch
names so that exits line up with the snapshot tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.dates import semester_in_text
from classpulse.functions.numbers import count_when, pct, ratio
from classpulse.functions.stages import class_code, sql_stage, word_stage
from classpulse.functions.text import contains_ci
from classpulse.operators.choices import with_text
from classpulse.plans.milestones import (branch_name, class_frame, current_students,
                                         day_as_of, exits_at, milestone_frame, teacher_frame)
from classpulse.sources.tables import Tables

SEMESTER = "2026.1"
START = "2026-02-01"
END = "2026-06-30"


def window(spark: SparkSession, semester=SEMESTER, start=START, end=END) -> DataFrame:
    """The semester window as a one-milestone frame."""
    return milestone_frame(spark, [(semester, "window", start, end)])


def report_code(branch: str) -> str:
    """Report code of a branch name (names without a code pass through)."""
    return {v: k for k, v in K.BRANCH_CODES.items()}.get(branch, branch)


def _selected(branch: str | None) -> bool:
    return bool(branch) and branch != "all"


def exits(exit_events: DataFrame, semester=SEMESTER, start=START, end=END,
          branch: str | None = None) -> DataFrame:
    """Exit events of the semester dated in [start, end], optionally of one branch."""
    rows = exit_events.filter((F.col("semester") == F.lit(semester))
                              & F.col("event_date").between(F.lit(start).cast("date"),
                                                            F.lit(end).cast("date")))
    if _selected(branch):
        rows = rows.filter(F.col("branch") == F.lit(report_code(branch)))
    return rows


def _by_branch(df: DataFrame, branch: str | None, code: bool = False) -> DataFrame:
    if not _selected(branch):
        return df
    return df.filter(F.col("branch") == F.lit(report_code(branch) if code else branch))


# ---------------------------------------------------------------- by stage

def stage_retention(milestones, students, attendance, exit_events) -> DataFrame:
    """Per milestone and known stage: current students, real exits of the
    window by the stage of their class, the reconstructed start and retention."""
    cs = current_students(milestones, students, attendance)
    snap = day_as_of(milestones, students, "_snap")
    churn = exits_at(milestones, exit_events).filter(F.col("is_real_churn")) \
        .groupBy("ms_id", sql_stage("class_name").alias("stage")).agg(F.count(F.lit(1)).alias("churn"))
    per_stage = cs.filter(F.col("stage") != F.lit(K.UNKNOWN_STAGE)) \
        .groupBy("ms_id", "stage").agg(F.countDistinct("student_id").alias("quant_atual"))
    j = per_stage.join(churn, ["ms_id", "stage"], "left").join(snap, "ms_id") \
        .withColumn("real_churn", F.coalesce("churn", F.lit(0)).cast("bigint"))
    return j.select(
        "ms_id", "stage", "quant_atual",
        (F.col("quant_atual") + F.col("real_churn")).alias("quant_anterior"), "real_churn",
        pct("quant_atual", F.col("quant_atual") + F.col("real_churn")).alias("retention_pct"),
        F.col("_snap").alias("snap_date"))


def retention_by_stage(spark: SparkSession, root: str, semester=SEMESTER, start=START,
                       end=END, branch: str | None = None) -> DataFrame:
    """Current students per course stage, the reconstructed starting count
    (current plus real exits) and retention percent; optionally one branch."""
    t = Tables(spark, root)
    return stage_retention(window(spark, semester, start, end), _by_branch(t.students, branch),
                           t.attendance, _by_branch(t.exit_events, branch, code=True)).drop("ms_id")


# ---------------------------------------------------------------- by class

def class_quality(milestones, grades, attendance, diary_checks, exit_events) -> DataFrame:
    """Per milestone and class: stage, teacher, students, attendance and exits."""
    base = class_frame(milestones, grades, attendance, diary_checks)
    cc = exits_at(milestones, exit_events).groupBy(
        "ms_id", class_code("class_name").alias("class_code"),
        branch_name(F.col("branch")).alias("branch")).agg(
        F.count(F.lit(1)).alias("total_cancels"),
        count_when(F.col("is_real_churn")).alias("real_churn"))
    j = base.join(cc, ["ms_id", "class_code", "branch"], "left")
    return j.select(
        "ms_id", "class_name", "stage", "branch",
        F.coalesce("teacher", F.lit("")).alias("teacher"),
        F.coalesce("student_count", F.lit(0)).cast("bigint").alias("student_count"), "avg_freq",
        F.coalesce("total_cancels", F.lit(0)).cast("bigint").alias("total_cancels"),
        F.coalesce("real_churn", F.lit(0)).cast("bigint").alias("real_churn"))


def quality_by_class(spark: SparkSession, root: str, semester=SEMESTER, start=START,
                     end=END, branch: str | None = None, q: str | None = None) -> DataFrame:
    """Per class: stage, teacher, students at the latest grade snapshot,
    average attendance and exits in the window; optionally one branch, and
    classes with q in their name or teacher."""
    t = Tables(spark, root)
    rows = class_quality(window(spark, semester, start, end), t.grades, t.attendance,
                         t.diary_checks, t.exit_events).drop("ms_id")
    return with_text(_by_branch(rows, branch), q, "class_name", "teacher")


# ---------------------------------------------------------------- by teacher

def teacher_quality(milestones, grades, attendance, diary_checks, exit_events) -> DataFrame:
    """Per milestone and teacher: classes, students, weighted attendance and exits."""
    ts = teacher_frame(milestones, grades, attendance, diary_checks)
    tcan = exits_at(milestones, exit_events).groupBy("ms_id", "teacher").agg(
        F.count(F.lit(1)).alias("total_cancels"),
        count_when(F.col("is_real_churn")).alias("real_churn"))
    j = ts.join(tcan, ["ms_id", "teacher"], "left")
    return j.select("ms_id", "teacher", "class_count", "student_count", "avg_freq",
                    F.coalesce("total_cancels", F.lit(0)).cast("bigint").alias("total_cancels"),
                    F.coalesce("real_churn", F.lit(0)).cast("bigint").alias("real_churn"))


def quality_by_teacher(spark: SparkSession, root: str, semester=SEMESTER, start=START,
                       end=END, branch: str | None = None) -> DataFrame:
    """Per teacher: classes, students, fan-out-weighted attendance and exits;
    with a branch, only that branch's classes and exits count."""
    t = Tables(spark, root)
    return teacher_quality(window(spark, semester, start, end), t.grades, t.attendance,
                           _by_branch(t.diary_checks, branch),
                           _by_branch(t.exit_events, branch, code=True)).drop("ms_id")


# ---------------------------------------------------------------- exits

def exit_detail(spark: SparkSession, root: str, semester=SEMESTER, start=START, end=END,
                branch: str | None = None) -> DataFrame:
    """Every exit of the window with its class stage and flags, newest first."""
    e = exits(Tables(spark, root).exit_events, semester, start, end, branch)
    return e.select(F.date_format("event_date", "yyyy-MM-dd").alias("event_date"), "branch",
                    "student_name", "class_name", sql_stage("class_name").alias("stage"),
                    "teacher", "reason", "attendant", "is_real_churn", "is_turma_nao_formou") \
        .orderBy(F.col("event_date").desc())


def exit_reasons(spark: SparkSession, root: str, semester=SEMESTER, start=START, end=END,
                 branch: str | None = None) -> DataFrame:
    """Exits per stated reason with the real-churn count."""
    e = exits(Tables(spark, root).exit_events, semester, start, end, branch)
    return e.groupBy("reason").agg(F.count(F.lit(1)).alias("count"),
                                   count_when(F.col("is_real_churn")).alias("real_churn"))


def exit_summary(spark: SparkSession, root: str, semester=SEMESTER, start=START, end=END,
                 branch: str | None = None) -> DataFrame:
    """Total, real and class-not-formed exits and the number of distinct reasons."""
    e = exits(Tables(spark, root).exit_events, semester, start, end, branch)
    return e.agg(F.count(F.lit(1)).alias("total"), count_when(F.col("is_real_churn")).alias("real"),
                 count_when(F.col("is_turma_nao_formou")).alias("class_not_formed"),
                 F.countDistinct("reason").alias("distinct_reasons"))


def reason_share(spark: SparkSession, root: str, semester=SEMESTER, start=START, end=END,
                 branch: str | None = None) -> DataFrame:
    """Each reason's share of all exits and whether it is operational. The
    share divides by a one-row total broadcast to every reason."""
    e = exits(Tables(spark, root).exit_events, semester, start, end, branch)
    agg = e.groupBy("reason").agg(F.count(F.lit(1)).alias("count"))
    total = agg.agg(F.sum("count").alias("_total"))
    return agg.crossJoin(F.broadcast(total)).select(
        "reason", "count", (F.col("count") / F.col("_total") * 100).alias("share_pct"),
        contains_ci("reason", K.CLASS_NOT_FORMED).alias("operational"))


def quality_kpis(spark: SparkSession, root: str, semester=SEMESTER, start=START,
                 end=END) -> DataFrame:
    """Headline quality figures from the stage, class and exit reports (one row;
    three one-row aggregates combined)."""
    st = retention_by_stage(spark, root, semester, start, end).agg(
        F.coalesce(F.sum("quant_atual"), F.lit(0)).cast("bigint").alias("students_now"),
        F.coalesce(F.sum("quant_anterior"), F.lit(0)).cast("bigint").alias("students_start"))
    cl = quality_by_class(spark, root, semester, start, end).agg(
        F.round(F.avg("avg_freq"), 1).alias("avg_class_freq"))
    ex = exits(Tables(spark, root).exit_events, semester, start, end).agg(
        F.count(F.lit(1)).alias("exits"), count_when(F.col("is_real_churn")).alias("real_exits"))
    row = st.crossJoin(F.broadcast(cl)).crossJoin(F.broadcast(ex))
    return row.select("students_now", "students_start",
                      pct("students_now", "students_start").alias("retention_pct"),
                      "avg_class_freq", "exits", "real_exits")


def class_retention(spark: SparkSession, root: str, semester=SEMESTER, start=START,
                    end=END) -> DataFrame:
    """Retention as shown to users, per class and per teacher:
    (students - real exits) / students."""
    by_class = quality_by_class(spark, root, semester, start, end).select(
        F.lit("class").alias("level"), F.col("class_name").alias("name"), "branch",
        F.col("student_count").alias("students"), "real_churn")
    by_teacher = quality_by_teacher(spark, root, semester, start, end).select(
        F.lit("teacher").alias("level"), F.col("teacher").alias("name"),
        F.lit(None).cast("string").alias("branch"),
        F.col("student_count").alias("students"), "real_churn")
    rows = by_class.unionByName(by_teacher)
    return rows.withColumn(
        "retention_pct",
        F.round(ratio(F.col("students") - F.col("real_churn"), "students") * 100, 1))


def class_stage_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every class name in use with its code, semester and both stage rules."""
    t = Tables(spark, root)
    names = (t.attendance.select("class_name")
             .union(t.grades.select("class_name"))
             .union(t.diary_checks.select("class_name"))
             .union(t.exit_events.select("class_name"))
             .filter(F.col("class_name").isNotNull()).distinct())
    return names.select("class_name", class_code("class_name").alias("class_code"),
                        semester_in_text("class_name").alias("semester"),
                        sql_stage("class_name").alias("sql_stage"),
                        word_stage("class_name").alias("word_stage"))


# ---------------------------------------------------------------- SQL twins (tests)

_STAGE_RE = "(ADV|BGN|ELE|INT|MST|PTEE|TEE|TEA|UPP|VAN|JUN|CPSTA|PSTA|STA|NUR|YNG|TTM|IE_FRA|PRI|TOD)"


def _stage_sql(col: str) -> str:
    x = f"nullif(upper(regexp_extract({col}, '{_STAGE_RE}', 1, 'i')), '')"
    return f"CASE {x} WHEN 'TTM' THEN 'TEA' WHEN 'IE_FRA' THEN 'FRA' ELSE {x} END"


_EXITS = ("(SELECT * FROM exit_events WHERE semester = '2026.1' "
          "AND event_date BETWEEN DATE '2026-02-01' AND DATE '2026-06-30')")
_BRANCH = ("CASE branch WHEN 'HP' THEN 'Harbor Point' WHEN 'HC' THEN 'Hillcrest' "
           "WHEN 'RS' THEN 'Riverside' WHEN 'OT' THEN 'Old Town' WHEN 'LK' THEN 'Lakeside' "
           "ELSE branch END")
_ATT_DAY = "(SELECT max(date) FROM attendance WHERE date <= DATE '2026-06-30')"


EXIT_DETAIL_SQL = f"""
SELECT strftime(event_date, '%Y-%m-%d') AS event_date, branch, student_name, class_name,
  {_stage_sql('class_name')} AS stage, teacher, reason, attendant, is_real_churn, is_turma_nao_formou
FROM {_EXITS}
"""

EXIT_REASONS_SQL = f"""
SELECT reason, count(*) AS count, count(*) FILTER (WHERE is_real_churn) AS real_churn
FROM {_EXITS} GROUP BY reason
"""

EXIT_SUMMARY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE is_real_churn) AS real,
  count(*) FILTER (WHERE is_turma_nao_formou) AS class_not_formed,
  count(DISTINCT reason) AS distinct_reasons FROM {_EXITS}
"""

REASON_SHARE_SQL = f"""
SELECT reason, count(*) AS count, count(*) / sum(count(*)) OVER () * 100 AS share_pct,
  coalesce(contains(lower(reason), 'turma não formou'), false) AS operational
FROM {_EXITS} GROUP BY reason
"""


_WORD_STAGE_SQL = "CASE " + " ".join(
    f"WHEN regexp_matches(upper(class_name), '(^|[^\\p{{L}}\\p{{N}}_]){w}([^\\p{{L}}\\p{{N}}_]|$)') "
    f"THEN '{K.WORD_STAGE_RENAMES.get(w, w)}'" for w in K.WORD_STAGES) + " ELSE '?' END"

CLASS_STAGE_CODES_SQL = f"""
SELECT class_name, trim(split_part(class_name, ' - ', 1)) AS class_code,
  nullif(regexp_extract(class_name, '(\\d{{4}}\\.\\d)', 1), '') AS semester,
  {_stage_sql('class_name')} AS sql_stage, {_WORD_STAGE_SQL} AS word_stage
FROM (SELECT class_name FROM attendance UNION SELECT class_name FROM grades
      UNION SELECT class_name FROM diary_checks UNION SELECT class_name FROM exit_events)
WHERE class_name IS NOT NULL
"""
