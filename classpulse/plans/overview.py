"""Monthly management overview: academic, financial, operational, commercial
and exit figures for one month, a combined scorecard and a month-on-month
comparison.

The financial, lesson and lead figures deliberately sum every daily snapshot
of the month (an installment open on ten days counts ten times), as the
scorecard has always shown them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.dates import in_period, month_label, semester_of_period
from classpulse.functions.numbers import count_when, round_half_up
from classpulse.functions.text import non_blank
from classpulse.operators.snapshots import latest_per_key
from classpulse.plans.quality import report_code
from classpulse.sources.tables import Tables

PERIOD = "2026-05"
COMPARE = "2026-04"
TODAY = "2026-06-30"


def _branch(df: DataFrame, branch: str | None, col: str = "branch") -> DataFrame:
    return df if not branch or branch == "all" else df.filter(F.col(col) == F.lit(branch))


def _in_periods(c: str, periods: list[str]):
    cond = F.lit(False)
    for p in periods:
        cond = cond | in_period(c, p)
    return cond


def _month(c: str):
    return month_label(c).alias("period")


def _semester_of_date(c: str):
    """yyyy.1 for months 1-6 of the date, yyyy.2 otherwise."""
    d = F.col(c)
    return F.concat(F.year(d).cast("string"),
                    F.when(F.month(d) <= 6, F.lit(".1")).otherwise(F.lit(".2")))


def academic_by_period(t: Tables, periods: list[str], branch=None) -> DataFrame:
    """Students and at-risk counts per month in ``periods``."""
    students = _branch(t.students, branch).filter(_in_periods("date", periods)) \
        .select(_month("date"), "student_id").distinct()
    grades = latest_per_key(
        _branch(t.grades, branch).filter(_in_periods("date", periods))
        .select(_month("date"), "student_id", "date", "grade_format", "overall_average"),
        ["period", "student_id"])
    att = latest_per_key(
        _branch(t.attendance, branch).filter(_in_periods("date", periods))
        .select(_month("date"), "student_id", "date", "pct_presence"), ["period", "student_id"])
    j = students.join(grades, ["period", "student_id"], "left") \
        .join(att, ["period", "student_id"], "left")
    return j.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_students"),
        count_when((F.col("grade_format") == F.lit("A")) & (F.col("overall_average") < 7))
        .alias("at_risk_grade"),
        count_when(F.col("pct_presence") < 70).alias("at_risk_attendance"))


def financial_by_period(t: Tables, periods: list[str], branch=None) -> DataFrame:
    """Defaulting students and overdue amount per month in ``periods``."""
    f = _branch(t.financials, branch).filter(_in_periods("date", periods))
    return f.groupBy(_month("date")).agg(
        F.countDistinct("student_id").alias("defaulting_students"),
        F.round(F.sum("value"), 2).alias("total_overdue"))


def lessons_by_period(t: Tables, periods: list[str], branch=None) -> DataFrame:
    """Diary lesson sums per month in ``periods``."""
    d = _branch(t.diary_checks, branch).filter(_in_periods("date", periods))
    return d.groupBy(_month("date")).agg(
        F.sum("total_lessons").cast("bigint").alias("total_lessons"),
        F.sum("completed").cast("bigint").alias("completed"),
        F.sum("pending").cast("bigint").alias("pending"))


def new_leads_by_period(t: Tables, periods: list[str], branch=None) -> DataFrame:
    """Deal snapshot rows created per month in ``periods``."""
    leads = _branch(t.leads, branch, "unit_interest")
    return leads.filter(_in_periods("created_at", periods)).groupBy(_month("created_at")) \
        .agg(F.count(F.lit(1)).alias("new_leads"))


def conversions_by_period(t: Tables, periods: list[str], branch=None) -> DataFrame:
    """Won deal snapshot rows closed per month in ``periods``."""
    leads = _branch(t.leads, branch, "unit_interest")
    return leads.filter((F.col("status") == F.lit(K.WON)) & _in_periods("closed_at", periods)) \
        .groupBy(_month("closed_at")).agg(F.count(F.lit(1)).alias("conversions"))


def exits_by_period(t: Tables, periods: list[str], branch=None) -> DataFrame:
    """Exit events per month in ``periods``, each within its month's semester."""
    e = _branch(t.exit_events, branch and report_code(branch))
    e = e.filter(_in_periods("event_date", periods)
                 & (F.col("semester") == _semester_of_date("event_date")))
    return e.groupBy(_month("event_date")).agg(
        F.count(F.lit(1)).alias("total_cancels"),
        count_when(F.col("is_real_churn")).alias("real_churn"))


def _periods(spark: SparkSession, periods: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in dict.fromkeys(periods)], "period string")


def overview_academic(spark: SparkSession, root: str, period=PERIOD,
                      branch: str | None = None) -> DataFrame:
    """Students active in the month and how many are at risk by grade (< 7,
    format A) or by attendance (< 70%), from each table's latest row per
    student within the month."""
    part = academic_by_period(Tables(spark, root), [period], branch)
    row = _periods(spark, [period]).join(part, "period", "left").drop("period")
    return row.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in row.columns])


def overview_financial(spark: SparkSession, root: str, period=PERIOD,
                       branch: str | None = None) -> DataFrame:
    """Students with overdue installments and the overdue amount summed over the
    month's daily receivable snapshots."""
    part = financial_by_period(Tables(spark, root), [period], branch)
    row = _periods(spark, [period]).join(part, "period", "left").drop("period")
    return row.select(F.coalesce("defaulting_students", F.lit(0)).cast("bigint")
                      .alias("defaulting_students"), "total_overdue")


def overview_lessons(spark: SparkSession, root: str, period=PERIOD,
                     branch: str | None = None) -> DataFrame:
    """Lesson totals summed over the month's daily diary snapshots."""
    part = lessons_by_period(Tables(spark, root), [period], branch)
    return _periods(spark, [period]).join(part, "period", "left").drop("period")


def new_leads_in_month(spark: SparkSession, root: str, period=PERIOD,
                       branch: str | None = None) -> DataFrame:
    """Deal snapshot rows whose deal was created in the month."""
    part = new_leads_by_period(Tables(spark, root), [period], branch)
    row = _periods(spark, [period]).join(part, "period", "left")
    return row.select(F.coalesce("new_leads", F.lit(0)).cast("bigint").alias("cnt"))


def conversions_in_month(spark: SparkSession, root: str, period=PERIOD,
                         branch: str | None = None) -> DataFrame:
    """Won deal snapshot rows whose deal closed in the month."""
    part = conversions_by_period(Tables(spark, root), [period], branch)
    row = _periods(spark, [period]).join(part, "period", "left")
    return row.select(F.coalesce("conversions", F.lit(0)).cast("bigint").alias("cnt"))


def exits_in_month(spark: SparkSession, root: str, period=PERIOD,
                   branch: str | None = None) -> DataFrame:
    """Report exit events of the month within its semester, and the real ones."""
    part = exits_by_period(Tables(spark, root), [period], branch)
    row = _periods(spark, [period]).join(part, "period", "left").drop("period")
    return row.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in row.columns])


SCORECARD_COLUMNS = [
    "total_students", "at_risk_grade", "pct_at_risk_grade", "at_risk_attendance",
    "pct_at_risk_attendance", "cancellations", "real_churn", "pct_churn", "total_overdue",
    "defaulting_students", "pct_defaulting", "total_lessons", "completed", "pending",
    "pct_complete", "new_leads", "conversions", "conversion_rate",
]


def scorecards(spark: SparkSession, root: str, periods: list[str],
               branch: str | None = None) -> DataFrame:
    """One scorecard row per month in ``periods`` (column ``period`` first).

    Each input table is scanned once for all months; the six per-month
    aggregates are joined on the month, which has one row per month.
    """
    t = Tables(spark, root)
    row = _periods(spark, periods)
    for part in (academic_by_period(t, periods, branch), financial_by_period(t, periods, branch),
                 lessons_by_period(t, periods, branch), new_leads_by_period(t, periods, branch),
                 conversions_by_period(t, periods, branch), exits_by_period(t, periods, branch)):
        row = row.join(part, "period", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    tot = z("total_students")

    def share(c):
        return F.when(tot == 0, F.lit(0)).otherwise(round_half_up(z(c) / tot * 100))

    lessons = z("total_lessons")
    return row.select(
        "period",
        z("total_students").cast("bigint").alias("total_students"),
        z("at_risk_grade").cast("bigint").alias("at_risk_grade"),
        share("at_risk_grade").cast("bigint").alias("pct_at_risk_grade"),
        z("at_risk_attendance").cast("bigint").alias("at_risk_attendance"),
        share("at_risk_attendance").cast("bigint").alias("pct_at_risk_attendance"),
        z("total_cancels").cast("bigint").alias("cancellations"),
        z("real_churn").cast("bigint").alias("real_churn"),
        share("real_churn").cast("bigint").alias("pct_churn"),
        F.coalesce(F.col("total_overdue"), F.lit(0.0)).alias("total_overdue"),
        z("defaulting_students").cast("bigint").alias("defaulting_students"),
        share("defaulting_students").cast("bigint").alias("pct_defaulting"),
        lessons.cast("bigint").alias("total_lessons"),
        z("completed").cast("bigint").alias("completed"),
        z("pending").cast("bigint").alias("pending"),
        F.when(lessons == 0, F.lit(0)).otherwise(F.floor(z("completed") / lessons * 100))
        .cast("bigint").alias("pct_complete"),
        z("new_leads").cast("bigint").alias("new_leads"),
        z("conversions").cast("bigint").alias("conversions"),
        F.when(z("new_leads") == 0, F.lit(0))
        .otherwise(round_half_up(z("conversions") / z("new_leads") * 100))
        .cast("bigint").alias("conversion_rate"),
    )


def overview_scorecard(spark: SparkSession, root: str, period=PERIOD,
                       branch: str | None = None) -> DataFrame:
    """One-row scorecard of the month with rounded percentages."""
    return scorecards(spark, root, [period], branch).drop("period")


def period_comparison(spark: SparkSession, root: str, period=PERIOD, compare=COMPARE,
                      branch: str | None = None) -> DataFrame:
    """Every scorecard figure of a month beside another month's, with the
    rounded percent change (null when the compared figure is 0). Both months
    come from one scorecard pass."""
    cards = scorecards(spark, root, [period, compare], branch)
    long = cards.select("period", *[F.col(c).cast("double").alias(c) for c in SCORECARD_COLUMNS]) \
        .unpivot(["period"], SCORECARD_COLUMNS, "metric", "v")
    j = long.groupBy("metric").agg(
        F.max(F.when(F.col("period") == period, F.col("v"))).alias("value"),
        F.max(F.when(F.col("period") == compare, F.col("v"))).alias("compare_value"))
    change = F.when(F.col("compare_value") == 0, F.lit(None)).otherwise(
        round_half_up((F.col("value") - F.col("compare_value")) / F.col("compare_value") * 100))
    return j.select("metric", "value", "compare_value", change.cast("bigint").alias("change_pct"))


def _since(today, days: int):
    return F.date_sub(F.lit(today).cast("date"), days)


def top_sources_30d(spark: SparkSession, root: str, today=TODAY, k: int = 3) -> DataFrame:
    """The k lead sources with most snapshot rows created in the last 30 days."""
    leads = Tables(spark, root).leads
    rows = leads.filter((F.col("created_at") >= _since(today, 30)) & non_blank("source"))
    agg = rows.groupBy("source").agg(F.count(F.lit(1)).alias("count"))
    return agg.orderBy(F.col("count").desc(), F.col("source").asc()).limit(k)


def top_reps_30d(spark: SparkSession, root: str, today=TODAY, k: int = 3) -> DataFrame:
    """The k representatives with most won snapshot rows among deals created in
    the last 30 days."""
    leads = Tables(spark, root).leads
    rows = leads.filter((F.col("created_at") >= _since(today, 30)) & non_blank("responsible"))
    agg = rows.groupBy("responsible").agg(
        F.count(F.lit(1)).alias("total"),
        count_when(F.col("status") == F.lit(K.WON)).alias("conversions"))
    return agg.orderBy(F.col("conversions").desc(), F.col("total").desc(),
                       F.col("responsible").asc()).limit(k)


def month_bounds_sql(period: str) -> str:
    """SQL date range of a 'yyyy-MM' month."""
    y, m = (int(p) for p in period.split("-"))
    first = dt.date(y, m, 1)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return f"DATE '{first}' AND DATE '{nxt - dt.timedelta(days=1)}'"


def _scorecard_sql(period: str) -> str:
    b = month_bounds_sql(period)
    sem = semester_of_period(period)
    return f"""
  (SELECT count(*) AS total_students,
          count(*) FILTER (WHERE g.grade_format = 'A' AND g.overall_average < 7) AS at_risk_grade,
          count(*) FILTER (WHERE a.pct_presence < 70) AS at_risk_attendance
   FROM (SELECT DISTINCT student_id FROM students WHERE date BETWEEN {b}) s
   LEFT JOIN (SELECT * FROM grades WHERE date BETWEEN {b}
              QUALIFY row_number() OVER (PARTITION BY student_id
                ORDER BY date DESC, grade_format DESC NULLS LAST, overall_average DESC NULLS LAST) = 1) g
     USING (student_id)
   LEFT JOIN (SELECT * FROM attendance WHERE date BETWEEN {b}
              QUALIFY row_number() OVER (PARTITION BY student_id
                ORDER BY date DESC, pct_presence DESC NULLS LAST) = 1) a
     USING (student_id)) ac,
  (SELECT count(DISTINCT student_id) AS defaulting_students, round(sum(value), 2) AS total_overdue
   FROM financials WHERE date BETWEEN {b}) fi,
  (SELECT sum(total_lessons) AS total_lessons, sum(completed) AS completed, sum(pending) AS pending
   FROM diary_checks WHERE date BETWEEN {b}) le,
  (SELECT count(*) AS new_leads FROM leads WHERE created_at BETWEEN {b}) nl,
  (SELECT count(*) AS conversions FROM leads WHERE status = 'won' AND closed_at BETWEEN {b}) cv,
  (SELECT count(*) AS total_cancels, count(*) FILTER (WHERE is_real_churn) AS real_churn
   FROM exit_events WHERE semester = '{sem}' AND event_date BETWEEN {b}) ex
"""


def _scorecard_select(period: str) -> str:
    return f"""
SELECT total_students, at_risk_grade,
  CASE WHEN total_students = 0 THEN 0 ELSE floor(at_risk_grade / total_students * 100 + 0.5) END::BIGINT AS pct_at_risk_grade,
  at_risk_attendance,
  CASE WHEN total_students = 0 THEN 0 ELSE floor(at_risk_attendance / total_students * 100 + 0.5) END::BIGINT AS pct_at_risk_attendance,
  total_cancels AS cancellations, real_churn,
  CASE WHEN total_students = 0 THEN 0 ELSE floor(real_churn / total_students * 100 + 0.5) END::BIGINT AS pct_churn,
  coalesce(total_overdue, 0.0) AS total_overdue, defaulting_students,
  CASE WHEN total_students = 0 THEN 0 ELSE floor(defaulting_students / total_students * 100 + 0.5) END::BIGINT AS pct_defaulting,
  coalesce(total_lessons, 0)::BIGINT AS total_lessons, coalesce(completed, 0)::BIGINT AS completed,
  coalesce(pending, 0)::BIGINT AS pending,
  CASE WHEN coalesce(total_lessons, 0) = 0 THEN 0 ELSE floor(completed / total_lessons * 100) END::BIGINT AS pct_complete,
  new_leads, conversions,
  CASE WHEN new_leads = 0 THEN 0 ELSE floor(conversions / new_leads * 100 + 0.5) END::BIGINT AS conversion_rate
FROM {_scorecard_sql(period)}
"""


B = month_bounds_sql(PERIOD)

OVERVIEW_ACADEMIC_SQL = f"""
SELECT total_students, at_risk_grade, at_risk_attendance FROM {_scorecard_sql(PERIOD)}
"""

OVERVIEW_FINANCIAL_SQL = f"""
SELECT count(DISTINCT student_id) AS defaulting_students, round(sum(value), 2) AS total_overdue
FROM financials WHERE date BETWEEN {B}
"""

OVERVIEW_LESSONS_SQL = f"""
SELECT sum(total_lessons)::BIGINT AS total_lessons, sum(completed)::BIGINT AS completed,
  sum(pending)::BIGINT AS pending FROM diary_checks WHERE date BETWEEN {B}
"""

NEW_LEADS_IN_MONTH_SQL = f"SELECT count(*) AS cnt FROM leads WHERE created_at BETWEEN {B}"

CONVERSIONS_IN_MONTH_SQL = (
    f"SELECT count(*) AS cnt FROM leads WHERE status = 'won' AND closed_at BETWEEN {B}")

EXITS_IN_MONTH_SQL = f"""
SELECT count(*) AS total_cancels, count(*) FILTER (WHERE is_real_churn) AS real_churn
FROM exit_events WHERE semester = '{semester_of_period(PERIOD)}' AND event_date BETWEEN {B}
"""

OVERVIEW_SCORECARD_SQL = _scorecard_select(PERIOD)

PERIOD_COMPARISON_SQL = f"""
WITH a AS (UNPIVOT ({_scorecard_select(PERIOD)}) ON COLUMNS(*) INTO NAME metric VALUE value),
b AS (UNPIVOT ({_scorecard_select(COMPARE)}) ON COLUMNS(*) INTO NAME metric VALUE compare_value)
SELECT metric, value::DOUBLE AS value, compare_value::DOUBLE AS compare_value,
  CASE WHEN compare_value = 0 THEN NULL
       ELSE floor((value::DOUBLE - compare_value) / compare_value * 100 + 0.5) END::BIGINT AS change_pct
FROM a JOIN b USING (metric)
"""

TOP_SOURCES_30D_SQL = """
SELECT source, count(*) AS count FROM leads
WHERE created_at >= DATE '2026-05-31' AND source IS NOT NULL AND source <> ''
GROUP BY source ORDER BY count DESC, source ASC LIMIT 3
"""

TOP_REPS_30D_SQL = """
SELECT responsible, count(*) AS total, count(*) FILTER (WHERE status = 'won') AS conversions
FROM leads WHERE created_at >= DATE '2026-05-31' AND responsible IS NOT NULL AND responsible <> ''
GROUP BY responsible ORDER BY conversions DESC, total DESC, responsible ASC LIMIT 3
"""
