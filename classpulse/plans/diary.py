"""Class-diary completion reports at the latest diary snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.bands import diary_band
from classpulse.functions.numbers import ratio
from classpulse.functions.text import non_blank
from classpulse.operators.choices import of_branch
from classpulse.operators.snapshots import latest_snapshot
from classpulse.sources.tables import Tables

_COLS = ["date", "branch", "professor", "total_lessons", "completed", "pending", "pct_complete"]


def _sums():
    return [F.sum("total_lessons").cast("bigint").alias("total_lessons"),
            F.sum("completed").cast("bigint").alias("completed"),
            F.sum("pending").cast("bigint").alias("pending")]


def diary_by_branch(spark: SparkSession, root: str, branch: str | None = None) -> DataFrame:
    """Classes, lesson totals and mean completion per branch."""
    rows = of_branch(latest_snapshot(Tables(spark, root).diary_checks.select(*_COLS)), branch)
    return rows.groupBy("branch").agg(
        F.count(F.lit(1)).alias("classes"), *_sums(),
        F.round(F.avg("pct_complete"), 1).alias("pct_complete"))


def diary_by_teacher(spark: SparkSession, root: str, branch: str | None = None) -> DataFrame:
    """Completion per teacher and branch with a status band."""
    rows = of_branch(latest_snapshot(Tables(spark, root).diary_checks.select(*_COLS)), branch) \
        .filter(non_blank("professor"))
    agg = rows.groupBy("professor", "branch").agg(
        F.count(F.lit(1)).alias("classes"), *_sums(),
        F.round(F.avg("pct_complete"), 1).alias("pct_complete"))
    return agg.withColumn("band", diary_band(F.col("pct_complete")))


def local_clock_text(ts: F.Column, tz: str) -> F.Column:
    """dd/MM/yyyy HH:mm of an instant on the wall clock of ``tz``.

    Built from epoch seconds so the text does not depend on the session's
    time zone: the UTC-to-``tz`` shift gives local epoch seconds, whose day
    and time of day are then spelled out.
    """
    local = F.unix_seconds(F.from_utc_timestamp(ts, tz))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(local / 86400).cast("int"))
    sod = F.pmod(local, F.lit(86400))
    hh = F.lpad(F.floor(sod / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("string"), 2, "0")
    return F.when(ts.isNotNull(), F.concat(F.date_format(day, "dd/MM/yyyy"), F.lit(" "), hh,
                                           F.lit(":"), mm))


def last_update_local(spark: SparkSession, root: str, tz: str = K.SCHOOL_TZ) -> DataFrame:
    """Latest diary check time in the school's local time, dd/MM/yyyy HH:mm."""
    d = Tables(spark, root).diary_checks
    return d.agg(F.max("run_timestamp").alias("_t")) \
        .select(local_clock_text(F.col("_t"), tz).alias("last_update"))


def pending_diaries_by_branch(spark: SparkSession, root: str, branch: str | None = None) -> DataFrame:
    """Pending diaries per branch plus an 'all' row (a roll-up of the same sums)."""
    rows = of_branch(latest_snapshot(Tables(spark, root).diary_checks.select(*_COLS)), branch)
    agg = rows.rollup("branch").agg(*_sums(), F.grouping("branch").alias("_g"))
    pct_done = F.coalesce(F.floor(ratio("completed", "total_lessons") * 100), F.lit(0))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("branch")).alias("branch"),
        "pending", "total_lessons", "completed", pct_done.cast("bigint").alias("pct_complete"))


_LATEST = "FROM diary_checks WHERE date = (SELECT max(date) FROM diary_checks)"

DIARY_BY_BRANCH_SQL = f"""
SELECT branch, count(*) AS classes, sum(total_lessons)::BIGINT AS total_lessons,
  sum(completed)::BIGINT AS completed, sum(pending)::BIGINT AS pending,
  round(avg(pct_complete), 1) AS pct_complete
{_LATEST} GROUP BY branch
"""

DIARY_BY_TEACHER_SQL = f"""
SELECT *, CASE WHEN pct_complete = 100 THEN 'Em dia' WHEN pct_complete >= 70 THEN 'Atenção'
               ELSE 'Crítico' END AS band FROM (
  SELECT professor, branch, count(*) AS classes, sum(total_lessons)::BIGINT AS total_lessons,
    sum(completed)::BIGINT AS completed, sum(pending)::BIGINT AS pending,
    round(avg(pct_complete), 1) AS pct_complete
  {_LATEST} AND professor IS NOT NULL AND professor <> '' GROUP BY professor, branch)
"""

LAST_UPDATE_LOCAL_SQL = """
SELECT strftime(timezone('America/Recife', max(run_timestamp)::TIMESTAMPTZ), '%d/%m/%Y %H:%M')
  AS last_update FROM diary_checks
"""

PENDING_DIARIES_BY_BRANCH_SQL = f"""
WITH b AS (SELECT branch, sum(pending)::BIGINT AS pending, sum(total_lessons)::BIGINT AS total_lessons,
             sum(completed)::BIGINT AS completed {_LATEST} GROUP BY branch),
a AS (SELECT 'all' AS branch, sum(pending)::BIGINT, sum(total_lessons)::BIGINT, sum(completed)::BIGINT FROM b)
SELECT *, coalesce(floor(completed::DOUBLE / nullif(total_lessons, 0) * 100), 0)::BIGINT AS pct_complete
FROM (SELECT * FROM b UNION ALL SELECT * FROM a)
"""
