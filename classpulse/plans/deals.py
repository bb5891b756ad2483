"""Deal reports on the latest deal snapshot, and the current state of every deal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.dates import month_label
from classpulse.functions.numbers import count_when, pct
from classpulse.functions.text import non_blank
from classpulse.operators.snapshots import latest_snapshot, newest_rows
from classpulse.sources.tables import Tables

TODAY = "2026-06-30"


def _status(s: str):
    return count_when(F.col("status") == F.lit(s))


def leads_summary_latest(spark: SparkSession, root: str) -> DataFrame:
    """Deal totals by status, conversion and loss rates and mean days to close,
    counting every row of the latest deal snapshot."""
    rows = latest_snapshot(Tables(spark, root).leads
                           .select("date", "status", "created_at", "closed_at"))
    won_close = F.when((F.col("status") == F.lit(K.WON)) & F.col("closed_at").isNotNull(),
                       F.datediff("closed_at", "created_at"))
    agg = rows.agg(F.count(F.lit(1)).alias("total_leads"), _status(K.WON).alias("won"),
                   _status(K.LOST).alias("lost"), _status(K.OPEN).alias("open_deals"),
                   _status(K.PAUSED).alias("paused"),
                   F.round(F.avg(won_close), 1).alias("avg_days_to_close"))
    return agg.select("total_leads", "won", "lost", "open_deals", "paused",
                      pct("won", "total_leads").alias("conv_pct"),
                      pct("lost", "total_leads").alias("loss_pct"), "avg_days_to_close")


def leads_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Deals per funnel stage at the latest deal snapshot."""
    rows = latest_snapshot(Tables(spark, root).leads.select("date", "stage", "status")) \
        .filter(F.col("stage").isNotNull())
    agg = rows.groupBy("stage").agg(F.count(F.lit(1)).alias("total"), _status(K.WON).alias("won"))
    return agg.select("stage", "total", "won", pct("won", "total").alias("conv_pct"))


def leads_by_responsible_latest(spark: SparkSession, root: str) -> DataFrame:
    """Deals per representative at the latest deal snapshot."""
    rows = latest_snapshot(Tables(spark, root).leads.select("date", "responsible", "status")) \
        .filter(non_blank("responsible"))
    agg = rows.groupBy("responsible").agg(
        F.count(F.lit(1)).alias("total"), _status(K.WON).alias("won"),
        _status(K.LOST).alias("lost"), _status(K.OPEN).alias("open_deals"))
    return agg.select("responsible", "total", "won", "lost", "open_deals",
                      pct("won", "total").alias("conv_pct"))


def late_tasks_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Late tasks per user at the latest task snapshot, with the grand total
    (a one-row aggregate broadcast to every user row)."""
    rows = latest_snapshot(Tables(spark, root).tasks.select("date", "responsible", "days_late")) \
        .filter(non_blank("responsible"))
    agg = rows.groupBy("responsible").agg(
        F.count(F.lit(1)).alias("late_tasks"),
        F.round(F.avg("days_late"), 1).alias("avg_days_late"),
        F.max("days_late").alias("max_days_late"))
    total = agg.agg(F.sum("late_tasks").cast("bigint").alias("total_all"))
    return agg.crossJoin(F.broadcast(total))


def leads_monthly_6m(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Deals created in the last six months by creation month, latest snapshot."""
    since = F.add_months(F.lit(today).cast("date"), -6)
    rows = latest_snapshot(Tables(spark, root).leads.select("date", "created_at", "status")) \
        .filter(F.col("created_at") >= since)
    agg = rows.groupBy(month_label("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("total"), _status(K.WON).alias("won"))
    return agg.select("month", "total", "won", pct("won", "total").alias("conv_pct"))


def deal_latest_state_of(leads: DataFrame) -> DataFrame:
    """Each deal's row from its most recent snapshot."""
    return newest_rows(leads, "deal_id", "date")


def deal_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Every deal ever seen with all columns of its most recent snapshot row."""
    return deal_latest_state_of(Tables(spark, root).leads)


SKETCH_LG_K = 14


def monthly_reach_sketches(leads: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row per snapshot month with mergeable HyperLogLog sketches of the
    deals and representatives seen (``deal_sketch``, ``rep_sketch``). Stored
    once, they answer reach over any set of months without rescanning the
    snapshots (``reach_over``)."""
    def item(c: str):
        # Sketches skip empty text, but an empty id is a value here: feed
        # the sketch a 64-bit hash of every non-null id instead.
        return F.when(F.col(c).isNotNull(), F.xxhash64(c))

    return leads.groupBy(month_label("date").alias("month")).agg(
        F.hll_sketch_agg(item("deal_id"), lg_k).alias("deal_sketch"),
        F.hll_sketch_agg(item("responsible_id"), lg_k).alias("rep_sketch"))


def reach_over(sketches: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Approximate distinct deals and representatives over the given months
    (all when None), merged from the monthly sketches; one row."""
    rows = sketches if months is None else sketches.filter(F.col("month").isin(months))
    return rows.agg(
        F.hll_sketch_estimate(F.hll_union_agg("deal_sketch")).alias("deals"),
        F.hll_sketch_estimate(F.hll_union_agg("rep_sketch")).alias("reps"))


def deal_reach_approx(spark: SparkSession, root: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct deals and representatives per snapshot month.

    Each month keeps a HyperLogLog sketch (lg_k 14: about 0.8% relative
    standard error, well inside 5%); sketches merge map-side, so the cost is
    one pass with a tiny shuffle however long the history, and the same
    sketches give reach over longer ranges (``reach_over``).
    """
    sketches = monthly_reach_sketches(Tables(spark, root).leads, lg_k)
    return sketches.select("month",
                           F.hll_sketch_estimate("deal_sketch").alias("deals"),
                           F.hll_sketch_estimate("rep_sketch").alias("reps"))


LEADS_SUMMARY_LATEST_SQL = """
SELECT count(*) AS total_leads,
  count(*) FILTER (WHERE status = 'won') AS won,
  count(*) FILTER (WHERE status = 'lost') AS lost,
  count(*) FILTER (WHERE status = 'open') AS open_deals,
  count(*) FILTER (WHERE status = 'paused') AS paused,
  round(count(*) FILTER (WHERE status = 'won')::DOUBLE / nullif(count(*), 0) * 100, 1) AS conv_pct,
  round(count(*) FILTER (WHERE status = 'lost')::DOUBLE / nullif(count(*), 0) * 100, 1) AS loss_pct,
  round(avg(CASE WHEN status = 'won' AND closed_at IS NOT NULL
                 THEN date_diff('day', created_at, closed_at) END), 1) AS avg_days_to_close
FROM leads WHERE date = (SELECT max(date) FROM leads)
"""

LEADS_BY_STAGE_SQL = """
SELECT stage, count(*) AS total, count(*) FILTER (WHERE status = 'won') AS won,
  round(count(*) FILTER (WHERE status = 'won')::DOUBLE / count(*) * 100, 1) AS conv_pct
FROM leads WHERE date = (SELECT max(date) FROM leads) AND stage IS NOT NULL
GROUP BY stage
"""

LEADS_BY_RESPONSIBLE_LATEST_SQL = """
SELECT responsible, count(*) AS total,
  count(*) FILTER (WHERE status = 'won') AS won,
  count(*) FILTER (WHERE status = 'lost') AS lost,
  count(*) FILTER (WHERE status = 'open') AS open_deals,
  round(count(*) FILTER (WHERE status = 'won')::DOUBLE / count(*) * 100, 1) AS conv_pct
FROM leads WHERE date = (SELECT max(date) FROM leads)
  AND responsible IS NOT NULL AND responsible <> ''
GROUP BY responsible
"""

LATE_TASKS_BY_USER_SQL = """
SELECT responsible, count(*) AS late_tasks, round(avg(days_late), 1) AS avg_days_late,
  max(days_late) AS max_days_late, sum(count(*)) OVER ()::BIGINT AS total_all
FROM tasks WHERE date = (SELECT max(date) FROM tasks)
  AND responsible IS NOT NULL AND responsible <> ''
GROUP BY responsible
"""

LEADS_MONTHLY_6M_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS total,
  count(*) FILTER (WHERE status = 'won') AS won,
  round(count(*) FILTER (WHERE status = 'won')::DOUBLE / count(*) * 100, 1) AS conv_pct
FROM leads WHERE date = (SELECT max(date) FROM leads) AND created_at >= DATE '2025-12-30'
GROUP BY 1
"""

DEAL_LATEST_STATE_SQL = """
SELECT * FROM leads WHERE deal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY date DESC) = 1
"""
