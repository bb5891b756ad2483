"""The daily deal snapshots as a history of changes, and what it says about the funnel.

A deal's snapshots are read in order of date; rows repeated for a day count
once, and days without a snapshot of the deal end nothing. All windows run
over one deal, which has at most one row per load day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.numbers import count_when
from classpulse.sources.tables import Tables

STATE = ["pipeline_id", "stage", "status", "responsible_id"]


def change_periods(leads: DataFrame, state: list[str]) -> DataFrame:
    """One row per period in which a deal kept its ``state`` columns (compared
    as stored, null equal to null): deal_id, the columns, valid_from, valid_to
    (start of the deal's next period, null for the last) and its snapshots."""
    deal = Window.partitionBy("deal_id")
    by_day = deal.orderBy("date")
    days = leads.select("deal_id", "date", *state).withColumn("_last", F.lag("date").over(by_day)) \
        .where(F.col("_last").isNull() | (F.col("_last") < F.col("date"))).drop("_last")
    kept = F.lag(F.struct(*state)).over(by_day).eqNullSafe(F.struct(*state))
    starts = days.select("*", F.row_number().over(by_day).alias("_n"), F.count("*").over(deal).alias("_all"),
                         kept.alias("_kept")).where("not _kept")
    until = F.coalesce(F.lead("_n").over(by_day), F.col("_all") + 1)
    return starts.select("deal_id", F.col("date").alias("valid_from"), F.lead("date").over(by_day).alias("valid_to"),
                         *state, (until - F.col("_n")).cast("bigint").alias("snapshots"))


def deal_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a deal kept its funnel, stage, status and owner."""
    return change_periods(Tables(spark, root).leads, STATE)


def stage_flow_of(leads: DataFrame) -> DataFrame:
    """Per funnel stage: deals and visits, how the visits ended and their median days.

    A visit has moved on if another one follows. The last visit is won or lost
    if the deal ends so, on the day from which it kept that status, and is
    waiting otherwise; waiting visits have no days yet.
    """
    place = ["pipeline_id", "stage"]
    by_day = Window.partitionBy("deal_id").orderBy("valid_from")
    periods = change_periods(leads, [*place, "status"])
    moved = ~F.lag(F.struct(*place)).over(by_day).eqNullSafe(F.struct(*place))
    visits = periods.withColumn("_moved", moved.cast("int")).withColumn("_visit", F.sum("_moved").over(by_day)) \
        .groupBy("deal_id", "_visit", *place).agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_from").alias("_settled"),
            F.max_by("status", "valid_from").alias("status"))
    next_visit = F.lead("valid_from").over(by_day)
    outcome = (F.when(next_visit.isNotNull(), F.lit("moved_on"))
               .when(F.col("status").isin(K.WON, K.LOST), F.col("status")).otherwise(F.lit("waiting")))
    ended = visits.withColumn("_next", next_visit).withColumn("_outcome", outcome)
    days = F.when(F.col("_outcome") != "waiting", F.datediff(F.coalesce("_next", "_settled"), "valid_from"))
    return ended.withColumn("_days", days).groupBy(*place).agg(
        F.countDistinct("deal_id").alias("deals"), F.count("*").alias("visits"),
        *[count_when(F.col("_outcome") == o).alias(name) for o, name in
          (("moved_on", "moved_on"), (K.WON, "won"), (K.LOST, "lost"), ("waiting", "waiting"))],
        F.percentile("_days", 0.5).alias("median_days"))


def funnel_stage_flow(spark: SparkSession, root: str) -> DataFrame:
    """Where deals stall or get lost: visits, outcomes and median days per funnel stage."""
    return stage_flow_of(Tables(spark, root).leads)


DEAL_CHANGE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT deal_id, date, pipeline_id, stage, status, responsible_id FROM leads),
n AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY date)
        - row_number() OVER (PARTITION BY deal_id, pipeline_id, stage, status, responsible_id ORDER BY date) AS island FROM d),
p AS (SELECT deal_id, min(date) AS valid_from, pipeline_id, stage, status, responsible_id, count(*) AS snapshots
      FROM n GROUP BY deal_id, pipeline_id, stage, status, responsible_id, island)
SELECT deal_id, valid_from, lead(valid_from) OVER (PARTITION BY deal_id ORDER BY valid_from) AS valid_to,
  pipeline_id, stage, status, responsible_id, snapshots
FROM p
"""

FUNNEL_STAGE_FLOW_SQL = """
WITH d AS (SELECT DISTINCT deal_id, date, pipeline_id, stage, status FROM leads),
n AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY date)
        - row_number() OVER (PARTITION BY deal_id, pipeline_id, stage ORDER BY date) AS island FROM d),
v AS (SELECT deal_id, pipeline_id, stage, island, min(date) AS entered, arg_max(status, date) AS last_status
      FROM n GROUP BY deal_id, pipeline_id, stage, island),
k AS (SELECT v.*, lead(entered) OVER (PARTITION BY v.deal_id ORDER BY entered) AS next_entered,
        (SELECT max(n.date) FROM n WHERE n.deal_id = v.deal_id AND n.island = v.island
           AND n.pipeline_id IS NOT DISTINCT FROM v.pipeline_id AND n.stage IS NOT DISTINCT FROM v.stage
           AND n.status IS DISTINCT FROM v.last_status) AS other_status
      FROM v),
s AS (SELECT k.*, (SELECT min(n.date) FROM n WHERE n.deal_id = k.deal_id AND n.date >= k.entered
                     AND (k.other_status IS NULL OR n.date > k.other_status)) AS settled
      FROM k),
o AS (SELECT *, CASE WHEN next_entered IS NOT NULL THEN 'moved_on' WHEN last_status IN ('won', 'lost') THEN last_status
                     ELSE 'waiting' END AS outcome FROM s)
SELECT pipeline_id, stage, count(DISTINCT deal_id) AS deals, count(*) AS visits,
  count(*) FILTER (outcome = 'moved_on') AS moved_on, count(*) FILTER (outcome = 'won') AS won,
  count(*) FILTER (outcome = 'lost') AS lost, count(*) FILTER (outcome = 'waiting') AS waiting,
  median(CASE WHEN outcome = 'moved_on' THEN date_diff('day', entered, next_entered)
              WHEN outcome <> 'waiting' THEN date_diff('day', entered, settled) END)::DOUBLE AS median_days
FROM o GROUP BY pipeline_id, stage
"""
