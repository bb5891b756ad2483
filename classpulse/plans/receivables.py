"""Overdue installments over time, and what the collection log says about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.text import non_blank
from classpulse.operators.snapshots import latest_per_branch
from classpulse.sources.tables import Tables

CLOSED = ("Pago", "Cancelado")
CASE = ["student_id", "branch", "oldest_maturity"]


def installment_history_of(financials: DataFrame, students: DataFrame) -> DataFrame:
    """One row per installment: when it was open, when it was gone, and why.

    An installment is gone on the branch's first load after its last day; a day
    without the whole branch says nothing. It was settled if its student is
    still in the branch then or later, and left with the student otherwise.
    """
    items = financials.groupBy("receivable_id").agg(
        F.max(F.struct("date", "student_id", "branch", "value", "maturity")).alias("_l"),
        F.min("date").alias("first_seen"), F.countDistinct("date").alias("snapshots"))
    items = items.select("receivable_id", "_l.*", "first_seen", "snapshots").withColumnRenamed("date", "last_seen")
    loads = financials.select("branch", F.col("date").alias("last_seen")).distinct() \
        .withColumn("closed_on", F.lead("last_seen").over(Window.partitionBy("branch").orderBy("last_seen")))
    seen = students.groupBy("student_id", "branch").agg(F.max("date").alias("_student"))
    rows = items.join(loads, ["branch", "last_seen"], "left").join(seen, ["student_id", "branch"], "left")
    stayed = F.coalesce(F.col("_student") >= F.col("closed_on"), F.lit(False))
    outcome = F.when(F.col("closed_on").isNull(), F.lit("open")).when(stayed, F.lit("settled")).otherwise(F.lit("left"))
    days = F.datediff(F.coalesce("closed_on", "last_seen"), "maturity")
    return rows.select("receivable_id", "student_id", "branch", "value", "maturity", "first_seen", "last_seen", "snapshots",
                       "closed_on", outcome.alias("outcome"),
                       F.when(days < 0, 0).otherwise(days).cast("bigint").alias("days_overdue"))


def overdue_installment_history(spark: SparkSession, root: str) -> DataFrame:
    """Every overdue installment from its first to its last day."""
    t = Tables(spark, root)
    return installment_history_of(t.financials, t.students)


def collection_cases(edits: DataFrame) -> DataFrame:
    """The edit log played back: per case its last status and last notes, each
    kept until another edit sets it, the number of edits and the last one's time."""
    order = F.struct("edited_at", "edit_id")
    return edits.groupBy(*CASE).agg(
        F.coalesce(F.max_by("status", F.when(non_blank("status"), order)), F.lit(K.NO_CONTACT)).alias("status"),
        F.coalesce(F.max_by("notes", F.when(F.col("notes").isNotNull(), order)), F.lit("")).alias("notes"),
        F.count("*").alias("edits"), F.max("edited_at").alias("last_edited_at"))


def reconciliation_of(edits: DataFrame, financials: DataFrame) -> DataFrame:
    """Cases of the collection log beside the installments still open on the
    branch's latest day: closed by staff but open, or open but gone."""
    still_open = latest_per_branch(financials.select("date", "branch", "student_id", "maturity", "value")) \
        .groupBy("student_id", "branch", F.col("maturity").alias("oldest_maturity")) \
        .agg(F.count("*").alias("open_installments"), F.sum("value").alias("open_value"))
    rows = collection_cases(edits).join(still_open, CASE, "left").fillna(0, ["open_installments", "open_value"])
    closed, has = F.col("status").isin(*CLOSED), F.col("open_installments") > 0
    finding = (F.when(closed & has, F.lit("closed_but_open")).when(~closed & ~has, F.lit("open_but_gone"))
               .otherwise(F.lit("agrees")))
    return rows.select(*CASE, "status", "notes", "edits", "last_edited_at", "open_installments", "open_value", finding.alias("finding"))


def collection_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Collection statuses that the receivables contradict, and those they confirm."""
    t = Tables(spark, root)
    return reconciliation_of(t.collection_edits, t.financials)


OVERDUE_INSTALLMENT_HISTORY_SQL = """
WITH i AS (SELECT receivable_id, min(date) AS first_seen, max(date) AS last_seen, count(DISTINCT date) AS snapshots FROM financials GROUP BY 1),
r AS (SELECT DISTINCT i.*, f.student_id, f.branch, f.value, f.maturity FROM i
      JOIN financials f ON f.receivable_id = i.receivable_id AND f.date = i.last_seen),
c AS (SELECT r.*, (SELECT min(f.date) FROM (SELECT DISTINCT branch, date FROM financials) f
                   WHERE f.branch = r.branch AND f.date > r.last_seen) AS closed_on FROM r)
SELECT receivable_id, student_id, branch, value, maturity, first_seen, last_seen, snapshots, closed_on,
  CASE WHEN closed_on IS NULL THEN 'open'
       WHEN NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = c.student_id AND s.branch = c.branch AND s.date >= c.closed_on) THEN 'left'
       ELSE 'settled' END AS outcome,
  CASE WHEN maturity IS NOT NULL THEN greatest(0, date_diff('day', maturity, coalesce(closed_on, last_seen))) END AS days_overdue
FROM c
"""

COLLECTION_RECONCILIATION_SQL = """
WITH e AS (SELECT *, row_number() OVER (ORDER BY edited_at, edit_id) AS n FROM collection_edits),
c AS (SELECT student_id, branch, oldest_maturity, coalesce(arg_max(status, n) FILTER (status <> ''), 'Sem contato') AS status,
        coalesce(arg_max(notes, n) FILTER (notes IS NOT NULL), '') AS notes, count(*) AS edits, max(edited_at) AS last_edited_at
      FROM e GROUP BY ALL),
o AS (SELECT student_id, branch, maturity, count(*) AS k, sum(value) AS v FROM financials f
      WHERE date = (SELECT max(date) FROM financials g WHERE g.branch = f.branch) GROUP BY ALL)
SELECT c.*, coalesce(k, 0) AS open_installments, coalesce(v, 0.0) AS open_value,
  CASE WHEN status IN ('Pago', 'Cancelado') THEN if(k > 0, 'closed_but_open', 'agrees') ELSE if(k > 0, 'agrees', 'open_but_gone') END AS finding
FROM c LEFT JOIN o ON o.student_id = c.student_id AND o.branch = c.branch AND o.maturity = c.oldest_maturity
"""
