"""Branch slices that failed loads left out of the daily snapshot tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.sources.tables import read_table

TABLES = ("students", "attendance", "diary_checks")


def missed_loads_of(snapshots: DataFrame) -> DataFrame:
    """The load days on which a table has no row of a branch: table_name,
    branch, date, last_loaded and missed_in_row.

    snapshots: (table_name, branch, date), repeated as they like. A table's load
    days are all its dates; a branch counts from its first one. Load days are
    numbered, so a branch's gaps follow from the numbers of its own days.
    """
    present = snapshots.select("table_name", "branch", "date").distinct()
    numbered = present.select("table_name", "date").distinct() \
        .withColumn("number", F.row_number().over(Window.partitionBy("table_name").orderBy("date")))
    last = numbered.groupBy("table_name").agg((F.max("number") + 1).alias("_end"))
    own = Window.partitionBy("table_name", "branch").orderBy("number")
    loaded = present.join(numbered, ["table_name", "date"]).join(last, "table_name") \
        .withColumn("_next", F.coalesce(F.lead("number").over(own), "_end")).where("_next > number + 1")
    gaps = loaded.select("table_name", "branch", F.col("date").alias("last_loaded"), F.col("number").alias("_loaded"),
                         F.explode(F.sequence(F.col("number") + 1, F.col("_next") - 1)).alias("number"))
    return gaps.join(numbered, ["table_name", "number"]).select(
        "table_name", "branch", "date", "last_loaded", (F.col("number") - F.col("_loaded")).cast("bigint").alias("missed_in_row"))


def missed_load_report(spark: SparkSession, root: str, tables=TABLES) -> DataFrame:
    """Every branch and load day missing from the daily school snapshots, for a rerun."""
    parts = [read_table(spark, root, name).select(F.lit(name).alias("table_name"), "branch", "date") for name in tables]
    return missed_loads_of(reduce(DataFrame.union, parts))


MISSED_LOAD_REPORT_SQL = """
WITH p AS (SELECT DISTINCT 'students' AS table_name, branch, date FROM students
           UNION SELECT DISTINCT 'attendance', branch, date FROM attendance
           UNION SELECT DISTINCT 'diary_checks', branch, date FROM diary_checks),
m AS (SELECT b.table_name, b.branch, d.date FROM (SELECT table_name, branch, min(date) AS first FROM p GROUP BY ALL) b
      JOIN (SELECT DISTINCT table_name, date FROM p) d ON d.table_name = b.table_name AND d.date > b.first
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.table_name = b.table_name AND p.branch = b.branch AND p.date = d.date)),
l AS (SELECT m.*, (SELECT max(p.date) FROM p WHERE p.table_name = m.table_name AND p.branch = m.branch AND p.date < m.date) AS last_loaded FROM m)
SELECT *, row_number() OVER (PARTITION BY table_name, branch, last_loaded ORDER BY date) AS missed_in_row FROM l
"""
