"""Snapshot-table jobs: the as-of student snapshot and idempotent slice writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.snapshots import as_of, latest_per_key
from classpulse.operators.tables import read_stored, replace_slice
from classpulse.sources.schemas import struct_type
from classpulse.sources.tables import Tables

TARGET = "2026-04-05"


def snapshot_as_of(spark: SparkSession, root: str, target=TARGET) -> DataFrame:
    """Students of the latest snapshot on or before ``target``, marked
    estimated when that day is earlier than the target."""
    rows = as_of(Tables(spark, root).students.select("date", "student_id", "branch", "name"),
                 target)
    one = latest_per_key(rows.drop("actual_snap_date", "is_estimated"),
                         ["student_id", "branch"], "date")
    return one.select("student_id", "branch", "name", F.col("date").alias("actual_snap_date"),
                      (F.col("date") != F.lit(target).cast("date")).alias("is_estimated"))


def write_deal_slice(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Replace the date slices present in ``rows`` of the deal snapshot table
    at ``table`` (partitioned by date) and return the whole stored table.
    An empty ``rows`` leaves the table as it was."""
    schema = struct_type("leads")
    replace_slice(rows.select(*schema.names), table, ["date"])
    return read_stored(spark, table, schema).select(*schema.names)


SNAPSHOT_AS_OF_SQL = """
WITH a AS (SELECT max(date) AS d FROM students WHERE date <= DATE '2026-04-05')
SELECT student_id, branch, max(name) AS name, (SELECT d FROM a) AS actual_snap_date,
  (SELECT d FROM a) <> DATE '2026-04-05' AS is_estimated
FROM students WHERE date = (SELECT d FROM a) GROUP BY student_id, branch
"""
