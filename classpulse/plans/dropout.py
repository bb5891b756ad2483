"""Forecast at mid-semester which students will leave before the semester ends.

A logistic model learns from a finished semester: what was known of each student
by its middle (attendance, grades, installments still open), and who was gone at
its end. It is stored as a small table of weights, one slice per semester learnt
from, so a later forecast needs no new training. How far forecasts were off is
stored beside it once the semester has ended.

Defined results: a student without attendance, grades or installments keeps the
row, and the model knows that these are missing; repeated snapshot rows change
nothing; if nobody can be learnt from, every chance is one half.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.operators.tables import read_stored, replace_slice
from classpulse.session import tables_path
from classpulse.sources.schemas import struct_type
from classpulse.sources.tables import Tables

KEYS = ["student_id", "branch"]
#: What is known of a student at mid-semester, in the order of the weights.
FEATURES = ["presence", "no_attendance", "grade", "no_grade", "open_installments", "overdue_installments", "open_value"]
LAST_DAYS = 3


@dataclass(frozen=True)
class Semester:
    name: str
    start: str
    middle: str
    end: str


LEARNT = Semester("2025.2", "2025-08-01", "2025-09-15", "2025-12-30")
FORECAST = Semester("2026.1", "2026-02-01", "2026-03-15", "2026-06-29")


def _day(text: str) -> Column:
    return F.lit(text).cast("date")


def last_days(table: DataFrame, first: str | None, last: str, n: int = 1) -> DataFrame:
    """(branch, date): each branch's last n load days up to a date, and from another one on."""
    days = table.where(F.col("date") <= _day(last))
    if first:
        days = days.where(F.col("date") >= _day(first))
    newest = Window.partitionBy("branch").orderBy(F.desc("date"))
    return days.select("branch", "date").distinct().withColumn("_nth", F.row_number().over(newest)).where(F.col("_nth") <= n).drop("_nth")


def rows_as_of(table: DataFrame, day: str) -> DataFrame:
    """Each branch's rows of its latest load day up to a date, repeated rows once."""
    return table.join(F.broadcast(last_days(table, None, day)), ["branch", "date"]).distinct()


def enrolled(students: DataFrame, semester: Semester) -> DataFrame:
    """(student_id, branch, left): the students at mid-semester, and who is gone from the branch's last days."""
    rows = students.select("date", *KEYS)
    there = rows.join(F.broadcast(last_days(rows, semester.start, semester.middle)), ["branch", "date"]).select(*KEYS).distinct()
    stayed = rows.join(F.broadcast(last_days(rows, None, semester.end, LAST_DAYS)), ["branch", "date"]).select(*KEYS).distinct()
    return there.join(stayed.withColumn("_stayed", F.lit(True)), KEYS, "left").select(*KEYS, F.col("_stayed").isNull().alias("left"))


def known_by_middle(t: Tables, semester: Semester) -> DataFrame:
    """(semester, student_id, branch, left, x): x holds the features, with nothing dated after the middle."""
    attendance = rows_as_of(t.attendance.select("date", *KEYS, "class_id", "pct_presence"), semester.middle) \
        .groupBy(*KEYS).agg(F.avg("pct_presence").alias("presence"))
    grades = rows_as_of(t.grades.select("date", *KEYS, "class_id", "overall_average"), semester.middle) \
        .groupBy(*KEYS).agg(F.avg("overall_average").alias("grade"))
    installments = rows_as_of(t.financials.select("date", *KEYS, "receivable_id", "value", "maturity", "status"), semester.middle) \
        .where("status = 0").groupBy(*KEYS).agg(
            F.count("*").alias("open_installments"), F.count_if(F.col("maturity") < _day(semester.middle)).alias("overdue_installments"),
            F.sum("value").alias("open_value"))
    rows = enrolled(t.students, semester)
    for part in (attendance, grades, installments):
        rows = rows.join(part, KEYS, "left")
    rows = rows.withColumns({"no_attendance": F.col("presence").isNull(), "no_grade": F.col("grade").isNull()})

    def number(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(value.isNull() | F.isnan(value), 0.0).otherwise(value)

    return rows.select(F.lit(semester.name).alias("semester"), *KEYS, "left", F.array(*map(number, FEATURES)).alias("x"))


def learn(rows: DataFrame) -> list[float]:
    """The weight of each feature, then the constant part."""
    outcomes = {r["left"] for r in rows.select("left").distinct().collect()}  # two at most
    if not outcomes:
        return [0.0] * (len(FEATURES) + 1)
    if len(outcomes) == 1:  # all left or all stayed: near certainty, whatever is known
        return [0.0] * len(FEATURES) + [20.0 if outcomes == {True} else -20.0]
    # the slight penalty spares the constant part, so the mean chance stays the share that left
    model = LogisticRegression(regParam=0.01, maxIter=200, tol=1e-9).fit(
        rows.select(array_to_vector("x").alias("features"), F.col("left").cast("double").alias("label")))
    return [*map(float, model.coefficients), float(model.intercept)]


def chance(weights: list[float]) -> Column:
    """Forecast that a student leaves, from the features in x."""
    total = sum((F.element_at("x", i + 1) * w for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
    return 1 / (1 + F.exp(-total))


def forecast_error(rows: DataFrame) -> DataFrame:
    """Per semester: students, share that left, mean chance, mean squared error, and that of giving everybody the share."""
    left = F.col("left").cast("double")
    return rows.groupBy("semester").agg(
        F.count("*").alias("students"), F.avg(left).alias("left_share"), F.avg("chance").alias("mean_chance"),
        F.avg((F.col("chance") - left) ** 2).alias("squared_error"), F.var_pop(left).alias("share_error"))


def stored_weights(spark: SparkSession, path: str, semester: str) -> list[float]:
    """The stored model learnt from a semester; empty if there is none."""
    rows = read_stored(spark, path, struct_type("dropout_model"), only={"semester": semester}).collect()  # one per feature
    found = {r["feature"]: r["weight"] for r in rows}
    return [found[name] for name in (*FEATURES, "constant")] if found else []


def dropout_forecast(spark: SparkSession, root: str, learnt: Semester = LEARNT, semester: Semester = FORECAST,
                     model_path: str | None = None, error_path: str | None = None) -> DataFrame:
    """Chance that each mid-semester student leaves before the semester ends.

    Learns from one semester and forecasts another; the rows of both come back,
    with who really left. The weights and the forecast errors are stored.
    """
    t = Tables(spark, root)
    model_path = model_path or tables_path(spark, root, "dropout_model")
    before = known_by_middle(t, learnt)
    weights = learn(before)
    replace_slice(spark.createDataFrame([(learnt.name, name, w) for name, w in zip((*FEATURES, "constant"), weights)],
                                        struct_type("dropout_model")), model_path, ["semester"])
    rows = before.union(known_by_middle(t, semester)).withColumn("chance", chance(weights))
    replace_slice(forecast_error(rows), error_path or tables_path(spark, root, "dropout_errors"), ["semester"])
    return rows.select("semester", *KEYS, "chance", "left")
