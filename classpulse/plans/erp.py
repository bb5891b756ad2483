"""ERP loads: landed class, student, lesson, score and receivable records become
the day's rows of the student, attendance, grades, diary and receivable
snapshot tables.

All branches are shaped in one job (``branch`` is a column of every landed
table). Open classes are those with situation 1 whose name contains the
semester.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.text import strip_ws

# Exam names of the A grading format, in report order.
EXAMS = ["Progress Check", "Mid-term", "Final"]
EXAM_KEYS = {"Progress Check": "pc", "Mid-term": "midterm", "Final": "final"}

# Phases graded in the B format (no averages from the ERP).
FORMAT_B_PHASES = [
    "ADVANCED 1 (F)", "ADVANCED 2 (F)", "MASTERY 1 (F)", "MASTERY 2 (F)", "VANTAGE 1 (F)",
    "VANTAGE 2 (F)", "UPPER INTERMEDIATE 3 (F)",
]
# Phase-name prefixes of early-childhood phases without formal grades.
NO_GRADE_PREFIXES = [
    "PRE STARS", "NURSERY", "TODDLER", "CULTURA PLUS - NURSERY", "CULTURA PLUS - PRE STARS",
    "CULTURA PLUS - PRE-STARS", "THE NEST",
]
PASS_MARK = 7.0


def _today(today) -> Column:
    return F.lit(today).cast("date")


def open_classes(classes: DataFrame, semester: str) -> DataFrame:
    """Classes with situation 1 whose name contains the semester."""
    return classes.filter((F.col("situation") == 1)
                          & F.coalesce(F.col("name").contains(semester), F.lit(False)))


def class_members(classes: DataFrame, details: DataFrame, semester: str) -> DataFrame:
    """(branch, class, member) of open classes with the member's list position;
    members without an id (null or 0) are dropped."""
    oc = open_classes(classes, semester).select("branch", "class_id", F.col("name").alias("class_name"))
    m = details.select("branch", "class_id", "professor_name",
                       F.posexplode_outer("members").alias("pos", "m"))
    j = oc.join(m, ["branch", "class_id"])
    return j.select("branch", "class_id", "class_name", "professor_name", "pos",
                    F.col("m.student_id").alias("student_id"),
                    F.col("m.start_date").alias("start_date")) \
        .filter(F.col("student_id").isNotNull() & (F.col("student_id") != 0))


def active_students(classes: DataFrame, details: DataFrame, semester: str) -> DataFrame:
    """Distinct (branch, student_id) enrolled in an open class."""
    return class_members(classes, details, semester).select("branch", "student_id").distinct()


def class_phase(details: DataFrame, phases: DataFrame) -> DataFrame:
    """Phase of each class: the first schedule entry with a phase, resolved to
    its id by name within the branch; classes without an id are absent."""
    first = details.select("branch", "class_id",
                           F.get(F.filter("schedule", lambda s: F.coalesce(s["phase"], F.lit("")) != ""), 0)
                           ["phase"].alias("phase_name"))
    ids = phases.groupBy("branch", F.col("name").alias("phase_name")).agg(F.min("phase_id").alias("phase_id"))
    return first.join(ids, ["branch", "phase_name"]).filter(F.col("phase_id").isNotNull()) \
        .filter(F.col("phase_id") != 0)


# ---------------------------------------------------------------- students

def _text_float(c: Column) -> Column:
    """Text with a decimal comma or point as a double; null when not a number."""
    return F.regexp_replace(strip_ws(c), ",", ".").try_cast("double")


def _first_truthy(a: Column, b: Column) -> Column:
    return F.when(F.coalesce(a, F.lit("")) != "", a).otherwise(b)


def student_rows(classes, details, students, semester: str, today) -> DataFrame:
    """Student snapshot rows: status, the latest registration's value and
    discount, and the comma list of registered class ids."""
    active = active_students(classes, details, semester)
    s = students.join(active, ["branch", "student_id"])
    last = F.element_at(F.col("registrations"), -1)
    regs = F.coalesce(F.col("registrations"), F.array())
    ids = F.concat_ws(",", F.transform(
        F.filter(regs, lambda r: F.coalesce(r["class_id"], F.lit(0)) != 0),
        lambda r: r["class_id"].cast("string")))
    has_regs = F.size(regs) > 0
    return s.select(
        _today(today).alias("date"), "branch", F.col("student_id").cast("string").alias("student_id"),
        F.coalesce(_first_truthy(F.col("name"), F.col("student_name")), F.lit("")).alias("name"),
        F.coalesce(F.col("situation.description"), F.lit("")).alias("status"),
        F.when(has_regs, _text_float(_first_truthy(last["discount_percent"], last["discount"])))
        .alias("discount_percent"),
        F.when(has_regs, _text_float(_first_truthy(last["monthly_value"], last["value"])))
        .alias("monthly_value"),
        F.lit(None).cast("string").alias("class_id"), F.lit(None).cast("string").alias("teacher"),
        ids.alias("registered_class_ids"))


# ---------------------------------------------------------------- receivables

def _erp_date(c: Column) -> Column:
    """First ten characters: ISO when it holds '-', day/month/year when '/'."""
    t = F.substring(c, 1, 10)
    return (F.when(t.contains("-"), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.contains("/"), F.try_to_date(t, "d/M/yyyy")))


def receivable_rows(classes, details, receivables, semester: str, today) -> DataFrame:
    """Open (status 0) receivables of active students due by today or undated."""
    active = active_students(classes, details, semester)
    r = receivables.filter(F.col("error").isNull() & (F.col("status") == 0)) \
        .join(active, ["branch", "student_id"])
    maturity = _erp_date(F.col("maturity"))
    r = r.withColumn("_m", maturity).filter(F.col("_m").isNull() | (F.col("_m") <= _today(today)))
    return r.select(
        _today(today).alias("date"), "branch", F.col("student_id").cast("string").alias("student_id"),
        F.coalesce(F.col("receivables_id").cast("string"), F.lit("")).alias("receivable_id"),
        "parcel_number",
        F.coalesce(_first_truthy(F.col("name"), F.col("description")), F.lit("")).alias("description"),
        F.coalesce(_text_float(F.col("value")), F.lit(0.0)).alias("value"),
        F.col("_m").alias("maturity"), F.col("status").cast("bigint").alias("status"),
        F.coalesce(_text_float(F.col("value_paid")), F.lit(0.0)).alias("value_paid"),
        _erp_date(F.col("payment_date")).alias("payment_date"), _today(today).alias("run_date"))


# ---------------------------------------------------------------- attendance

def attendance_rows(classes, details, phases, lessons, semester: str, today) -> DataFrame:
    """Per member of every open class with a resolved phase: presences
    (presence 1), absences (presence 0) and lessons given (situation 1), and
    the presence percent; all null when the member has no lessons."""
    members = class_members(classes, details, semester) \
        .join(class_phase(details, phases).select("branch", "class_id"), ["branch", "class_id"])
    given = lessons.filter((F.col("situation") == 1) & F.col("response").isNull()) \
        .groupBy("branch", "class_id", "student_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("presence") == 1).alias("p"),
            F.count_if(F.col("presence") == 0).alias("a"))
    j = members.join(given, ["branch", "class_id", "student_id"], "left")
    has = F.coalesce(F.col("n"), F.lit(0)) > 0
    return j.select(
        _today(today).alias("date"), "branch", F.col("student_id").cast("string").alias("student_id"),
        F.col("class_id").cast("string").alias("class_id"), "class_name",
        F.when(has, F.col("p")).cast("bigint").alias("presences"),
        F.when(has, F.col("a")).cast("bigint").alias("absences"),
        F.when(has, F.col("n")).cast("bigint").alias("total_lessons"),
        F.when(has, F.bround(F.col("p") / F.col("n") * 100, 1)).alias("pct_presence"),
        _today(today).alias("run_date"))


# ---------------------------------------------------------------- diary

def diary_rows(classes, details, lessons, semester: str, today) -> DataFrame:
    """Diary completion per open class, measured on its oldest member (earliest
    start date; unreadable dates last; list order breaks ties): lessons
    before today that were given or cancelled are complete, scheduled ones
    pending; 100% when there are none."""
    members = class_members(classes, details, semester)
    start = F.coalesce(F.try_to_date(F.substring("start_date", 1, 10), "yyyy-MM-dd"),
                       F.lit("9999-12-31").cast("date"))
    rep = members.groupBy("branch", "class_id").agg(
        F.min(F.struct(start.alias("s"), F.col("pos"), F.col("student_id"), F.col("class_name"),
                       F.col("professor_name"))).alias("r"))
    rep = rep.select("branch", "class_id", F.col("r.student_id").alias("student_id"),
                     F.col("r.class_name").alias("class_name"),
                     F.col("r.professor_name").alias("professor"))
    day = _erp_date(F.col("class_date"))
    l = lessons.filter(F.col("response").isNull()).withColumn("_d", day) \
        .filter(F.col("_d").isNotNull() & (F.col("_d") < _today(today)))
    done = F.col("situation").isin(1, 2)
    counts = l.groupBy("branch", "class_id", "student_id").agg(
        F.count_if(done).alias("completed"), F.count_if(F.col("situation") == 0).alias("pending"),
        F.max(F.when(done, F.col("_d"))).alias("last_completed_date"))
    j = rep.join(counts, ["branch", "class_id", "student_id"], "left")
    completed = F.coalesce(F.col("completed"), F.lit(0)).cast("bigint")
    pending = F.coalesce(F.col("pending"), F.lit(0)).cast("bigint")
    total = completed + pending
    return j.select(
        _today(today).alias("date"), "branch", F.col("class_id").cast("string").alias("class_id"),
        "class_name", F.coalesce("professor", F.lit("")).alias("professor"),
        F.lit(semester).alias("semester"), total.alias("total_lessons"),
        completed.alias("completed"), pending.alias("pending"),
        F.when(total > 0, F.bround(completed / total * 100, 1)).otherwise(F.lit(100.0))
        .alias("pct_complete"),
        "last_completed_date", _today(today).alias("run_date"),
        F.current_timestamp().alias("run_timestamp"))


# ---------------------------------------------------------------- grades

def _score_value(score: Column) -> Column:
    """Score as a double, or null when it does not count: null, '', a numeric
    0 (not entered) or text that is not a number. The text "0" counts."""
    kind = F.schema_of_variant(score)
    as_text = F.try_variant_get(score, "$", "string")
    numeric_zero = (kind != F.lit("STRING")) & (F.try_variant_get(score, "$", "double") == 0)
    value = F.regexp_replace(as_text, ",", ".").try_cast("double")
    return F.when(score.isNull() | (F.coalesce(as_text, F.lit("")) == "") | numeric_zero,
                  F.lit(None)).otherwise(value)


def exam_averages(scores: DataFrame) -> DataFrame:
    """Weighted mean per (student, class, exam) of the counted scores, rounded
    to 2 places (weight 0 or null counts as 1), with the exam's test weight
    taken from its first item."""
    items = scores.select("branch", "student_id", "class_id",
                          F.posexplode("grades").alias("pos", "g"))
    items = items.select("branch", "student_id", "class_id", "pos",
                         strip_ws(F.col("g.test_name")).alias("exam"),
                         _score_value(F.col("g.score")).alias("v"),
                         F.when(F.coalesce(F.col("g.weight"), F.lit(0)) == 0, F.lit(1))
                         .otherwise(F.col("g.weight")).alias("w"),
                         F.when(F.coalesce(F.col("g.test_weight"), F.lit(0)) == 0, F.lit(1))
                         .otherwise(F.col("g.test_weight")).alias("tw")) \
        .filter(F.col("exam").isin(EXAMS))
    agg = items.groupBy("branch", "student_id", "class_id", "exam").agg(
        F.sum(F.col("v") * F.col("w")).alias("sn"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("w"))).alias("sw"),
        F.min(F.struct("pos", "tw")).alias("first"))
    return agg.select("branch", "student_id", "class_id", "exam",
                      F.bround(F.col("sn") / F.col("sw"), 2).alias("avg"),
                      F.col("first.tw").alias("tw")).filter(F.col("avg").isNotNull())


def grade_rows(classes, details, phases, scores, semester: str, today) -> DataFrame:
    """Grades snapshot rows: NO_GRADE for early-childhood phases (no scores
    needed), B for the B-format phases (no averages), otherwise A with exam
    averages, the overall average weighted by test weight, approval and the
    exams entered. A student without score items gets no row (except NO_GRADE)."""
    members = class_members(classes, details, semester).join(
        class_phase(details, phases), ["branch", "class_id"])
    up = F.upper(F.col("phase_name"))
    no_grade = F.lit(False)
    for p in NO_GRADE_PREFIXES:
        no_grade = no_grade | up.startswith(p)
    members = members.withColumn("_ng", F.coalesce(no_grade, F.lit(False))) \
        .withColumn("_b", F.col("phase_name").isin(FORMAT_B_PHASES))
    has_items = scores.filter(F.size("grades") > 0).select("branch", "student_id", "class_id") \
        .distinct().withColumn("_has", F.lit(True))
    avgs = exam_averages(scores)
    per_exam = avgs.groupBy("branch", "student_id", "class_id").agg(
        *[F.max(F.when(F.col("exam") == e, F.col("avg"))).alias(f"{EXAM_KEYS[e]}_average")
          for e in EXAMS],
        F.bround(F.sum(F.col("avg") * F.col("tw")) / F.sum("tw"), 2).alias("overall_average"),
        F.concat_ws(",", F.array(*[F.when(F.max(F.col("exam") == e), F.lit(e)) for e in EXAMS]))
        .alias("provas_entered"))
    j = members.join(has_items, ["branch", "student_id", "class_id"], "left") \
        .join(per_exam, ["branch", "student_id", "class_id"], "left") \
        .filter(F.col("_ng") | F.coalesce(F.col("_has"), F.lit(False)))
    fmt = F.when(F.col("_ng"), F.lit("NO_GRADE")).when(F.col("_b"), F.lit("B")).otherwise(F.lit("A"))
    is_a = fmt == F.lit("A")

    def a_only(c):
        return F.when(is_a, F.col(c))

    return j.select(
        _today(today).alias("date"), "branch", F.col("student_id").cast("string").alias("student_id"),
        F.col("class_id").cast("string").alias("class_id"), "class_name",
        F.coalesce("phase_name", F.lit("")).alias("phase_name"), fmt.alias("grade_format"),
        a_only("pc_average").alias("pc_average"), a_only("midterm_average").alias("midterm_average"),
        a_only("final_average").alias("final_average"),
        a_only("overall_average").alias("overall_average"),
        F.when(is_a, F.col("overall_average") >= PASS_MARK).alias("approved"),
        F.when(is_a, F.coalesce(F.col("provas_entered"), F.lit(""))).otherwise(F.lit(""))
        .alias("provas_entered"),
        _today(today).alias("run_date"))


# ---------------------------------------------------------------- slice writers

def write_snapshot_slice(spark, rows: DataFrame, table_name: str, path: str) -> DataFrame:
    """Replace the (date, branch) slices of a snapshot table with ``rows`` and
    return the stored slices of the rows' dates."""
    from classpulse.operators.tables import read_stored, replace_slice
    from classpulse.sources.schemas import struct_type
    schema = struct_type(table_name)
    out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    written = replace_slice(out, path, ["date", "branch"])
    return read_stored(spark, path, schema, only={"date": {keys["date"] for keys in written}})


def student_snapshot_load(spark, classes, details, students, semester, today, path) -> DataFrame:
    """Student rows of the day written as (date, branch) slices."""
    return write_snapshot_slice(spark, student_rows(classes, details, students, semester, today),
                                "students", path)


def receivable_snapshot_load(spark, classes, details, receivables, semester, today,
                             path) -> DataFrame:
    """Open receivables of the day written as (date, branch) slices."""
    return write_snapshot_slice(
        spark, receivable_rows(classes, details, receivables, semester, today), "financials", path)


def attendance_snapshot_load(spark, classes, details, phases, lessons, semester, today,
                             path) -> DataFrame:
    """Attendance counters of the day written as (date, branch) slices."""
    return write_snapshot_slice(
        spark, attendance_rows(classes, details, phases, lessons, semester, today),
        "attendance", path)


def grades_snapshot_load(spark, classes, details, phases, scores, semester, today,
                         path) -> DataFrame:
    """Grade rows of the day written as (date, branch) slices."""
    return write_snapshot_slice(
        spark, grade_rows(classes, details, phases, scores, semester, today), "grades", path)


def diary_snapshot_load(spark, classes, details, lessons, semester, today, path) -> DataFrame:
    """Diary completion of the day written as (date, branch) slices."""
    return write_snapshot_slice(spark, diary_rows(classes, details, lessons, semester, today),
                                "diary_checks", path)
