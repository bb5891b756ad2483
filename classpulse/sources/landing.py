"""Layouts of the records landed from the school ERP, one table per endpoint.

Every landed table carries the ``branch`` it was fetched for, so one Spark job
shapes all branches at once. Scores keep their raw JSON value as a VARIANT:
the grading rule tells a numeric 0 (not entered) from the text "0" (a real
zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLASSES = "branch string, class_id bigint, name string, situation int"
CLASS_DETAIL = (
    "branch string, class_id bigint, professor_name string, "
    "members array<struct<student_id:bigint,start_date:string>>, "
    "schedule array<struct<phase:string>>"
)
PHASES = "branch string, name string, phase_id bigint"
STUDENT_DETAIL = (
    "branch string, student_id bigint, name string, student_name string, "
    "situation struct<description:string>, "
    "registrations array<struct<class_id:bigint,monthly_value:string,value:string,"
    "discount_percent:string,discount:string>>"
)
RECEIVABLES = (
    "branch string, student_id bigint, page_number int, receivables_id bigint, "
    "parcel_number bigint, name string, description string, value string, maturity string, "
    "status int, value_paid string, payment_date string, error string"
)
LESSONS = (
    "branch string, class_id bigint, student_id bigint, situation int, class_date string, "
    "presence int, response string"
)
SCORES = (
    "branch string, student_id bigint, class_id bigint, "
    "grades array<struct<test_name:string,test_weight:int,score:variant,weight:int>>"
)

LAYOUTS = {
    "erp_classes": CLASSES, "erp_class_detail": CLASS_DETAIL, "erp_phases": PHASES,
    "erp_students": STUDENT_DETAIL, "erp_receivables": RECEIVABLES, "erp_lessons": LESSONS,
    "erp_scores": SCORES,
}


def read_landing(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its declared layout (``fmt`` json or parquet)."""
    return spark.read.schema(LAYOUTS[name]).format(fmt).load(path)


WRAPPERS = ["data", "items", "result", "classes"]


def read_landing_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Landed JSON pages (one JSON value per line) as records of ``name``.

    A line is either one record or a wrapper object holding the records in
    ``data``, ``items``, ``result`` or ``classes``; both shapes may be mixed.
    Lines reporting an ``error`` are dropped.
    """
    record = T._parse_datatype_string(LAYOUTS[name])
    error = [] if "error" in record.names else [T.StructField("error", T.StringType())]
    inside = T.StructType(list(record.fields) + error)
    fields = list(inside.fields) + [T.StructField(w, T.ArrayType(inside)) for w in WRAPPERS]
    raw = spark.read.schema(T.StructType(fields)).json(path)
    wrapped = F.coalesce(*[F.col(w) for w in WRAPPERS])
    plain = raw.filter(wrapped.isNull() & F.col("error").isNull()).select(*record.names)
    inner = raw.filter(wrapped.isNotNull()).select(F.explode(wrapped).alias("r")) \
        .filter(F.col("r.error").isNull()).select(*(F.col(f"r.{c}") for c in record.names))
    return plain.unionByName(inner)
