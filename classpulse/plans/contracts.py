"""Table contract check: a stored table against its declared column list.

Findings: 'extra' (stored, not declared), 'missing' (declared, not stored),
'type' (64-bit and 32-bit integers count as equal, as do double and float)
and 'required_null' (a REQUIRED column holding nulls, counted over all rows
in one pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.sources.schemas import DECLARED, required_columns, spark_type
from classpulse.sources.tables import read_table

CHECKED_TABLES = ["leads", "students", "attendance", "grades", "financials", "diary_checks",
                  "tasks"]

FINDING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("detail", T.StringType()),
])


def _family(dt: T.DataType) -> str:
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "integer"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "float"
    return dt.simpleString()


def contract_findings(schema: T.StructType, name: str, rows: DataFrame | None) -> list[tuple]:
    """Findings for one table; null counts only when ``rows`` is given."""
    declared = {c: spark_type(t) for c, t, _ in DECLARED[name]}
    stored = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in stored:
        if c not in declared:
            out.append((name, c, "extra", None))
    for c, dt in declared.items():
        if c not in stored:
            out.append((name, c, "missing", None))
        elif _family(stored[c]) != _family(dt):
            out.append((name, c, "type",
                        f"stored {stored[c].simpleString()}, declared {dt.simpleString()}"))
    if rows is not None:
        req = [c for c in required_columns(name) if c in stored]
        if req:
            counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in req]).first()
            for c in req:
                if counts[c]:
                    out.append((name, c, "required_null", str(counts[c])))
    return out


class ContractViolation(RuntimeError):
    def __init__(self, findings: list[tuple]):
        super().__init__(f"{len(findings)} table contract finding(s): {findings}")
        self.findings = findings


def schema_contract_check(spark: SparkSession, root: str, tables=tuple(CHECKED_TABLES),
                          fail: bool = True) -> DataFrame:
    """Findings for every checked table; with ``fail`` the run stops with
    ``ContractViolation`` when any finding exists."""
    findings = []
    for name in tables:
        df = read_table(spark, root, name)
        findings.extend(contract_findings(df.schema, name, df))
    if findings and fail:
        raise ContractViolation(findings)
    return spark.createDataFrame(findings, FINDING_SCHEMA)
