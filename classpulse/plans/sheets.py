"""Management spreadsheets (goals, weekly to-dos, teacher attendance, survey
scores) loaded into their tables.

Sheets are exported as CSV with a header. Columns are projected to the
declared table, ``done`` defaults to false, and the attendance and survey
sheets are stamped with the load day. Goals and to-dos have no load day, so
their table is replaced as a whole; the dated sheets replace their day's
slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.tables import read_stored, replace_slice
from classpulse.sources.schemas import struct_type

SHEETS = ["goals", "todos", "teacher_attendance", "nps"]
DATED = {"teacher_attendance", "nps"}


def sheet_rows(raw: DataFrame, name: str, today) -> DataFrame:
    """Sheet rows projected to the declared table with defaults and load day."""
    schema = struct_type(name)
    cols = []
    for f in schema.fields:
        if f.name == "date" and name in DATED:
            c = F.lit(today).cast("date")
        elif f.name in raw.columns:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if name == "todos" and f.name == "done":
            c = F.coalesce(c, F.lit(False))
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def load_sheet(spark: SparkSession, csv_path: str, name: str, today, table: str) -> DataFrame:
    """Load one exported sheet into its table and return the stored table."""
    raw = spark.read.csv(csv_path, header=True)
    rows = sheet_rows(raw, name, today)
    if name in DATED:
        replace_slice(rows, table, ["date"])
    else:
        replace_slice(rows, table, ["branch"], cleared=[{}])
    return read_stored(spark, table, struct_type(name))


def sheet_tables_load(spark: SparkSession, exports: dict[str, str], tables: dict[str, str],
                      today) -> dict[str, DataFrame]:
    """Load every exported sheet given in ``exports`` (name -> CSV path)."""
    return {name: load_sheet(spark, path, name, today, tables[name])
            for name, path in exports.items() if name in SHEETS}
