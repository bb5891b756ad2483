"""Enrolment-movement reports: parsing landed report grids into exit events
and merging them into the stored events, scoped per branch and semester.

A grid holds one report file as rows of cells (``c0``..``c40``). Row 0 names
the branch (cell 8). ``Turma:`` rows open a class section (teacher in cell
23) and clear the stage; ``Estágio:`` rows set the stage. Data rows carry one
of six event types in cell 4. Everything from the first ``Total Geral`` row
on is not part of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.functions import constants as K
from classpulse.functions.dates import lenient_date, semester_in_text
from classpulse.functions.stages import report_stage
from classpulse.functions.text import contains_ci, strip_ws
from classpulse.operators.fill import carry_forward
from classpulse.operators.tables import read_stored, replace_slice
from classpulse.session import shared_dir
from classpulse.sources.schemas import struct_type
from classpulse.sources.tables import read_table

EVENT_COLUMNS = [
    "branch", "semester", "event_date", "tipo", "student_name", "contract_id", "parcel",
    "modality", "class_name", "teacher", "stage_full", "stage", "reason", "attendant",
    "is_turma_nao_formou", "is_real_churn",
]
PARSED_COLUMNS = ["file_id", "row_idx", "branch", "semester", "event_date", "tipo",
                  "student_name", "contract_id", "parcel", "class_name", "teacher", "stage_full",
                  "stage", "reason", "is_turma_nao_formou", "is_real_churn"]
SCOPE = ["branch", "semester"]
EVENT_KEY = ["branch", "semester", "student_name", "event_date"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("message", T.StringType()),
    T.StructField("processed_at", T.TimestampType()), T.StructField("arrived_at", T.TimestampType()),
])


def _cell(c: str):
    """Cell text trimmed, null read as ''."""
    return F.coalesce(strip_ws(F.col(c)), F.lit(""))


def _strip_label(text, label: str):
    return strip_ws(F.regexp_replace(text, rf"^{label}\s*", ""))


def parse_grid(grid: DataFrame, block_size: int = 100_000) -> DataFrame:
    """One event row per data line of every report file in ``grid``."""
    g = grid.select("file_id", "row_idx", "c0", "c4", "c8", "c10", "c17", "c20", "c23", "c31",
                    "c40").withColumn("_c0", _cell("c0")).withColumn("_c4", _cell("c4"))
    is_class = F.col("_c0").startswith("Turma:")
    is_stage = F.col("_c0").startswith("Estágio:")
    header = F.when(is_class, F.struct(
        F.col("row_idx").alias("at"), _strip_label(F.col("_c0"), "Turma:").alias("class_name"),
        _strip_label(_cell("c23"), "Professor:").alias("teacher")))
    stage = F.when(is_stage, F.struct(
        F.col("row_idx").alias("at"), _strip_label(F.col("_c0"), "Estágio:").alias("stage_full")))
    # The branch (row 0) and "a Total Geral row at or above" are carried down
    # in the same pass as the section headers, so no per-file aggregate and
    # join are needed.
    branch = F.when(F.col("row_idx") == 0, F.struct(F.col("row_idx").alias("at"),
                                                   strip_ws(F.col("c8")).alias("branch")))
    total = F.when(F.col("_c0").startswith("Total Geral"), F.struct(F.col("row_idx").alias("at")))
    g = carry_forward(g, "file_id", "row_idx",
                      {"_hdr": header, "_stg": stage, "_br": branch, "_tot": total}, block_size)
    g = g.filter(F.col("_tot").isNull()).withColumn("branch", F.col("_br.branch"))
    data = g.filter(~is_class & ~is_stage & ~F.col("_c0").startswith("Matrículas:")
                    & (F.col("_c4") != F.lit("Tipo")) & F.col("_c4").isin(K.REPORT_EVENT_TYPES))
    stage_full = F.when(F.col("_stg.at") > F.coalesce(F.col("_hdr.at"), F.lit(-1)),
                        F.col("_stg.stage_full"))
    contract = _cell("c17")
    pair = contract.rlike(r"^[0-9]+/[0-9]+$")
    single = contract.try_cast("bigint")
    reason = _cell("c31")
    not_formed = contains_ci(reason, K.CLASS_NOT_FORMED)
    class_name = F.col("_hdr.class_name")
    return data.select(
        "file_id", "row_idx", "branch", semester_in_text(class_name).alias("semester"),
        lenient_date(F.col("_c0")).alias("event_date"), F.col("_c4").alias("tipo"),
        _cell("c10").alias("student_name"),
        F.when(pair, F.split(contract, "/").getItem(0).try_cast("bigint"))
        .otherwise(single).alias("contract_id"),
        F.when(pair, F.split(contract, "/").getItem(1).try_cast("bigint")).alias("parcel"),
        _cell("c20").alias("modality"), class_name.alias("class_name"),
        F.col("_hdr.teacher").alias("teacher"), stage_full.alias("stage_full"),
        report_stage(stage_full).alias("stage"), reason.alias("reason"),
        _cell("c40").alias("attendant"), not_formed.alias("is_turma_nao_formou"),
        (~not_formed).alias("is_real_churn"))


def report_grid_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every report grid parsed into event rows (no merge)."""
    return parse_grid(read_table(spark, root, "report_grid")).select(*PARSED_COLUMNS)


def report_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events per reason, most frequent first, with the real-exit count
    over all reasons (a one-row total broadcast to every reason)."""
    parsed = parse_grid(read_table(spark, root, "report_grid"))
    agg = parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("count"),
                                       F.count_if(F.col("is_real_churn")).alias("_real"))
    total = agg.agg(F.sum("_real").cast("bigint").alias("real_exits_all"))
    return agg.crossJoin(F.broadcast(total)).select(
        "reason", "count", contains_ci("reason", K.CLASS_NOT_FORMED).alias("operational"),
        "real_exits_all").orderBy(F.col("count").desc())


def file_events(parsed: DataFrame) -> DataFrame:
    """Per file, one row per (branch, semester, student, event date): the
    greatest row index wins (an aggregate, so a repeated key never sorts a
    whole file in one task)."""
    rest = [c for c in parsed.columns if c not in ("file_id", "row_idx", *EVENT_KEY)]
    best = parsed.groupBy("file_id", *EVENT_KEY).agg(
        F.max(F.struct("row_idx", *rest)).alias("_r"))
    return best.select("file_id", *EVENT_KEY, "_r.row_idx", *[f"_r.{c}" for c in rest])


def last_file_events(events: DataFrame) -> DataFrame:
    """The events that count for each (branch, semester): those of the last file
    with any, by ``arrived_at``, then file_id. Scopes compare null-safe."""
    last = F.max(F.struct("arrived_at", "file_id"))["file_id"]
    winners = events.groupBy(*SCOPE).agg(last.alias("file_id"))
    return events.join(winners, [events[c].eqNullSafe(winners[c]) for c in SCOPE]
                       + [events["file_id"] == winners["file_id"]], "left_semi")


def _stamp(fresh: DataFrame) -> DataFrame:
    return fresh.select(F.current_timestamp().alias("loaded_at"),
                        F.col("file_id").alias("source_filename"), *EVENT_COLUMNS)


def _with_arrival(grid: DataFrame) -> DataFrame:
    return grid if "arrived_at" in grid.columns else grid.withColumn("arrived_at", F.lit(None).cast("timestamp"))


def ledger_rows(grid: DataFrame, parsed: DataFrame) -> DataFrame:
    """Status per file: 'ok' when the report yields event rows (with a
    message if it names no branch), 'error' when it has neither branch nor
    events, else 'empty'. ``arrived_at`` is empty if the grid has no such column."""
    grid = _with_arrival(grid)
    files = grid.groupBy("file_id").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.max(F.when(F.col("row_idx") == 0, strip_ws(F.col("c8")))).alias("_branch"))
    counts = parsed.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    j = files.join(counts, "file_id", "left")
    nameless = F.coalesce(F.col("_branch"), F.lit("")) == ""
    status = (F.when(F.coalesce(F.col("rows"), F.lit(0)) > 0, F.lit("ok"))
              .when(nameless, F.lit("error")).otherwise(F.lit("empty")))
    return j.select("file_id", status.alias("status"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.when(nameless, F.lit("no branch in row 0")).alias("message"),
                    F.current_timestamp().alias("processed_at"), "arrived_at")


def ingest_reports(spark: SparkSession, grid: DataFrame, store_path: str,
                   ledger_path: str) -> DataFrame:
    """Parse the grids of files not yet in the ledger, merge their events into
    the stored exit events and record a ledger row per file.

    Only the touched (branch, semester) partitions of the store are rewritten;
    events of a report that names no branch are stored without one. Of several
    files for one scope the last one counts, by the grid's ``arrived_at`` (a
    timestamp) if it has this column, else by file_id. Returns the whole stored
    table after the merge.
    """
    grid = _with_arrival(grid)
    seen = read_stored(spark, ledger_path, LEDGER_SCHEMA).select("file_id")
    new_grid = grid.join(seen, "file_id", "left_anti")
    parsed = parse_grid(new_grid)
    shared_dir(spark)
    # The ledger decides which files merge and is appended after the merge,
    # so it is computed once and its lineage cut with a reliable checkpoint.
    ledger = ledger_rows(new_grid, parsed).checkpoint()
    good = ledger.filter(F.col("status") == "ok").select("file_id", "arrived_at")
    events = file_events(parsed).join(good, "file_id")
    schema = struct_type("exit_events")
    replace_slice(_stamp(last_file_events(events)).select(*schema.names), store_path, SCOPE)
    ledger.write.mode("append").parquet(ledger_path)
    return read_stored(spark, store_path, schema)
