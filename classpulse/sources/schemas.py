"""Declared column lists of the stored tables.

Each table is declared once as (name, type, mode) triples, the same shape the
loaders use to create their tables. ``REQUIRED`` columns must never hold
nulls; ``struct_type`` turns a declaration into a Spark schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}

R, N = "REQUIRED", "NULLABLE"

DECLARED: dict[str, list[tuple[str, str, str]]] = {
    "leads": [
        ("date", "DATE", R), ("deal_id", "STRING", N), ("name", "STRING", N),
        ("pipeline_id", "STRING", N), ("pipeline_name", "STRING", N), ("stage", "STRING", N),
        ("status", "STRING", N), ("responsible", "STRING", N), ("responsible_id", "STRING", N),
        ("source", "STRING", N), ("campaign", "STRING", N), ("loss_reason", "STRING", N),
        ("temperature", "STRING", N), ("unit_interest", "STRING", N),
        ("semester_interest", "STRING", N), ("tipo", "STRING", N), ("scheduled", "BOOLEAN", N),
        ("attended", "BOOLEAN", N), ("contact_attempts", "INTEGER", N),
        ("contact_returns", "INTEGER", N), ("created_at", "DATE", N), ("closed_at", "DATE", N),
        ("rating", "INTEGER", N), ("interactions", "INTEGER", N), ("tmv_days", "INTEGER", N),
        ("run_date", "DATE", N),
    ],
    "tasks": [
        ("date", "DATE", R), ("deal_id", "STRING", N), ("deal_name", "STRING", N),
        ("pipeline_id", "STRING", N), ("pipeline_name", "STRING", N), ("responsible", "STRING", N),
        ("responsible_id", "STRING", N), ("task_subject", "STRING", N),
        ("task_due_date", "DATE", N), ("days_late", "INTEGER", N), ("run_date", "DATE", N),
    ],
    "students": [
        ("date", "DATE", R), ("branch", "STRING", R), ("student_id", "STRING", R),
        ("name", "STRING", N), ("status", "STRING", N), ("discount_percent", "FLOAT", N),
        ("monthly_value", "FLOAT", N), ("class_id", "STRING", N), ("teacher", "STRING", N),
        ("registered_class_ids", "STRING", N),
    ],
    "attendance": [
        ("date", "DATE", R), ("branch", "STRING", N), ("student_id", "STRING", N),
        ("class_id", "STRING", N), ("class_name", "STRING", N), ("presences", "INTEGER", N),
        ("absences", "INTEGER", N), ("total_lessons", "INTEGER", N),
        ("pct_presence", "FLOAT", N), ("run_date", "DATE", N),
    ],
    "grades": [
        ("date", "DATE", R), ("branch", "STRING", N), ("student_id", "STRING", N),
        ("class_id", "STRING", N), ("class_name", "STRING", N), ("phase_name", "STRING", N),
        ("grade_format", "STRING", N), ("pc_average", "FLOAT", N),
        ("midterm_average", "FLOAT", N), ("final_average", "FLOAT", N),
        ("overall_average", "FLOAT", N), ("approved", "BOOLEAN", N),
        ("provas_entered", "STRING", N), ("run_date", "DATE", N),
    ],
    "financials": [
        ("date", "DATE", R), ("branch", "STRING", R), ("student_id", "STRING", R),
        ("receivable_id", "STRING", N), ("parcel_number", "INTEGER", N),
        ("description", "STRING", N), ("value", "FLOAT", N), ("maturity", "DATE", N),
        ("status", "INTEGER", N), ("value_paid", "FLOAT", N), ("payment_date", "DATE", N),
        ("run_date", "DATE", N),
    ],
    "diary_checks": [
        ("date", "DATE", R), ("branch", "STRING", R), ("class_id", "STRING", R),
        ("class_name", "STRING", N), ("professor", "STRING", N), ("semester", "STRING", N),
        ("total_lessons", "INTEGER", N), ("completed", "INTEGER", N), ("pending", "INTEGER", N),
        ("pct_complete", "FLOAT", N), ("last_completed_date", "DATE", N),
        ("run_date", "DATE", N), ("run_timestamp", "TIMESTAMP", N),
    ],
    "cancellations": [
        ("cancellation_date", "DATE", N), ("branch", "STRING", N), ("student_id", "STRING", N),
        ("student_name", "STRING", N), ("class_id", "STRING", N), ("class_name", "STRING", N),
        ("teacher", "STRING", N), ("stage", "STRING", N), ("last_seen_date", "DATE", N),
        ("run_date", "DATE", N),
    ],
    "exit_events": [
        ("loaded_at", "TIMESTAMP", N), ("source_filename", "STRING", N), ("branch", "STRING", N),
        ("semester", "STRING", N), ("event_date", "DATE", N), ("tipo", "STRING", N),
        ("student_name", "STRING", N), ("contract_id", "INTEGER", N), ("parcel", "INTEGER", N),
        ("modality", "STRING", N), ("class_name", "STRING", N), ("teacher", "STRING", N),
        ("stage_full", "STRING", N), ("stage", "STRING", N), ("reason", "STRING", N),
        ("attendant", "STRING", N), ("is_turma_nao_formou", "BOOLEAN", N),
        ("is_real_churn", "BOOLEAN", N),
    ],
    "retention_history": [
        ("captured_at", "TIMESTAMP", N), ("semester", "STRING", R), ("snapshot_date", "DATE", R),
        ("snapshot_type", "STRING", N), ("is_estimated", "BOOLEAN", N),
        ("actual_snap_date", "DATE", N), ("dimension", "STRING", R), ("branch", "STRING", N),
        ("stage", "STRING", N), ("teacher", "STRING", N), ("class_name", "STRING", N),
        ("student_count", "INTEGER", N), ("class_count", "INTEGER", N), ("avg_freq", "FLOAT", N),
        ("total_churn", "INTEGER", N),
        ("real_churn", "INTEGER", N), ("retention_pct", "FLOAT", N),
    ],
    "dropout_model": [("semester", "STRING", R), ("feature", "STRING", R), ("weight", "FLOAT", R)],
    "dropout_errors": [
        ("semester", "STRING", R), ("students", "INTEGER", N), ("left_share", "FLOAT", N), ("mean_chance", "FLOAT", N),
        ("squared_error", "FLOAT", N), ("share_error", "FLOAT", N),
    ],
    "renewal_baseline": [
        ("ending_semester", "STRING", R), ("next_semester", "STRING", R),
        ("baseline_date", "DATE", R), ("student_id", "STRING", R), ("name", "STRING", N),
        ("branch", "STRING", R), ("registered_class_ids_at_baseline", "STRING", N),
        ("captured_at", "TIMESTAMP", N),
    ],
    "renewal_status": [
        ("ending_semester", "STRING", R), ("next_semester", "STRING", R),
        ("baseline_date", "DATE", N), ("latest_check_date", "DATE", N),
        ("student_id", "STRING", R), ("name", "STRING", N), ("branch", "STRING", R),
        ("status", "STRING", R), ("next_class_id", "STRING", N), ("checked_at", "TIMESTAMP", N),
    ],
    "contacts": [
        ("student_name", "STRING", R), ("student_name_normalized", "STRING", N),
        ("responsible_name", "STRING", N), ("phone", "STRING", N), ("branch", "STRING", R),
    ],
    "goals": [
        ("semester", "STRING", R), ("branch", "STRING", R), ("enrollment_goal", "INTEGER", N),
        ("current_enrollments", "INTEGER", N),
    ],
    "todos": [
        ("week", "DATE", R), ("branch", "STRING", R), ("manager", "STRING", N),
        ("task", "STRING", N), ("due_date", "DATE", N), ("done", "BOOLEAN", N),
    ],
    "teacher_attendance": [
        ("date", "DATE", R), ("branch", "STRING", R), ("teacher", "STRING", R),
        ("classes_missed", "INTEGER", N), ("late_arrivals", "INTEGER", N),
        ("trainings_attended", "INTEGER", N),
    ],
    "nps": [
        ("date", "DATE", R), ("branch", "STRING", R), ("teacher", "STRING", N),
        ("score", "FLOAT", N), ("responses", "INTEGER", N),
    ],
}


def spark_type(type_name: str) -> T.DataType:
    """Spark type of a declared column type."""
    return _TYPES[type_name.upper()]


def struct_type(name: str) -> T.StructType:
    """Spark schema of a declared table; nullable unless REQUIRED."""
    return T.StructType([
        T.StructField(col, spark_type(typ), mode != R) for col, typ, mode in DECLARED[name]
    ])


def required_columns(name: str) -> list[str]:
    """Columns of a declared table that must never hold nulls."""
    return [col for col, _, mode in DECLARED[name] if mode == R]
