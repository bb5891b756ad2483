"""Streaming jobs across a stop and restart, on small hand-made files."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from classpulse.operators.tables import read_stored
from classpulse.plans.reports import LEDGER_SCHEMA
from classpulse.session import fresh_work_path
from classpulse.sources.schemas import struct_type
from classpulse.streaming.deal_state import compact, current_state, merge_batch, run_deal_state_stream
from classpulse.streaming.report_stream import failed_files, run_report_stream
from tests.test_loads import FILE_A, grid_df, grid_rows


def _deal_rows(spark, rows):
    schema = struct_type("leads")
    full = [dict.fromkeys(schema.names) | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in full], schema)


def test_deal_state_survives_restart_and_late_rows(spark):
    d = dt.date
    # Deal snapshots are made up for the test.
    wave1 = [{"date": d(2026, 6, 29), "deal_id": "a", "status": "open"},
             {"date": d(2026, 6, 30), "deal_id": "b", "status": "won"}]
    wave2 = [{"date": d(2026, 6, 28), "deal_id": "a", "status": "lost"},   # late, older day
             {"date": d(2026, 6, 30), "deal_id": "a", "status": "won"},
             {"date": d(2026, 6, 30), "deal_id": "b", "status": "won"},    # repeated row
             {"date": d(2026, 6, 1), "deal_id": "c", "status": "open"}]
    landing, state, ckpt = (fresh_work_path(spark, n) for n in ("landing", "state", "ckpt"))
    _deal_rows(spark, wave1).coalesce(1).write.parquet(f"{landing}/w1")
    first = {r.deal_id: r.status for r in run_deal_state_stream(spark, landing + "/*", state, ckpt, 1, 4).collect()}
    assert first == {"a": "open", "b": "won"}
    _deal_rows(spark, wave2).coalesce(1).write.parquet(f"{landing}/w2")
    second = run_deal_state_stream(spark, landing + "/*", state, ckpt, 1, 4)
    got = {r.deal_id: (r.date, r.status) for r in second.collect()}
    assert got == {"a": (d(2026, 6, 30), "won"), "b": (d(2026, 6, 30), "won"),
                   "c": (d(2026, 6, 1), "open")}
    assert second.count() == 3
    again = run_deal_state_stream(spark, landing + "/*", state, ckpt, 1, 4)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in second.collect())


def test_merging_the_state_changes_nothing(spark):
    state = fresh_work_path(spark, "state")
    for day in range(1, 6):
        merge_batch(_deal_rows(spark, [{"date": dt.date(2026, 6, day), "deal_id": str(i), "status": f"s{day}"} for i in range(day)]), state)
    before = sorted((r.deal_id, r.status) for r in current_state(spark, state).collect())
    assert before == [(str(i), "s5") for i in range(5)]
    compact(spark, state, max_parts=2)
    assert sorted((r.deal_id, r.status) for r in current_state(spark, state).collect()) == before


def test_of_two_reports_in_one_batch_the_later_one_counts(spark):
    landing, store, ledger, ckpt = (fresh_work_path(spark, n) for n in ("grids", "events", "ledger", "rckpt"))
    for name, file_id, hour in (("early", "z9", 9), ("late", "a1", 10)):
        rows = [r | {"file_id": file_id} for r in FILE_A]
        grid_df(spark, rows).coalesce(1).write.parquet(f"{landing}/{name}")
        for part in glob.glob(f"{landing}/{name}/*.parquet"):
            os.utime(part, (hour * 3600, hour * 3600))
    run_report_stream(spark, landing + "/*", store, ledger, ckpt)
    assert {r.source_filename for r in read_stored(spark, store, struct_type("exit_events")).collect()} == {"a1"}


def test_report_stream_applies_each_file_once(spark):
    landing, store, ledger, ckpt = (fresh_work_path(spark, n)
                                    for n in ("grids", "events", "ledger", "rckpt"))
    grid_df(spark, FILE_A).coalesce(1).write.parquet(f"{landing}/f1")
    out1 = run_report_stream(spark, landing + "/*", store, ledger, ckpt)
    n1 = out1.count()
    # A report with neither a branch nor events, made up for the test.
    broken = grid_rows("f9", None, [{0: "Turma: 09ADV - 2026.1"}])
    grid_df(spark, broken).coalesce(1).write.parquet(f"{landing}/f9")
    out2 = run_report_stream(spark, landing + "/*", store, ledger, ckpt)
    assert out2.count() == n1 == 3
    status = {r.file_id: r.status for r in read_stored(spark, ledger, LEDGER_SCHEMA).collect()}
    assert status == {"f1": "ok", "f9": "error"}
    assert [r.file_id for r in failed_files(spark, ledger).collect()] == ["f9"]
    run_report_stream(spark, landing + "/*", store, ledger, ckpt)
    assert read_stored(spark, ledger, LEDGER_SCHEMA).filter(F.col("file_id") == "f1").count() == 1
