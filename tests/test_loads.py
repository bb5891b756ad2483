"""Load jobs on small hand-made inputs: report grids, CRM deals, contracts,
tracking edits, late fees and risk scores."""

from __future__ import annotations

import datetime as dt

from classpulse.operators.tables import read_stored
from classpulse.plans.contracts import contract_findings
from classpulse.plans.reports import LEDGER_SCHEMA, ingest_reports, parse_grid
from classpulse.session import fresh_work_path
from classpulse.sources.schemas import struct_type
from classpulse.streaming.report_stream import GRID_SCHEMA


def grid_rows(file_id, branch, lines):
    """lines: list of dicts {col index: text}; row 0 carries the branch."""
    rows = [{"file_id": file_id, "row_idx": 0, "c0": "Relatório", "c8": branch}]
    for i, cells in enumerate(lines, start=1):
        r = {"file_id": file_id, "row_idx": i}
        r.update({f"c{k}": v for k, v in cells.items()})
        rows.append(r)
    return rows


def grid_df(spark, rows):
    cols = ["file_id", "row_idx"] + [f"c{i}" for i in range(41)]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], GRID_SCHEMA)


# Report lines below are made up for the tests.
FILE_A = grid_rows("f1", " HP ", [
    {0: "Turma: 01BGN1 - 2026.1", 23: "Professor: Ana Lima"},
    {0: "Estágio: BEGINNER 1"},
    {0: "Data", 4: "Tipo"},
    {0: "05/03/2026", 4: "Rescisão", 10: " Bia Souza ", 17: "16968/2", 31: "Turma não formou"},
    {0: "2026-03-06", 4: "Trancamento", 10: "Caio", 17: "77", 31: "Mudança"},
    {0: "junk", 4: "Reativação", 10: "skipped type"},
    {0: "Matrículas: 2", 4: "Rescisão"},
    {0: "Turma: 02ADV - 2026.1", 23: None},
    {0: "07/03/2026", 4: " Cancelamento ", 10: "Duda", 17: "x/y", 31: None},
    {0: "07/03/2026", 4: "Cancelamento", 10: "Duda", 17: "9", 31: "later copy"},
    {0: "Total Geral: 3"},
    {0: "08/03/2026", 4: "Rescisão", 10: "after total"},
])


def test_parse_grid(spark):
    got = {r.row_idx: r for r in parse_grid(grid_df(spark, FILE_A), block_size=2).collect()}
    assert sorted(got) == [4, 5, 9, 10]
    r4 = got[4]
    assert (r4.branch, r4.semester, r4.event_date, r4.student_name) == \
        ("HP", "2026.1", dt.date(2026, 3, 5), "Bia Souza")
    assert (r4.contract_id, r4.parcel, r4.teacher, r4.stage_full, r4.stage) == \
        (16968, 2, "Ana Lima", "BEGINNER 1", "BGN")
    assert r4.is_turma_nao_formou and not r4.is_real_churn
    assert (got[5].contract_id, got[5].parcel, got[5].event_date) == (77, None, dt.date(2026, 3, 6))
    r9 = got[9]
    assert (r9.class_name, r9.teacher, r9.stage_full, r9.stage) == ("02ADV - 2026.1", "", None, "?")
    assert (r9.contract_id, r9.parcel, r9.tipo, r9.reason) == (None, None, "Cancelamento", "")


def test_ingest_merges_scopes_and_keeps_a_ledger(spark):
    store = fresh_work_path(spark, "events-test")
    ledger = fresh_work_path(spark, "ledger-test")
    schema = struct_type("exit_events")
    old = [(None, "old", "HP", "2026.1", dt.date(2026, 2, 1), "Rescisão", "Old One", None, None,
            "", "x", "", None, "?", "", "", False, True),
           (None, "old", "RS", "2026.1", dt.date(2026, 2, 1), "Rescisão", "Keep Me", None, None,
            "", "y", "", None, "?", "", "", False, True)]
    spark.createDataFrame(old, schema).write.partitionBy("branch", "semester").parquet(store)
    later = grid_rows("f2", "HP", [{0: "Turma: 03INT - 2026.1"},
                                   {0: "09/03/2026", 4: "Rescisão", 10: "Only Later"}])
    broken = grid_rows("f0", None, [{0: "Turma: 04INT - 2026.1"},
                                    {0: "09/03/2026", 4: "Rescisão", 10: "No Branch"}])
    grid = grid_df(spark, FILE_A + later + broken)
    out = ingest_reports(spark, grid, store, ledger)
    names = {(r.branch, r.student_name) for r in out.collect()}
    assert names == {("RS", "Keep Me"), ("HP", "Only Later"), (None, "No Branch")}
    status = {r.file_id: r.status for r in read_stored(spark, ledger, LEDGER_SCHEMA).collect()}
    assert status == {"f0": "ok", "f1": "ok", "f2": "ok"}
    again = ingest_reports(spark, grid, store, ledger)
    assert {(r.branch, r.student_name) for r in again.collect()} == names
    assert read_stored(spark, ledger, LEDGER_SCHEMA).count() == 3


def test_file_events_keep_greatest_row(spark):
    out = ingest_reports(spark, grid_df(spark, FILE_A), fresh_work_path(spark, "ev"),
                         fresh_work_path(spark, "lg"))
    duda = [r for r in out.collect() if r.student_name == "Duda"]
    assert len(duda) == 1 and duda[0].reason == "later copy" and duda[0].contract_id == 9


def test_contract_findings(spark):
    df = spark.createDataFrame([(None, "x", 1.5)], "date date, extra string, value float")
    kinds = {(c, k) for _, c, k, _ in contract_findings(df.schema, "financials", df)}
    assert ("extra", "extra") in kinds and ("branch", "missing") in kinds
    assert ("date", "required_null") in kinds
    assert not any(c == "value" for c, _ in kinds)
