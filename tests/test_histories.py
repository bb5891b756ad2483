"""Reports that follow deals, lessons, loads, installments and people over time,
on small hand-made rows (names, phones and amounts are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from classpulse.plans.absences import absence_streaks_of
from classpulse.plans.deal_history import STATE, change_periods, stage_flow_of
from classpulse.plans.load_gaps import missed_loads_of
from classpulse.plans.people import family_debts_of
from classpulse.plans.receivables import installment_history_of, reconciliation_of
from classpulse.session import fresh_work_path


def day(n: int) -> dt.date:
    return dt.date(2026, 6, n)


def test_a_deal_that_returns_starts_a_new_period(spark):
    rows = [("d", day(n), "f", stage, "open", owner) for n, stage, owner in
            [(1, "a", None), (2, "a", None), (2, "a", None), (4, "b", None), (5, "a", None), (6, "a", ""), (9, "a", "")]]
    leads = spark.createDataFrame(rows + [("e", day(3), None, None, None, None)],
                                  "deal_id string, date date, pipeline_id string, stage string, status string, responsible_id string").repartition(3)
    got = sorted(((r.deal_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.stage, r.responsible_id, r.snapshots)
                  for r in change_periods(leads, STATE).collect()), key=lambda r: r[:2])
    assert got == [("d", 1, 4, "a", None, 2), ("d", 4, 5, "b", None, 1), ("d", 5, 6, "a", None, 1), ("d", 6, None, "a", "", 2), ("e", 3, None, None, None, 1)]


def test_stage_flow_counts_visits_and_their_days(spark):
    def deal(name, *states):
        return [(name, day(n), "f", stage, status) for n, stage, status in states]

    rows = (deal("1", (1, "a", "open"), (3, "b", "open"), (5, "a", "open"), (6, "a", "won"), (9, "a", "won"))
            + deal("2", (1, "a", "won"), (2, "a", "open"), (4, "a", "lost")) + deal("3", (1, "a", "open"), (8, "a", "open")))
    leads = spark.createDataFrame(rows, "deal_id string, date date, pipeline_id string, stage string, status string")
    got = {r.stage: tuple(r)[2:] for r in stage_flow_of(leads).collect()}
    # stage a: two days until it moved on, one until won, three until lost
    assert got == {"a": (3, 4, 1, 1, 1, 1, 2.0), "b": (1, 1, 1, 0, 0, 0, 2.0)}


def test_absence_streaks(spark):
    lessons = [("s", "c", f"2026-06-{n:02}T10:00:00", 1, p) for n, p in [(1, 0), (2, 0), (3, 0), (4, 1), (5, 0), (6, None), (7, 0), (7, 0)]]
    lessons += [("s", "c", "2026-07-01T10:00:00", 1, 1), ("s", "c", None, 1, 1), ("s", "c", "2026-06-08", 2, 1), ("t", "c", "2026-06-01", 1, 0),
                ("t", "c", "2026-06-02", 1, 0), ("u", "c", "2026-06-01", 1, 1), ("u", "c", "2026-06-01", 1, 0)]
    rows = spark.createDataFrame(lessons, "student_id string, class_id string, class_date string, situation long, presence long")
    got = {r.student_id: tuple(r)[2:] for r in absence_streaks_of(rows).collect()}
    assert got == {"s": (6, 5, 2, 3, day(4)), "t": (2, 2, 2, 2, None), "u": (1, 0, 0, 0, day(1))}


def test_missed_loads_end_with_the_table(spark):
    rows = [("t", "a", day(n)) for n in (1, 2, 3, 5, 8, 8)] + [("t", "b", day(n)) for n in (2, 5)] + [("other", "b", day(3))]
    got = sorted(tuple(r) for r in missed_loads_of(spark.createDataFrame(rows, "table_name string, branch string, date date")).collect())
    assert got == [("t", "b", day(3), day(2), 1), ("t", "b", day(8), day(5), 1)]


def test_how_installments_ended(spark):
    rows = [("i1", "s1", "a", 5.0, day(1), n) for n in (2, 4)] + [("i2", "s2", "a", 7.0, None, 2), ("i3", "s3", "a", 1.0, day(9), 6),
                                                                   ("i4", "s1", "b", 2.0, day(1), 4)]
    financials = spark.createDataFrame([(*r[:5], day(r[5])) for r in rows],
                                       "receivable_id string, student_id string, branch string, value double, maturity date, date date")
    students = spark.createDataFrame([("s1", "a", day(6)), ("s2", "a", day(3)), ("s2", "b", day(9))], "student_id string, branch string, date date")
    got = {r.receivable_id: (r.snapshots, r.closed_on, r.outcome, r.days_overdue) for r in installment_history_of(financials, students).collect()}
    assert got == {"i1": (2, day(6), "settled", 5), "i2": (1, day(4), "left", None), "i3": (1, None, "open", 0), "i4": (1, None, "open", 3)}


def test_edits_are_played_back_and_compared(spark):
    def edit(i, student, status, notes, hour=9):
        return f"e{i}", student, "a", day(1), status, notes, dt.datetime(2026, 6, 2, hour)

    edits = [edit(1, "s1", "Pago", "first"), edit(2, "s1", None, ""), edit(0, "s1", "Cancelado", None), edit(3, "s2", "", None),
             edit(4, "s3", "Pago", None), edit(5, "s4", "Pago", None, 10), edit(6, "s4", "Em negociação", None, 9)]
    log = spark.createDataFrame(edits, "edit_id string, student_id string, branch string, oldest_maturity date, status string, notes string, edited_at timestamp")
    owed = [("s1", "a", day(1), 5.0, day(9)), ("s1", "a", day(1), 6.0, day(9)), ("s3", "a", day(1), 6.0, day(8)), ("s4", "b", day(1), 6.0, day(9))]
    financials = spark.createDataFrame(owed, "student_id string, branch string, maturity date, value double, date date")
    got = {r.student_id: (r.status, r.notes, r.edits, r.open_installments, r.open_value, r.finding) for r in reconciliation_of(log, financials).collect()}
    assert got == {"s1": ("Pago", "", 3, 2, 11.0, "closed_but_open"), "s2": ("Sem contato", "", 1, 0, 0.0, "open_but_gone"),
                   "s3": ("Pago", "", 1, 0, 0.0, "agrees"), "s4": ("Pago", "", 2, 0, 0.0, "agrees")}


def test_families_reach_through_guardians_and_phones(spark):
    contacts = [("Zé", "Ana Sá", "1111"), ("bia", "ANA SA ", "(81) 9999-0001"), ("Caio", None, "5599990001"), ("Duda", "", "12"), ("Eva", "", "12"), (None, "Rui", None)]
    book = spark.createDataFrame([("a", *c) for c in contacts] + [("b", "Ze", "Eva Lu", None)], "branch string, student_name string, responsible_name string, phone string")
    names = [("1", "a", "Zé"), ("2", "a", "CAIO"), ("3", "a", "Duda"), ("4", "a", "Eva"), ("5", "a", None), ("6", "b", "Zé"), ("7", "a", "Gil"), ("8", "a", " gil")]
    students = spark.createDataFrame([(*s, day(1)) for s in names], "student_id string, branch string, name string, date date")
    debts = spark.createDataFrame([(i, b, 10.0, day(int(i)), day(9)) for i, b, _ in names], "student_id string, branch string, value double, maturity date, date date")
    got = {(r.branch, r.family): (r.students, r.total_value, r.oldest_maturity) for r in family_debts_of(book, students, debts, fresh_work_path(spark, "f")).collect()}
    assert got == {("a", "BIA"): (2, 20.0, day(1)), ("a", "DUDA"): (1, 10.0, day(3)), ("a", "EVA"): (1, 10.0, day(4)), ("a", "5"): (1, 10.0, day(5)),
                   ("b", "ZE"): (1, 10.0, day(6)), ("a", "GIL"): (2, 20.0, day(7))}
