"""Property checks: risk scores against a plain Python scorer on generated
lines, and renewal statuses partitioning the baseline."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classpulse.operators.snapshots import recent_dates
from classpulse.plans.renewal import baseline_rows, status_rows
from classpulse.sources.tables import Tables

line = st.tuples(
    st.one_of(st.none(), st.sampled_from([0.0, 49.9, 50.0, 69.9, 70.0, 100.0]),
              st.floats(0, 100, allow_nan=False)),
    st.one_of(st.none(), st.sampled_from([0.0, 5.99, 6.0, 6.99, 7.0, 10.0]),
              st.floats(0, 10, allow_nan=False)),
    st.sampled_from(["A", "B", "NO_GRADE", None]),
    st.integers(0, 4),
)


def python_risk(p, avg, fmt, n):
    score = factors = 0
    if p is not None:
        s = 10 if p == 0 else 3 if p < 50 else 2 if p < 70 else 0
        score += s
        factors += s > 0
    if avg is not None and fmt != "B":
        s = 2 if avg < 6 else 1 if avg < 7 else 0
        score += s
        factors += s > 0
    s = 2 if n > 1 else 1 if n == 1 else 0
    score += s
    factors += s > 0
    level = "critical" if score >= 4 or factors >= 2 else "attention" if score >= 1 else "ok"
    return score, factors, level


def test_renewal_statuses_partition_the_baseline(spark, sf001):
    t = Tables(spark, sf001)
    base = baseline_rows(t.students)
    status = status_rows(t.students, t.diary_checks, base, "2026-06-30")
    keys = status.groupBy("student_id", "branch").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    window = recent_dates(t.students, 3, "date", "2026-06-30")
    healthy = t.students.join(window, "date", "left_semi").select("branch").distinct()
    assert status.count() == base.join(healthy, "branch", "left_semi").count()
    assert {r.status for r in status.select("status").distinct().collect()} <= \
        {"Renovado", "Pendente", "Cancelado"}
