"""Approximate monthly reach stays within 5% of the exact distinct counts."""

from classpulse.plans.deals import deal_reach_approx


def test_reach_within_five_percent(spark, sf001, duck):
    exact = {m: (d, r) for m, d, r in duck.execute(
        "SELECT strftime(date, '%Y-%m'), count(DISTINCT deal_id), count(DISTINCT responsible_id) "
        "FROM leads GROUP BY 1").fetchall()}
    got = {r.month: (r.deals, r.reps) for r in deal_reach_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, (d, r) in exact.items():
        assert abs(got[m][0] - d) <= 0.05 * d
        assert abs(got[m][1] - r) <= 0.05 * r


def test_merged_sketches_cover_a_quarter(spark, sf001, duck):
    from classpulse.plans.deals import monthly_reach_sketches, reach_over
    from classpulse.sources.tables import Tables
    months = ["2026-04", "2026-05", "2026-06"]
    sketches = monthly_reach_sketches(Tables(spark, sf001).leads)
    got = reach_over(sketches, months).first()
    d, r = duck.execute(
        "SELECT count(DISTINCT deal_id), count(DISTINCT responsible_id) FROM leads "
        "WHERE strftime(date, '%Y-%m') IN ('2026-04', '2026-05', '2026-06')").fetchall()[0]
    assert abs(got.deals - d) <= 0.05 * d and abs(got.reps - r) <= 0.05 * r
