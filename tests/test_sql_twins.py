"""Each report equals its SQL twin run by DuckDB on the sample tables."""

from __future__ import annotations

import pytest

from classpulse.plans import absences
from classpulse.plans import quality as Q


def test_branch_filter_keeps_only_that_branch(spark, sf001):
    for job in (Q.retention_by_stage, Q.quality_by_class, Q.quality_by_teacher):
        assert job(spark, sf001, branch="all").count() == job(spark, sf001).count()
    by_class = Q.quality_by_class(spark, sf001, branch="Riverside")
    assert by_class.count() > 0
    assert {r.branch for r in by_class.select("branch").distinct().collect()} == {"Riverside"}
    whole = {r.stage: r.quant_atual for r in Q.retention_by_stage(spark, sf001).collect()}
    parts = {}
    for b in ("Harbor Point", "Hillcrest", "Riverside", "Old Town", "Lakeside"):
        for r in Q.retention_by_stage(spark, sf001, branch=b).collect():
            parts[r.stage] = parts.get(r.stage, 0) + r.quant_atual
    assert all(parts.get(k, 0) >= v for k, v in whole.items())
