"""Rows and texts that a load must not lose, on made-up input."""

from __future__ import annotations

import pytest
from classpulse.plans.reports import ledger_rows


def test_reports_without_a_branch_are_not_errors(spark):
    grid = spark.createDataFrame([("a", 0, None), ("b", 0, None), ("c", 0, "HP")], "file_id string, row_idx int, c8 string")
    parsed = spark.createDataFrame([("a",)], "file_id string")
    assert {r.file_id: r.status for r in ledger_rows(grid, parsed).collect()} == {"a": "ok", "b": "error", "c": "empty"}
