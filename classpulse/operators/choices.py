"""What a report's reader can choose: one branch, and a text to look for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from classpulse.functions.text import contains_ci


def of_branch(rows: DataFrame, branch: str | None, column: str = "branch") -> DataFrame:
    """The rows of one branch; all rows for None, an empty name or 'all'."""
    return rows if not branch or branch == "all" else rows.filter(rows[column] == branch)


def with_text(rows: DataFrame, q: str | None, *columns: str) -> DataFrame:
    """The rows with q in any of these columns, ignoring case; all rows for a blank q."""
    if not q or not q.strip():
        return rows
    return rows.filter(reduce(lambda a, b: a | b, (contains_ci(c, q) for c in columns)))
