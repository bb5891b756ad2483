"""Rounding and ratio expressions.

Three rounding rules are in use and kept apart on purpose:
``round_half_away`` (the warehouse ROUND), ``round_half_up`` (floor(x + 0.5),
as browser code rounds) and plain ``floor`` for completion percentages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.functions.text import col_


def round_half_away(x: str | Column, digits: int = 1) -> Column:
    """round(x, digits), half away from zero."""
    return F.round(col_(x), digits)


def round_half_up(x: str | Column) -> Column:
    """floor(x + 0.5) as a bigint; null stays null."""
    return F.floor(col_(x) + F.lit(0.5)).cast("bigint")


def round_cents(x: str | Column) -> Column:
    """floor(x * 100 + 0.5) / 100, the cent rounding of the fee rule."""
    return F.floor(col_(x) * F.lit(100) + F.lit(0.5)) / F.lit(100.0)


def ratio(part: str | Column, total: str | Column) -> Column:
    """part / total as double; null when total is 0 or null."""
    return F.try_divide(col_(part).cast("double"), col_(total).cast("double"))


def pct(part: str | Column, total: str | Column, digits: int = 1) -> Column:
    """round(part / total * 100, digits), half away from zero; null on a zero total."""
    return F.round(ratio(part, total) * F.lit(100), digits)


def count_when(cond: Column) -> Column:
    """Number of rows where the condition is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def nullif_zero(x: str | Column) -> Column:
    """Null instead of a stored 0.0."""
    return F.nullif(col_(x), F.lit(0.0))
