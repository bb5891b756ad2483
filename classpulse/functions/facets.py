"""Named row filters offered by the report pages, as Column predicates.

``facet(df, name)`` keeps the rows of one facet; unknown names raise.
Risk facets apply to scored student-360 lines, diary facets to diary rows
with ``pct_complete``, exit facets to exit events, and status facets to
renewal or collection-tracking rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.text import contains_ci


def _risk_grade() -> Column:
    return F.col("overall_average").isNotNull() & (F.col("overall_average") < 7) \
        & F.coalesce(F.col("grade_format") != F.lit("B"), F.lit(True))


FACETS = {
    "critical": lambda: F.col("level") == F.lit("critical"),
    "attention": lambda: F.col("level") == F.lit("attention"),
    "grade": _risk_grade,
    "frequency": lambda: F.col("pct_presence") < 70,
    "financial": lambda: F.col("open_installments") > 0,
    "diary_ok": lambda: F.col("pct_complete") == 100,
    "diary_attention": lambda: (F.col("pct_complete") >= 70) & (F.col("pct_complete") < 100),
    "diary_critical": lambda: F.col("pct_complete") < 70,
    "real_exits": lambda: ~contains_ci("reason", K.CLASS_NOT_FORMED),
    "renewed": lambda: F.col("status") == F.lit(K.RENEWED),
    "pending": lambda: F.col("status") == F.lit(K.PENDING),
    "cancelled": lambda: F.col("status") == F.lit(K.CANCELLED),
    "no_contact": lambda: F.col("status") == F.lit(K.NO_CONTACT),
}


def facet(df: DataFrame, name: str) -> DataFrame:
    """Rows of ``df`` in the facet; 'all' or '' keeps every row."""
    if not name or name == "all":
        return df
    if name not in FACETS:
        raise KeyError(f"unknown facet {name!r}; known: {sorted(FACETS)}")
    return df.filter(F.coalesce(FACETS[name](), F.lit(False)))
