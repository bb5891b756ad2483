"""Status bands shown beside the figures, as Column expressions.

Thresholds (lower bound of each band): retention 90 / 75, attendance 85 / 70,
diary completion 100 / 70, conversion 20 / 10; days to a sale 7 / 30 / 90;
a cohort month with fewer than 30 deals is a weak sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.functions.text import col_


def _three(x, hi: float, lo: float, labels=("good", "warning", "bad")) -> Column:
    c = col_(x)
    return (F.when(c.isNull(), F.lit(None)).when(c >= hi, F.lit(labels[0]))
            .when(c >= lo, F.lit(labels[1])).otherwise(F.lit(labels[2])))


def retention_band(x) -> Column:
    """Retention percent band: good from 90, warning from 75, else bad."""
    return _three(x, 90, 75)


def attendance_band(x) -> Column:
    """Attendance percent band: good from 85, warning from 70, else bad."""
    return _three(x, 85, 70)


def conversion_band(x) -> Column:
    """Conversion percent band: good from 20, warning from 10, else bad."""
    return _three(x, 20, 10)


def diary_band(x) -> Column:
    """'Em dia' at 100, 'Atenção' from 70, else 'Crítico'."""
    return _three(x, 100, 70, ("Em dia", "Atenção", "Crítico"))


def sale_time_band(days) -> Column:
    """'fast' within 7 days, 'normal' within 30, 'slow' within 90, else 'very slow'."""
    d = col_(days)
    return (F.when(d.isNull(), F.lit(None)).when(d <= 7, F.lit("fast"))
            .when(d <= 30, F.lit("normal")).when(d <= 90, F.lit("slow"))
            .otherwise(F.lit("very slow")))


def weak_sample(leads) -> Column:
    """True when a cohort month has fewer than 30 deals."""
    return col_(leads) < 30
