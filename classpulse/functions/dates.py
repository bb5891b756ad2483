"""Date expressions: month buckets, periods, semesters, lenient parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.functions.text import col_


def to_date(d: str | dt.date) -> dt.date:
    """A date from a date or ISO text."""
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def month_label(c: str | Column) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(col_(c), "yyyy-MM")


def period_bounds(period: str) -> tuple[dt.date, dt.date]:
    """First and last day of a 'yyyy-MM' period."""
    y, m = (int(p) for p in period.split("-"))
    first = dt.date(y, m, 1)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def in_period(c: str | Column, period: str) -> Column:
    """Date inside a 'yyyy-MM' month, written as a range so it reaches the scan."""
    first, last = period_bounds(period)
    return col_(c).between(F.lit(first), F.lit(last))


def semester_of_period(period: str) -> str:
    """yyyy.1 for months 1-6, yyyy.2 otherwise."""
    y, m = (int(p) for p in period.split("-"))
    return f"{y}.{1 if m <= 6 else 2}"


def months_between_dates(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar-month difference (year*12 + month), ignoring the day."""
    a, b = col_(later), col_(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def lenient_date(c: str | Column) -> Column:
    """Trimmed text as a date: day/month/year first, then ISO; else null."""
    t = F.trim(col_(c))
    return F.coalesce(F.try_to_date(t, "d/M/yyyy"), F.try_to_date(t, "yyyy-M-d"))


def iso_prefix_date(c: str | Column) -> Column:
    """First ten characters of an ISO date-time as a date, else null."""
    return F.try_to_date(F.substring(col_(c), 1, 10), "yyyy-MM-dd")


def semester_in_text(c: str | Column) -> Column:
    """First 'dddd.d' in the text, else null."""
    return F.nullif(F.regexp_extract(col_(c), r"(\d{4}\.\d)", 1), F.lit(""))
