"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def blank_to(c: str | Column, label: str) -> Column:
    """Trimmed text, or `label` when the value is null or blank."""
    t = F.trim(col_(c))
    return F.coalesce(F.nullif(t, F.lit("")), F.lit(label))


def non_blank(c: str | Column) -> Column:
    """True when the value is neither null nor the empty string (as stored)."""
    x = col_(c)
    return x.isNotNull() & (x != F.lit(""))


def strip_ws(c: str | Column) -> Column:
    """Trim any leading and trailing white space, not only blanks."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def contains_ci(c: str | Column, needle: str) -> Column:
    """Case-insensitive substring test; null text never matches."""
    return F.coalesce(F.lower(col_(c)).contains(needle.lower()), F.lit(False))


def _ascii_key(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return decomposed.encode("ascii", "ignore").decode("ascii").upper().strip()


def _unmarked_key(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn").upper()


def _each_once(names: pd.Series, key) -> pd.Series:
    """``key`` of every name, worked out once per different name of the batch."""
    return names.map({name: key(name) for name in names.unique() if name is not None})


@pandas_udf(T.StringType())
def ascii_name_key(names: pd.Series) -> pd.Series:
    """Accent-free upper-case key of a name: canonical decomposition, every
    non-ASCII character dropped, upper-cased, outer white space trimmed."""
    return _each_once(names, _ascii_key)


@pandas_udf(T.StringType())
def unmarked_upper(names: pd.Series) -> pd.Series:
    """Canonical decomposition with combining marks removed, upper-cased."""
    return _each_once(names, _unmarked_key)


@pandas_udf(T.StringType())
def person_key(names: pd.Series) -> pd.Series:
    """Key that tells people apart whatever the case and accents of their names:
    as ``unmarked_upper``, with outer white space trimmed."""
    return _each_once(names, lambda name: _unmarked_key(name).strip())
