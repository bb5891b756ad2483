"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def spark_rows(df, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6):
    rel = con.execute(sql)
    return [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]


def assert_same_rows(got, want, columns=None):
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        only_got = list((cg - cw).elements())[:10]
        only_want = list((cw - cg).elements())[:10]
        raise AssertionError(
            f"rows differ: {len(got)} vs {len(want)} rows\n columns={columns}\n"
            f" only in result: {only_got}\n only in SQL result: {only_want}")
