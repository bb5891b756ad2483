"""Reading daily snapshot tables.

A snapshot table holds one row per entity per load day, so plain counts are
inflated by the number of days an entity lived. These operators pick the rows
a report is allowed to count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.operators.lookup import likely_among


def latest_per_key(df: DataFrame, keys: list[str], order: str = "date",
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Written as ``row_number() == 1`` over the key ordered by ``order`` (then
    every other column, descending, so ties are broken deterministically).
    Spark plans this with a per-partition top-1 before the shuffle, so a hot
    key sends one row per input partition instead of all of its rows.
    Select only the columns you need before calling this.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    rows = df
    if drop_null_keys:
        for k in keys:
            rows = rows.filter(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(),
                                          *[F.col(c).desc_nulls_last() for c in rest])
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def newest_rows(df: DataFrame, key: str, order: str = "date") -> DataFrame:
    """The same rows as ``latest_per_key`` for one key, for wide tables.

    Picking a row per key sorts all rows of a task, and snapshot files unpack to
    many times their size. So the newest ``order`` of every key is found first,
    on these two columns alone, and marked in a bitmap of fixed size. Rows whose
    mark is missing are dropped as they are read; the others, few of them
    marked by chance, are sorted.
    """
    rows = df.filter(F.col(key).isNotNull())
    newest = rows.groupBy(key).agg(F.max(order).alias(order))
    return latest_per_key(likely_among(rows, newest, [key, order]), [key], order)


def max_date(df: DataFrame, col: str = "date", upto: str | dt.date | None = None) -> Column:
    """Scalar subquery: greatest ``col`` (on or before ``upto`` when given)."""
    rows = df if upto is None else df.filter(F.col(col) <= F.lit(upto))
    return rows.select(F.max(col)).scalar()


def latest_snapshot(df: DataFrame, col: str = "date", upto: str | dt.date | None = None) -> DataFrame:
    """Rows dated the table's overall latest date (on or before ``upto``).

    The date is a scalar subquery evaluated once; on a date-partitioned table
    it prunes partitions, on plain files it is pushed to the Parquet reader.
    """
    return df.filter(F.col(col) == max_date(df, col, upto))


def latest_per_branch(df: DataFrame, col: str = "date") -> DataFrame:
    """Rows dated the latest date of their own branch, so that a branch whose
    last load failed still shows."""
    days = df.groupBy("branch").agg(F.max(col).alias(col))
    return df.join(days, ["branch", col], "left_semi")


def as_of(df: DataFrame, target: str | dt.date, col: str = "date") -> DataFrame:
    """Rows of the latest snapshot on or before ``target`` with
    ``actual_snap_date`` and ``is_estimated`` (actual date differs from target)."""
    target_d = F.lit(target).cast("date")
    return (latest_snapshot(df, col, target)
            .withColumn("actual_snap_date", F.col(col))
            .withColumn("is_estimated", F.col(col) != target_d))


def recent_dates(df: DataFrame, n: int, col: str = "date",
                 upto: str | dt.date | None = None) -> DataFrame:
    """The ``n`` latest distinct dates (on or before ``upto``), one column ``date``.

    Distinct dates are few (one per load day), so the ordered limit runs on an
    aggregated, tiny input.
    """
    rows = df if upto is None else df.filter(F.col(col) <= F.lit(upto))
    return (rows.select(F.col(col).alias("date")).distinct()
            .orderBy(F.col("date").desc()).limit(n))


def rank_dates(dates: DataFrame) -> DataFrame:
    """Number distinct dates from the newest (1) down; input is small."""
    return dates.withColumn("rank", F.row_number().over(Window.orderBy(F.col("date").desc())))
