"""Carrying section values down an ordered sequence of rows.

A report file is a sequence of rows in which header rows open sections and
data rows inherit the last header above them. The classic window
``last(value, ignorenulls).over(partitionBy(file).orderBy(row))`` sorts a
whole file in one task. Here the carried value is the running maximum of
``struct(row_idx, payload)`` over header rows, computed in two levels: each
block of ``block_size`` rows is summarised by an aggregate, a window over the
(small) block summaries gives the value entering each block, and a window
bounded to one block finishes the job. No task ever holds more than one
block of one file, however large the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 100_000


def carry_forward(df: DataFrame, part: str, order: str, values: dict[str, Column],
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """For each ``out: value`` pair add column ``out``: the greatest non-null
    ``value`` among rows of the same ``part`` with ``order`` at or before this
    row. All pairs share one pass (one block summary, one bounded window).

    Make ``value`` a struct that starts with the order column (null on rows
    that set nothing) and the result is "the last header at or above".
    """
    names = list(values)
    rows = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    for i, n in enumerate(names):
        rows = rows.withColumn(f"_val{i}", values[n])
    summary = rows.groupBy(part, "_blk").agg(
        *[F.max(f"_val{i}").alias(f"_bmax{i}") for i in range(len(names))])
    before = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = summary.select(part, "_blk", *[F.max(f"_bmax{i}").over(before).alias(f"_in{i}")
                                              for i in range(len(names))])
    within = Window.partitionBy(part, "_blk").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i in range(len(names)):
        rows = rows.withColumn(f"_run{i}", F.max(f"_val{i}").over(within))
    filled = rows.join(carry_in, [part, "_blk"], "left")
    for i, n in enumerate(names):
        cin, run = F.col(f"_in{i}"), F.col(f"_run{i}")
        filled = filled.withColumn(n, F.when(cin.isNull(), run).when(run.isNull(), cin)
                                   .otherwise(F.greatest(cin, run)))
    drop = ["_blk"] + [f"{p}{i}" for p in ("_val", "_run", "_in") for i in range(len(names))]
    return filled.drop(*drop)
