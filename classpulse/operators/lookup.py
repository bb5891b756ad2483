"""Lookups: the first source wins, and rows whose key is in a large table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap in ``likely_among`` (16 MB).
MARKS = 1 << 27


def first_source_wins(sources: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union of lookup sources with identical columns; per key the row of the
    earliest source in the list is kept (a present blank value still wins).

    Each source must already hold at most one row per key.
    """
    tagged = [s.withColumn("_prio", F.lit(i)) for i, s in enumerate(sources)]
    allrows = reduce(lambda a, b: a.unionByName(b), tagged)
    value_cols = [c for c in sources[0].columns if c not in keys]
    best = allrows.groupBy(*keys).agg(
        F.min(F.struct("_prio", *value_cols)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def likely_among(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose values of ``on`` are in ``keys``, and a few others by chance.

    For wide rows and many keys: only a bitmap of the keys, of fixed size, goes
    to the rows, which stay where they are. Join the result for an exact answer.
    """
    mark = F.pmod(F.xxhash64(*on), F.lit(MARKS)) + 1
    marks = keys.select(F.bitmap_bucket_number(mark).alias("_part"), F.bitmap_bit_position(mark).alias("_bit"))
    bitmap = marks.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    place = F.bitmap_bit_position(mark).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, place.bitwiseAND(F.lit(7))) == 1
    return rows.join(F.broadcast(bitmap), (F.bitmap_bucket_number(mark) == F.col("_part")) & marked, "left_semi")
