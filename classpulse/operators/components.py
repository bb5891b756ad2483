"""Connected components of a large graph, in rounds of joins.

Each round points every node at the smallest node around it, first for larger
neighbours, then for smaller ones, until only stars are left: every node is
tied to the smallest one of its component. The links of a round are written
out, so a lost executor costs at most a round, and nothing gathers on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of each node to the smallest."""
    if larger:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = around.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", F.col("m").alias("b")))


def _unsettled(links: DataFrame) -> int:
    """How many nodes are tied to several others, or to one that is tied itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("centre")).union(
        links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("centre").alias("centre"))
    return nodes.where("tied > 1 or tied = 1 and centre = 1").agg(F.count("*")).first()[0]


def components(spark: SparkSession, links: DataFrame, path: str) -> DataFrame:
    """(node, component) of every linked node; a component is named by its
    smallest node. links: (a, b), two different numbers or texts. path is a new folder."""
    turn, now = 0, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    kind = now.schema
    while True:
        now.write.parquet(f"{path}/{turn}")
        now = spark.read.schema(kind).parquet(f"{path}/{turn}")
        if not _unsettled(now):
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        turn += 1
        now = _star(_star(now, True).distinct(), False).where("a != b").distinct()
