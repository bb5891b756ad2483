"""Nearest neighbours by largest inner product with collision-counting hashing.

Every vector is projected on a number of random directions, and each direction
keeps its values in one sorted array. A query does not fall into fixed buckets:
around its own value it opens a window in every array, and a vector collides
as often as it lies in a window. Vectors with enough collisions are verified by
their exact inner product. If too few are found, all windows are widened by a
constant factor (virtual rehashing) and the count goes on, up to the whole
array, so a query always gets its neighbours.

To make the largest inner product the smallest distance, each vector gets one
more coordinate that brings all to the same length; that coordinate is 0 for a
query.

Vectors are dealt into blocks, queries too, and a task searches one block of
vectors for one block of queries; the best of all blocks are merged by rank.

Defined results: vectors that are null, zero, of another length than most, or
hold null or non-finite numbers take no part; equal scores go to the smaller
id; a vector is never its own neighbour; with fewer candidates than wanted, all
are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.sources.tables import read_table

NEIGHBOURS = 20
DIRECTIONS = 96
#: Share of the directions in which a vector must collide to be verified.
THRESHOLD = 0.75
#: First half-width of a window, in standard deviations of the projections, and
#: its growth. Wide windows tell near from far best when neighbours are not close.
WIDTH, GROWTH = 1.5, 1.15
#: Verified vectors that end a query's search, per wanted neighbour.
ENOUGH = 25
BLOCK_ROWS, QUERY_ROWS = 8192, 1024
_FOUND = "query_id long, vec_id long, score double"


class SortedProjections:
    """The sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        length = np.linalg.norm(vectors, axis=1)
        self.longest = length.max()
        lifted = np.column_stack([vectors / self.longest, np.sqrt(np.maximum(0, 1 - (length / self.longest)**2))])
        self.directions = np.random.default_rng(seed).standard_normal((lifted.shape[1], DIRECTIONS))
        values = lifted @ self.directions
        self.order = np.argsort(values, axis=0).T.astype(np.int32)
        self.values = np.take_along_axis(values, self.order.T, 0).T.copy()

    def search(self, query: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """(row numbers, inner products) of the verified vectors."""
        n = len(self.vectors)
        at = (query / np.linalg.norm(query)) @ self.directions[:-1]
        half, need = WIDTH, int(np.ceil(THRESHOLD * DIRECTIONS))
        while True:
            # outside of the windows lie the ends of the arrays, the smaller part
            low = [np.searchsorted(v, x - half) for v, x in zip(self.values, at)]
            high = [np.searchsorted(v, x + half, "right") for v, x in zip(self.values, at)]
            outside = np.concatenate([part for o, a, b in zip(self.order, low, high) for part in (o[:a], o[b:])])
            found = np.flatnonzero(DIRECTIONS - np.bincount(outside, minlength=n) >= need)
            if len(found) >= min(n, ENOUGH * wanted):
                return found, self.vectors[found] @ query
            half *= GROWTH


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The neighbours of each query: query_id, rank from 1, vec_id, score.

    vectors and queries: (vec_id, embedding). Every block of vectors meets every
    block of queries.
    """
    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        vectors = np.stack(rows["embedding"].to_numpy()).astype(float)
        ids, held = rows["vec_id"].to_numpy(), vectors[~asks]
        out = []
        if len(held):
            order = np.argsort(ids[~asks], kind="stable")
            index, names = SortedProjections(held[order]), ids[~asks][order]
            for query_id, query in zip(ids[asks], vectors[asks]):
                found, score = index.search(query, neighbours + 1)
                keep = names[found] != query_id
                found, score = found[keep], score[keep]
                best = np.lexsort((names[found], -score))[:neighbours]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": names[found[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    held = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>"))
    asked = queries.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>"))
    length = F.size("embedding")
    usual = held.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    held, asked = (x.where(length == (usual["length"] if usual else 0)) for x in (held, asked))
    n_blocks, n_asks = (max(1, -(-n // size)) for n, size in ((usual["count"] if usual else 0, BLOCK_ROWS), (asked.count(), QUERY_ROWS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = (held.select("*", F.lit(False).alias("asks"), block(n_blocks).alias("block")).withColumn("ask", every(n_asks))
            .unionByName(asked.select("*", F.lit(True).alias("asks"), block(n_asks).alias("ask")).withColumn("block", every(n_blocks))))
    found = rows.groupBy("block", "ask").applyInPandas(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The neighbours of every twentieth vector among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
