"""Nearest neighbours against a search of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from classpulse.llm.nearest import embedding_neighbours, nearest


def exact(rows: list[tuple[int, list]], asked: set[int], k: int) -> dict[int, list[tuple[int, float]]]:
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in asked & good.keys():
        scored = sorted(((-float(good[q] @ v), i) for i, v in good.items() if i != q))
        out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def recall(got, expected, k: int) -> float:
    hits = total = 0
    for q, best in expected.items():
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [*range(1, len(best) + 1)]
        assert all(a.score > b.score or a.score == b.score and a.vec_id < b.vec_id for a, b in zip(mine, mine[1:]))
        # equal vectors may stand for each other
        hits += sum(r.score >= best[-1][1] - 1e-9 for r in mine)
        total += len(best)
    return hits / max(1, total)


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.standard_normal(8) * rng.uniform(0.1, 5)).tolist()) for i in range(60)]
    rows += [(100, None), (101, [0.0] * 8), (102, [None] + [1.0] * 7), (103, [float("nan")] * 8), (104, [float("inf")] * 8), (105, [])]
    rows += [(i, rows[0][1]) for i in (200, 220, 240)]
    others = [(300, [1.0] * 7), (301, [9.0] * 9)]  # of another length than most
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + others], "vec_id long, embedding array<double>, score string")
    got = nearest(table, table.where("vec_id % 20 = 0"), 5).collect()
    expected = exact(rows, {i for i, _ in rows if i % 20 == 0}, 5)
    assert {r.query_id for r in got} == expected.keys()
    assert recall(got, expected, 5) > 0.9


def test_few_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 4.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_embeddings(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    expected = exact(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    assert recall(embedding_neighbours(spark, root).collect(), expected, 20) > 0.93
