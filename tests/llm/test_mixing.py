"""Mixing: targets are met, rates follow membership, bounds hold."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from classpulse.llm.mixing import document_mixing, document_rates, mix, n_tokens
from classpulse.session import fresh_work_path

#: Invented texts of two kinds, and odd ones.
PLAIN, MARKED = "plain words in a row with nothing odd ", "## |a| == $b$ ** %c% "


def corpus(spark):
    rows = [(i, (PLAIN if i % 4 else MARKED) * (1 + i % 5), "x") for i in range(200)]
    return spark.createDataFrame(rows + [(900, None, "x"), (901, "", "x"), (3, PLAIN * 4, "x")], "doc_id long, text string, rate string")


def labels(spark, rows: int = 120):
    return spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(rows)] + [(5, None), (6, "other")], "doc_id long, domain string")


def shares(mixed) -> np.ndarray:
    sums = mixed.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.element_at("member", d)) for d in (1, 2))).first()
    return np.array(sums) / sum(sums)


@pytest.mark.parametrize("target", [0.5, 0.9, 0.2])
def test_targets_are_met(spark, target):
    mixed = document_rates(corpus(spark), labels(spark), {"a": target, "b": 1 - target}, fresh_work_path(spark, "mix-test"))[0]
    assert np.allclose(shares(mixed), [target, 1 - target], atol=1e-3)
    assert mixed.count() == 203 and mixed.where("rate < 0 or rate is null").count() == 0


def test_nothing_is_lost_with_a_lower_bound(spark):
    docs, half = corpus(spark), {"a": 0.5, "b": 0.5}
    mixed = document_rates(docs, labels(spark), half, fresh_work_path(spark, "mix-test"), least=1.0)[0]
    assert np.allclose(shares(mixed), [0.5, 0.5], atol=0.01) and mixed.where("rate < 1").count() == 0
    got = mix(docs, labels(spark), half, fresh_work_path(spark, "mix-test")).cache()
    assert got.columns == docs.columns and {r.doc_id for r in got.collect()} == {r.doc_id for r in docs.collect()}
    words = [got.where(f"doc_id % 4 {x} 0").agg(F.sum(n_tokens(F.col("text")))).first()[0] for x in ("=", "!=")]
    assert 0.7 < words[0] / words[1] < 1.4


def test_no_labels_and_no_documents(spark):
    docs, none = corpus(spark), labels(spark).limit(0)
    assert {tuple(r.member) for r in document_rates(docs, none, {"a": 0.5, "b": 0.5}, fresh_work_path(spark, "mix-test"))[0].collect()} == {(0.5, 0.5)}
    assert mix(docs.limit(0), none, {"a": 0.5, "b": 0.5}, fresh_work_path(spark, "mix-test")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    mixed = document_mixing(spark, root).cache()
    assert np.allclose(shares(mixed), [0.95, 0.05], atol=1e-3)
    known = mixed.join(spark.read.parquet(f"{root}/labels.parquet").where("quality is not null"), "doc_id")
    hit = known.select(F.avg((F.round(F.element_at("member", 1)) == F.col("quality")).cast("int"))).first()[0]
    assert hit > 0.9
