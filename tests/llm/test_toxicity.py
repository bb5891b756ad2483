"""Toxicity on small invented texts and on held-out labels."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from classpulse.llm.toxicity import document_toxicity, score, train

#: Invented sentences; "zonk" stands for an insult.
CLEAN = ["the sky is blue today.", "we went home early\n", "is it time for lunch?", "bread and butter!"]


def sample(n: int) -> list[tuple[int, str, int]]:
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        parts, toxic = list(rng.choice(CLEAN, 6)), i % 3 == 0
        if toxic:
            parts[rng.integers(6)] = "you are such a zonk, really."
        rows.append((i, " ".join(parts), int(toxic)))
    return rows


def test_finds_the_sentence(spark):
    rows = sample(240) + [(1000, None, 1), (1001, "", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = train(labelled, labelled)
    odd = [(1, "The sky is blue today. YOU are such a Zonk really! We went home early"), (2, None), (3, ""), (4, " .\n!"),
           (5, "the sky is blue today. " * 5000 + "zonk you are such a"), (6, "the sky is blue today. " * 5000)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in odd], "doc_id long, text string, toxicity string, worst long")
    got = {r.doc_id: r for r in score(docs, weights, worst_column="worst").collect()}
    assert got[1].toxicity > 0.8 and got[1].worst == "YOU are such a Zonk really"
    assert got[5].toxicity > 0.8 and got[6].toxicity < 0.5
    assert all(got[i].toxicity < 0.1 and got[i].worst is None for i in (2, 3, 4))


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "some text.")], "doc_id long, text string")
    assert score(docs, train(none, none)).first().toxicity < 0.01


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_held_out_labels(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(F.col("toxic").isNotNull())
    got = document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    hit = (got.predicted == got.toxic).mean()
    precision = got.toxic[got.predicted == 1].mean()
    recall = got.predicted[got.toxic == 1].mean()
    assert hit > 0.95 and precision > 0.97 and recall > 0.75, (hit, precision, recall)


def test_odd_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = document_toxicity(spark, root)
    assert got.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    assert got.where("score is null or score < 0 or score > 1 or score = double('nan')").count() == 0
