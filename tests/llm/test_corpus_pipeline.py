"""The corpus stages, each on its own input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from classpulse.llm.token_files import tokenizer_path


def test_every_stage_takes_effect(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{name}")
        docs = kept[name] = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == before.columns and docs.dtypes == before.dtypes
    clean = kept["toxicity"].join(labels.where("toxic = 0"), "doc_id").count()
    assert clean >= 0.99 * labels.where("toxic = 0").count()
    assert kept["toxicity"].join(labels.where("toxic = 1"), "doc_id").count() < 0.3 * labels.where("toxic = 1").count()
    copies = kept["near_copies"]
    assert copies.select("text").distinct().count() == copies.count() == copies.select("doc_id").distinct().count()
    assert kept["personal_data"].count() == copies.count()
    assert kept["personal_data"].where(F.col("text").rlike("[a-z]@[a-z0-9]+[.]example")).count() == 0
    ids = copies.select("doc_id")
    for name in ("mixing", "packing"):
        assert ids.join(kept[name], "doc_id", "left_anti").count() == 0
    chars = [kept[name].agg(F.sum(F.length("text"))).first()[0] for name in ("mixing", "packing")]
    assert chars[0] == chars[1]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for r in kept["packing"].orderBy(F.desc("n_tokens"), "doc_id").limit(50).collect():
        assert r.n_tokens == len(tokenizer.encode(r.text, add_special_tokens=False).ids) <= r.capacity


def test_odd_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, root).select("sequence").distinct().count() > 10
