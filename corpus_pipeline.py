"""Prepare a text corpus for training, stage by stage.

Documents go through the stages in order; each stage reads what the one before
it has written. All but the last return the columns of ``documents``.

* toxicity: documents that score as toxic are taken out;
* near_copies: of each group of near copies, the document with the smallest id stays;
* personal_data: personal data in the texts is masked;
* mixing: documents are repeated so that clean text reaches its target share, none is lost;
* packing: the texts are laid out in training sequences of permitted lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm import mixing, near_copies, packing, personal_data, token_files, toxicity
from classpulse.session import fresh_work_path
from classpulse.sources.tables import read_table

CLEAN_SHARE = 0.95


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that do not score as toxic."""
    weights = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, weights, score_column="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    groups = near_copies.near_copies(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    found = personal_data.find_personal_data(docs, spans_column="__spans")
    masked = found.withColumn("text", personal_data.mask(F.col("text"), F.col("__spans"))).drop("__spans")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, clean ones as often as their target share asks."""
    targets = {"clean": CLEAN_SHARE, "noisy": 1 - CLEAN_SHARE}
    return mixing.mix(docs, mixing.quality_domains(spark, sf_dir), targets, fresh_work_path(spark, "text-shapes"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts, long ones in pieces, each with its sequence and place in it."""
    return packing.pack_texts(docs.select("doc_id", "text"), token_files.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
