"""Mix a corpus to target shares of domains by soft membership.

A document need not lie in one domain. A classifier learnt from a labelled
table gives each document a probability for every domain, and each document
gets a rate: how often it is expected to be used. The rates are chosen so that
the expected tokens of each domain (rate x tokens x probability, summed over
all documents) meet the target shares, while staying close to one use each.

That is a least-squares problem with a lower bound on every rate, solved by
projected gradient steps. All steps so far add up to one number per domain, so
a document's rate follows from its own probabilities and these numbers, and a
step is one distributed sum over the documents.

Everything is a DataFrame expression. The classifier is a naive Bayes model of
the shape of a text: its shares of bars, marks, line breaks and blanks, each in a
few bands.

Defined results: a null or empty text has no tokens and the shape of a text
without any of these; documents without a label do not teach; with no labels
at all, every target domain is equally likely; repeated documents get equal
rates; other columns take no part.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.session import fresh_work_path
from classpulse.sources.tables import read_table

#: Characters that each feature counts.
FEATURES = {"bars": "|", "marks": "#$%&*", "breaks": "\n", "blanks": " "}
#: Lower ends of the bands of a feature's share of a text's characters, after the first.
BANDS = (0.0005, 0.002, 0.005, 0.01, 0.02, 0.04, 0.08, 0.14, 0.17, 0.2)
MAX_STEPS, CLOSE = 40, 1e-5


def count_of(text: Column, signs: str) -> Column:
    """How many of these ASCII characters a text holds."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sign))) for sign in signs), F.lit(0))


def n_tokens(text: Column) -> Column:
    """Words of a text, by its blanks and line breaks."""
    return F.when(F.octet_length(text) > 0, count_of(text, " \n") + 1).otherwise(0).cast("long")


def text_shape(text: Column) -> Column:
    """The band of each feature, from 0."""
    length = F.greatest(F.octet_length(text), F.lit(1))
    edges = F.array(*map(F.lit, BANDS))

    def band(share: Column) -> Column:
        return F.coalesce(F.size(F.filter(edges, lambda edge: edge <= share)), F.lit(0))

    # the shares are values of an array here, so that none is counted again for each edge
    return F.transform(F.array(*(count_of(text, signs) / length for signs in FEATURES.values())), band)


def learn_domains(shapes: DataFrame, labels: DataFrame, domains: list[str], id_column: str = "doc_id") -> np.ndarray:
    """Log-probability [domain, feature, band] of the bands, with each domain's
    own log-probability added to its first feature.

    shapes: (id, shape); labels: (id, domain). The driver gets one count per
    domain, feature and band.
    """
    known = shapes.join(labels.where(F.col("domain").isin(domains)), id_column)
    counts = known.select("domain", F.posexplode("shape").alias("feature", "band")).groupBy("domain", "feature", "band").count()
    seen = np.full((len(domains), len(FEATURES), len(BANDS) + 1), 0.5)
    for row in counts.collect():
        seen[domains.index(row["domain"]), row["feature"], row["band"]] += row["count"]
    total = seen.sum(2, keepdims=True)
    model = np.log(seen / total)
    model[:, 0, :] += np.log(total[:, 0] / total[:, 0].sum())
    return model


def membership(shape: Column, model: np.ndarray) -> Column:
    """Probability of each domain, given a text's shape."""
    logs = [sum((F.element_at(F.array(*(F.lit(float(x)) for x in bands)), F.element_at(shape, k + 1) + 1)
                 for k, bands in enumerate(domain)), F.lit(0.0)) for domain in model]
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = F.array(*(F.exp(x - top) for x in logs))
    return F.transform(parts, lambda x: x / F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))


def rate_of(member: Column, pull: list[float], least: float) -> Column:
    """A document's rate from its domain probabilities and the summed steps."""
    moved = sum((F.element_at(member, d + 1) * float(x) for d, x in enumerate(pull)), F.lit(1.0))
    return F.greatest(F.lit(float(least)), moved)


def fit_rates(members: DataFrame, shares: list[float], least: float = 0.0, total: float | None = None) -> list[float]:
    """The summed steps that bring the expected tokens to the target shares.

    members: (tokens, member). total is the wanted number of expected tokens:
    by default as many as there are; with least > 0, enough that no domain has
    to shrink below that rate (the shares are then met as nearly as it allows,
    since documents of one domain also belong a little to others). A step is scaled by how much the documents that
    are free to move can move each domain.
    """
    n, shares = len(shares), [s / math.fsum(shares) for s in shares]
    p = [F.element_at("member", d + 1) for d in range(n)]
    now = members.agg(*(F.coalesce(F.sum(F.col("tokens") * p[d]), F.lit(0.0)) for d in range(n))).first()
    if total is None:
        total = max([least * x / s for x, s in zip(now, shares) if s > 0] + [0.0]) if least > 0 else math.fsum(now)
    target, pull = np.array(shares) * total, np.zeros(n)
    for _ in range(MAX_STEPS if total else 0):
        rate = rate_of(F.col("member"), list(pull), least)
        free = F.when(rate_of(F.col("member"), list(pull), -math.inf) >= least, F.col("tokens")).otherwise(0)
        sums = members.agg(*(F.sum(rate * F.col("tokens") * p[d]) for d in range(n)),
                           *(F.sum(free * p[a] * p[b]) for a in range(n) for b in range(n))).first()
        miss = target - np.array(sums[:n], float)
        if np.abs(miss).max() <= CLOSE * total:
            break
        moves = np.array(sums[n:], float).reshape(n, n)
        # domains that no free document can reach keep still
        pull += np.linalg.solve(moves + np.eye(n) * 1e-6 * total, miss)
    return pull.tolist()


def document_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], work_path: str, least: float = 0.0,
                   id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, np.ndarray, list[float]]:
    """(id, tokens, member, rate) of every document, and the model and summed
    steps that give the rates.

    labels: (id, domain); targets: share of the expected tokens per domain, in
    the order of member. The texts are read once; their shapes are kept under
    work_path, a new folder.
    """
    text = F.col(text_column)
    docs.select(F.col(id_column), n_tokens(text).alias("tokens"), text_shape(text).alias("shape")).write.parquet(work_path)
    shapes = docs.sparkSession.read.parquet(work_path)
    model = learn_domains(shapes, labels, list(targets), id_column)
    members = shapes.withColumn("member", membership(F.col("shape"), model)).drop("shape")
    # texts of one shape have one rate, and there are only so many shapes
    per_shape = shapes.groupBy("shape").agg(F.sum("tokens").alias("tokens")).select("tokens", membership(F.col("shape"), model).alias("member"))
    per_shape.write.parquet(f"{work_path}-sums")
    pull = fit_rates(docs.sparkSession.read.parquet(f"{work_path}-sums"), list(targets.values()), least)
    return members.withColumn("rate", rate_of(F.col("member"), pull, least)), model, pull


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], work_path: str, least: float = 1.0,
        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document as often as its rate says; the part of a rate between two
    whole numbers is settled by a hash of the id, the same on every run. With
    least 1, no document is lost."""
    _, model, pull = document_rates(docs, labels, targets, work_path, least, id_column, text_column)
    chance = F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) / (1 << 20)
    # a column for each step, so that a text is read for its shape only once
    shapes = docs.withColumn("__shape", text_shape(F.col(text_column)))
    members = shapes.withColumn("__member", membership(F.col("__shape"), model)).drop("__shape")
    rates = members.withColumn("__rate", rate_of(F.col("__member"), pull, least)).drop("__member")
    times = (F.floor("__rate") + F.when(chance < F.col("__rate") - F.floor("__rate"), 1).otherwise(0)).cast("int")
    return rates.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times))).drop("__copy", "__rate")


def quality_domains(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, domain) from the labelled documents: clean or noisy text."""
    return (read_table(spark, root, "labels").where("quality is not null")
            .select("doc_id", F.when(F.col("quality") == 1, "clean").otherwise("noisy").alias("domain")))


def document_mixing(spark: SparkSession, root: str, clean_share: float = 0.95) -> DataFrame:
    """Rates that bring the expected tokens of all documents to the wanted share of clean text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    targets = {"clean": clean_share, "noisy": 1 - clean_share}
    return document_rates(docs, quality_domains(spark, root), targets, fresh_work_path(spark, "text-shapes"))[0]
