"""Groups of near copies: a similarity join on word shingles.

A document is the set of its distinct shingles (runs of ``width`` lower-cased
words). Two documents link when the size of the intersection is at least
``percent`` of the size of the union; the result is each document's group, all
that links reach. No link is lost and none is guessed: candidates come from an
exact filter, and each is verified on the whole sets.

**Adaptive multi-match prefixes.** With the shingles of all documents in one
order, rare ones first, two similar sets must share some of their first ones.
A longer prefix must share more: with ``need`` more shingles in it, at least
``need`` are shared. Each document picks its need by the estimated cost of its
candidates, from how often its first shingles occur; a pair has to share as
many as the smaller need of the two.

**Large groups.** Equal sets are one row from the start. In a big group of near
copies nearly every pair is a candidate, though many differ a little too much.
So each document gets a model, the most typical document among those it shares
shingles with, and is written as its difference from the model. Two documents
with one model either both link to it, which joins them already, or have a large
part of their differences in common; so they are candidates only if a few of the
one's differing shingles are among the other's. Only pairs with different models
are candidates by their prefixes.

Work tables are Parquet files in a new folder under ``work_path``.

Defined results: a document with fewer words than ``width`` has one shingle of
all its words; without words (null or empty text) it has none and links to
nothing; repeated ids keep one row each and are joined in one group only if
their texts are; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.words import mix, text_chunks, text_words
from classpulse.operators.components import components
from classpulse.operators.lookup import likely_among
from classpulse.session import fresh_work_path
from classpulse.sources.tables import read_table

#: How many of the most frequent shingles have a known place in the order; the
#: others count as rare. More of them mean fewer candidates, not other results.
RANKED = 2_000_000
MAX_NEED = 16
#: Texts compared with their models at once.
COMPARED = 500
#: Costs in rows of a candidate pair and of its verification, and the expected
#: number of other documents with a rare shingle.
PAIR_COST, VERIFY_COST, RARE_OTHERS = 1.0, 50.0, 0.1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes, first position of each text in them)."""
    words, text = text_words(data, offsets)
    n = len(words)
    count = np.bincount(text, minlength=len(offsets) - 1)
    short = (count > 0) & (count < width)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total[:max(0, n - k)] += mix(words[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 3)
    first = np.cumsum(count) - count
    whole = np.arange(n) + width <= (first + count)[text]
    value, owner = [mix(total[whole])], [text[whole]]
    for t in np.flatnonzero(short):
        w = words[first[t]:first[t] + count[t]]
        value.append(mix((mix(w + np.arange(1, len(w) + 1, dtype=np.uint64)) * np.uint64(7)).sum(keepdims=True) + np.uint64(len(w))))
        owner.append(np.array([t]))
    value, owner = np.concatenate(value), np.concatenate(owner)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    once = np.ones(len(value), bool)
    once[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[once], owner[once]
    return value, np.searchsorted(owner, np.arange(len(offsets)))


def recurring(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that are in several sets, and in how many. Empties the list,
    so that no shingle is held twice."""
    held, at = np.empty(sum(map(len, sets)), np.uint64), 0
    while sets:
        part = sets.pop()
        held[at:at + len(part)] = part
        at += len(part)
    held.sort()
    again = held[1:] == held[:-1]
    value = held[1:][again & ~np.append(False, again[:-1])] if len(again) else held[:0]
    return value, np.searchsorted(held, value, "right") - np.searchsorted(held, value)


def _frequent(docs: DataFrame, width: int, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and in how many documents each is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [shingle_sets(data, offsets, width)[0] for _, data, offsets in text_chunks(batch.column(0))]
            value, n = recurring(seen)
            yield pa.RecordBatch.from_pydict({"shingle": value.view(np.int64), "n": n})

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counted.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    step = F.round(F.log("n") * 16).cast("int")  # a few hundred steps, however large the counts
    held, least = 0, 0
    for at, rows in sorted(counts.groupBy(step).agg(F.count("*")).collect(), reverse=True):
        held += rows
        if held > RANKED:
            least = at + 1
            break
    top = counts.where(step >= least).toArrow()  # RANKED pairs of numbers at most
    shingle, n = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(shingle)
    return shingle[order], n[order].astype(np.int32)


def least_need(n: int) -> int:
    """What a set of n shingles asks of a partner at the least, whatever it costs."""
    return min(MAX_NEED, n // 30 + 1)


def prefix(shingles: np.ndarray, n_docs: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """(first shingles in the common order, how many a partner must share)."""
    n = len(shingles)
    shared = -(-percent * n // 100)  # with any partner that is similar enough
    order = np.lexsort((shingles, n_docs))[:n - shared + min(MAX_NEED, shared)]
    others = np.cumsum(np.where(n_docs[order] > 0, n_docs[order] - 1, RARE_OTHERS))
    need = np.arange(min(least_need(n), shared), min(MAX_NEED, shared) + 1)
    upto = n - shared + need
    cost = upto + others[upto - 1] * (PAIR_COST + VERIFY_COST / need)
    best = int(np.argmin(cost))
    return shingles[order[:upto[best]]], int(need[best])


def _signatures(docs: DataFrame, width: int, percent: int, ranked: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: size and fingerprint of its set, prefix and need, and in
    how many documents its shingles are on average."""
    held = docs.sparkSession.sparkContext.broadcast(ranked)  # at most RANKED pairs of numbers

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_docs = held.value
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                value, at = shingle_sets(data, offsets, width)
                place = np.minimum(np.searchsorted(known, value), max(0, len(known) - 1))
                seen = np.where(known[place] == value, n_docs[place], 0) if len(known) else np.zeros(len(value), np.int64)
                first = [prefix(value[a:z], seen[a:z], percent) if z > a else (value[:0], 0) for a, z in zip(at, at[1:])]
                typical = [float(seen[a:z].mean()) if z > a else 0.0 for a, z in zip(at, at[1:])]
                upto = np.append(0, np.cumsum(value, dtype=np.uint64))
                mixed = np.append(0, np.cumsum(mix(value), dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(at) - 1), pa.array(np.diff(at), pa.int64()),
                    pa.array((upto[at[1:]] - upto[at[:-1]]).view(np.int64)), pa.array((mixed[at[1:]] - mixed[at[:-1]]).view(np.int64)),
                    pa.array([p.view(np.int64) for p, _ in first], pa.list_(pa.int64())), pa.array([n for _, n in first], pa.int32()), pa.array(typical, pa.float64())],
                    ["id", "n", "f1", "f2", "prefix", "need", "typical"])

    return docs.select("id", "text").mapInArrow(sign, "id long, n long, f1 long, f2 long, prefix array<long>, need int, typical double")


def _column_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The shingles of each text, sorted."""
    found = []
    for _, data, offsets in text_chunks(texts):
        value, at = shingle_sets(data, offsets, width)
        found += [value[a:z] for a, z in zip(at, at[1:])]
    return found


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of documents."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                value, at = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(at) - 1),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(value.view(np.int64)))], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(read, "id long, shingles array<long>")


def _link(n: Column, m: Column, apart: Column, percent: int) -> Column:
    """Whether sets of n and m shingles are similar enough, when ``apart`` shingles are in one of them only."""
    return (n + m - apart) * 100 >= (n + m + apart) * percent


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    two = one.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    n, m = F.size("x"), F.size("y")
    return two.where(_link(n, m, n + m - 2 * F.size(F.array_intersect("x", "y")), percent)).select("a", "b")


def _similar_by_model(pairs: DataFrame, differences: DataFrame, percent: int) -> DataFrame:
    """The same for pairs with one model: what two sets do not share is what
    their differences from it do not share."""
    one = pairs.join(differences.select(F.col("id").alias("a"), F.col("n").alias("n1"), F.col("apart").alias("x")), "a")
    two = one.join(differences.select(F.col("id").alias("b"), "n", F.col("apart").alias("y")), "b")
    apart = F.size("x") + F.size("y") - 2 * F.size(F.array_intersect("x", "y"))
    return two.where(_link(F.col("n1"), F.col("n"), apart, percent)).select("a", "b")


def _sizes_fit(n: Column, m: Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _models(shared: DataFrame) -> DataFrame:
    """(id, model) of every document."""
    typical = shared.groupBy("shingle").agg(F.max_by("id", F.struct("typical", "id")).alias("model"))
    met = shared.join(typical, "shingle").groupBy("id", "model").agg(F.count("*").alias("times"))
    return met.groupBy("id").agg(F.max_by("model", F.struct("times", "model")).alias("model"))


def _differences(models: DataFrame, sizes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, n, m, model, apart, near): each document's model and its size, the
    shingles that only one of both has, and whether they link. Without a similar
    one, a document is its own model.

    Texts are shorter than their sets, so texts meet their models' texts, and
    only those of documents that have another one as model.
    """
    others = models.where("id != model")
    chosen = others.select(F.col("model").alias("id")).distinct()
    texts = likely_among(docs, others, ["id"])
    of_models = likely_among(docs, chosen, ["id"]).select(F.col("id").alias("model"), F.col("text").alias("other"))
    both = others.join(texts, "id").join(of_models, "model").select("id", "model", "text", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), COMPARED):
                part = batch.slice(row, COMPARED)
                one, two = (_column_sets(part.column(c), width) for c in (2, 3))
                apart = [np.setxor1d(x, y, assume_unique=True) for x, y in zip(one, two)]
                similar = [2 * len(d) <= len(x) for d, x in zip(apart, one)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(x) for x in one], pa.int64()),
                    pa.array([len(y if s else x) for x, y, s in zip(one, two, similar)], pa.int64()),
                    pa.array([m if s else i for i, m, s in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), similar)], pa.int64()),
                    pa.array([d.view(np.int64) if s else d[:0].view(np.int64) for d, s in zip(apart, similar)], pa.list_(pa.int64()))],
                    ["id", "n", "m", "model", "apart"])

    compared = both.mapInArrow(compare, "id long, n long, m long, model long, apart array<long>")
    alone = models.where("id = model").join(sizes, "id").select("id", "n", F.col("n").alias("m"), "model", F.array().cast("array<long>").alias("apart"))
    return compared.union(alone).withColumn("near", _link(F.col("n"), F.col("m"), F.size("apart"), percent))


def _model_pairs(differences: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs with one model, but for those where both link to it.

    Let x not link to the model, and y differ from it in d shingles. If x and y
    link, more than (d + (m - n) * q) / 2 of the d are in the difference of x
    too, for sizes n of y and m of the model, and q = (100 - percent) / (100 +
    percent). So one of them is left when all but one of so many are taken away.
    """
    d = F.size("apart")
    common = F.floor((d * (100 + percent) + (F.col("m") - F.col("n")) * (100 - percent)) / (2 * (100 + percent))) + 1
    first = F.slice("apart", F.lit(1), F.greatest(F.lit(0), d - common + 1).cast("int"))
    far = differences.where("not near").select("model", F.col("id").alias("id1"), F.col("n").alias("n1"), F.explode("apart").alias("part"))
    rows = differences.select("model", "id", "n", "near", F.explode(first).alias("part"))
    met = far.join(rows, ["model", "part"]).where((F.col("near") | (F.col("id1") < F.col("id"))) & _sizes_fit(F.col("n1"), F.col("n"), percent))
    return met.select(F.col("id1").alias("a"), F.col("id").alias("b")).distinct()


def _all_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs with different labels. For each shingle, the rows
    outside of its largest label meet all others."""
    groups = shared.groupBy("shingle", "label").agg(F.count("*").alias("rows"))
    main = groups.groupBy("shingle").agg(F.max_by("label", F.struct("rows", "label")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    rows = shared.join(main.drop("groups"), "shingle")
    few = rows.where("label != main").select("shingle", *(F.col(c).alias(f"{c}1") for c in ("id", "n", "need", "label")))
    met = few.join(rows, "shingle").where((F.col("label1") != F.col("label")) & ((F.col("label") == F.col("main")) | (F.col("id1") < F.col("id")))
                                          & _sizes_fit(F.col("n1"), F.col("n"), percent))
    return (met.groupBy(F.least("id1", "id").alias("a"), F.greatest("id1", "id").alias("b"))
            .agg(F.count("*").alias("times"), F.first(F.least("need1", "need")).alias("least")).where("times >= least"))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
                work_path: str | None = None) -> DataFrame:
    """(id, n_shingles, component_id) of every document; a component is named
    by its smallest id."""
    spark = docs.sparkSession
    path = work_path or fresh_work_path(spark, "near-copies")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signs = kept(_signatures(docs, width, percent, _frequent(docs, width, f"{path}/frequent")), "signatures")
    with_words = signs.where("n > 0 and id is not null")
    equal = kept(with_words.groupBy("n", "f1", "f2").agg(F.min("id").alias("first"), F.min_by("need", "id").alias("need"),
                                                         F.first("typical").alias("typical")), "equal")
    firsts = equal.select(F.col("first").alias("id"))
    rows = likely_among(with_words, firsts, ["id"]).select(F.explode("prefix").alias("shingle"), "id")
    several = rows.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1").select("shingle")
    sizes = equal.select(F.col("first").alias("id"), "n", "need", "typical")
    shared = kept(rows.join(several, "shingle"), "held").join(sizes, "id")
    # a partner has nearly as many shingles, so it asks for nearly as much
    smallest = F.floor(F.ceil(F.col("n") * percent / 100) / 30).cast("int") + 1
    asks = F.least(F.first("need"), F.lit(MAX_NEED), F.first(smallest))
    enough = shared.groupBy("id").agg(F.count("*").alias("has"), asks.alias("asks")).where("has >= asks")
    shared = kept(shared.join(enough.select("id"), "id"), "shared")
    models = kept(_models(shared), "models")
    differences = kept(_differences(models, sizes.select("id", "n"), docs, width, percent), "differences")
    labelled = shared.join(differences.select("id", F.col("model").alias("label")), "id")
    of_model = kept(_model_pairs(differences, percent), "model-pairs")
    pairs = kept(_all_pairs(labelled, percent).select("a", "b"), "pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = kept(_sets(likely_among(docs, met, ["id"]), width), "sets")
    links = (differences.where("near and id != model").select(F.col("id").alias("a"), F.col("model").alias("b"))
             .union(_similar_by_model(of_model, differences, percent)).union(_similar(pairs, sets, percent)))
    groups = components(spark, links, f"{path}/groups")

    named = equal.select("n", "f1", "f2", "first").join(groups.withColumnRenamed("node", "first"), "first", "left")
    named = named.withColumn("component", F.coalesce("component", "first")).drop("first")
    return signs.select("id", "n", "f1", "f2").join(named, ["n", "f1", "f2"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(read_table(spark, root, "documents"), width=3, percent=90)
