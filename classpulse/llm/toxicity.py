"""Toxic documents and the sentences that make them so.

Multiple-instance learning: only documents are labelled, but sentences are
scored. A sentence's score is a logistic function of the words in it; a
document is toxic unless all of its sentences are clean (noisy-or), so its
score is one minus the product of (1 - sentence score). A small chance beside
them, the leak, stands for labels that no sentence explains. The weights are
fitted to the document labels through that product, which moves the blame to
the sentences that explain them.

Words are runs of letters, lower-cased, and count once per sentence, and equal
sentences count once per text; sentences end at ``.``, ``!``, ``?``, a line break or with the text. A word's weight lies
in one of 2^BITS slots. The fit uses at most MAX_DOCS labelled documents, those
with the smallest hash of their id; scoring covers every text whole.

Defined results: a text without words (null or empty) has no sentence and
scores the leak alone; rows without a label or a text do not teach;
repeated rows get equal scores; with no labelled rows at all, all score about 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.llm.words import LETTERS, mix, text_chunks, text_words, word_spans
from classpulse.sources.tables import read_table

BITS = 20
MAX_DOCS = 8_000
ROUNDS, RATE, PENALTY = 150, 0.5, 0.25
#: Words of fewer texts in the sample carry no weight.
MIN_DOCS = 3
SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[[ord(x) for x in ".!?\n"]] = True


class Sentences(NamedTuple):
    """Words of the sentences of some texts, each word once per sentence."""
    slots: np.ndarray  # weight slot of each word
    starts: np.ndarray  # first word of each sentence
    text: np.ndarray  # text number of each sentence
    spans: np.ndarray  # first and last byte of each sentence's words


def sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Split texts into sentences and hash their words."""
    starts, ends, text = word_spans(data, offsets, LETTERS)
    hashes, _ = text_words(data, offsets, LETTERS)
    stops = np.append(0, np.cumsum(SENTENCE_END[data]))[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(text) > 0) | (np.diff(stops) > 0)
    number = np.cumsum(new) - 1
    order = np.lexsort((hashes, number))
    once = np.ones(len(order), bool)
    once[1:] = (np.diff(number[order]) > 0) | (np.diff(hashes[order].view(np.int64)) != 0)
    kept, first = order[once], np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    if not len(first):
        return Sentences(np.zeros(0, np.int64), np.zeros(0, np.int64), text[first], np.zeros((0, 2), np.int64))
    # a sentence that a text repeats says nothing new
    begins = np.searchsorted(number[kept], np.arange(len(first)))
    same = np.add.reduceat(mix(hashes[kept]), begins)
    order = np.lexsort((same, text[first]))
    stays = np.ones(len(first), bool)
    stays[order[1:]] = (np.diff(text[first][order]) > 0) | (np.diff(same[order].view(np.int64)) != 0)
    words = np.repeat(stays, np.diff(np.append(begins, len(kept))))
    size = np.diff(np.append(begins, len(kept)))[stays]
    return Sentences((hashes[kept[words]] >> np.uint64(64 - BITS)).astype(np.int64), np.cumsum(size) - size,
                     text[first][stays], np.stack([starts[first], ends[last]], 1)[stays])


def logistic(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sentence_scores(weights: np.ndarray, s: Sentences) -> np.ndarray:
    """The chance of each sentence to be toxic; weights end with bias and leak."""
    if not len(s.starts):
        return np.zeros(0)
    return logistic(weights[-2] + np.add.reduceat(weights[s.slots].astype(float), s.starts))


def noisy_or(scores: np.ndarray, text: np.ndarray, n_texts: int, leak: float) -> np.ndarray:
    """The chance that any sentence of a text, or something outside of them, is toxic."""
    return 1 - (1 - leak) * np.exp(np.bincount(text, np.log1p(-np.minimum(scores, 1 - 1e-12)), n_texts))


def fit(slots: np.ndarray, starts: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights that explain the labels of the texts.

    Words start from how much more often they occur in toxic texts; gradient
    steps, with a size of their own for each weight, then settle which
    sentences explain the labels. A penalty keeps the weight of most words 0.
    """
    n = len(labels)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(slots))))
    held = np.unique(slots.astype(np.int64) * n + text[owner])  # (word, text) pairs
    docs = np.bincount(held // n, minlength=1 << BITS)
    frequent = docs[slots] >= MIN_DOCS
    used, where = np.unique(slots[frequent], return_inverse=True)
    owner = owner[frequent]
    toxic = np.bincount(held[labels[held % n] == 1] // n, minlength=1 << BITS)[used] + 0.5
    clean = docs[used] - toxic + 1
    odds = np.log(toxic / (labels.sum() + 1)) - np.log(clean / (n - labels.sum() + 1))
    w = np.maximum(0, odds - 2 * np.sqrt(1 / toxic + 1 / clean))
    w[w > 0] += 3  # a sentence needs one such word to stand out from the low bias
    bias, leak = -10.0, -5.0
    seen, seen_bias, seen_leak = np.full(len(used), 1e-6), 1.0, 1e-6
    for _ in range(ROUNDS):
        p, rest = logistic(bias + np.bincount(owner, w[where], len(starts))), logistic(leak)
        doc = np.clip(noisy_or(p, text, n, rest), 1e-9, 1 - 1e-9)
        # how the log-likelihood moves with the log-odds of one cause of a text
        blame = np.where(labels == 1, (1 - doc) / doc, -1.0)
        pull = p * blame[text]
        grad, grad_bias, grad_leak = np.bincount(where, pull[owner], len(used)), pull.sum(), (rest * blame).sum()
        seen, seen_bias, seen_leak = seen + grad**2, seen_bias + grad_bias**2, seen_leak + grad_leak**2
        step = RATE / np.sqrt(seen)
        w = w + step * grad
        w = np.sign(w) * np.maximum(np.abs(w) - step * PENALTY, 0)
        bias += RATE * grad_bias / np.sqrt(seen_bias)
        leak += RATE * grad_leak / np.sqrt(seen_leak)
    weights = np.zeros((1 << BITS) + 2, np.float32)
    weights[used], weights[-2:] = w, (bias, leak)
    return weights


def train(docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "toxic",
          id_column: str = "doc_id", max_docs: int = MAX_DOCS) -> np.ndarray:
    """Fit the weights to the texts of at most max_docs labelled documents.

    The sample is drawn from the labels alone, so only its texts are read into
    the fit. Their words are hashed on the executors; the driver gets 4 bytes
    per word of the bounded sample.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                s, n = sentences(data, offsets), len(offsets) - 1
                ends = np.append(s.starts[1:], len(s.slots))[:len(s.starts)]
                by = np.searchsorted(s.text, np.arange(n + 1))
                at = np.append(s.starts, len(s.slots))[by]
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column(1).slice(row, n),
                    "slots": [s.slots[at[i]:at[i + 1]].astype("<i4").tobytes() for i in range(n)],
                    "ends": [(ends[by[i]:by[i + 1]] - at[i]).astype("<i4").tobytes() for i in range(n)]})

    sample = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_docs))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    # the sample holds max_docs pairs of numbers at most
    rows = texts.join(F.broadcast(sample), "id").select("text", "label").mapInArrow(read, "label int, slots binary, ends binary").toArrow()
    slots = [np.frombuffer(x.as_py(), "<i4") for x in rows["slots"]]
    ends = [np.frombuffer(x.as_py(), "<i4") for x in rows["ends"]]
    if not sum(map(len, slots)):
        return np.append(np.zeros(1 << BITS, np.float32), np.float32([-30, -30]))
    base = np.append(0, np.cumsum([len(x) for x in slots]))
    starts = np.concatenate([np.append(0, e[:-1])[:len(e)] + b for e, b in zip(ends, base)])
    text = np.repeat(np.arange(len(ends)), [len(e) for e in ends])
    return fit(np.concatenate(slots), starts.astype(np.int64), text, rows["label"].to_numpy().astype(float))


def score(docs: DataFrame, weights: np.ndarray, text_column: str = "text", score_column: str = "toxicity",
          worst_column: str | None = None) -> DataFrame:
    """Add each document's score and, if asked for, its most toxic sentence.

    The result columns replace columns of the same name.
    """
    held = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB, whatever the data
    keep = [c for c in docs.columns if c.lower() not in (score_column.lower(), (worst_column or score_column).lower())]
    at = keep.index(next(c for c in keep if c.lower() == text_column.lower()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(at)):
                s, n = sentences(data, offsets), len(offsets) - 1
                p = sentence_scores(held.value, s)
                columns = [c.slice(row, n) for c in batch.columns] + [pa.array(noisy_or(p, s.text, n, logistic(held.value[-1])), pa.float64())]
                if worst_column:
                    order = np.lexsort((-np.arange(len(p)), p, s.text))
                    top = {int(s.text[i]): bytes(data[s.spans[i, 0]:s.spans[i, 1]]).decode() for i in order}
                    columns.append(pa.array([top.get(i) for i in range(n)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [*keep, score_column] + [worst_column] * bool(worst_column)
    rows = docs.select(*(F.col(f"`{c}`") for c in keep))
    added = [T.StructField(score_column, T.DoubleType())]
    if worst_column:
        added.append(T.StructField(worst_column, T.StringType()))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
