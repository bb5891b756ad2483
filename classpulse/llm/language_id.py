"""Language identification by unigram pieces over every segmentation.

A fixed public vocabulary of word pieces is shared by all languages; each
language has its own probabilities for them. A word's probability in a
language is the sum over all ways to cut it into pieces (forward algorithm),
so no single segmentation is trusted. A text's words count independently, and
the languages are weighed alike beforehand.

Piece probabilities are learnt from labelled texts by expectation maximisation
(expected piece counts over all segmentations), from at most MAX_DOCS texts per
language, those with the smallest hash of their id. Scoring covers whole texts;
each different word of a batch is worked out once.

Defined results: a text that is null or has no letter is ``und`` with score 0;
a language is learnt only if it has a text with letters; with no labelled texts
at all every text is ``und``; equally likely languages: the first in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.llm.words import LETTERS, LOWER, Stretches, byte_hashes, text_chunks, word_spans
from classpulse.sources.tables import read_table

MAX_DOCS = 400
CHUNK_BYTES = 4 << 20
ROUNDS = 4
#: Added to every expected count, so that no piece is impossible in a language.
SMOOTH = 0.05
#: Pieces and words up to these many bytes; a longer word is cut into such parts.
PIECE_BYTES, WORD_BYTES = 12, 24
UNKNOWN = "und"
_TABLE_BITS = 20


class Pieces(NamedTuple):
    """Hash table of a vocabulary: slots hold piece numbers, or -1."""
    hashes: np.ndarray
    first: np.ndarray
    second: np.ndarray

    def find(self, h: np.ndarray) -> np.ndarray:
        """Piece number of every hash, -1 where there is none."""
        at = self.first[(h >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
        miss = self.hashes[at] != h
        other = self.second[(h[miss] & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)]
        at[miss] = np.where(self.hashes[other] == h[miss], other, -1)
        return at


def hashed(words: list[bytes]) -> np.ndarray:
    """Hashes of byte strings, as the same bytes have inside a text."""
    ends = np.cumsum([len(w) for w in words])
    return byte_hashes(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)


def load_pieces(model_file: str) -> list[bytes]:
    """Lower-case letter pieces of a sentencepiece vocabulary, and all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {model.id_to_piece(i).replace("▁", "") for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    raw = {x.encode() for x in found if x.isalpha() and x == x.lower()}
    return sorted({x for x in raw if len(x) <= PIECE_BYTES} | {bytes([b]) for b in range(256) if LETTERS[b]})


def piece_table(pieces: list[bytes]) -> Pieces:
    h = hashed(pieces)
    first, second = np.full(1 << _TABLE_BITS, -1, np.int32), np.full(1 << _TABLE_BITS, -1, np.int32)
    top = (h >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    first[top] = np.arange(len(h))
    rest = np.flatnonzero(first[top] != np.arange(len(h)))
    second[(h[rest] & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)] = rest
    return Pieces(np.append(h, np.uint64(0)), first, second)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number of each word, number of its different word, starts and ends
    of the different words); long words count as several."""
    starts, ends, text = word_spans(data, offsets, LETTERS)
    parts = np.maximum(1, -(-(ends - starts) // WORD_BYTES))
    if (parts > 1).any():
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, stop, text = np.repeat(starts, parts) + nth * WORD_BYTES, np.repeat(ends, parts), np.repeat(text, parts)
        ends = np.minimum(starts + WORD_BYTES, stop)
    codes, kinds = pd.factorize(byte_hashes(data, starts, ends))
    first = np.empty(len(kinds), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return text, codes, starts[first], ends[first]


def lattice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> Iterator[tuple[np.ndarray, list]]:
    """Words by length: (their numbers, [(from, to, words with a piece there, the piece)])."""
    size, parts = ends - starts, Stretches(data)
    for n in np.unique(size):
        words = np.flatnonzero(size == n)
        cuts = []
        at = starts[words]
        for i in range(n):
            for j in range(i + 1, min(n, i + PIECE_BYTES) + 1):
                found = pieces.find(parts.hashes(at + i, at + j))
                has = np.flatnonzero(found >= 0)
                if len(has):
                    cuts.append((i, j, has, found[has]))
        yield words, cuts


def word_log_probs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces, probs: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, over all segmentations."""
    out = np.zeros((len(starts), probs.shape[1]))
    for words, cuts in lattice(data, starts, ends, pieces):
        forward = np.zeros((int(ends[words[0]] - starts[words[0]]) + 1, len(words), probs.shape[1]))
        forward[0] = 1
        for i, j, has, piece in cuts:
            forward[j, has] += forward[i, has] * probs[piece]
        out[words] = np.log(forward[-1])
    return out


def expected_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, times: np.ndarray, pieces: Pieces,
                    probs: np.ndarray) -> np.ndarray:
    """How often each piece is used in each language, given word counts."""
    out = np.zeros_like(probs)
    for words, cuts in lattice(data, starts, ends, pieces):
        shape = (int(ends[words[0]] - starts[words[0]]) + 1, len(words), probs.shape[1])
        forward, backward = np.zeros(shape), np.zeros(shape)
        forward[0], backward[-1] = 1, 1
        for i, j, has, piece in cuts:
            forward[j, has] += forward[i, has] * probs[piece]
        for i, j, has, piece in reversed(cuts):
            backward[i, has] += backward[j, has] * probs[piece]
        weight = times[words] / forward[-1]
        for i, j, has, piece in cuts:
            np.add.at(out, piece, forward[i, has] * probs[piece] * backward[j, has] * weight[has])
    return out


def learn(counts: pa.Table, pieces: list[bytes], languages: list[str]) -> np.ndarray:
    """Piece probabilities per language from (lang, word, n) rows."""
    codes, words = pd.factorize(np.array(counts["word"].to_pylist(), object))
    times = np.zeros((len(words), len(languages)))
    lang = pd.Index(languages).get_indexer(counts["lang"].to_pylist())
    np.add.at(times, (codes, lang), counts["n"].to_numpy())
    ends = np.cumsum([len(w) for w in words])
    data, starts = np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1])
    table, probs = piece_table(pieces), np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(ROUNDS):
        used = expected_counts(data, starts, ends, times, table, probs) + SMOOTH
        probs = used / used.sum(0)
    return probs


def train(docs: DataFrame, pieces: list[bytes], text_column: str = "text", lang_column: str = "lang",
          id_column: str = "doc_id", max_docs: int = MAX_DOCS) -> tuple[list[str], np.ndarray]:
    """(languages, piece probabilities) from at most max_docs texts of each language.

    The driver gets the sample's different words with their counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                lang = batch.column(1).slice(row, len(offsets) - 1).to_pandas()
                text, codes, starts, ends = words_of(LOWER[data], offsets)
                seen = pd.DataFrame({"lang": lang.to_numpy()[text], "word": codes}).value_counts().reset_index(name="n")
                raw = LOWER[data].tobytes()
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(seen["lang"], pa.string()), "n": pa.array(seen["n"], pa.int64()),
                    "word": pa.array([raw[starts[w]:ends[w]] for w in seen["word"]], pa.binary())})

    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("h", "id")
    sample = (known.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.xxhash64(id_column).alias("h"))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= max_docs).select("id", "lang"))
    texts = known.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    # the sample holds max_docs ids per language at most
    rows = texts.join(F.broadcast(sample), ["id", "lang"]).select("text", "lang").mapInArrow(count, "lang string, n long, word binary")
    counts = rows.groupBy("lang", "word").agg(F.sum("n").alias("n")).orderBy("lang", "word").toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    return languages, learn(counts, pieces, languages) if languages else np.zeros((len(pieces), 0))


def predict(docs: DataFrame, pieces: list[bytes], languages: list[str], probs: np.ndarray, text_column: str = "text") -> DataFrame:
    """Add lang_pred and score (the winner's share of probability) to documents;
    columns of these names are replaced."""
    keep = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    at = keep.index(next(c for c in keep if c.lower() == text_column.lower()))
    held = docs.sparkSession.sparkContext.broadcast((pieces, np.asarray(probs)))  # fixed by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(held.value[0])
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(at), CHUNK_BYTES):
                data, n = LOWER[data], len(offsets) - 1
                text, codes, starts, ends = words_of(data, offsets)
                logs = word_log_probs(data, starts, ends, table, held.value[1])
                total = np.stack([np.bincount(text, logs[codes, k], n) for k in range(len(languages))], 1)
                best = total.argmax(1)
                share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [c.slice(row, n) for c in batch.columns]
                    + [pa.array([languages[k] for k in best], pa.string()), pa.array(share, pa.float64())], names)

    names = [*keep, "lang_pred", "score"]
    rows = docs.select(*(F.col(f"`{c}`") for c in keep))
    if not languages:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    has_letter = F.coalesce(F.col(f"`{text_column}`").rlike(r"\p{L}"), F.lit(False))
    return rows.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(has_letter, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict every document's language; one third of the ids is held out from
    learning. tokenizer_dir defaults to the environment variable TOKENIZER_DIR."""
    pieces = load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, root, "documents")
    languages, probs = train(docs.where(~held_out), pieces)
    found = predict(docs.select("doc_id", "text"), pieces, languages, probs)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
