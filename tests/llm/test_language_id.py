"""Language identification: the forward sum by hand, odd texts, held-out labels."""

from __future__ import annotations

import os

import numpy as np
import pytest

from classpulse.llm.language_id import (document_languages, expected_counts, load_pieces, piece_table, predict, train,
                                        word_log_probs)


def by_hand(word: bytes, probs: dict[bytes, float]) -> tuple[float, dict[bytes, float]]:
    """(probability, expected piece counts) over all segmentations of a word."""
    def cuts(rest: bytes):
        if not rest:
            yield []
        for j in range(1, len(rest) + 1):
            if rest[:j] in probs:
                yield from ([rest[:j], *more] for more in cuts(rest[j:]))

    total, used = 0.0, dict.fromkeys(probs, 0.0)
    for way in cuts(word):
        p = float(np.prod([probs[x] for x in way]))
        total += p
        for x in way:
            used[x] += p
    return total, {k: v / total for k, v in used.items()}


def test_sums_over_segmentations():
    pieces = sorted([b"a", b"b", b"n", b"an", b"ana", b"ba", b"na", b"banana"])
    table, rng = piece_table(pieces), np.random.default_rng(3)
    probs = rng.dirichlet(np.ones(len(pieces)), 2).T
    words = [b"banana", b"nab", b"a", b"aaaa"]
    ends = np.cumsum([len(w) for w in words])
    data, starts = np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1])
    logs = word_log_probs(data, starts, ends, table, probs)
    used = expected_counts(data, starts, ends, np.full((4, 2), 3.0), table, probs)
    for k in range(2):
        hand = [by_hand(w, dict(zip(pieces, probs[:, k]))) for w in words]
        assert np.allclose(np.exp(logs[:, k]), [h[0] for h in hand])
        assert np.allclose(used[:, k], [3 * sum(h[1][p] for h in hand) for p in pieces])


def test_odd_texts(spark):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    learn = [(1, "the cat sat on the mat with the hat", "en"), (2, "der Hund und die Katze sind nicht hier", "de"),
             (3, None, "fr"), (4, "12", "es"), (5, "words", None)]
    languages, probs = train(spark.createDataFrame(learn, "doc_id long, text string, lang string"), pieces)
    assert languages == ["de", "en"]
    odd = [(1, None), (2, ""), (3, "123 --"), (4, "the cat and the hat"), (5, "und die Katze"), (6, "the " * 50000),
           (7, "x" * 100000), (8, "漢字 ñ")]
    docs = spark.createDataFrame([(i, t, 1.0, "kept") for i, t in odd], "doc_id long, text string, score double, lang string")
    got = {r.doc_id: r for r in predict(docs, pieces, languages, probs).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 and r.lang == "kept" for r in got.values()) and len(got) == 8


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    languages, probs = train(none, [b"a"])
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert predict(docs, [b"a"], languages, probs).first().lang_pred == "und"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_texts(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    got = document_languages(spark, root).where("held_out and lang_pred != 'und'").join(docs.where("lang is not null"), "doc_id")
    rows = got.select("lang", "lang_pred").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
