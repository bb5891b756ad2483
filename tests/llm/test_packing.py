"""Packing: nothing lost, nothing overlapping, little padding."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from classpulse.llm.packing import CAPACITIES, best_fit, document_packing, pack, pack_texts, pieces
from classpulse.llm.token_files import tokenizer_path


def check(sequence, position, capacity, lengths) -> float:
    """Every sequence is filled without gaps up to its contents; returns the fill."""
    padded = 0
    for s in np.unique(sequence):
        mine = np.flatnonzero(sequence == s)
        order = mine[np.lexsort((lengths[mine], position[mine]))]
        upto = np.cumsum(lengths[order])
        assert (position[order] == upto - lengths[order]).all()
        assert len(set(capacity[mine])) == 1
        assert capacity[mine[0]] == min(c for c in CAPACITIES if c >= upto[-1])
        padded += capacity[mine[0]]
    return lengths.sum() / max(1, padded)


def test_fill():
    lengths = np.random.default_rng(5).geometric(1 / 400, 5000).clip(0, max(CAPACITIES))
    assert check(*best_fit(lengths), lengths) > 0.98
    for few in ([], [0], [4096, 4096], [1, 0, 513], [600, 500, 30]):
        check(*best_fit(np.array(few, np.int64)), np.array(few, np.int64))


def test_pieces_join_to_the_text(spark):
    texts = {1: "one  two\nthree ", 2: None, 3: "", 4: " lead " + "w\t" * 10001, 5: "x" * 100000, 6: "\n \n",
             7: "漢字かな交じり文😀" * 3000, 8: "end.\n\nNext  one\n \n" * 3000, 9: "\n" * 200001, 10: "some words\n\n\n" * 5000,
             11: "end.\n\n<|endoftext|>  next " * 2000}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()] + [(1, texts[1], 7)], "doc_id long, text string, sequence int")
    rows = pack(pieces(docs, 4096, tokenizer_path()), shard_rows=3).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for i, text in texts.items():
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        if i == 1:
            assert len(mine) == 2 and all(r.text == text for r in mine)
        else:
            assert (None if text is None else text) == (None if mine[0].text is None else "".join(r.text for r in mine))
            assert [r.piece for r in mine] == [*range(len(mine))]
        for r in mine:
            assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) <= 4096
    got = [np.array([r[c] for r in rows]) for c in ("sequence", "position", "capacity", "n_tokens")]
    check(*got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = document_packing(spark, root).toPandas()
    assert set(got.doc_id) == {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert check(*(got[c].to_numpy() for c in ("sequence", "position", "capacity", "n_tokens"))) > 0.97


def test_one_python_process_per_task_cuts_and_packs(spark):
    docs = spark.createDataFrame([(i, "some words " * i, "x") for i in range(900)], "doc_id long, text string, position string").coalesce(1)
    packed = pack_texts(docs, tokenizer_path())
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    apart = pack(pieces(docs, max(CAPACITIES), tokenizer_path()))
    assert packed.columns == apart.columns and sorted(map(str, packed.collect())) == sorted(map(str, apart.collect()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(pieces(docs, 512, tokenizer_path())).count() == 0
