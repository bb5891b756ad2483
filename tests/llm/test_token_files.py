"""Token-id files against direct encoding of every text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from classpulse.llm.token_files import document_token_files, read_token_files, write_token_files
from classpulse.session import fresh_work_path

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Invented texts around the places where a byte-level tokenizer cuts.
ODD = ["", None, " ", "a", "a  b\n\n c", "\n", "end.\nNext\n\n\nlast \n", "tab\t\tx \t y", "wide   x  y  　 z",
       "don't we'll I'M", "12 345,6 7", "ß ä ñ 漢字 😀 x", "<|endoftext|> and <|endoftext|>", "x" * 5000, "word " * 4000,
       " leading", "trailing ", "a\r\n b\r\nc", "\x1c x\x85 y", "same", "same"]
#: Invented texts that end in white space; the next text begins with a word or with more of it.
ENDINGS = [f"{word}{end}" for end in ("\n\n", "\n\n\n", "  ", "   ", " \n", "\n ", " \n\n", "\n\n  ", "\t\n", "\r\n\r\n", "\u3000\n\n")
           for word in ("end.", "", "\n\nend")]
#: Invented texts with the tokenizer's own marker between them.
MARKED = [f"end.{before}<|endoftext|>{after}next <|endof text|>" for before in ("", " ", "  ", "\n", "\n\n", " \n\n", "\n\n ", "\t ")
          for after in ("", " ", "  ", "\n\n", "\n \n", "<|endoftext|>", "\n\n<|endoftext|>\n\n")]


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    tokenizer, start, out = Tokenizer.from_file(FILE), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    return out


def test_odd_texts(spark):
    rows = [(i * 7 % 23, t) for i, t in enumerate(ODD)] + [(3, "again"), (None, "no id"), (-5, "below zero")]
    path = fresh_work_path(spark, "token-test")
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, start int, n_tokens int")
    write_token_files(docs.repartition(5), path, FILE)
    got = read_token_files(spark, path, FILE, with_ids=True).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == expected(rows)


@pytest.mark.parametrize("texts", [ENDINGS, MARKED])
def test_white_space_at_the_end_and_around_marks(spark, texts):
    rows = list(enumerate(texts))
    path = fresh_work_path(spark, "token-test")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), path, FILE)
    got = read_token_files(spark, path, FILE, with_ids=True).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == expected(rows)


def test_empty_table(spark):
    path = fresh_work_path(spark, "token-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert read_token_files(spark, path, FILE).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = {tuple(r) for r in document_token_files(spark, root).collect()}
    assert got == {r[:4] for r in expected(rows)}
