"""Benchmark passages in documents against a search for every window in turn."""

from __future__ import annotations

import hashlib
import os
import re

from classpulse.llm import decontamination
from classpulse.llm.decontamination import contaminated_passages, document_contamination, find_benchmark


def words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def plain(docs: list[tuple], items: list[tuple]) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (held := windows.get(tuple(w[i:i + size]))):
                    hit |= set(range(i, i + size))
                    found |= held
        out[doc] = len(w), len(hit), sorted(found)
    return out


PASSAGE = "The quick Brown fox, jumps over the lazy dog near 12 été rivers"
ITEMS = [(1, PASSAGE), (2, "short one"), (3, None), (4, " ,. "), (10, "The quick brown fox jumps over the lazy dog near nothing"),
         (2, "short one"), (2, "other text"), (5, "a a a a a a a a a a a a")]
DOCS = [(1, "x " + PASSAGE.replace(" ", "\n") + " y"), (2, None), (3, ""), (4, "A short-ONE."), (5, "short\xa0one"), (6, "a " * 30000),
        (7, "quick brown fox jumps over the lazy dog near"), (8, "other text short one"), (9, "-- 😀 " + PASSAGE.upper().replace("ÉTÉ", "été") + "!"),
        (10, "The quick Brown fox, jumps over the lazy dog near 12 ÉTÉ rivers")]


def tables(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, item string").repartition(3)
    return docs, spark.createDataFrame([(i, t, 1) for i, t in ITEMS], "item_id long, text string, doc_id int")


def test_odd_texts_in_one_and_several_blocks(spark, monkeypatch):
    docs, items = tables(spark)
    expected = plain(DOCS, ITEMS)
    for size in (100_000, 3):
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", size)
        monkeypatch.setattr(decontamination, "PART_WINDOWS", size)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_benchmark(docs, items).collect()}
        assert got == expected


def test_passages_lie_in_the_original_text(spark):
    docs, items = tables(spark)
    got = {(r.doc_id, r.passage) for r in contaminated_passages(docs, items).collect()}
    assert (1, PASSAGE.replace(" ", "\n")) in got and (4, "short-ONE") in got and (5, "short\xa0one") not in got
    texts = dict(DOCS)
    assert all(texts[r.doc_id][r.start:r.end] == r.passage for r in contaminated_passages(docs, items).collect())


def test_no_documents_or_items(spark):
    docs, items = tables(spark)
    assert find_benchmark(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_benchmark(docs, items.limit(0)).collect()} == {0}


def test_benchmark(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    expected = plain([(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()],
                     [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()])
    got = document_contamination(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == {
        i: (n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0)
        for i, (n, hit, items) in expected.items()}
    assert any(r.contaminated for r in got)
