"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from classpulse.llm.near_copies import document_copies, near_copies, recurring


def shingles(text: str | None, width: int) -> frozenset:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if 0 < len(words) < width:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, width) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    having: dict[tuple, list[int]] = {}
    for i in sorted(sets):
        met: dict[int, int] = {}
        for s in sets[i]:
            for j in having.setdefault(s, []):
                met[j] = met.get(j, 0) + 1
            having[s].append(i)
        for j, both in met.items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: (len(sets[i]), top(i)) for i in texts}


def found(rows) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_invented_copies(spark, width, percent):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(3000)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "one two", 6: "two one", 7: "a b c", 8: "A  b\tc", 9: "É x y", 10: "é x y"}
    for group, size in enumerate([60, 12, 5, 2, 2, 2]):
        base = list(rng.choice(words, rng.integers(8, 260)))
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.integers(0, 1 + len(base) // 40)):
                copy[rng.integers(len(copy))] = str(rng.choice(words))
            texts[len(texts) + 20 * group] = " ".join(copy)
    texts[5000] = " ".join(rng.choice(words, 30000))
    texts[5001] = texts[5000] + " more"
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    assert found(near_copies(docs.repartition(4), width, percent)) == groups(texts, width, percent)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_copies_at_the_edge_of_similarity(spark, width, percent):
    """Invented copies of one text: many differ just too much, some share changes."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(150)]
    changes = [(int(rng.integers(150)), f"x{i}") for i in range(40)]
    texts = {}
    for i in range(500):
        copy = list(base)
        for _ in range(rng.integers(1, 6)):
            at, word = changes[rng.integers(40)] if rng.random() < 0.6 else (rng.integers(150), f"y{i}")
            copy[at] = word
        texts[i] = " ".join(copy[:len(copy) - rng.integers(0, 4)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = groups(texts, width, percent)
    assert len({g for _, g in expected.values()}) > 5
    assert found(near_copies(docs, width, percent)) == expected


def test_sets_are_written_only_for_pairs_without_a_common_model(spark, tmp_path):
    """Made-up pairs of near copies: each meets its model as text, so no shingle sets are kept."""
    texts = {}
    for i in range(0, 200, 2):
        texts[i] = " ".join(f"w{i}x{k}" for k in range(100))
        texts[i + 1] = texts[i] + " more"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(near_copies(docs, 3, 90, work_path=f"{tmp_path}/work")) == groups(texts, 3, 90)
    assert spark.read.parquet(f"{tmp_path}/work/sets").count() == 0


def test_recurring_shingles_are_counted_without_copies():
    """The sets are released one by one while they are counted."""
    sets = [np.array(x, np.uint64) for x in ([1, 2, 3], [], [2, 3, 9], [3, 4])]
    value, n = recurring(sets)
    assert value.tolist() == [2, 3] and n.tolist() == [2, 3] and not sets
    assert [len(x) for x in recurring([])] == [0, 0]


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert found(document_copies(spark, root)) == groups(texts, 3, 90)


def test_odd_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert document_copies(spark, root).count() == docs.count()
