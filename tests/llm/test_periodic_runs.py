"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from classpulse.llm.periodic_runs import find_runs, repeated_runs, run_summary


def plain(words: list, min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, period, length)"""
    out, n = [], len(words)
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(min_words, min_periods * q) and not any(
                    all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q)):
                out.append((i, q, length))
            i = j + 1
    return sorted(out)


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_random_words(letters):
    rng = random.Random(letters)
    for _ in range(300):
        words = [bytes([97 + rng.randrange(letters)]) for _ in range(rng.randrange(6, 50))]
        a, p = rng.randrange(len(words)), rng.randint(1, 5)
        words[a:] = [words[a + (i - a) % min(p, len(words) - a)] for i in range(a, len(words))]
        for least in ((6, 4), (3, 3)):
            assert [tuple(r) for r in find_runs(words, *least).tolist()] == plain(words, *least)


LONG = [f"w{i % 700}" for i in range(20_000)]
TEXTS = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "x a b a b a b a b y z z z z z z z",
         "to be or\tnot to be or\nnot to be or not to be or not to", "a\xa0a a\xa0a a\xa0a a\xa0a a\xa0a a\xa0a a a", "été " * 9 + "fin",
         " ".join(LONG), "the end " * 3 + "is near " * 4 + "near " * 6, "a b c a b c a b c", "a a a a a a"]


def test_documents(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choice(["to", "be", "or", "not"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in repeated_runs(docs).collect()}
    summary = {r.doc_id: r for r in run_summary(docs).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        runs = plain(words) if len(words) < 1000 else [(0, 700, 20_000)]
        assert [(r.start, r.period, r.length) for r in found[i].runs] == runs
        gone = {x for start, period, length in runs for x in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for x, w in enumerate(words) if x not in gone)
        best = min(runs, key=lambda r: (-r[2], r[0], r[1]), default=None)
        expected = (best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        assert tuple(summary[i])[1:7] == (len(runs), *expected, hashlib.sha256(lines.encode()).hexdigest())
        assert summary[i].collapsed_sha256 == hashlib.sha256(found[i].collapsed.encode()).hexdigest()


def test_no_documents(spark):
    assert run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
