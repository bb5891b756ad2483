"""The audit of the filter orders against applying every order to every document."""

from __future__ import annotations

import os
import re
from itertools import permutations

from classpulse.llm.filter_audit import audit_filters, filter_audit


def failed(docs: list[tuple]) -> list[tuple[str, set[str]]]:
    first: dict[str, int] = {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    out = []
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": first[text] < doc}
        out.append((lang or "", {f for f, bad in fails.items() if bad}))
    return out


def plain(docs: list[tuple], labels: list[tuple]) -> dict:
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    out, total = {}, {}
    rows = [(part, fails, d[0] in good, d[0] in toxic) for (part, fails), d in zip(failed(docs), docs)]
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            alive = mine
            for step, f in enumerate(order, 1):
                gone, kept = [r for r in alive if f in r[1]], [r for r in alive if f not in r[1]]
                out[part, order, step] = (len(kept), len(gone), sum(f in r[1] for r in mine) - len(gone), sum(r[1] == {f} for r in mine),
                                          sum(r[2] for r in gone), sum(r[3] for r in gone))
                total[part, f] = total.get((part, f), 0) + len(gone)
                alive = kept
    return {(part, order, step): (*counts, total[part, order[step - 1]]) for (part, order, step), counts in out.items()}


def rows_of(df) -> dict:
    rows = df.collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


PROSE = " ".join(f"word{i}" for i in range(150))
DOCS = [(1, PROSE, "en"), (2, PROSE, "en"), (3, PROSE, "de"), (4, None, None), (5, "", "de"), (6, "a b", ""), (7, PROSE.upper(), "en"),
        (8, PROSE + " #", "en"), (9, "same " * 200, "en"), (10, "LOUD $ " * 40, "en"), (11, "LOUD $ " * 40, "en"),
        (12, PROSE.replace(" ", "\n"), "en"), (13, "\xa0" + PROSE.replace(" ", "\xa0 "), "de"), (14, "ÉTÉ " * 99, "fr"),
        (15, " ".join(f"w{i % 80}" for i in range(100)), "fr"), (16, " ".join(f"w{i % 79}" for i in range(100)), "fr"),
        (17, "word " * 100_000, "fr")]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (4, 0, 0), (9, 1, None), (10, 0, 1), (10, 0, 1), (99, 1, 1), (None, 1, 1)]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(d, t, g, 5) for d, t, g in DOCS], "doc_id long, text string, lang string, quality int").repartition(3)
    labels = spark.createDataFrame([(*r, "x") for r in LABELS], "doc_id long, quality int, toxic int, lang string")
    assert rows_of(audit_filters(docs, labels)) == plain(DOCS, LABELS)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert rows_of(audit_filters(docs, labels.limit(0))) == plain(DOCS, [])


def test_whole_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{root}/labels.parquet").collect()]
    assert rows_of(filter_audit(spark, root)) == plain(docs, labels)
