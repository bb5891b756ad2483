"""Personal data against a plain Python search of the same texts."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from classpulse.llm.personal_data import document_personal_data, find_personal_data, mask

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(out)]


#: Invented values, none of a real person; the card numbers are the usual test numbers.
ODD = ["", "no data at all", "a@b.c_d@e.f x@@y.z .@a.b a@b a@b.-", "é😀 mail a.b+c%d@ex-1.org, and 1.2.3.4.5.6.7.8 999.1.1.1 0001.0255.3.4",
       "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 5", "+1 (555) 010-0000 +1 2 +49.30.1234567. +1+1+44 20 7946 0000 9",
       "7" * 30000, "9 " * 20000, "a" * 60000 + "@", "1." * 20000, "+1" * 3000, "x@y.z" * 500, "4111111111111111\n4111111111111111"]


def test_odd_texts(spark):
    rows = [(i, t, "other") for i, t in enumerate([*ODD, *ODD[:3], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    for r in find_personal_data(docs).collect():
        got = [(s.start, s.end, s.kind) for s in r.spans if s.kind in PLAIN]
        assert got == plain_spans(r.text or ""), r.text and r.text[:80]


def test_added_kinds_need_their_checks_and_words(spark):
    texts = ["pay to DE89 3704 0044 0532 0130 00 now", "pay to DE88 3704 0044 0532 0130 00 now",
             'token = "2e78d4bdec68f18b395a94d7e68821fb27738004"', "commit 2e78d4bdec68f18b395a94d7e68821fb27738004"]
    docs = find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: r for r in docs.select("*", mask(docs.text, docs.spans).alias("masked")).collect()}
    assert [[s.kind for s in got[i].spans if s.kind != "card"] for i in range(4)] == [["iban"], [], ["secret"], []]
    assert got[0].masked == "pay to [IBAN] now"
    assert got[2].masked == 'token = "[SECRET]"'
    assert got[3].masked == texts[3]


def test_long_and_dotted_secrets_are_masked_whole(spark):
    # Keys and tokens are made up for the test.
    header, payload, signature = "eyJhbGciOiJIUzI1NiJ9", "eyJzdWIiOiIxMjM0In0" * 20, "c2lnbmF0dXJl_-0" * 3
    texts = [f"api_key: {'k3Y' * 80} end", f"api_key: {'k3Y' * 20000}", f"token: {header}.{payload}.{signature}. Next",
             f"commit {'k3Y' * 80}", "token " + "a1" * 10 + (".b2" * 20000) + "=c", "token " + ("a1" * 10 + ".") * 5000 + "==="]
    docs = find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: r.masked for r in docs.select("doc_id", mask(docs.text, docs.spans).alias("masked")).collect()}
    assert [got[i] for i in range(4)] == ["api_key: [SECRET] end", "api_key: [SECRET]", "token: [SECRET]. Next", texts[3]]
    assert got[4] == "token [SECRET].b2=c" and got[5] == "token [SECRET].==="


def test_mask_covers_overlaps_and_keeps_nulls(spark):
    rows = [(1, "é a@b.example x 10.0.0.1!"), (2, None), (3, "")]
    docs = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.masked for r in docs.select("doc_id", mask(docs.text, docs.spans).alias("masked")).collect()}
    assert got == {1: "é [EMAIL] x [IP]!", 2: None, 3: ""}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {}
    for r in spark.read.parquet(f"{root}/documents.parquet").collect():
        texts.setdefault(r.doc_id, []).append(r.text or "")
    seen = 0
    for r in document_personal_data(spark, root).collect():
        fits = []
        for text in texts[r.doc_id]:
            spans = plain_spans(text)
            sha = hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, e, k in spans).encode()).hexdigest()
            fits.append((sha, *(sum(k == kind for *_, k in spans) for kind in PLAIN)))
        assert (r.base_sha256, r.n_email, r.n_ip, r.n_card, r.n_phone) in fits
        seen += 1
    assert seen == sum(map(len, texts.values()))
