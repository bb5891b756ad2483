"""Column functions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from classpulse.functions.dates import lenient_date, months_between_dates, semester_in_text
from classpulse.functions.numbers import pct, round_cents, round_half_up
from classpulse.functions.stages import class_code, report_stage, sql_stage, word_stage
from classpulse.functions.text import ascii_name_key, blank_to, unmarked_upper


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_sql_stage(spark):
    names = ["07BGN2S12 - 2026.1", "09cpsta1S15 - 2025.2", "ttm kids", "IE_FRA 2", "plain", None,
             "PTEEN 1", "xstaX"]
    assert one_col(spark, names, sql_stage) == [
        "BGN", "CPSTA", "TEA", "FRA", None, None, "PTEE", "STA"]


def test_word_stage(spark):
    names = ["TEEN CLASS", "young 1", "07BGN2S12 - 2026.1", "INT - ADV", "", None, "Pré-ELE"]
    assert one_col(spark, names, word_stage) == ["TEEN", "YNG", "?", "ADV", "?", "?", "ELE"]


def test_report_stage(spark):
    texts = ["BEGINNER 2 (F)", "PRE INTERMEDIATE", "UPPER INTERMEDIATE", "pre stars 2", "TODDLER",
             None, "MASTER 1"]
    assert one_col(spark, texts, report_stage) == ["BGN", "INT", "INT", "PRI", "?", "?", "MST"]


def test_class_code_and_semester(spark):
    names = ["02BGN1S10 - 2026.1", " 05ADV - x - y ", "no dash", None]
    assert one_col(spark, names, class_code) == ["02BGN1S10", "05ADV", "no dash", None]
    assert one_col(spark, names, semester_in_text) == ["2026.1", None, None, None]


def test_name_keys(spark):
    names = ["José Ação ", "Zoë", "Straße", None, "  ana  "]
    assert one_col(spark, names, ascii_name_key) == ["JOSE ACAO", "ZOE", "STRAE", None, "ANA"]
    assert one_col(spark, names, unmarked_upper) == ["JOSE ACAO ", "ZOE", "STRASSE", None, "  ANA  "]


def test_blank_to(spark):
    assert one_col(spark, [" x ", "", "  ", None], lambda c: blank_to(c, "L")) == ["x", "L", "L", "L"]


def test_lenient_date(spark):
    vals = ["05/03/2026", "2026-03-05", " 5/3/2026 ", "junk", None, "31/02/2026"]
    d = dt.date(2026, 3, 5)
    assert one_col(spark, vals, lenient_date) == [d, d, d, None, None, None]


def test_rounding(spark):
    assert one_col(spark, [2.5, -2.5, 0.49, None], round_half_up, "double") == [3, -2, 0, None]
    assert one_col(spark, [1.005, 2.675, 0.125], round_cents, "double") == [1.0, 2.68, 0.13]
    df = spark.createDataFrame([(1, 8), (0, 0), (1, 3)], "a long, b long")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [12.5, None, 33.3]


def test_month_difference(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 31), dt.date(2025, 12, 1))], "a date, b date")
    assert df.select(months_between_dates("a", "b")).first()[0] == 1


def test_local_clock_text_ignores_session_zone(spark):
    from classpulse.plans.diary import local_clock_text
    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, 2, 5, tzinfo=dt.timezone.utc),), (None,)],
                               "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out[zone] = [r[0] for r in df.select(local_clock_text(F.col("t"), "America/Recife")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["UTC"] == out["Asia/Tokyo"] == ["29/06/2026 23:05", None]
