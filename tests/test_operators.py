"""Operators against brute-force results on small rows (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.operators.fill import carry_forward
from classpulse.operators.lookup import first_source_wins, likely_among
from classpulse.operators.snapshots import as_of, latest_per_key, newest_rows, latest_snapshot, recent_dates
from classpulse.operators.tables import read_stored, replace_slice
from classpulse.session import fresh_work_path


def struct_of(columns: str) -> T.StructType:
    return T.StructType([T.StructField(name, {"string": T.StringType(), "long": T.LongType(), "date": T.DateType()}[kind])
                         for name, kind in (c.split() for c in columns.split(", "))])


def rows_of(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 == 0 else (None if i % 50 == 1 else f"k{rnd.randint(0, 30)}")
        rows.append((key, dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 20)),
                     rnd.choice(["won", "lost", None])))
    rows += rows[:10]  # exact copies
    df = spark.createDataFrame(rows, "k string, date date, status string")
    got = {r.k: (r.date, r.status) for r in latest_per_key(df, ["k"], "date").collect()}
    want = {}
    for k, d, s in rows:
        if k is None:
            continue
        cand = (d, s)
        cur = want.get(k)
        if cur is None or (cur[0], cur[1] or "") < (d, s or ""):
            want[k] = cand
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] for k in want)


def test_latest_snapshot_and_as_of(spark):
    rows = [(dt.date(2026, 4, d), "s1") for d in (1, 3, 3, 9)]
    df = spark.createDataFrame(rows, "date date, student_id string")
    assert latest_snapshot(df).count() == 1
    assert latest_snapshot(df, upto="2026-04-05").count() == 2
    r = as_of(df, "2026-04-05").first()
    assert r.actual_snap_date == dt.date(2026, 4, 3) and r.is_estimated
    assert as_of(df, "2026-03-01").count() == 0
    assert [r.date.day for r in recent_dates(df, 2).collect()] == [9, 3]


def _brute_fill(rows):
    out, best = {}, {}
    for f, i, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is not None:
            best[f] = max(best.get(f, (-1, "")), (i, v))
        out[(f, i)] = best.get(f)
    return out


def test_carry_forward_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for f in ("a", "b", "c"):
        for i in range(rnd.randint(5, 60)):
            rows.append((f, i, f"h{i}" if rnd.random() < 0.15 else None))
    df = spark.createDataFrame(rows, "f string, i int, v string")
    value = F.when(F.col("v").isNotNull(), F.struct(F.col("i").alias("at"), F.col("v").alias("v")))
    for block in (1, 4, 1000):
        got = {(r.f, r.i): (tuple(r.h) if r.h else None)
               for r in carry_forward(df, "f", "i", {"h": value}, block).collect()}
        assert got == _brute_fill(rows)


def test_replace_slice_is_idempotent(spark):
    path = fresh_work_path(spark, "slice-test")
    schema = "date date, k string, v long"
    base = spark.createDataFrame(
        [(dt.date(2026, 6, 28), "a", 1), (dt.date(2026, 6, 29), "b", 2),
         (dt.date(2026, 6, 30), "c", 3)], schema)
    replace_slice(base, path, ["date"])
    new = spark.createDataFrame([(dt.date(2026, 6, 30), "x", 9), (dt.date(2026, 6, 30), "x", 9)],
                                schema)
    st = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("date", T.DateType())])

    def table():
        return sorted(tuple(r) for r in read_stored(spark, path, st).collect())

    replace_slice(new, path, ["date"])
    once = table()
    replace_slice(new, path, ["date"])
    assert table() == once
    assert ("a", 1, dt.date(2026, 6, 28)) in once and ("c", 3, dt.date(2026, 6, 30)) not in once
    assert once.count(("x", 9, dt.date(2026, 6, 30))) == 2
    replace_slice(spark.createDataFrame([], schema), path, ["date"])
    assert table() == once


def test_a_stopped_write_leaves_the_old_table(spark, monkeypatch):
    from classpulse.operators import tables
    path, schema = fresh_work_path(spark, "stopped"), struct_of("branch string, v long")
    replace_slice(spark.createDataFrame([("a", 1), ("b", 2)], schema), path, ["branch"])
    before = read_stored(spark, path, schema)

    def stop(*_):
        raise KeyboardInterrupt

    more = before.selectExpr("branch", "v + 10 as v")
    with monkeypatch.context() as m:
        m.setattr(tables, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            replace_slice(more, path, ["branch"])
    assert rows_of(read_stored(spark, path, schema)) == [("a", 1), ("b", 2)]
    replace_slice(more, path, ["branch"])
    assert rows_of(read_stored(spark, path, schema)) == [("a", 11), ("b", 12)]
    assert rows_of(before) == [("a", 1), ("b", 2)]  # a reader of the old version goes on
    assert len(tables.unused_folders(spark, path)) == 4


def test_blank_missing_and_odd_keys_are_slices_of_their_own(spark):
    path, schema = fresh_work_path(spark, "keys"), struct_of("branch string, semester string, v long")
    odd = ["", None, " ", "a&b=c/d", "São%20 José", "semester=x"]
    replace_slice(spark.createDataFrame([(b, s, 1) for b in odd for s in ("1", None)], schema), path, ["branch", "semester"])
    replace_slice(spark.createDataFrame([("", None, 2), (None, "1", 3), ("a&b=c/d", "1", 4)], schema), path, ["branch", "semester"])
    expected = {(b, s): 1 for b in odd for s in ("1", None)} | {("", None): 2, (None, "1"): 3, ("a&b=c/d", "1"): 4}
    got = read_stored(spark, path, schema).collect()
    assert len(got) == len(expected) and {(r.branch, r.semester): r.v for r in got} == expected
    assert {r.v for r in read_stored(spark, path, schema, only={"branch": ["", None], "semester": None}).collect()} == {1, 2}


def test_slices_of_a_plain_folder_are_replaced_and_cleared(spark):
    path, schema = fresh_work_path(spark, "plain"), struct_of("v long, branch string, day date")
    rows = [(1, "A b", dt.date(2026, 6, 1)), (2, "A b", dt.date(2026, 6, 2)), (3, None, dt.date(2026, 6, 2))]
    spark.createDataFrame(rows, schema).write.partitionBy("branch", "day").parquet(path)
    replace_slice(spark.createDataFrame([(9, "A b", dt.date(2026, 6, 2))], schema), path, ["branch", "day"])
    assert {r.v for r in read_stored(spark, path, schema).collect()} == {1, 3, 9}
    assert {r.v for r in read_stored(spark, path, schema, only={"day": dt.date(2026, 6, 2)}).collect()} == {3, 9}
    empty = spark.createDataFrame([], schema)
    replace_slice(empty, path, ["branch", "day"], cleared=[{"day": "2026-06-02"}])
    assert {r.v for r in read_stored(spark, path, schema).collect()} == {1}
    replace_slice(empty, path, ["branch", "day"], cleared=[{}])
    assert read_stored(spark, path, schema).count() == 0


def test_first_source_wins(spark):
    a = spark.createDataFrame([("c1", "b1", "")], "class_id string, branch string, name string")
    b = spark.createDataFrame([("c1", "b1", "from b"), ("c2", "b1", "only b")],
                              "class_id string, branch string, name string")
    got = {(r.class_id, r.name) for r in first_source_wins([a, b], ["class_id", "branch"]).collect()}
    assert got == {("c1", ""), ("c2", "only b")}


def test_ensure_table_creates_once(spark):
    from classpulse.operators.tables import ensure_table, table_exists
    from classpulse.sources.schemas import struct_type
    path = fresh_work_path(spark, "ensure")
    assert not table_exists(spark, path)
    ensure_table(spark, path, struct_type("cancellations"), ["run_date"])
    assert table_exists(spark, path)
    replace_slice(spark.createDataFrame([(dt.date(2026, 6, 30), "HP", "1", "Ana", None, "", "", "?",
                                          dt.date(2026, 6, 29), dt.date(2026, 6, 30))],
                                        struct_type("cancellations")), path, ["run_date"])
    ensure_table(spark, path, struct_type("cancellations"), ["run_date"])
    assert read_stored(spark, path, struct_type("cancellations")).count() == 1


def test_shared_dir_follows_the_session_setting(spark):
    from classpulse.session import shared_dir, tables_path
    setting = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == setting
    assert fresh_work_path(spark, "x").startswith(setting.rstrip("/") + "/classpulse/runs/")
    assert tables_path(spark, "/a", "t") != tables_path(spark, "/b", "t")
    assert tables_path(spark, "/a", "t") == tables_path(spark, "/a", "t")


def test_rows_likely_among_keys(spark):
    rows = spark.range(-5000, 5000).withColumn("name", F.col("id").cast("string"))
    keys = spark.range(0, 20000, 7)
    got = {r.id for r in likely_among(rows, keys, ["id"]).collect()}
    assert got >= set(range(0, 5000, 7)) and len(got) < 720
    assert likely_among(rows, keys.limit(0), ["id"]).count() == 0


def test_newest_rows_equal_the_latest_per_key_and_few_are_sorted(spark):
    # Made-up snapshots: 40 days of 300 keys, some days stored twice, some keys or days missing.
    rows = [(f"k{i}" if i else None, dt.date(2026, 1, 1) + dt.timedelta(d) if i % 50 else None, f"{i} {d % 7}")
            for d in range(40) for i in range(300) if (i * d) % 3 < 2 for _ in range(1 + (i % 9 == 0))]
    df = spark.createDataFrame(rows, "k string, date date, status string").repartition(3).localCheckpoint()
    got = newest_rows(df, "k")
    assert sorted(map(str, got.collect())) == sorted(map(str, latest_per_key(df, ["k"]).collect())) and got.count() == 299
    sorts = "\n".join(x for x in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Sort" in x or "LeftSemi" in x)
    assert sorts.index("LeftSemi") > sorts.index("Sort [k#")  # rows are dropped before the sort
