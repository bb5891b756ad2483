"""ARC parsing and conversion on small invented archives."""

import hashlib

import pytest

from classpulse.llm.warc import arc_records, convert_archives, read_warc, warc_date
from classpulse.session import fresh_work_path


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    about = f"{version} 0 test\nfields\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20010101000000 text/plain {len(about)}\n".encode() + about
    more = " 200 abc - 12 a.arc" if version == 2 else ""
    for url, date, body in records:
        out += f"\n{url} 10.0.0.1 {date} text/html{more} {len(body)}\n".encode() + body
    return out + b"\n"


def http(key: int, payload: bytes) -> bytes:
    return f"HTTP/1.0 200 OK\r\nX-Record-Key: {key}\r\n\r\n".encode() + payload


def test_both_versions_parse():
    for version in (1, 2):
        rows = list(arc_records(arc(version, [("http://a/x y", "20010203040506", http(1, b"\n\r\n\r\nbody\n")),
                                              ("http://b/", "2001", b"no http headers"), ("http://c/", "2001", b"")])))
        assert [r[0]["URL"] for r in rows] == ["http://a/x y", "http://b/", "http://c/"]
        assert [r[2] for r in rows] == [b"\n\r\n\r\nbody\n", b"no http headers", b""]


@pytest.mark.parametrize("archive", [b"no header\n", arc(1, [("http://a/", "2001", b"x" * 50)])[:-20], b"http://a/ 1 2 t 3\nabc"])
def test_broken_archives_are_refused(archive):
    with pytest.raises(ValueError):
        list(arc_records(archive))


def test_dates():
    assert warc_date("20010203040506") == "2001-02-03T04:05:06Z"
    assert warc_date("2001") == "2001-01-01T00:00:00Z"


def test_equal_payloads_point_to_the_smallest_key(spark):
    long, short = b"p" * 100, b"q" * 99
    archives = [arc(1, [("http://a/", "20010101000000", http(10, long)), ("http://b/", "2001", http(9, long)),
                        ("http://b/", "2001", http(9, long))]),
                arc(2, [("http://c/", "2002", http(100, long)), ("http://d/", "2002", http(3, short)),
                        ("http://e/", "2002", http(4, short)), ("http://f/", "2002", http(5, b"")),
                        ("http://g/", "20020304", b"plain")]), None]
    path = fresh_work_path(spark, "warc-test")
    convert_archives(spark.createDataFrame([(a, "x") for a in archives], "archive binary, key string").repartition(3), path)
    got = sorted((r.key, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in read_warc(spark, path).collect())
    sha = lambda x: hashlib.sha256(x).hexdigest()
    assert got == sorted([("10", "revisit", "9", 100, sha(long)), ("9", "response", None, 100, sha(long)),
                          ("9", "response", None, 100, sha(long)), ("100", "revisit", "9", 100, sha(long)),
                          ("3", "response", None, 99, sha(short)), ("4", "response", None, 99, sha(short)),
                          ("5", "response", None, 0, sha(b"")), ("http://g/ 20020304", "response", None, 5, sha(b"plain"))],
                         key=lambda r: r[0])


def test_no_archives(spark):
    path = fresh_work_path(spark, "warc-test")
    convert_archives(spark.createDataFrame([], "archive binary"), path)
    assert read_warc(spark, path).collect() == []
