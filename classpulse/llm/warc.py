"""Convert legacy ARC archives to WARC archives and read those back.

An ARC file starts with a version block; the records of version 1 have header
lines of five fields (URL, IP address, date, content type, length), those of
version 2 of ten (with result code, checksum, location, offset and file name).
Each record is one header line and as many bytes as it declares, an HTTP
response with its own headers, and a line break.

The conversion writes one WARC record per ARC record, with what the old format
lacks: a record id (derived from the record's key, so a repeated task writes
the same one), an ISO time stamp, a record type and SHA-256 digests. Of
records whose payloads are equal and not small, the first keeps the payload;
the others become ``revisit`` records that point to it.

A record's key is the HTTP field ``X-Record-Key``, or its URL and date without
one. Defined results: a payload may be empty; records that share the first
key of a group of equal payloads all keep their payload; a header line that
does not fit its version, or a length that runs past the archive's end, raises
ValueError; a null archive has no records; no archives give no records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of an ARC record's header line by version.
ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
        "Filename", "Archive-length"),
}
KEY_FIELD = "X-Record-Key"
#: Smaller payloads are always stored.
LEAST_REVISIT_BYTES = 100
READ_BYTES = 1 << 14
_HEADER_END = b"\r\n\r\n"
_RECORDS = "key string, url string, ip string, date string, http binary, payload binary"
_READ = "key string, record_type string, refers_to string, payload_bytes long, payload_digest string, uri string, date string"


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(header fields, HTTP headers, payload) of every record of an ARC archive."""
    version, at = 0, 0
    while at < len(archive):
        if archive[at:at + 1] == b"\n":
            at += 1
            continue
        end = archive.find(b"\n", at)
        values = archive[at:max(end, at)].decode("utf-8", "replace").rstrip("\r").split(" ")
        if not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}")
        start, at = end + 1, end + 1 + int(values[-1])
        if at > len(archive):
            raise ValueError(f"the record at byte {start} runs past the end of the archive")
        if not version:
            if not values[0].startswith("filedesc:"):
                raise ValueError("an ARC archive starts with a filedesc record")
            version = int(archive[start:start + 1])
            continue
        names = ARC_FIELDS[version]
        extra = len(values) - len(names)  # a URL may hold blanks, the other fields may not
        if extra < 0:
            raise ValueError(f"an ARC {version} header line has {len(names)} fields, not {len(values)}")
        fields = dict(zip(names, [" ".join(values[:extra + 1]), *values[extra + 1:]]))
        http, blank, payload = archive[start:at].partition(_HEADER_END)
        yield (fields, http + blank, payload) if blank else (fields, b"", archive[start:at])


def header_field(header: bytes, name: str) -> str | None:
    """A field of an HTTP or WARC header, if it has it."""
    found = re.search(rb"\r\n" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", header, re.I)
    return found[1].decode("utf-8", "replace") if found else None


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of the ARC archives in column ``archive``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = [(header_field(http, KEY_FIELD) or f"{f['URL']} {f['Archive-date']}",
                         f["URL"], f["IP-address"], f["Archive-date"], http, payload)
                        for f, http, payload in arc_records(archive.as_py())]
                kinds = [pa.string()] * 4 + [pa.binary()] * 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                    ["key", "url", "ip", "date", "http", "payload"])

    return archives.select("archive").where("archive is not null").mapInArrow(parse, _RECORDS)


def warc_date(arc_date: str) -> str:
    """``20240131235959`` as ``2024-01-31T23:59:59Z``; missing parts take their lowest value."""
    d = (arc_date + "00000101000000"[len(arc_date):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_id(key: str) -> str:
    """The same WARC record id for the same key, on every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"


def warc_record(row: dict) -> bytes:
    """One gzip member holding the WARC record of an ARC record."""
    revisit = row["refers_to"] is not None
    block = row["http"] if revisit else row["http"] + row["payload"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(row['key'])}",
        f"WARC-Date: {warc_date(row['date'])}",
        f"WARC-Target-URI: {row['url']}",
        f"WARC-IP-Address: {row['ip']}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"{KEY_FIELD}: {row['key']}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_id(row['refers_to'])}", f"X-Refers-To-Key: {row['refers_to']}",
                  f"X-Payload-Length: {row['n_bytes']}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(lines).encode() + _HEADER_END + block + _HEADER_END) + squeeze.flush()


def convert_archives(archives: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write the records of ARC archives (column ``archive``) as WARC files.

    path must be a new folder that every executor can reach; it gets
    ``part-00000.warc.gz`` and so on, and ``manifest`` (Parquet) naming them.
    Of equal payloads the smallest key stays: the shortest, then the first in
    order, which is the smallest of whole numbers.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, trial = f"part-{TaskContext.get().partitionId():05d}.warc.gz", TaskContext.get().taskAttemptId()
        (store, folder), out, n = pafs.FileSystem.from_uri(path), None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(folder)
                    out = store.open_output_stream(f"{folder}/{name}.{trial}")
                out.write(warc_record(row))
                n += 1
        if out is not None:
            out.close()
            store.move(f"{folder}/{name}.{trial}", f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [n]})

    records = (read_arc(archives).withColumn("digest", F.sha2("payload", 256))
               .withColumn("n_bytes", F.length("payload")))
    # one row per payload that occurs more than once, however many copies there are
    first = F.min(F.struct(F.length("key"), "key")).getField("key")
    kept = (records.where(F.col("n_bytes") >= least_revisit_bytes).groupBy("digest")
            .agg(F.count("*").alias("n"), first.alias("first")).where("n > 1").select("digest", "first"))
    rows = (records.join(kept, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("key"), F.col("first"))).drop("first")
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))
    rows.mapInArrow(write, "name string, n_records long").write.parquet(f"{path}/manifest")


def warc_records(store: pafs.FileSystem, file: str) -> Iterator[tuple[bytes, bytes]]:
    """(header, block) of every record of a WARC file, one gzip member each."""
    with store.open_input_stream(file, compression=None) as held:
        more = held.read(READ_BYTES)
        while more:
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                parts.append(member.decompress(more))
                more = member.unused_data if member.eof else held.read(READ_BYTES)
                if not more and not member.eof:
                    raise ValueError(f"{file} ends within a record")
            more = more or held.read(READ_BYTES)
            header, _, rest = b"".join(parts).partition(_HEADER_END)
            yield header, rest[:int(header_field(header, "Content-Length"))]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under path, with the length and
    SHA-256 of its full payload: taken from the bytes, or, for a revisit, from
    its header."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pafs.FileSystem.from_uri(path)
        names = [x.strip().split(" ")[0] for x in _READ.split(",")]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                for header, block in warc_records(store, f"{folder}/{name}"):
                    kind = header_field(header, "WARC-Type")
                    if kind == "revisit":
                        n, digest = int(header_field(header, "X-Payload-Length")), header_field(header, "WARC-Payload-Digest")[7:]
                    else:
                        http, blank, payload = block.partition(_HEADER_END)
                        payload = payload if blank and http.startswith(b"HTTP/") else block
                        n, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((header_field(header, KEY_FIELD), kind, header_field(header, "X-Refers-To-Key"), n, digest,
                                 header_field(header, "WARC-Target-URI"), header_field(header, "WARC-Date")))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k == "payload_bytes" else pa.string())
                                                  for k, c in zip(names, zip(*rows))], names)

    files = spark.read.schema("name string, n_records long").parquet(f"{path}/manifest")
    return files.select("name").repartition(max(1, files.count())).mapInArrow(read, _READ)
