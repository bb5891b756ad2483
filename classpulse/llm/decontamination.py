"""Benchmark passages in documents, found with an Aho-Corasick automaton.

Texts are lower-cased (A-Z) and taken as runs of letters and digits; characters
beyond ASCII count as letters. Every stretch of ten words of a benchmark item
is a window; an item with fewer words is one window. One automaton holds all
windows, with one symbol per word, and reads each document once. Words inside a
window found are hits, and hit words lead back to places in the original text.

A benchmark of more than BLOCK_WINDOWS windows is dealt into blocks of about
that many, and each block has an automaton of its own. The documents pass them
one after the other, and only one block is on its way to the tasks at a time.

Defined results: null and empty texts have no words; items without an id are
not searched; an id with several texts stands for all of them; repeated
documents each have a row; other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.session import shared_dir
from classpulse.sources.tables import read_table

WINDOW = 10
BLOCK_WINDOWS = 100_000
PART_WINDOWS = 5_000

FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
STRANGE = "\0"  # stands for every word that the benchmark lacks

PLACES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
SCANNED = "doc_id long, text binary, n_words long, hits array<struct<first:int,last:int>>, items array<string>"


def folded_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return (text or b"").translate(FOLD).split()


def item_parts(items: DataFrame, window: int) -> DataFrame:
    """Items (item_id, text) in parts of at most PART_WINDOWS windows."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.regexp_extract_all(F.translate("text", upper, lower), F.lit("[0-9a-z\\x{80}-\\x{10ffff}]+"), F.lit(0))
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item", "words", F.explode(F.sequence(F.lit(0), last, F.lit(PART_WINDOWS))).alias("at"))
            .select("item", F.slice("words", F.col("at") + 1, F.lit(PART_WINDOWS + window - 1)).alias("words"))
            .distinct())


class Windows:
    """The automaton of some items: windows with the items that hold them."""

    def __init__(self, parts: list[tuple[str, list[str]]], window: int):
        self.symbol: dict[bytes, str] = {}
        holders: dict[str, set[str]] = {}
        for item, words in parts:
            text = "".join(self.symbol.setdefault(w.encode(), chr(len(self.symbol) + 1)) for w in words)
            for i in range(max(1, len(text) - window + 1)):
                holders.setdefault(text[i:i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for text, found in holders.items():
            self.automaton.add_word(text, (len(text), found))
        self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(first and last word of every window found, by last word; the items)."""
        text = "".join(map(self.symbol.get, words, repeat(STRANGE)))
        places, items = [], set()
        for last, (length, found) in self.automaton.iter(text) if self.symbol else ():
            places.append((last - length + 1, last))
            items |= found
        return places, items


def joined(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and neighbouring places as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(places):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def _scan_block(docs: DataFrame, block: Broadcast, window: int) -> DataFrame:
    """The documents with the places and items of one more block."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(block.value, window)
        for batch in batches:
            n_words, hits, items = [], [], []
            for text, hits_before, items_before in zip(*(batch.column(i) for i in (1, 3, 4))):
                words = folded_words(text.as_py())
                places, found = windows.scan(words)
                places += [(h["first"], h["last"]) for h in hits_before.as_py()]
                n_words.append(len(words))
                hits.append([{"first": a, "last": z} for a, z in joined(places)])
                items.append(sorted(found.union(items_before.as_py())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(hits, PLACES), pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "hits", "items"])

    return docs.mapInArrow(scan, SCANNED)


def find_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document what it shares with the benchmark: doc_id, n_words, hits (word
    numbers, first and last), n_hit (words in hits), items (ids as text, sorted) and text.

    docs: (doc_id, text); items: (item_id, text).
    """
    spark = docs.sparkSession
    parts = item_parts(items, window)
    total = parts.agg(F.sum(F.greatest(F.size("words") - window + 1, F.lit(1)))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WINDOWS))
    parts = parts.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(blocks)))
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for number in range(blocks):
        rows = parts.where(F.col("block") == number).select("item", "words").collect()  # about BLOCK_WINDOWS windows
        block = spark.sparkContext.broadcast([(r.item, r.words) for r in rows])
        found = _scan_block(found, block, window)
        if number < blocks - 1:
            shared_dir(spark)
            found = found.checkpoint()
            block.destroy()
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return found.select("doc_id", "n_words", "hits", n_hit.alias("n_hit"), "items", F.col("text").cast("string").alias("text"))


def contaminated_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every passage shared with the benchmark: doc_id, start, end (code points) and passage."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, hits, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = [m.span() for m in WORD.finditer(text)]
                for hit in hits:
                    start, end = words[hit["first"]][0], words[hit["last"]][1]
                    rows.append((doc, start, end, text[start:end]))
            yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "start", "end", "passage"), zip(*rows))))

    hit = find_benchmark(docs, items, window).where("n_hit > 0").select("doc_id", "hits", "text")
    return hit.mapInArrow(cut, "doc_id long, start long, end long, passage string")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those shared with the benchmark, and the items they come from."""
    found = find_benchmark(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
