"""Stretches of text that repeat the same words again and again.

A run is a stretch of words with period q (words q apart are equal, and no
smaller period fits) that holds at least MIN_PERIODS periods and MIN_WORDS words
and that no neighbouring word extends. Runs are found as follows:

1. Every run has a root that is a Lyndon word: smaller than all its endings, in
   the order of the words or in the opposite one. The longest Lyndon word at a
   place ends where the next smaller ending of the text starts.
2. A suffix tree (built from left to right by Ukkonen's method) gives the order
   of all endings. A tour of the tree notes the depth of the lowest node between
   neighbouring leaves; the least depth between two leaves is that of their
   common ancestor, and so the number of words that two places share (LCE). A
   table of minima answers this at once.
3. Each candidate is extended to the right with the tree of the text, and to
   the left with that of the reversed text.

Every three successive words of a run occur several times in the text, at a
distance of one period. Trees are therefore built only for stretches in which
each three words do; no run reaches beyond its stretch.

Words are whatever stands between white space (blank, tab, line breaks) and
compare exactly. Defined results: null and empty texts have no words and no
runs; repeated documents each have a row; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.words import NOT_WHITE, byte_hashes, mix, text_chunks, word_spans

MIN_WORDS, MIN_PERIODS = 6, 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixTree:
    """Suffix tree of a list of numbers from 0, followed by an end mark smaller than all of them."""

    def __init__(self, numbers: list[int]):
        text = [*numbers, -1]
        # Per node: the stretch of text on the way into it, the nodes below by
        # their first number (None for a leaf), and the place where a leaf's ending starts.
        self.start, self.stop, self.below, self.place = [0], [0], [{}], [-1]
        start, stop, below = self.start, self.stop, self.below
        shorter = [0]  # the node reached without the first number

        def add(first: int, last: int, nodes: dict[int, int] | None, place: int) -> int:
            start.append(first)
            stop.append(last)
            below.append(nodes)
            self.place.append(place)
            shorter.append(0)
            return len(start) - 1

        # The longest ending that is not a leaf yet begins at ending. It lies depth
        # numbers below node, on the way that starts with text[way].
        ending = node = way = depth = 0
        for i, number in enumerate(text):
            made = 0  # the inner node made last, which still needs its shorter one
            while ending <= i:
                if not depth:
                    way = i
                child = below[node].get(text[way])
                if child is None:
                    below[node][text[way]] = add(i, len(text), None, ending)
                    shorter[made], made = node if made else 0, 0
                else:
                    length = stop[child] - start[child]
                    if depth >= length:
                        node, way, depth = child, way + length, depth - length
                        continue
                    if text[start[child] + depth] == number:
                        shorter[made] = node if made else 0
                        depth += 1
                        break
                    fork = add(start[child], start[child] + depth, {}, -1)
                    start[child] += depth
                    below[fork] = {text[start[child]]: child, number: add(i, len(text), None, ending)}
                    below[node][text[way]] = fork
                    shorter[made], made = fork if made else 0, fork
                ending += 1
                if node:
                    node = shorter[node]
                elif depth:
                    way, depth = ending, depth - 1

    def tour(self) -> tuple[list[int], list[int]]:
        """Places of the endings in sorted order, and how much each shares with the one before."""
        order, shared, lowest = [], [], 0
        open_nodes = [(0, 0, 0)]
        while open_nodes:
            node, depth, turn = open_nodes.pop()
            lowest = lowest if turn < 0 else turn
            if self.below[node] is None:
                order.append(self.place[node])
                shared.append(lowest)
                continue
            depth += self.stop[node] - self.start[node]
            open_nodes += [(child, depth, depth) for _, child in sorted(self.below[node].items(), reverse=True)]
            open_nodes[-1] = open_nodes[-1][0], depth, -1  # the way down to the first one turns nowhere
        return order, shared


class SharedLengths:
    """How many numbers any two places of a text share, read to the right."""

    def __init__(self, numbers: list[int]):
        order, shared = SuffixTree(numbers).tour()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [np.array(shared, np.int32)]  # over 1, 2, 4, ... neighbours
        while (1 << len(self.minima)) < len(order):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different places a and b."""
        first = np.minimum(self.rank[a], self.rank[b]) + 1
        last = np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][first[at]], self.minima[k][last[at] - (1 << int(k))])
        return out


def next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or the length."""
    out, waiting = np.full(len(values), len(values)), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """(start, period, length) of every run, sorted; at least three periods must be asked for."""
    number: dict[bytes, int] = {}
    numbers, n = [number.setdefault(w, len(number)) for w in words], len(words)
    right, left = SharedLengths(numbers), SharedLengths(numbers[::-1])
    rank = right.rank.tolist()
    a = np.tile(np.arange(n), 2)
    b = np.concatenate([next_smaller(rank)[:n], next_smaller([-r for r in rank])[:n]])
    a, b = a[b < n], b[b < n]
    before = left.of(n - a, n - b)
    start, period, length = a - before, b - a, b - a + before + right.of(a, b)
    long = length >= np.maximum(min_words, min_periods * period)
    return np.unique(np.stack([start[long], period[long], length[long]], 1), axis=0)


def recurring_stretches(data: np.ndarray, offsets: np.ndarray, min_words: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end) of the stretches in which every three successive
    words occur as often in their text as they do in a run."""
    starts, ends, text = word_spans(data, offsets, NOT_WHITE)
    if len(starts) < min_words:
        return
    word = byte_hashes(data, starts, ends)
    three = mix(mix(mix(word[:-2]) + word[1:-1]) + word[2:] + mix(text[2:].astype(np.uint64)))
    _, which, times = np.unique(three, return_inverse=True, return_counts=True)
    often = (times[which] >= min(max(min_words, min_periods) - 2, min_periods - 1)) & (text[2:] == text[:-2])
    cut = np.flatnonzero(np.diff(np.concatenate([[0], np.where(often, text[2:] + 1, 0), [0]])))
    first_word = np.searchsorted(text, np.arange(len(offsets)))
    for a, z in zip(cut[:-1], cut[1:]):
        if often[a] and z - a >= min_words - 2:
            yield text[a], a - first_word[text[a]], z + 2 - first_word[text[a]]


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Per document its runs by start and period, and its text with one period
    left of each run, words joined by single blanks: doc_id, runs, collapsed.

    docs: (doc_id, text).
    """
    fields = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                words = [data[a:z].tobytes().split() for a, z in zip(offsets[:-1], offsets[1:])]
                runs: list[list[dict]] = [[] for _ in range(n)]
                extra: dict[int, np.ndarray] = {}
                for text, first, end in recurring_stretches(data, offsets, min_words, min_periods):
                    for start, period, length in (find_runs(words[text][first:end], min_words, min_periods) + (first, 0, 0)).tolist():
                        runs[text].append({"start": start, "length": length, "period": period})
                        extra.setdefault(text, np.zeros(len(words[text]), bool))[start + period:start + length] = True
                for text, drop in extra.items():
                    words[text] = [w for w, gone in zip(words[text], drop.tolist()) if not gone]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(runs, fields), pa.array(map(b" ".join, words), pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = repeated_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
