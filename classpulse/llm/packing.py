"""Pack documents into training sequences of several permitted lengths.

Best fit with variable capacity: pieces are placed longest first. Each goes to
the open sequence where it leaves the least room; if none has room for it, a
sequence of the permitted length with the least cost per token is opened. The
cost counts the padding that will remain, a fixed cost per sequence and the
higher price of attention in long sequences. At the end each sequence is cut
down to the shortest permitted length that holds its contents.

Lengths are counted in token ids, without any id between documents. A document
longer than the longest permitted length is cut into pieces, between words
where it has any; the pieces joined give the text again, and each has the
length that the tokenizer gives it by itself. Each task
packs its pieces where they are, in shards of about SHARD_ROWS, and nothing is
shuffled; only a shard's last sequences could have been fuller. Input in many
small partitions is better coalesced first.

Defined results: a null or empty text is one piece of length 0, which takes no
room; repeated documents are packed as often as they occur; an empty table
gives no sequences; input columns with the names of result columns are replaced.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.llm.token_files import encoder_of, tokenizer_path
from classpulse.sources.tables import read_table

CAPACITIES = (512, 1024, 2048, 4096)
#: Cost of one more sequence in tokens, and of a token for each token of its sequence.
SEQUENCE_COST, LENGTH_COST = 16, 2**-18
SHARD_ROWS = 20_000
BATCH_PIECES = 2_000
PLACED = ("sequence", "position", "capacity")
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def cheapest_capacity(length: int, to_come: int, capacities: tuple[int, ...]) -> int:
    """The permitted length to open for a piece, when to_come tokens in shorter
    pieces are left to fill the room beside it."""
    def cost(capacity: int) -> float:
        used = max(1, min(capacity, length + to_come))
        return (capacity - used + SEQUENCE_COST) / used + LENGTH_COST * capacity

    return min((c for c in capacities if c >= length), key=cost)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence number, position in it, its permitted length) of every piece."""
    capacities = tuple(sorted(capacities))
    sequence, position = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened: list[int] = []
    filled: list[int] = []
    rooms: list[int] = []  # amounts of room in open sequences, ascending
    having: dict[int, list[int]] = {}  # the sequences with that room
    to_come = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        to_come -= length
        at = bisect_left(rooms, length)
        if at < len(rooms):
            s = having[rooms[at]].pop()
            if not having[rooms[at]]:
                del having[rooms.pop(at)]
        else:
            s = len(opened)
            opened.append(cheapest_capacity(length, to_come, capacities))
            filled.append(0)
        sequence[i], position[i] = s, filled[s]
        filled[s] += length
        room = opened[s] - filled[s]
        if room not in having:
            having[room] = []
            insort(rooms, room)
        having[room].append(s)
    permitted = np.array(capacities)
    return sequence, position, permitted[np.searchsorted(permitted, np.array(filled, np.int64))][sequence]


def _cutting(docs: DataFrame, longest: int, tokenizer_file: str, text_column: str, keep_text: bool) -> tuple[DataFrame, Step, T.StructType]:
    """The rows for ``pieces``, the step that cuts them, and its schema."""
    rows = docs.drop("piece", "n_tokens")
    rows = rows.select(*(c for c in rows.columns if c != text_column), F.col(text_column).cast("string"))
    schema = T.StructType([*rows.schema.fields[:len(rows.columns) - (not keep_text)],
                           T.StructField("piece", T.IntegerType()), T.StructField("n_tokens", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_file)
        for batch in batches:
            texts, held = batch.column(batch.num_columns - 1), ([], [], [])

            def out() -> pa.RecordBatch:
                row, n = np.array(held[0], np.int64), pa.array(held[2], pa.int64())
                columns = [c.take(pa.array(row)) for c in batch.columns[:-1]]
                if keep_text:
                    null = texts.is_null().to_numpy(zero_copy_only=False)[row]
                    columns.append(pa.array([None if x else part.decode() for x, part in zip(null, held[1])], texts.type))
                return pa.RecordBatch.from_arrays([*columns, pa.array(number, pa.int32()), n], schema.names)

            number, last = [], -1
            for row, part, n in encoder.split(texts, longest):
                if len(number) >= BATCH_PIECES:
                    yield out()
                    number, held = [], ([], [], [])
                count = count + 1 if row == last else 0
                last = row
                number.append(count)
                held[0].append(row)
                held[1].append(part if keep_text else b"")
                held[2].append(n)
            if number:
                yield out()

    return rows, cut, schema


def pieces(docs: DataFrame, longest: int, tokenizer_file: str, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents cut into pieces of at most ``longest`` token ids, with columns
    piece (from 0) and n_tokens; the text column holds the piece, or is left
    out without keep_text."""
    rows, cut, schema = _cutting(docs, longest, tokenizer_file, text_column, keep_text)
    return rows.mapInArrow(cut, schema)


def _placing(columns: T.StructType, length_column: str, capacities: tuple[int, ...], shard_rows: int) -> tuple[Step, T.StructType]:
    """The step that places rows with these columns, and its schema."""
    keep = columns.names
    at = keep.index(length_column)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, opened = [], 0, TaskContext.get().partitionId() << 32

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal opened
            lengths = np.concatenate([b.column(at).fill_null(0).to_numpy(zero_copy_only=False) for b in held])
            sequence, position, capacity = best_fit(np.maximum(lengths, 0), capacities)
            first, sequence = 0, sequence + opened
            opened = int(sequence.max()) + 1
            for b in held:
                upto = first + b.num_rows
                yield pa.RecordBatch.from_arrays([*b.columns, *(pa.array(x[first:upto], pa.int64()) for x in (sequence, position, capacity))],
                                                 [*keep, *PLACED])
                first = upto

        for batch in batches:
            held, n = held + [batch] * (batch.num_rows > 0), n + batch.num_rows
            if n >= shard_rows:
                yield from shard()
                held, n = [], 0
        if held:
            yield from shard()

    return place, T.StructType([*columns.fields, *(T.StructField(c, T.LongType()) for c in PLACED)])


def _unplaced(rows: DataFrame) -> DataFrame:
    return rows.select(*(c for c in rows.columns if c.lower() not in PLACED))


def pack(rows: DataFrame, length_column: str = "n_tokens", capacities: tuple[int, ...] = CAPACITIES,
         shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Add sequence, position and capacity to rows with lengths up to the largest capacity."""
    rows = _unplaced(rows)
    return rows.mapInArrow(*_placing(rows.schema, length_column, capacities, shard_rows))


def pack_texts(docs: DataFrame, tokenizer_file: str, keep_text: bool = True) -> DataFrame:
    """Cut the texts of docs into pieces and pack these.

    Both happen in one Python process per task: each process keeps its memory
    for the tasks that follow.
    """
    rows, cut, columns = _cutting(_unplaced(docs), max(CAPACITIES), tokenizer_file, "text", keep_text)
    place, schema = _placing(columns, "n_tokens", CAPACITIES, SHARD_ROWS)
    return rows.mapInArrow(lambda batches: place(cut(batches)), schema)


def document_packing(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document, or piece of a long one, lies in the packed sequences.

    tokenizer_dir defaults to the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pack_texts(docs, tokenizer_path(tokenizer_dir), keep_text=False)
