"""Token-id files: flat unsigned integers with 64-bit document offsets.

A folder holds one pair of files per shard, in ascending order of document id:

* ``shard-00000.bin`` — the token ids of all its documents, one after another,
  as little-endian unsigned 16-bit integers (32-bit if the vocabulary needs it);
* ``shard-00000.idx`` — a row count ``n``, then ``n`` signed 64-bit document
  ids, then ``n + 1`` unsigned 64-bit offsets into the ``.bin`` file, in ids;

and ``manifest`` (Parquet), one row per shard with its counts. A shard's first
position in the whole corpus is the sum of the token counts of the shards
before it, so shards are written in parallel without knowing of each other.

Defined results: a null text is an empty document (only the end id); a null
document id is stored first and read back as null; repeated ids keep one entry
per row, ordered by text; an empty table gives a folder without shards.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm.words import byte_hashes, text_chunks
from classpulse.session import fresh_work_path
from classpulse.sources.tables import read_table

NO_ID = -2**63
ENCODE_BYTES = 1 << 20
#: Pieces up to this many characters are remembered by a worker, and so many of them.
CACHED_CHARS, CACHED_PIECES = 40, 600_000
#: First bytes of the non-ASCII white-space characters, among others.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
MANIFEST = "shard int, n_docs long, n_tokens long"


class Encoder:
    """Encodes whole Arrow text columns with one tokenizer file.

    A byte-level tokenizer never joins a word with the white space after it,
    so a text's ids are the ids of its words in a row. Each different word is
    then encoded once per worker; other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not spec.get("normalizer"))
        marks = [re.escape(token["content"].encode()) for token in spec.get("added_tokens") or []]
        self.marks = re.compile(b"|".join(marks) or b"(?!)")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[int, bytes] = {}  # ids of a piece
        self.sizes: dict[int, int] = {}  # how many ids it has

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.dtype).tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where a piece begins: at each text, before a last blank and around a
        last line break in front of a word."""
        if not self.by_word:
            return offsets[:-1][np.diff(offsets) > 0]
        before_word = np.zeros(len(data), bool)
        before_word[:-1] = (data[1:] > 0x20) & ~_WIDE_SPACE[data[1:]]
        before_word[offsets[1:][np.diff(offsets) > 0] - 1] = False  # no word follows the end of a text
        before_word[[m.start() - 1 for m in self.marks.finditer(data.tobytes()) if m.start()]] = False  # nor does one in front of a mark
        begins = np.zeros(len(data) + 1, bool)
        begins[np.flatnonzero((data == 0x20) & before_word)] = True
        breaks = np.flatnonzero((data == 0x0A) & before_word)
        begins[breaks] = begins[breaks + 1] = begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    def _different(self, data: np.ndarray, starts: np.ndarray, known: dict) -> tuple[np.ndarray, list[int], dict[int, str]]:
        """(number of each piece among the different ones; their hashes; the
        texts of those not known yet, by number)."""
        ends = np.append(starts[1:], len(data))
        codes, pieces = pd.factorize(byte_hashes(data, starts, ends))
        first = np.empty(len(pieces), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        pieces, raw, a, z = pieces.tolist(), data.tobytes(), starts[first], ends[first]
        return codes, pieces, {i: raw[a[i]:z[i]].decode() for i, x in enumerate(pieces) if x not in known}

    @staticmethod
    def _remember(known: dict, pieces: list[int], new: dict[int, str], results: dict) -> None:
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
        known.update((pieces[i], results[i]) for i, text in new.items() if len(text) <= CACHED_CHARS)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids of some texts in a row, each with end_id behind it; ids per text)."""
        for _, data, offsets in text_chunks(texts, ENCODE_BYTES):
            starts = self._cuts(data, offsets)
            codes, pieces, new = self._different(data, starts, self.known)
            fresh = dict(zip(new, self._ids([*new.values()])))
            found = [fresh[i] if i in fresh else self.known[x] for i, x in enumerate(pieces)]
            self._remember(self.known, pieces, new, fresh)
            size = np.array([len(x) for x in found], np.int64) // self.dtype.itemsize
            flat, at = np.frombuffer(b"".join(found), self.dtype), np.append(0, np.cumsum(size))
            n = size[codes]
            upto = np.append(0, np.cumsum(n))
            ids = flat[np.repeat(at[codes] - upto[:-1], n) + np.arange(upto[-1])]
            stop = upto[np.searchsorted(starts, offsets[1:], "left")]
            yield np.insert(ids, stop, end_id), np.diff(stop, prepend=0) + 1

    def _count(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def split(self, texts: pa.Array, longest: int) -> Iterator[tuple[int, bytes, int]]:
        """(row, part, ids of the part) for the parts of every text, in order.

        A part has at most ``longest`` ids when it is encoded by itself. Texts
        are cut in front of the white space before a word, where this changes
        no id, and inside a word only if the word alone is too long.
        """
        for row, data, offsets in text_chunks(texts, ENCODE_BYTES):
            starts = self._cuts(data, offsets)
            codes, pieces, new = self._different(data, starts, self.sizes)
            fresh = dict(zip(new, self._count([*new.values()])))
            size = np.array([fresh[i] if i in fresh else self.sizes[x] for i, x in enumerate(pieces)], np.int64)
            self._remember(self.sizes, pieces, new, fresh)
            upto = np.append(0, np.cumsum(size[codes]))
            bounds = np.searchsorted(starts, offsets, "left")
            for i, (a, z) in enumerate(zip(bounds[:-1], bounds[1:])):
                if upto[z] - upto[a] <= longest:
                    yield row + i, data[offsets[i]:offsets[i + 1]].tobytes(), int(upto[z] - upto[a])
                    continue
                inner = np.arange(a + 1, z)
                cuts = np.concatenate([[a], inner[np.isin(data[starts[inner]], (0x0A, 0x20))], [z]])
                ids, places = upto[cuts], np.append(starts[cuts[:-1]], offsets[i + 1])
                at = 0
                while at < len(cuts) - 1:
                    to = int(np.searchsorted(ids, ids[at] + longest, "right")) - 1
                    if to > at:
                        yield row + i, data[places[at]:places[to]].tobytes(), int(ids[to] - ids[at])
                    else:
                        to = at + 1
                        for part, n in self._split_word(data[places[at]:places[to]].tobytes().decode(), longest):
                            yield row + i, part.encode(), n
                    at = to

    def _split_word(self, word: str, longest: int) -> Iterator[tuple[str, int]]:
        """Parts of a text without a better place to cut, and their ids."""
        begins = [a for a, _ in self.tokenizer.encode(word, add_special_tokens=False).offsets]
        at = 0
        while at < len(word):
            k = bisect_left(begins, at) + longest
            end = max(at + 1, begins[k]) if k < len(begins) else len(word)
            # a part can have more ids by itself than it had in the word
            while (n := self._count([word[at:end]])[0]) > longest and end > at + 1:
                end = at + max(1, (end - at) * longest // n)
            yield word[at:end], n
            at = end


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one that the environment
    variable TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def encoder_of(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append end_id, and write the files under path.

    path must be a new folder that every executor can reach. A shard is written
    under a name of its own and then renamed, so a repeated task leaves one
    complete copy.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = encoder_of(tokenizer_file), TaskContext.get().partitionId()
        name, trial = f"shard-{shard:05d}", TaskContext.get().taskAttemptId()
        store, folder = pafs.FileSystem.from_uri(path)
        ids, sizes, out = [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(folder)
                out = store.open_output_stream(f"{folder}/{name}.bin.{trial}")
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
            for tokens, n in encoder.encode(batch.column(1), end_id):
                out.write(tokens.astype(encoder.dtype, copy=False).tobytes())
                sizes.append(n)
        if out is None:
            return
        out.close()
        upto = np.append(0, np.cumsum(np.concatenate(sizes))).astype("<u8")
        with store.open_output_stream(f"{folder}/{name}.idx.{trial}") as index:
            index.write(np.array([len(upto) - 1], "<i8").tobytes())
            index.write(np.concatenate(ids).tobytes())
            index.write(upto.tobytes())
        for kind in ("bin", "idx"):
            store.move(f"{folder}/{name}.{kind}.{trial}", f"{folder}/{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "n_docs": [len(upto) - 1],
                                          "n_tokens": pa.array([int(upto[-1])], pa.int64())})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
         .mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest"))


def _open(store: pafs.FileSystem, path: str) -> pa.NativeFile:
    """Memory-mapped where the store is a local or mounted one."""
    return pa.memory_map(path) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(path)


def read_token_files(spark: SparkSession, path: str, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before
    it), n_tokens, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers) and, if asked for, the ids themselves."""
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype, (store, folder) = encoder_of(tokenizer_file).dtype, pafs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{folder}/shard-{row['shard']:05d}"
                with _open(store, f"{name}.idx") as index, _open(store, f"{name}.bin") as tokens:
                    n = int(np.frombuffer(index.read_buffer(8), "<i8")[0])
                    ids = np.frombuffer(index.read_buffer(8 * n), "<i8")
                    upto = np.frombuffer(index.read_buffer(8 * n + 8), "<u8").astype(np.int64)
                    for i in range(0, n, 1000):
                        j = min(n, i + 1000)
                        held = [np.frombuffer(tokens.read_buffer(int(k) * dtype.itemsize), dtype)
                                for k in np.diff(upto[i:j + 1])]
                        out = {"doc_id": pa.array(ids[i:j], mask=ids[i:j] == NO_ID), "start": upto[i:j] + row["base"],
                               "n_tokens": np.diff(upto[i:j + 1]),
                               "ids_crc32": pa.array([zlib.crc32(x.astype("<u4")) for x in held], pa.int64())}
                        if with_ids:
                            out["ids"] = pa.array([x.astype(np.int64) for x in held], pa.list_(pa.int64()))
                        yield pa.RecordBatch.from_pydict(out)

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")  # one row per shard
    based = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return based.repartition(max(1, shards.count())).mapInArrow(read, columns)  # one task per shard


def document_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token-id files and read them back: position,
    length and checksum of each document's ids.

    tokenizer_dir defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_path(tokenizer_dir)
    path = fresh_work_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file)
    return read_token_files(spark, path, tokenizer_file)
