"""Word hashes of whole Arrow text columns, computed on the UTF-8 bytes.

Texts arrive as Arrow batches; their bytes lie in one buffer, so words are
found and hashed for many documents at once with numpy, without a Python
object per word. A word's hash is a polynomial in its bytes (mod 2^64, with a
random value per byte), finished by a bit mixer; two different words share a
64-bit hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_WHITE = ~WHITE_SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Bytes of words made of letters only: ASCII letters and all bytes of longer characters.
LETTERS = np.zeros(256, bool)
LETTERS[ord("a"):ord("z") + 1] = LETTERS[ord("A"):ord("Z") + 1] = LETTERS[128:] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(20240517).integers(1, 2**63, 256, dtype=np.uint64)
CHUNK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, up to size."""
    def up_to(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return up_to(_BASE), up_to(pow(_BASE, -1, 2**64))


class Stretches:
    """Hashes of any stretches data[start:end]; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(19, int(len(data)).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=self.total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every stretch data[start:end]."""
    return Stretches(data).hashes(starts, ends)


def text_chunks(column: pa.Array | pa.ChunkedArray,
                limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about limit bytes; a
    longer text comes whole, in a run of its own. Nulls count as empty."""
    row = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string()).fill_null("")
        _, where, held = part.buffers()
        at = np.frombuffer(where, np.int64)[part.offset:part.offset + len(part) + 1] if len(part) else np.zeros(1, np.int64)
        data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(part):
            j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
            yield row + i, data[at[i]:at[j]], at[i:j + 1] - at[i]
            i = j
        row += len(part)


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of word bytes; words
    never run on from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    opens = inside[1:] & ~inside[:-1]
    closes = ~inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def text_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, ASCII letters lower-cased."""
    starts, ends, text = word_spans(data, offsets, in_word)
    return byte_hashes(LOWER[data], starts, ends), text
