"""Words and word sequences of whole columns of texts, as NumPy arrays.

A word is a run of characters other than the space and the characters 9 to 13.
The functions work on the UTF-8 bytes of many texts at once. A word's 64-bit hash
comes from running sums of its bytes, so one pass serves all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Bits that number the texts of a block where they share a 64-bit key with a hash.
ROW_BITS = 12

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: For words of letters and digits only, all other ASCII characters separate.
_SYMBOL = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_NO_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads each bit over all others."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64th."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers.clear()
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps))
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a block of texts: text i has the words first[i] to first[i + 1] - 1."""

    row: int  # the block's first text in its column
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.first))


def blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: the first text's place, the bytes and the offsets."""
    data, offsets = text_bytes(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, at + 1), at + (1 << ROW_BITS) - 1, n)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end
    # Arrow keeps the memory of earlier columns for later ones, in a process that outlives its task.
    pa.default_memory_pool().release_unused()


def words(column: pa.Array, lower: bool = False, plain: bool = False, letters: bool = False) -> Iterator[Words]:
    """The words of every text, block by block.

    ``lower`` hashes A-Z as a-z, ``plain`` splits at ASCII symbols too, and ``letters`` at all ASCII characters but letters.
    """
    apart = _NO_LETTER if letters else _SYMBOL if plain else _SPACE
    for row, data, offsets in blocks(column):
        space = apart[data]
        inside = ~space
        begins, lasts = inside.copy(), inside.copy()
        begins[1:] &= space[:-1]
        lasts[:-1] &= space[1:]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = inside[edges]
        lasts[edges[1:] - 1] = inside[edges[1:] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(lasts) + 1
        yield Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends, lower))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each span of bytes; equal bytes have equal hashes wherever they lie."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def sequences(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each place where ``n`` words of one text begin, as a word number, and the hash of those words."""
    count = len(found.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = found.hashes[:count].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += found.hashes[k : count + k]
    rows = found.row_of_word()
    at = np.flatnonzero(rows[:count] == rows[n - 1 :])
    return at, mix(out[at])


def shingle_sets(column: pa.Array, n: int, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct ``n``-word shingles of every text, as 52-bit hashes in ascending order.

    Yields a block's first text, the hashes of its texts end to end and the bounds
    of each text's. A text of fewer words has its whole word sequence as its only
    shingle, and a text without words none.
    """
    shift = np.uint64(64 - ROW_BITS)
    for found in words(column, lower):
        rows = found.row_of_word()
        at, values = sequences(found, n)
        keys = [(rows[at].astype(np.uint64) << shift) | (values >> np.uint64(ROW_BITS))]
        counts = np.diff(found.first)
        for length in range(1, n):
            short = np.flatnonzero(counts == length)
            value = np.full(len(short), length, dtype=np.uint64)
            for k in range(length):
                value = mix(value * np.uint64(_BASE) + found.hashes[found.first[short] + k])
            keys.append((short.astype(np.uint64) << shift) | (value >> np.uint64(ROW_BITS)))
        key = np.sort(np.concatenate(keys))
        if len(key):
            key = key[np.concatenate([[True], key[1:] != key[:-1]])]
        bounds = np.searchsorted(key, np.arange(found.rows + 1, dtype=np.uint64) << shift)
        yield found.row, key & np.uint64((1 << (64 - ROW_BITS)) - 1), bounds
