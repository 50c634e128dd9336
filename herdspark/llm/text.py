"""Text columns as numpy arrays: UTF-8 bytes, word boundaries and word hashes.

An Arrow string column already holds all its texts in one buffer. Working on
that buffer finds and hashes the words of thousands of texts in a few numpy
calls, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_classes(**ranges: list[tuple[int, int]]) -> np.ndarray:
    """A class number per byte: 1 for the first keyword's ranges, 2 for the second's; 0 elsewhere."""
    table = np.zeros(256, np.uint8)
    for number, spans in enumerate(ranges.values(), start=1):
        for low, high in spans:
            table[low:high + 1] = number
    return table


#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD_BYTES = byte_classes(word=[(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array and each text's offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of at most ``limit`` bytes; a longer text comes alone.

    Yields the run's first row, its bytes and its offsets, so that working
    memory follows ``limit`` and not the batch.
    """
    if not len(column):
        return
    data, offsets = utf8(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray,
               classes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and the first word of each text.

    A word is a run of bytes of one non-zero class; it never crosses texts.
    """
    kind = classes[data]
    filled = offsets[1:] > offsets[:-1]
    before, after = np.zeros_like(kind), np.zeros_like(kind)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    before[offsets[:-1][filled]] = 0
    after[offsets[1:][filled] - 1] = 0
    starts = np.flatnonzero((kind != 0) & (kind != before))
    ends = np.flatnonzero((kind != 0) & (kind != after)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold: np.ndarray = ASCII_LOWER) -> np.ndarray:
    """A 64-bit hash per word, from one running sum over all bytes; ASCII case is folded by default."""
    bits = max(10, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[fold[data]] * _powers(_BASE, bits)[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, bits)[starts])
