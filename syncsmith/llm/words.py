"""Words of Arrow text columns as 64-bit hashes, found on the UTF-8 bytes of a whole batch at once.

A word is a maximal run of ASCII letters, digits and non-ASCII characters; ASCII letters are taken
in lower case. Everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHARD_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


@dataclass
class Words:
    """Words of several texts: hash, first and end byte of each; ``offsets[i]`` is text i's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    byte = np.arange(256)
    upper = (byte >= ord("A")) & (byte <= ord("Z"))
    lower = np.where(upper, byte + 32, byte)
    digit = (byte >= ord("0")) & (byte <= ord("9"))
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    return digit | letter | (byte >= 128), mix(lower.astype(np.uint64) + np.uint64(BASE))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, at least ``length`` of them.

    One table serves all usual lengths; that of a longer text is not kept.
    """
    return _powers(SHARD_BYTES) if length <= SHARD_BYTES else _powers.__wrapped__(length)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def shards(batches: Iterator[pa.RecordBatch], text: str, size: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``size`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(ends):
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(column: pa.Array) -> Words:
    data, offsets = utf8(column)
    is_word, codes = _byte_tables()
    inside = is_word[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    power, inverse = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
