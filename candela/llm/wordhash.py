"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A batch is hashed as one byte array: a running polynomial sum gives every word's
hash as a difference of two sums, so no Python loop touches words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the working memory.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, size=64, dtype=np.uint64) | np.uint64(1)
# For words, ASCII capitals hash as their small letters.
SMALL_VALUE = _BYTE_VALUE.copy()
SMALL_VALUE[65:91] = SMALL_VALUE[97:123]
# The white space between words: space, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = np.ones((2, 1), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that sums and comparisons see random values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if len(_powers[0]) < count:
        steps = np.empty((2, max(count, SLICE_BYTES + 1)), dtype=np.uint64)
        steps[0], steps[1], steps[:, 0] = _BASE, pow(_BASE, -1, 2**64), 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[0][:count], _powers[1][:count]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; nulls count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `most` bytes of text, or elements of a list column; a longer value stays whole."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        bounds = np.asarray(values.offsets)
    else:
        _, bounds = text_bytes(values)
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_spans(data: np.ndarray, bounds: np.ndarray, outside: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the number of its first word (with a final total).

    `outside` says for each byte value whether it stands between words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~outside[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and for each text the position of its first word."""
    data, bounds = text_bytes(column)
    starts, ends, first = word_spans(data, bounds)
    return span_hashes(data, starts, ends, SMALL_VALUE), first


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `words` words.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    hashes, first = word_hashes(column)
    counts = np.diff(first)
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for place in range(words):
        runs += padded[place : place + len(hashes)] * _PLACE[place]
    for text in np.flatnonzero((counts > 0) & (counts < words)):
        own = hashes[first[text] : first[text + 1]]
        runs[first[text]] = (own * _PLACE[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    runs = mix(runs)
    for start, count in zip(first[:-1].tolist(), counts.tolist()):
        found = np.sort(runs[start : start + max(count - words + 1, min(count, 1))])
        yield found[np.flatnonzero(np.diff(found, prepend=~found[:1]))]
