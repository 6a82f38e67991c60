"""Vectorised word hashing over Arrow text columns.

Texts are handled as UTF-8 bytes in numpy, a few megabytes at a time, so one very long text or a
batch of many texts needs bounded working memory besides 8 bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
"""Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return."""
NOT_WORD = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES])
"""All ASCII bytes but letters and digits: separators that also strip punctuation."""
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
"""Lower-cases A-Z and leaves every other byte as it is."""

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64, kept between calls for the usual block size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can serve as a hash."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = BLOCK_BYTES,
           max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop
        # Arrow keeps freed memory for itself; on an executor, other processes need it.
        pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross from one row into the next."""
    is_word = ~separators[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1] | row_start[1:-1]
    ends = is_word.copy()
    ends[:-1] &= ~is_word[1:] | row_start[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; the spans are sorted and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        size = int(ends[last - 1] - origin)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[origin:origin + size].astype(np.uint64) + np.uint64(1))
                  * _power_table(_BASE, size), out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[e] - sums[s]) * _power_table(_BASE_INVERSE, size + 1)[s]
        first = last
    return mix(out)


def word_hashes(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column (A-Z lower-cased), and each row's offset in them."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, separators)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
