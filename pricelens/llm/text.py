"""Vectorised words, shingles and hashes over Arrow text columns.

A column's UTF-8 bytes are one NumPy array; words are found and hashed with
whole-array operations, in blocks of a few megabytes, so no Python code runs
per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[int, np.ndarray] = {}

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: The same and ASCII punctuation, for matching that ignores punctuation.
WHITE_OR_PUNCTUATION = WHITE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: equal inputs stay equal, others spread evenly."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows of about ``size`` bytes of text; a longer row stands alone."""
    if batch.num_rows == 0:
        return
    _, offsets = column_bytes(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def return_memory() -> None:
    """Give freed memory back to the system; a Python worker outlives its task and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _POWERS.get("up", np.zeros(0)).size < n:
        n = max(n, BLOCK + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(column: pa.Array, separators: bytes = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and each row's offsets into them."""
    data, rows = column_bytes(column)
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    # A zero byte is an ordinary character of a word, so it takes a value that UTF-8 never uses.
    table[0] = 0xFF
    hashes, starts = [], []
    at, n = 0, len(data)
    is_row_start = np.zeros(n + 1, bool)
    is_row_start[rows] = True
    while at < n:
        end = min(at + BLOCK, n)
        while end < n and not is_row_start[end] and table[data[end]] and table[data[end - 1]]:
            end += 1
        chars = table[data[at:end]]
        inside = chars != 0
        row_start = is_row_start[at:end + 1].copy()
        row_start[0] = row_start[-1] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | row_start[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | row_start[1:-1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(end - at + 1)
        total = np.zeros(end - at + 1, np.uint64)
        np.cumsum(chars * up[:end - at], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        at = end
    hashed = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    where = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return hashed, np.searchsorted(where, rows)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each row and each row's offsets into them.

    A row with fewer words gives its whole sequence as one shingle; a row
    without words gives none.
    """
    counts = np.diff(rows)
    n = len(words)
    runs = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        salt = mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
        runs[:n - k] += words[k:] * salt
    per_row = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_rows = np.concatenate([[0], np.cumsum(per_row)])
    index = np.arange(out_rows[-1]) + np.repeat(rows[:-1] - out_rows[:-1], per_row)
    out = runs[index]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = counts[i:i + 1].astype(np.uint64)
        for k in range(rows[i], rows[i + 1]):
            own = mix(own * np.uint64(3) + words[k:k + 1])
        out[out_rows[i]] = own[0]
    return mix(out), out_rows
