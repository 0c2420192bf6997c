"""Simple-8b: integers packed into 64-bit words.

The top four bits of a word select how many integers share its other sixty
bits. Integers are cut into blocks of ``BLOCK``; each block starts a new word
and its first word's index is stored, so any block can be read alone and all
blocks are coded and decoded side by side with array operations. An integer
of more than sixty bits is an escape: its word holds an index into a list of
full-width values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Integers per word and bits of each, by selector.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 15
_MOST = LAYOUTS[0][0]
_COUNTS = np.array([n for n, _ in LAYOUTS] + [1, 1])
_SHIFT = np.uint64(60)


def _widths(values: np.ndarray) -> np.ndarray:
    limits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    if not len(values) or values.max() < 1 << 16:
        return np.searchsorted(limits, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)[values]
    return np.searchsorted(limits, values, "right").astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the index of each block's first word (and the end), and the escaped values."""
    values = np.asarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    table = np.zeros((blocks, BLOCK + _MOST), np.uint64)
    width = np.zeros(table.shape, np.uint8)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[:len(values)] = values
    table[:, :BLOCK] = full.reshape(blocks, BLOCK)
    width[:, :BLOCK] = _widths(full).reshape(blocks, BLOCK)

    # The widest of the next n integers, for growing n, tells which layouts fit at each position.
    selector = np.full(table.shape, ESCAPE, np.uint8)
    widest, reach = width.copy(), 1
    for code in range(len(LAYOUTS) - 1, -1, -1):
        count, bits = LAYOUTS[code]
        while reach < count:
            step = min(reach, count - reach)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        selector[widest <= bits] = code

    size = _COUNTS.astype(np.uint8)[selector]
    begins = np.zeros(table.shape, bool)
    block, at = np.arange(blocks), np.zeros(blocks, np.int64)
    lengths = np.minimum(BLOCK, len(values) - block * BLOCK)
    while len(block):
        begins[block, at] = True
        at = at + size[block, at]
        more = at < lengths[block]
        block, at = block[more], at[more]

    row, column = np.nonzero(begins)
    chosen = selector[row, column]
    words = chosen.astype(np.uint64) << _SHIFT
    for code, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == code)
        for k in range(count if len(own) else 0):
            words[own] |= table[row[own], column[own] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(row, np.arange(blocks + 1)), table[row[escaped], column[escaped]]


def decode(words: np.ndarray, first: np.ndarray, escapes: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` integers that ``encode`` packed."""
    blocks = len(first) - 1
    chosen = (words >> _SHIFT).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(_COUNTS[chosen])])
    row = np.repeat(np.arange(blocks), np.diff(first))
    column = before[:-1] - before[first[:-1]][row]
    out = np.zeros((blocks, BLOCK + _MOST), np.uint64)
    for code, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == code)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(own) else 0):
            out[row[own], column[own] + k] = words[own] >> np.uint64(k * bits) & mask
    own = np.flatnonzero(chosen == ESCAPE)
    out[row[own], column[own]] = escapes[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[:, :BLOCK].reshape(-1)[:length]
