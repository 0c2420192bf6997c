"""Golomb-Rice coding of sorted numbers: gaps as unary quotients and fixed-width remainders, each in a bit stream of its own."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Sorted non-negative numbers below 2**62; repeats are gaps of nothing."""
    if not len(values):
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    width = max(int(gaps.mean() * 0.69).bit_length() - 1, 0)
    ends = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(width)) & 1
    return np.array([len(values), width], "<u4").tobytes() + np.packbits(rest.astype(np.uint8)).tobytes() + np.packbits(unary).tobytes()


def decode(code: bytes) -> np.ndarray:
    if not code:
        return np.zeros(0, np.int64)
    count, width = map(int, np.frombuffer(code, "<u4", 2))
    data = np.frombuffer(code, np.uint8, offset=8)
    middle = -(-count * width // 8)
    rest = np.unpackbits(data[:middle], count=count * width).reshape(count, width).astype(np.int64)
    ends = np.flatnonzero(np.unpackbits(data[middle:]))
    quotients = np.diff(ends, prepend=-1) - 1
    return np.cumsum((quotients << width) + (rest << np.arange(width)).sum(axis=1))
