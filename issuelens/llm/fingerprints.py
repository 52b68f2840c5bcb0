"""Rolling 64-bit hashes of words, bytes and fixed-length windows of one text.

Everything here works on one document at a time with numpy, so memory is
bounded by the longest document. A word is a maximal run of bytes other than
space and the controls tab to carriage return; this splits UTF-8 text exactly
as the pattern ``[^\\x20\\x09-\\x0D]+`` splits its characters."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64
_BYTE_CODES = np.random.default_rng(20240304).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 14)
        step = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        step[0] = back[0] = 1
        _powers, _inverses = np.cumprod(step), np.cumprod(back)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte positions of every word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which any range's hash follows."""
    powers, _ = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the code ranges [start, end): equal content, equal hash."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all ranges of ``length`` codes, by start."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    _, inverses = _power_tables(len(sums))
    return mix((sums[length:] - sums[:n]) * inverses[:n])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit code for each word."""
    return range_hashes(prefix_sums(byte_codes(data)), starts, ends)


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values, by doubling."""
    out, span = values, 1
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return pick(out[:-rest], out[rest:]) if rest else out
