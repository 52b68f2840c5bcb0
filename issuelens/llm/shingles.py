"""Sets of character shingles of many short texts at once, as hashes.

All functions take a batch of texts and work on the concatenation of their
characters, so that the cost is a few array operations a batch. A text shorter
than a shingle is one shingle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words of 64 bits in the sketch of a set.
SKETCH = 8


#: Fixed odd constants for hashes and, from the third on, for one MinHash value each.
ODD = np.random.Generator(np.random.PCG64(1)).integers(2**62, 2**63, 66, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for every place of the joined texts, and where those of each text
    begin and end. Between two texts are ``size`` hashes of neither."""
    gap = "\0" * size
    chars = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.cumsum(lengths + size) - lengths - size
    hashes, width = chars, 1
    while width < size:
        # Two overlapping shingles make a longer one, up to twice as long.
        step = min(width, size - width)
        hashes = hashes[:-step] * ODD[width + 1] + hashes[step:]
        width += step
    hashes = (hashes ^ (hashes >> np.uint64(32))) * ODD[1]
    return hashes ^ (hashes >> np.uint64(29)), starts, starts + np.maximum(lengths - size + 1, 1)


def in_parts(lines: list[str], chars: int = 100_000) -> Iterator[slice]:
    """Slices of so few texts that their arrays stay in the processor's cache."""
    ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines))) // chars
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(lines)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def least_values(lines: list[str], size: int, count: int) -> np.ndarray:
    """MinHash: for each text ``count`` values, of which two texts share each
    with the probability of their sets' similarity."""
    hashes, starts, ends = shingle_hashes(lines, size)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    bounds = np.stack([starts, ends], 1).ravel()
    factors = (ODD[2:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    mixed, least = np.empty_like(high), np.empty((len(lines), count), np.uint32)
    for k in range(count):
        np.multiply(high, factors[k], out=mixed)
        least[:, k] = np.minimum.reduceat(mixed, bounds)[::2]
    return least.view(np.int32)


def distinct_shingles(lines: list[str], size: int) -> tuple[np.ndarray, np.uint64]:
    """The distinct shingles of each text in order, as hashes with the number
    of the text above them, and the number of bits below it."""
    hashes, starts, ends = shingle_hashes(lines, size)
    below = np.uint64(64 - max(len(lines) - 1, 1).bit_length())
    counts = ends - starts
    owner = np.repeat(np.arange(len(lines)), counts)
    places = np.arange(len(owner)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    tagged = (hashes[places] >> (np.uint64(64) - below)) | (owner.astype(np.uint64) << below)
    tagged.sort()
    return tagged[np.append(True, tagged[1:] != tagged[:-1])], below


def parity_sketches(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text's set, and for each of 512 bits whether an odd
    number of its elements falls there. So two sketches differ in at most as
    many bits as the sets in elements."""
    tagged, below = distinct_shingles(lines, size)
    owner, width = (tagged >> below).astype(np.int64), 64 * SKETCH
    # By the upper bits of a hash, which are the same in every batch.
    places = ((tagged << (np.uint64(64) - below)) >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)
    hits = np.bincount(owner * width + places.astype(np.int64), minlength=len(lines) * width)
    bits = np.packbits((hits & 1).astype(np.uint8)).view(np.int64).reshape(-1, SKETCH)
    return np.bincount(owner, minlength=len(lines)), bits


def similarities(left: list[str], right: list[str], size: int) -> np.ndarray:
    """The Jaccard similarity of the sets of each text and the one beside it."""
    (a, below), (b, _) = distinct_shingles(left, size), distinct_shingles(right, size)
    both = np.intersect1d(a, b, assume_unique=True)
    n, m, common = (np.bincount((x >> below).astype(np.int64), minlength=len(left)) for x in (a, b, both))
    return common / (n + m - common)
