"""Removal of word passages that occur more than once.

Every window of ``min_words`` words whose words also stand elsewhere in the
collection is found exactly (see ``passages``): blocks of windows that are equal
as a whole are repeated. Blocks that differ but have an anchor in common are
each other's reference for relative Lempel-Ziv parsing. They are indexed, and
each is cut greedily into factors, the longest strings of words that also stand
at another place of the reference. A factor of ``min_words`` or more is a
duplicate span. A repeated window can also reach across the boundary of two
factors, so windows there are looked up on their own. Only the windows around a
phrase that more than ``most_blocks`` places hold are counted by their hashes.

Spans are judged on the input, so every copy of a passage goes, the first one
too. Null and empty texts have no words and no spans. Rows that share a doc_id
count as copies of one another; a row without an id keeps its text, and
passages in it count for others. No rows in, no rows out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from issuelens.llm import fingerprints as fp
from issuelens.llm.passages import (
    Block,
    Windows,
    covered,
    first_places,
    removed_windows,
    runs,
    spread,
    window_runs,
)
from issuelens.llm.tables import map_rows


class Reference:
    """Blocks of words, indexed by their sorted suffixes. ``begins`` and
    ``ends`` are their places in the joined text, where an end mark that equals
    nothing else follows each block."""

    def __init__(self, blocks: list[np.ndarray]):
        sizes = np.array([len(b) for b in blocks])
        self.ends = np.cumsum(sizes + 1)
        self.begins = self.ends - sizes
        self.size = int(self.ends[-1]) + 1
        words, ranks = np.unique(np.concatenate(blocks), return_inverse=True)
        # A mark before all blocks sorts first and the end marks sort last, so
        # every suffix that starts with a word has two neighbours.
        symbols = np.zeros(self.size, dtype=np.int64)
        symbols[self.ends] = len(words) + 1 + np.arange(len(blocks))
        symbols[1:][symbols[1:] == 0] = ranks + 1
        # The classes of equal strings of 1, 2, 4 ... symbols from each place.
        self.classes = [symbols]
        while (length := 1 << (len(self.classes) - 1)) <= sizes.max():
            here = self.classes[-1]
            after = np.append(here[length:], np.zeros(min(length, self.size), dtype=np.int64))
            self.classes.append(np.unique(here * (here.max() + 1) + after, return_inverse=True)[1])
        self.order = np.argsort(self.classes.pop())
        self.rank = np.empty_like(self.order)
        self.rank[self.order] = np.arange(self.size)

    def _shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), dtype=np.int64)
        for k, classes in reversed(list(enumerate(self.classes))):
            length += (classes[a + length] == classes[b + length]).astype(np.int64) << k
        return length

    def longest(self, at: np.ndarray) -> np.ndarray:
        """How many words from each place on also stand at another place."""
        rank = self.rank[at]
        return np.maximum(self._shared(at, self.order[rank - 1]), self._shared(at, self.order[rank + 1]))


def long_factors(reference: Reference, chosen: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lengths of the factors of at least ``min_words`` words in the
    chosen blocks, each parsed greedily against all others."""
    at, ends = reference.begins[chosen], reference.ends[chosen]
    starts, sizes = [at[:0]], [at[:0]]
    while len(at):
        size = reference.longest(at)
        enough = size >= min_words
        starts.append(at[enough])
        sizes.append(size[enough])
        at = at + np.maximum(size, 1)
        open_ = at + min_words <= ends
        at, ends = at[open_], ends[open_]
    return np.concatenate(starts), np.concatenate(sizes)


def unmatched_windows(group: list[Block], w: Windows) -> Iterator[tuple[int | None, int, int]]:
    """Windows whose words stand at only one place of the collection."""
    group = first_places(group)
    reference = Reference([w.codes(b.body) for b in group])
    # A block with copies is repeated as a whole, and only serves as reference.
    single = np.array([b.copies == 1 for b in group])
    begins = reference.begins[single]
    windows = spread(reference.size, begins, begins + np.array([b.size for b in group])[single])
    starts, sizes = long_factors(reference, single, w.length)
    alone = windows & ~spread(reference.size, starts, starts + sizes - w.length + 1)
    across = np.flatnonzero(alone)
    alone[across] = reference.longest(across) < w.length
    for b, begin in zip(group, reference.begins):
        yield from window_runs(alone, b, int(begin))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, gram: int = 14, most_blocks: int = 1000
) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, the duplicate ``spans`` as
    word positions [start, end), the text left (words joined by one space) and
    its SHA-256."""
    w = Windows("words", min_words, gram, most_blocks)

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        for doc_id, body, windows in docs:
            words = (body or b"").split()
            spans = []
            n = len(words)
            if windows:
                gone = covered(n, windows, w)
                spans = [{"start": int(a), "end": int(b)} for a, b in zip(*runs(gone))]
                words = [words[i] for i in np.flatnonzero(~gone)]
            text = b" ".join(words)
            yield {
                "doc_id": [doc_id],
                "n_words": [n],
                "n_removed": [n - len(words)],
                "spans": [spans],
                "text": [text.decode("utf-8", "replace")],
                "sha256": [hashlib.sha256(text).hexdigest()],
            }

    found = removed_windows(docs, w, lambda group: unmatched_windows(group, w), keep_first=False)
    return map_rows(
        found,
        rows,
        "doc_id long, n_words long, n_removed long, spans array<struct<start:int,end:int>>, "
        "text string, sha256 string",
    )
