"""Removal of byte strings that occurred earlier, by the sorted suffixes of a
collection.

Blocks of text that may hold a repeated string (see ``passages``) form the
collections. The suffixes of a collection are sorted column by column, as its
Burrows-Wheeler transform is built: each round puts one more symbol in front of
every suffix, sorts them by it and merges new ones, so after as many rounds as
the longest text has symbols all are sorted. Suffixes too short to hold a
repeated string take no part. Neighbours are then compared. A text is a block of
bounded length, so the rounds are bounded too, however long the documents are.
Strings around a phrase that more than ``most_blocks`` places hold are too many
for one collection and are found by their hashes.

Strings are judged on the input. The first place of each (least doc_id, then
position) stays, and overlapping repeats count. Null and empty texts have no
bytes. Rows that share a doc_id and a text count as one document; a row
without an id keeps its text and comes before all others. No rows in, no rows
out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from issuelens.llm.passages import (
    Block,
    Windows,
    covered,
    first_places,
    removed_windows,
    runs,
    window_runs,
)
from issuelens.llm.tables import map_rows


def shared_prefixes(joined: np.ndarray, place: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it. ``room`` has
    their lengths."""
    words = np.ndarray(len(joined), "<u8", joined.tobytes() + bytes(8), strides=(1,))
    common = np.zeros(len(place), dtype=np.int64)
    most = np.minimum(room[1:], room[:-1])
    at, left = 0, np.flatnonzero(most) + 1
    while len(left):
        differ = words[place[left] + at] ^ words[place[left - 1] + at]
        # The zero bits below the lowest set one.
        same = np.bitwise_count((differ & -differ) - np.uint64(1)) // 8
        common[left] += same
        at += 8
        left = left[(same == 8) & (most[left - 1] > at)]
    common[1:] = np.minimum(common[1:], most)
    return common


def sorted_suffixes(texts: list[bytes], shortest: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of the texts of at least ``shortest`` bytes in order, as
    positions in the texts joined with one end mark before each, and the length
    of the prefix each shares with the one before it. Equal suffixes of
    different texts keep the order of the texts and share their whole length."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\0" + b"\0".join(texts) + b"\0", dtype=np.uint8)
    ends = np.cumsum(sizes + 1).astype(np.int32)
    place = ends[:0]
    # A suffix begins empty when as many rounds are left as it will have bytes.
    for left in range(sizes.max(), -1, -1):
        place = place[np.argsort(joined[place - 1], kind="stable")] - 1
        if left >= shortest:
            place = np.concatenate((ends[sizes >= left], place))
    return place, shared_prefixes(joined, place, ends[np.searchsorted(ends, place)] - place)


def first_windows(group: list[Block], w: Windows) -> Iterator[tuple[int | None, int, int]]:
    """Windows of the blocks that occur at no earlier place."""
    group = first_places(group)
    group.sort(key=lambda b: (b.doc_id is not None, b.doc_id or 0, b.start))
    place, common = sorted_suffixes([b.body for b in group], w.length)
    sizes = np.array([len(b.body) for b in group])
    begins = np.cumsum(sizes + 1) - sizes
    # Suffixes that share a window stand together; the earliest place of each
    # such class is kept. Blocks are in order of documents and starts, but
    # overlapping blocks of one document also need the start itself.
    classes = np.cumsum(common < w.length)
    owner = np.searchsorted(begins, place, side="right") - 1
    offset = place - begins[owner]
    ids = [b.doc_id for b in group]
    doc_rank = np.cumsum([0] + [int(a != b) for a, b in zip(ids, ids[1:])])
    rank = doc_rank[owner].astype(np.int64) << 40 | (np.array([b.start for b in group])[owner] + offset)
    least = np.full(classes.max() + 1 if len(classes) else 1, np.iinfo(np.int64).max)
    np.minimum.at(least, classes, rank)
    keep = np.zeros(int(begins[-1] + sizes[-1]) + 1, dtype=bool)
    keep[place] = rank == least[classes]
    for b, begin in zip(group, begins):
        yield from window_runs(keep, b, int(begin))


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 100, gram: int = 44, most_blocks: int = 1000
) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, the removed ``spans`` as byte
    positions [start, end), the bytes left and their SHA-256."""
    w = Windows("bytes", min_bytes, gram, most_blocks)

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        for doc_id, body, windows in docs:
            body = body or b""
            left, spans = body, []
            if windows:
                gone = covered(len(body), windows, w)
                spans = [{"start": int(a), "end": int(b)} for a, b in zip(*runs(gone))]
                left = np.frombuffer(body, dtype=np.uint8)[~gone].tobytes()
            yield {
                "doc_id": [doc_id],
                "n_bytes": [len(body)],
                "n_removed": [len(body) - len(left)],
                "spans": [spans],
                "kept": [left],
                "sha256": [hashlib.sha256(left).hexdigest()],
            }

    found = removed_windows(docs, w, lambda group: first_windows(group, w), keep_first=True)
    return map_rows(
        found,
        rows,
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>, "
        "kept binary, sha256 string",
    )
