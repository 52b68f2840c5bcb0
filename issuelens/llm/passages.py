"""Repeated passages: every window of a fixed number of units (words or bytes)
whose content also occurs elsewhere in the collection, found exactly.

A collection has as many windows as units, too many to shuffle. Each window
therefore has an *anchor*, the least hash among the shorter grams in it. Equal
windows have equal anchors, and consecutive windows mostly share one, so a
document becomes a short list of *blocks*: runs of windows with one anchor.

1. Blocks whose anchor occurs once hold no repeated window and are dropped.
2. Where all blocks of an anchor are equal, every window in them is repeated.
3. Where they differ, which happens at the borders of copied passages, the
   distinct blocks are compared window by window by a ``Resolver``.
4. A phrase that very many documents hold gives its anchor more blocks than one
   task should hold. Spark aggregates the windows of such an anchor by their
   hashes instead, so the work spreads however common the phrase is.

The result is the same as comparing all windows with each other. Hashes have
128 bits in effect (anchor and content), so unequal windows do not meet."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.llm import fingerprints as fp
from issuelens.llm.tables import map_rows, stored, texts

FLUSH_ROWS = 200_000


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units ("words" or "bytes"), anchored by grams of
    ``gram`` units. Longer grams give more blocks, but fewer false repeats.
    One task compares at most ``most_blocks`` blocks of an anchor."""

    unit: str
    length: int
    gram: int
    most_blocks: int = 1000

    @property
    def span(self) -> int:
        """Grams in a window, which is also the most windows in a block."""
        return self.length - self.gram + 1

    def codes(self, body: bytes | None) -> np.ndarray:
        data = np.frombuffer(body or b"", dtype=np.uint8)
        if self.unit == "bytes":
            return fp.byte_codes(data)
        return fp.word_codes(data, *fp.word_bounds(data))


@dataclass(frozen=True)
class Block:
    """A distinct block at its first place, and how many blocks equal it."""

    anchor: int
    doc_id: int | None
    start: int
    size: int
    copies: int
    body: bytes


#: Takes all distinct blocks of some anchors, and gives (doc_id, start, size)
#: of the runs of windows in them that are to be kept.
Resolver = Callable[[list[Block]], Iterator[tuple[int | None, int, int]]]


def document_blocks(codes: np.ndarray, w: Windows) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start and size of each block of one document.

    A block may hold one window twice, as in ``a a a a``. It is then given
    twice, with different content hashes, so that its windows get compared."""
    n = len(codes) - w.length + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    sums = fp.prefix_sums(codes)
    grams = fp.gram_hashes(sums, w.gram)
    least = fp.sliding(grams, w.span)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    sizes = np.diff(np.append(starts, n))
    n_runs = len(starts)
    if sizes.max() > w.span:
        pieces = -(-sizes // w.span)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        ends = np.repeat(starts + sizes, pieces)
        starts = np.repeat(starts, pieces) + step * w.span
        sizes = np.minimum(ends - starts, w.span)
    anchors = least[starts]
    content = fp.range_hashes(sums, starts, starts + sizes + w.length - 1)

    edge = np.zeros(w.span - 1, dtype=np.uint64)
    most = fp.sliding(np.concatenate((edge, least, edge)), w.span, np.maximum)
    chosen = grams[most == grams]
    if len(chosen) > n_runs:
        twice = np.isin(anchors, chosen[1:][chosen[1:] == chosen[:-1]])
        anchors, starts, sizes = (np.append(a, a[twice]) for a in (anchors, starts, sizes))
        content = np.append(content, ~content[twice])
    return anchors.view(np.int64), content.view(np.int64), starts, sizes


def blocks(bodies: DataFrame, w: Windows) -> DataFrame:
    """The blocks of every document."""

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        held: list[tuple] = []
        count = 0

        def out() -> dict:
            cols = [np.concatenate(c) for c in list(zip(*held))[1:]]
            ids = [doc_id for doc_id, a, *_ in held for _ in range(len(a))]
            return dict(zip(("doc_id", "anchor", "content", "start", "size"), (ids, *cols)))

        for doc_id, body in docs:
            found = document_blocks(w.codes(body), w)
            if len(found[0]):
                held.append((doc_id, *found))
                count += len(found[0])
            if count >= FLUSH_ROWS:
                yield out()
                held, count = [], 0
        if held:
            yield out()

    return map_rows(bodies, rows, "anchor long, content long, doc_id long, start int, size int")


def removed_windows(docs: DataFrame, w: Windows, resolve: Resolver, keep_first: bool) -> DataFrame:
    """(doc_id, body, windows): each document with the runs of its windows
    that are repeated, to be read by ``covered``. ``windows`` is null or a list
    of start * 2**16 + size, negated for runs to take out of the others again.

    With ``keep_first`` the first place of each window (least doc_id, then
    start) does not count as repeated; ``resolve`` must decide alike."""
    bodies = texts(docs)
    found = blocks(bodies, w)
    common = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    repeated = stored(found.join(common, "anchor", "left_semi"), "repeated-blocks")

    place = F.struct("doc_id", "start", "size")
    distinct = repeated.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), F.count("*").alias("copies")
    )
    differ = repeated.groupBy("anchor").agg(
        (F.min("content") != F.max("content")).alias("mixed"),
        (F.count("*") > w.most_blocks).alias("crowded"),
    )
    distinct = distinct.join(differ, "anchor").select("anchor", "copies", "mixed", "crowded", "first.*")

    to_compare = distinct.filter("mixed").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "size", "copies", "crowded")).alias("ask")
    )
    asked = bodies.join(to_compare, "doc_id", "left")
    compared = map_rows(
        asked.select("doc_id", "body", "ask"),
        lambda rows: _cut_blocks(rows, w),
        "anchor long, doc_id long, start int, size int, copies long, body binary",
    )
    kept = map_rows(
        compared.repartition("anchor").sortWithinPartitions("anchor"),
        lambda rows: _resolve(rows, resolve),
        "doc_id long, start int, size int",
    )
    # The same join again, so that Spark reuses its shuffles. Only texts with a
    # crowded anchor are handed on.
    crowded = F.exists("ask", lambda b: b["crowded"])
    single = map_rows(
        asked.select("doc_id", *[F.when(crowded, F.col(c)).alias(c) for c in ("body", "ask")]),
        lambda rows: _cut_windows(rows, w),
        "anchor long, doc_id long, start int, size int, copies long, phrase long",
    )
    single = single.groupBy("anchor", "phrase").agg(F.min(place).alias("first"), F.sum("copies").alias("copies"))
    kept = kept.unionByName(single.filter(F.lit(keep_first) | (F.col("copies") == 1)).select("first.*"))
    if keep_first:
        kept = kept.unionByName(distinct.filter("not mixed").select("doc_id", "start", "size"))

    run = F.col("start").cast("long") * 65536 + F.col("size")
    marks = repeated.select("doc_id", run.alias("run")).unionByName(
        kept.select("doc_id", (-run).alias("run"))
    )
    marks = marks.groupBy("doc_id").agg(F.collect_list("run").alias("windows"))
    return bodies.join(marks, "doc_id", "left").select("doc_id", "body", "windows")


def _cut_blocks(rows: Iterator[tuple], w: Windows) -> Iterator[dict]:
    """The text of each block that has to be compared in one task."""
    names = ("anchor", "doc_id", "start", "size", "copies", "body")
    held: list[tuple] = []
    for doc_id, body, ask in rows:
        if not ask:
            continue
        starts = ends = None
        if w.unit == "words":
            starts, ends = fp.word_bounds(np.frombuffer(body, dtype=np.uint8))
        for b in ask:
            if b["crowded"]:
                continue
            first, last = b["start"], b["start"] + b["size"] + w.length - 1
            part = body[first:last] if starts is None else body[starts[first] : ends[last - 1]]
            held.append((b["anchor"], doc_id, b["start"], b["size"], b["copies"], part))
        if len(held) >= 20_000:
            yield dict(zip(names, zip(*held)))
            held = []
    if held:
        yield dict(zip(names, zip(*held)))


def _cut_windows(rows: Iterator[tuple], w: Windows) -> Iterator[dict]:
    """The hash of each window in the blocks of crowded anchors."""
    names = ("anchor", "doc_id", "start", "size", "copies", "phrase")
    held: list[tuple] = []
    for doc_id, body, ask in rows:
        if not ask:
            continue
        phrases = fp.gram_hashes(fp.prefix_sums(w.codes(body)), w.length).view(np.int64)
        # A block that may repeat itself is listed twice; its windows count once.
        blocks = {(b["anchor"], b["start"]): b for b in ask if b["crowded"]}
        for (anchor, start), b in blocks.items():
            for at in range(start, start + b["size"]):
                held.append((anchor, doc_id, at, 1, b["copies"], int(phrases[at])))
        if len(held) >= 20_000:
            yield dict(zip(names, zip(*held)))
            held = []
    if held:
        yield dict(zip(names, zip(*held)))


def _resolve(rows: Iterator[tuple], resolve: Resolver, batch_bytes: int = 1_500_000) -> Iterator[dict]:
    """Whole anchors at a time, as many as make up about ``batch_bytes``."""

    def out(group: list[Block]) -> dict:
        kept = list(resolve(group))
        return {k: [row[i] for row in kept] for i, k in enumerate(("doc_id", "start", "size"))}

    held: list[Block] = []
    size = 0
    for row in rows:
        if size >= batch_bytes and row[0] != held[-1].anchor:
            yield out(held)
            held, size = [], 0
        held.append(Block(*row))
        size += len(row[-1])
    if held:
        yield out(held)


def spread(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in at least one range."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def covered(n: int, windows: list[int], w: Windows) -> np.ndarray:
    """Which of a document's ``n`` units lie in a window to be removed."""
    packed = np.array(windows)
    starts, sizes = np.divmod(np.abs(packed), 65536)
    drop, count = packed > 0, max(n - w.length + 1, 0)
    hit = spread(count, starts[drop], (starts + sizes)[drop])
    hit &= ~spread(count, starts[~drop], (starts + sizes)[~drop])
    at = np.flatnonzero(hit)
    return spread(n, at, at + w.length)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    padded = np.concatenate(([False], mask, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def window_runs(keep: np.ndarray, block: Block, first: int) -> Iterator[tuple[int | None, int, int]]:
    """Runs of true values among a block's windows, which begin at ``first``
    in ``keep``, as places in the document."""
    for a, b in zip(*runs(keep[first : first + block.size])):
        yield block.doc_id, block.start + int(a), int(b - a)


def first_places(group: list[Block]) -> list[Block]:
    """Each place once: a block that may repeat itself is listed twice."""
    group = sorted(group, key=lambda b: b.copies)
    return list({(b.anchor, b.doc_id, b.start): b for b in group}.values())
