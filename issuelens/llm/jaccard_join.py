"""Join of documents whose sets of word n-grams are similar.

Documents with equal sets form one class, so copies are never compared. MinHash
bands bring classes that may be similar into groups. Within a group a signature
tree finds the links: its leaves are documents in order of a MinHash, its nodes
hold the OR of their token bitmaps and their range of set sizes, and a dual
traversal follows only pairs of nodes whose greatest possible overlap is
enough. What is left is compared exactly. Pairs that are already connected are
passed over, since only components are wanted, so a group of near copies costs
about one comparison for each document.

A task never holds more than two blocks of ``block`` classes. Larger groups are
cut into blocks, and every pair of blocks is a task of its own.

At a similarity of 0.85, pairs without a band in common are rarer than one in a
hundred million. Letters A-Z are lower-cased; a text with fewer words than an
n-gram is one n-gram. Null and empty texts, and those without words, have an
empty set and are linked with nothing. Rows that share a doc_id are joined with
all that either of them is similar to. Without an id, a row is a component of
its own. No rows in, no rows out."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.llm import fingerprints as fp
from issuelens.llm.tables import map_rows, stored, texts
from issuelens.operators.components import connected_components

BANDS, ROWS = 40, 6
#: Odd factors, one for each MinHash function. A product orders the grams anew
#: for each factor, also where a text has only a few.
FACTORS = np.random.default_rng(20240311).integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def gram_set(body: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a text."""
    data = _LOWER[np.frombuffer(body or b"", dtype=np.uint8)]
    codes = fp.word_codes(data, *fp.word_bounds(data))
    return np.unique(fp.gram_hashes(fp.prefix_sums(codes), min(words, len(codes)))) if len(codes) else codes


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One key for each band of MinHash values."""
    least = np.full(len(FACTORS), 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(grams), 512):
        least = np.minimum(least, (grams[None, i : i + 512] * FACTORS[:, None]).min(axis=1))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in fp.mix(least).reshape(BANDS, ROWS).T:
        keys = fp.mix(keys ^ row) + row
    return keys.view(np.int64)


@dataclass
class Node:
    """A subtree: OR of the bitmaps, sizes, and the most tokens that share a
    bit with another token of their document."""

    bits: int
    least: int
    most: int
    hidden: int
    below: list


def signature_tree(sets: list[np.ndarray], fan: int = 8) -> Node:
    """Leaves in order of the least gram, so that similar sets are near."""
    width = max(1024, 8 * max(map(len, sets)))
    nodes = []
    for i in sorted(range(len(sets)), key=lambda i: int(sets[i][0])):
        on = np.zeros(width, dtype=bool)
        on[sets[i] % np.uint64(width)] = True
        n = len(sets[i])
        bits = int.from_bytes(np.packbits(on).tobytes(), "big")
        nodes.append(Node(bits, n, n, n - int(on.sum()), [i]))
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), fan):
            part = nodes[k : k + fan]
            bits = 0
            for node in part:
                bits |= node.bits
            above.append(
                Node(
                    bits,
                    min(n.least for n in part),
                    max(n.most for n in part),
                    max(n.hidden for n in part),
                    part,
                )
            )
        nodes = above
    return nodes[0]


def similar_enough(common: int, sizes: int, percent: int) -> bool:
    return 100 * common >= percent * (sizes - common)


def tree_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that connect all sets that similar pairs do."""
    members = [frozenset(s.tolist()) for s in sets]
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    top = signature_tree(sets)
    todo = [(top, top)]
    while todo:
        a, b = todo.pop()
        if 100 * min(a.most, b.most) < percent * max(a.least, b.least):
            continue
        overlap = (a.bits & b.bits).bit_count() + min(a.hidden, b.hidden)
        if not similar_enough(overlap, a.least + b.least, percent):
            continue
        leaves = isinstance(a.below[0], int), isinstance(b.below[0], int)
        if all(leaves):
            i, j = a.below[0], b.below[0]
            if i != j and find(i) != find(j):
                if similar_enough(len(members[i] & members[j]), len(members[i]) + len(members[j]), percent):
                    root[find(i)] = find(j)
                    yield i, j
        elif a is b:
            todo += [(x, y) for k, x in enumerate(a.below) for y in a.below[k:]]
        elif leaves[0] or (not leaves[1] and a.most < b.most):
            todo += [(a, y) for y in b.below]
        else:
            todo += [(x, b) for x in a.below]


def _describe(docs: Iterator[tuple], words: int) -> Iterator[dict]:
    for doc_id, body in docs:
        grams = gram_set(body, words)
        mixed = fp.mix(grams ^ np.uint64(1))
        yield {
            "doc_id": [doc_id],
            "n_shingles": [len(grams)],
            "a": [int(grams.sum(dtype=np.uint64).view(np.int64))],
            "b": [int(np.bitwise_xor.reduce(mixed).view(np.int64)) if len(grams) else 0],
            "bands": [band_keys(grams) if len(grams) else []],
        }


def _join_blocks(rows: Iterator[tuple], words: int, percent: int) -> Iterator[dict]:
    """Links within each task's documents; rows come sorted by task."""

    def out(held: list[tuple]) -> dict:
        links = list(tree_links([grams for _, grams in held], percent))
        return {"x": [held[i][0] for i, _ in links], "y": [held[j][0] for _, j in links]}

    held, now = [], None
    for group, i, j, doc_id, body in rows:
        if held and (group, i, j) != now:
            yield out(held)
            held = []
        now = group, i, j
        held.append((doc_id, gram_set(body, words)))
    if held:
        yield out(held)


def join_similar(docs: DataFrame, words: int = 4, percent: int = 85, block: int = 4000) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least doc_id that
    it is linked with over any number of links. ``percent`` is the least
    similarity; MinHash bands are laid out for 80 and more."""
    bodies = texts(docs)
    described = stored(
        map_rows(
            bodies,
            lambda rows: _describe(rows, words),
            "doc_id long, n_shingles long, a long, b long, bands array<long>",
        ),
        "gram-sets",
    )
    same = ["n_shingles", "a", "b"]
    full = described.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(
        full.groupBy(*same).agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands")), "gram-classes"
    )

    banded = classes.select("head", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("head").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    maybe = banded.join(hubs, "band").filter("head <> hub").select("head", "hub").distinct()
    groups = connected_components(maybe, "head", "hub").select(
        F.col("node").alias("head"), F.col("component").alias("group")
    )
    groups = groups.unionByName(groups.select(F.col("group").alias("head"), "group").distinct())

    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("head"), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    tasks = (
        groups.join(sizes, "group")
        .select("head", "group", own.alias("own"), F.explode(other).alias("other"))
        .select("head", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .groupBy("head")
        .agg(F.collect_list(F.struct("group", "i", "j")).alias("tasks"))
    )
    placed = (
        bodies.join(tasks, bodies.doc_id == tasks["head"])
        .select(F.explode("tasks").alias("t"), "doc_id", "body")
        .select("t.group", "t.i", "t.j", "doc_id", "body")
    )
    links = map_rows(
        placed.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j"),
        lambda rows: _join_blocks(rows, words, percent),
        "x long, y long",
    )
    # Equal sets are linked as well, and a doc_id may stand for several sets.
    equal = full.join(classes.drop("bands"), same).select(F.col("doc_id").alias("x"), F.col("head").alias("y"))
    found = connected_components(links.unionByName(equal), "x", "y")
    return described.join(found, described.doc_id == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
