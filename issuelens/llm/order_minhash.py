"""Fingerprints of documents that tell how much editing lies between them.

An order MinHash fingerprint has a number of slots. Each slot ranks the k-mers
of a text (``gram`` successive characters) in a random order of its own, takes
the ``size`` first ones, puts these back into the order in which they stand in
the text and keeps a hash of that tuple. Repeated k-mers are told apart by
their occurrence number, so the same sentence twice is not the same as once.
Two texts agree in a slot if they share the chosen k-mers in the same order:
the share of equal slots falls with every edit, and with every move as well,
which a plain MinHash does not see.

The random orders come from rounds. In each round every k-mer draws one slot
and one value, and a slot ranks the k-mers by round and value. That is a
uniform order for every slot, and a long text needs one draw for each k-mer
instead of one for each k-mer and slot.

A text shorter than ``gram`` is one k-mer. A null or empty text has an empty
fingerprint, which is like another empty one and unlike all others."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.llm import fingerprints as fp
from issuelens.llm.tables import map_rows

_U = np.uint64
#: Draws looked at first for each slot; a slot that got too few makes it look at more.
_DRAWS = 12
_SEED = _U(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Shape:
    """``slots`` must be a power of two. Each takes two bytes."""

    gram: int = 8
    size: int = 2
    slots: int = 64


def occurrence_hashes(grams: np.ndarray) -> np.ndarray:
    """A hash of every k-mer and of how often it stood before."""
    # The place takes the lowest bits, so that plain sorting keeps text order.
    mask = _U((1 << len(grams).bit_length()) - 1)
    place = np.arange(len(grams), dtype=np.uint64)
    ranked = np.sort((grams & ~mask) | place)
    order = (ranked & mask).astype(np.int64)
    ranked &= ~mask
    first = np.zeros(len(grams), dtype=np.uint64)
    new = np.flatnonzero(ranked[1:] != ranked[:-1]) + 1
    first[new] = new
    number = np.empty(len(grams), dtype=np.uint64)
    number[order] = place - np.maximum.accumulate(first)
    return grams + number * _U(0x9FB21C651E98DF25)


def _draws(hashes: np.ndarray, rounds: int, slots: int, limit: int | None) -> tuple[np.ndarray, np.ndarray]:
    """(slot, k-mer) of the draws, ordered by slot, round and value; only those
    of the first round with a value up to ``limit``, if given."""
    # The highest bits of a draw are the slot, the others the value.
    bits = slots.bit_length() - 1
    values = _U(2 ** (64 - bits) - 1)
    if limit is not None:
        drawn = fp.mix(hashes ^ _SEED)
        member = np.flatnonzero((drawn & values) <= _U(limit))
        drawn = drawn[member]
        order = np.argsort(drawn)
        return (drawn[order] >> _U(64 - bits)).astype(np.int64), member[order]
    turn = np.arange(rounds, dtype=np.uint64)[:, None]
    drawn = fp.mix(hashes ^ (turn + _U(1)) * _SEED)
    ranked = (drawn & ~values) | (turn << _U(44 - bits)) | ((drawn & values) >> _U(20))
    order = np.argsort(ranked, axis=None)
    slot, member = (ranked.ravel()[order] >> _U(64 - bits)).astype(np.int64), order % len(hashes)
    if rounds > 1:  # A k-mer that a slot got in several rounds counts where it came first.
        _, first = np.unique(slot * len(hashes) + member, return_index=True)
        first.sort()
        slot, member = slot[first], member[first]
    return slot, member


def chosen(hashes: np.ndarray, shape: Shape) -> np.ndarray:
    """For every slot the positions of its ``size`` first k-mers, in text order."""
    n = len(hashes)
    if n <= shape.size:
        return np.tile(np.arange(n), (shape.slots, 1))
    wanted = _DRAWS * shape.slots
    limit = int(2**64 // shape.slots * (wanted / n)) if n > 2 * wanted else None
    rounds = max(1, wanted // n)
    while True:
        slot, member = _draws(hashes, rounds, shape.slots, limit)
        starts = np.searchsorted(slot, np.arange(shape.slots + 1))
        if np.diff(starts).min() >= shape.size:
            return np.sort(member[starts[:-1, None] + np.arange(shape.size)], axis=1)
        if limit is None:
            rounds *= 2
        limit = None


def fingerprint(text: str | None, shape: Shape = Shape()) -> bytes:
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(codes):
        return b""
    codes = (codes.astype(np.uint64) + _U(1)) * _U(0xD6E8FEB86659FD93)
    grams = fp.gram_hashes(fp.prefix_sums(codes ^ (codes >> _U(32))), min(shape.gram, len(codes)))
    picked = grams[chosen(occurrence_hashes(grams), shape)]
    tuples = np.zeros(shape.slots, dtype=np.uint64)
    for column in picked.T:
        tuples = fp.mix(tuples + column)
    return tuples.astype("<u2").tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal slots, 0 to 1."""
    if not a or not b:
        return float(a == b)
    return float(np.mean(np.frombuffer(a, dtype="<u2") == np.frombuffer(b, dtype="<u2")))


def fingerprint_documents(docs: DataFrame, shape: Shape = Shape()) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        for doc_id, text in docs:
            yield {"doc_id": [doc_id], "fingerprint": [fingerprint(text, shape)]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), rows, "doc_id long, fingerprint binary")


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """(doc_id, text, follows): every document beside the one after it, by
    descending doc_id. Each partition holds a range of ids in that order, then,
    marked ``follows``, the first document of the next range. After the last
    range comes the first one again. Documents without an id come last."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    docs = docs.select(key.alias("key"), "text")
    cuts = [i / blocks for i in range(1, blocks)] or [0.5]
    found = docs.agg(F.max("key"), F.percentile_approx("key", cuts, 100 * blocks)).first()
    # Ids that occur, each the first of its range.
    tops = np.unique([k for k in (found[0], *(found[1] or ())) if k is not None])
    if not len(tops):
        return docs.select(F.col("key").alias("doc_id"), "text", F.lit(False).alias("follows"))

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        """Twice the number of the key's range, and one more for its first key."""
        at = np.searchsorted(tops, keys.to_numpy())
        return pd.Series(2 * at + (tops[at] == keys.to_numpy()))

    number = F.shiftright("code", 1)
    own = F.struct(number.alias("block"), F.lit(False).alias("follows"))
    before = F.struct(((number + 1) % len(tops)).alias("block"), F.lit(True).alias("follows"))
    places = F.when(F.col("code") % 2 == 1, F.array(own, before)).otherwise(F.array(own))
    placed = docs.withColumn("code", range_of("key")).select("key", "text", F.inline(places))
    return (
        placed.repartitionById(blocks, F.col("block").cast("int"))
        .sortWithinPartitions("follows", F.desc("key"), "text")
        .select(F.nullif("key", F.lit(-(2**63))).alias("doc_id"), "text", "follows")
    )


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by the beginning of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def measure_edits(docs: DataFrame, shape: Shape = Shape()) -> DataFrame:
    """How far fingerprints tell an edited text from another one. Per document:
    its length in characters, its fingerprint, that of its text with the last
    third replaced by the beginning of the next document, and the likeness to
    the edited text and to the next document, by descending doc_id.

    Null texts count as empty, repeated ids follow one another in the order of
    their texts, and a lone document is its own next one."""
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(doc_id: int, text: str, own: bytes, other: str, others: bytes) -> tuple:
        changed = edited(text, other)
        after = own if changed == text else fingerprint(changed, shape)
        digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
        return doc_id, len(text), digest, own.hex(), after.hex(), likeness(own, after), likeness(own, others)

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last, done, out = None, False, []
        for doc_id, text, follows in docs:
            if done:
                continue
            text = text or ""
            own = last[2] if last and last[1] == text else fingerprint(text, shape)
            if last:
                out.append(compare(*last, text, own))
            last, done = (doc_id, text, own), follows
            if len(out) == 500 or done and out:
                yield dict(zip(names, zip(*out)))
                out = []

    return map_rows(
        in_blocks(docs, blocks),
        rows,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
