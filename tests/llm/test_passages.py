"""Repeated words and strings against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from issuelens.llm.substring_dedup import Reference, long_factors, remove_repeated_passages
from issuelens.llm.suffix_dedup import remove_repeated_strings, sorted_suffixes

SCHEMA = "doc_id long, text string, body int, start string"


def made_up_documents(seed: int, letters: str, joiner: str, size: int) -> list[tuple]:
    """Random texts with shared passages, edits, periods and odd rows."""
    rng = random.Random(seed)

    def some(n):
        return [rng.choice(letters) * rng.choice((1, 2)) for _ in range(n)]

    shared = [some(size) for _ in range(3)]
    docs = []
    for i in range(40):
        parts = some(rng.randrange(size))
        for _ in range(rng.randrange(3)):
            copy = list(rng.choice(shared))
            if rng.random() < 0.5:
                copy[rng.randrange(len(copy))] = "é"
            parts += copy[rng.randrange(5) :] + some(rng.randrange(4))
        docs.append((i, joiner.join(parts), 1, "x"))
    docs += [(100, None, None, None), (101, "", 1, "x"), (102, " \n\t ", 1, "x")]
    docs += [(103, joiner.join("ab" * 30), 1, "x"), (104, joiner.join("a" * 11), 1, "x"), (105, joiner.join("a" * 60), 1, "x")]
    docs += [(106, docs[3][1], 1, "x"), (107, docs[3][1], 1, "x")]
    return docs


def covered(n: int, starts: list[int], length: int) -> set[int]:
    return {p for s in starts for p in range(s, s + length)}


# With few blocks a task, common anchors are compared through hashes of windows.
@pytest.mark.parametrize("seed, most_blocks", [(1, 1000), (2, 1000), (1, 3), (2, 0)])
def test_passages_equal_all_windows_compared(spark, seed, most_blocks):
    docs = made_up_documents(seed, "abcdefgh", " ", 30)
    length = 10
    words = {i: (t or "").split() for i, t, *_ in docs}
    seen = Counter(tuple(w[s : s + length]) for w in words.values() for s in range(len(w) - length + 1))
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(docs, SCHEMA), length, 4, most_blocks).collect()}
    assert got.keys() == words.keys()
    for i, w in words.items():
        starts = [s for s in range(len(w) - length + 1) if seen[tuple(w[s : s + length])] > 1]
        gone = covered(len(w), starts, length)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone)), i
        assert got[i].text == " ".join(x for p, x in enumerate(w) if p not in gone)


@pytest.mark.parametrize("seed, most_blocks", [(1, 1000), (2, 1000), (1, 3), (2, 0)])
def test_strings_equal_all_windows_compared(spark, seed, most_blocks):
    docs = made_up_documents(seed, "abcd", "", 40)
    length, seen = 12, set()
    got = {r.doc_id: r for r in remove_repeated_strings(spark.createDataFrame(docs, SCHEMA), length, 5, most_blocks).collect()}
    assert len(got) == len(docs)
    for i, text, *_ in docs:
        data = (text or "").encode()
        starts = []
        for s in range(len(data) - length + 1):
            if data[s : s + length] in seen:
                starts.append(s)
            seen.add(data[s : s + length])
        gone = covered(len(data), starts, length)
        assert got[i].kept == bytes(x for p, x in enumerate(data) if p not in gone), i
        assert got[i].n_removed == len(gone)


def test_a_phrase_that_all_documents_hold_is_no_repeated_passage(spark):
    phrase = " ".join(f"p{i}" for i in range(30))
    docs = [(i, f"{' '.join(f'a{i}x{k}' for k in range(20))} {phrase} {' '.join(f'b{i}x{k}' for k in range(20))}", 1, "x") for i in range(300)]
    docs += [(i + 1000, docs[i][1], 1, "x") for i in range(5)]
    found = remove_repeated_passages(spark.createDataFrame(docs, SCHEMA), most_blocks=50)
    assert {r.doc_id for r in found.filter("n_removed > 0").collect()} == {*range(5), *range(1000, 1005)}
    assert {r.n_removed for r in found.filter("n_removed > 0").collect()} == {70}


def test_factors_are_the_longest_strings_that_stand_elsewhere():
    rng = random.Random(5)
    blocks = [[rng.randrange(3) for _ in range(rng.randrange(1, 30))] for _ in range(12)] + [[7], [8, 9]]
    reference = Reference([np.array(b, dtype=np.uint64) for b in blocks])

    def longest(i, at):
        best = 0
        for j, other in enumerate(blocks):
            for start in range(len(other)):
                n = 0
                while (j, start) != (i, at) and blocks[i][at + n : at + n + 1] == other[start + n : start + n + 1] != []:
                    n += 1
                best = max(best, n)
        return best

    expected = set()
    for i, b in enumerate(blocks):
        begin, at = int(reference.begins[i]), 0
        assert reference.longest(begin + np.arange(len(b))).tolist() == [longest(i, k) for k in range(len(b))]
        while at < len(b):
            size = longest(i, at)
            if size >= 4:
                expected.add((begin + at, size))
            at += max(size, 1)
    starts, sizes = long_factors(reference, np.ones(len(blocks), dtype=bool), 4)
    assert set(zip(starts.tolist(), sizes.tolist())) == expected


def test_suffixes_are_sorted_with_their_common_prefixes():
    texts = [b"banana", b"anana", b"", b"bandana", b"a", b"aaaa", b"\0a\0"]
    place, common = sorted_suffixes(texts)
    joined = b"\1" + b"\1".join(texts) + b"\1"
    ends = [i for i in range(1, len(joined)) if joined[i] == 1]
    suffixes = [joined[p : next(e for e in ends if e >= p)] for p in place]
    assert suffixes == sorted(suffixes)
    assert len(suffixes) == sum(len(t) + 1 for t in texts)
    for k in range(len(texts), len(suffixes)):
        a, b = suffixes[k - 1], suffixes[k]
        shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert common[k] == shared


def test_suffixes_too_short_to_hold_a_string_take_no_part():
    texts = [b"banana", b"an", b"", b"bananas", b"nana"]
    joined = b"\0" + b"\0".join(texts) + b"\0"
    place, common = sorted_suffixes(texts, 4)
    found = [joined[p : joined.index(b"\0", p)] for p in place]
    assert found == [b"anana", b"ananas", b"anas", b"banana", b"bananas", b"nana", b"nana", b"nanas"]
    assert common.tolist() == [0, 5, 3, 0, 6, 0, 4, 4]


def test_equal_rows_missing_ids_and_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, 1, "x"), (1, text, 1, "x"), (None, text, 1, "x")], SCHEMA)
    assert sorted(r.n_removed for r in remove_repeated_passages(docs, 35).collect()) == [0, 50, 50]
    assert sorted(r.n_removed for r in remove_repeated_strings(docs, 100).collect()) == [0, len(text), len(text)]
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == remove_repeated_strings(none).count() == 0
