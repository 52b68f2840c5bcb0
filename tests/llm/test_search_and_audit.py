"""Search, source audit and fingerprints against plain Python over small
made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from issuelens.llm import lexical_search
from issuelens.llm.lexical_search import rank_documents
from issuelens.llm.order_minhash import Shape, edited, fingerprint, fingerprint_documents, likeness, measure_edits
from issuelens.llm.source_audit import audit_sources

# The columns after the source only clash with names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, block long, key long"
ODD = [None, "", " \n\t ", "word", "é" * 3000, "a b c d e f " * 2000, "İ ẞ 漢字 İ", "x9 X9 9"]


def frame(spark, rows):
    return spark.createDataFrame([(*row, 7, "t", 1, 2) for row in rows], SCHEMA)


def made_up(seed, count=400):
    rng = random.Random(seed)
    words = [f"W{rng.randrange(10**rng.randrange(1, 5))}" + rng.choice(["", "é", "a"]) for _ in range(3000)]
    words += ["The", "of"] * 300
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(count)] + ODD
    texts += texts[:9] + texts[:3]
    langs, sources = ["en", "en", "de", None, ""], [f"s{i}" for i in range(6)] + [None, "s0", "s0"]
    return [(i, t, rng.choice(langs), rng.choice(sources)) for i, t in enumerate(texts)]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def best_documents(docs, items, top):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    found = [(i, Counter(word.findall(lower(t)))) for i, t, *_ in docs]
    found = [(i, c, c.total()) for i, c in found if c]
    total, df = sum(n for *_, n in found), Counter(w for _, c, _ in found for w in c)
    weight = {w: math.floor(1000 * math.log((2 * len(found) + 2) / (2 * n + 1))) for w, n in df.items()}
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c, n in found:
            m = 10 + 90 * n * len(found) // total
            score = sum(
                weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(word.findall(lower(text))) if w in c
            )
            if score:
                scored.append((-score, doc_id))
        rows += [(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("bucket, block", [(4096, 10**6), (16, 900)])
def test_search_finds_the_best_documents(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    docs = made_up(1)
    items = [(k, docs[k * 7][1]) for k in range(20)] + [(50, None), (51, ""), (52, "nowhere"), (53, "word The")]
    bench = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    got = rank_documents(frame(spark, docs), bench, 10, block).collect()
    assert sorted(map(tuple, got)) == sorted(best_documents(docs, items, 10))


def test_search_without_documents_or_items(spark):
    some, none = frame(spark, made_up(2, 5)), frame(spark, [])
    items = spark.createDataFrame([(1, "the word")], "item_id long, text string")
    assert rank_documents(none, items).count() == rank_documents(some, items.limit(0)).count() == 0


def divergences(docs, min_docs, top):
    word = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, holders = {}, {}
    for _, text, lang, source in docs:
        words = word.findall(lower(text))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
        holders.setdefault(lang or "", Counter()).update(set(words))
    rows = []
    for lang, groups in counts.items():
        kept = [w for w, n in holders[lang].items() if n >= min_docs]
        whole = Counter(w for c in groups.values() for w in c.elements())

        def share(c):
            n = sum(c[w] for w in kept)
            return {w: 1 + 10**9 * (c[w] + 2) // (n + 2 * len(kept)) for w in kept}

        p = {source: share(c) for source, c in groups.items()}
        q = share(whole)
        for source in groups:
            a = p[source]
            pairs = [(-sum((a[w] - b[w]) ** 2 // (a[w] + b[w]) for w in kept), o) for o, b in p.items() if o != source]
            terms = [(-((a[w] - q[w]) ** 2 // (a[w] + q[w])), w) for w in kept if groups[source][w] and a[w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return rows


@pytest.mark.parametrize("block", [10**6, 100])
def test_audit_equals_sums_over_every_word(spark, block):
    docs = made_up(3) + [(900, "1 2 3", "xx", "a"), (901, None, "xx", "b"), (902, "one", "yy", "a")]
    got = audit_sources(frame(spark, docs), min_docs=10, block=block)
    assert sorted(map(tuple, got.collect())) == sorted(divergences(docs, 10, 10))


def test_audit_of_no_documents(spark):
    assert audit_sources(frame(spark, [])).count() == 0


@pytest.mark.parametrize("partitions", [1, 4, 50])
def test_each_document_meets_the_next_one(spark, partitions):
    rng = random.Random(partitions)
    docs = [(rng.randrange(-(10**12), 10**12) * 3, *row[1:]) for row in made_up(4, 60)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: r for r in measure_edits(frame(spark, docs)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(docs)
    docs.sort(reverse=True)
    for (doc_id, text, *_), (_, other, *_) in zip(docs, docs[1:] + docs[:1]):
        row, text, other = got[doc_id], text or "", other or ""
        changed = text[: len(text) - len(text) // 3] + other[: len(text) // 3]
        prints = [fingerprint(t) for t in (text, changed, other)]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (prints[0].hex(), prints[1].hex())
        assert (row.near_edited, row.near_next) == (likeness(*prints[:2]), likeness(prints[0], prints[2]))


def test_fingerprints_of_odd_rows(spark):
    docs = [(5, "same"), (5, "same"), (None, "other"), (None, None)]
    rows = frame(spark, [(*d, "en", "s") for d in docs])
    assert sorted(r.near_next for r in measure_edits(rows).collect()) == [0.0, 0.0, 0.0, 1.0]
    assert measure_edits(rows.limit(0)).count() == 0
    assert [r.near_next for r in measure_edits(rows.limit(1)).collect()] == [1.0]
    assert fingerprint_documents(rows).filter("fingerprint = X''").count() == 1


def test_likeness_falls_with_edits_and_moves():
    rng = random.Random(9)
    words = [f"{rng.randrange(10**6)}" for _ in range(300)]
    shape = Shape(slots=1024)
    whole = fingerprint(" ".join(words), shape)
    near = []
    for changed in (0, 5, 20, 80, 300):
        copy = list(words)
        for k in rng.sample(range(300), changed):
            copy[k] = "x" + copy[k]
        near.append(likeness(whole, fingerprint(" ".join(copy), shape)))
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[-1] < 0.3
    # The same k-mers but for one place, in another order.
    moved = likeness(whole, fingerprint(" ".join(words[150:] + words[:150]), shape))
    assert 0.4 < moved < 0.65


@pytest.mark.parametrize("n", [3, 20, 700, 5000])
def test_slots_pick_k_mers_evenly(n):
    """Two texts agree in a slot with the probability that ranks of their own
    for each slot would give."""
    rng = random.Random(n)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n + 7))
    more = text + "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n // 2))
    expected = n * (n - 1) / ((n + n // 2) * (n + n // 2 - 1))
    got = likeness(fingerprint(text, Shape(slots=4096)), fingerprint(more, Shape(slots=4096)))
    assert abs(got - expected) < 0.05


def test_edited_text_keeps_its_beginning():
    assert [edited(t, "XY") for t in ("", "ab", "abcdef", "abcdefghi")] == ["", "ab", "abcdXY", "abcdefXY"]
