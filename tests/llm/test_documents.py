"""Operators on whole documents against plain Python over small made-up rows."""

from __future__ import annotations

import os
import random
import re
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from issuelens.llm.byte_bpe import PIECES, PieceCoder, encode_texts, read_ranks
from issuelens.llm.decontaminate import find_benchmark_items
from issuelens.llm.fertility import judge_fertility, text_counts
from issuelens.llm.jaccard_join import band_keys, gram_set, join_similar, tree_links
from issuelens.llm.line_dedup import band_members, linked_lines, remove_lines, repeated_lines
from issuelens.llm.queries import URL_RULES, toxic_documents, vocabulary
from issuelens.llm.sharding import even_tree, place_documents
from issuelens.llm.shingles import parity_sketches, similarities
from issuelens.llm.toxicity import FULL, PATTERNS, PRIOR, Grammar, clause_patterns, learn_grammar, learn_stems, score_toxicity
from issuelens.llm.url_filter import judge_urls, propagate

# The columns after the text only clash with names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, component long, key string, _of string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts):
    rows = [(i, t, "en", 0, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(900, None), (901, ""), (902, " \n\t\n "), (903, "word"), (904, "é" * 5000), (905, "a b c d e f " * 3000)]


def near_copies(seed, count=60, size=60):
    rng = random.Random(seed)
    base = [[f"w{rng.randrange(9999)}" for _ in range(size)] for _ in range(6)]
    texts = []
    for i in range(count):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(size)] = f"X{rng.randrange(9)}"
        texts.append((i, " ".join(words)))
    return texts


def components(sets, percent):
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("block", [4000, 7])
def test_similar_documents_match_all_pairs(spark, block):
    texts = near_copies(3) + ODD + [(906, "WORD"), (907, "a b c D e f " * 3000)]
    sets = {}
    for i, t in texts:
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    got = join_similar(frame(spark, texts), 4, 85, block).collect()
    assert {r.doc_id: r.component_id for r in got} == components(sets, 85)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("size", [9, 10, 16])
def test_similar_short_texts_always_share_a_band(size):
    rng = random.Random(size)
    for _ in range(3000):
        text = " ".join(f"w{rng.randrange(9999)}" for _ in range(size))
        a, b = gram_set(text.encode(), 4), gram_set(f"{text} more".encode(), 4)
        assert len(a) + 1 == len(b) and set(band_keys(a)) & set(band_keys(b))


def test_a_group_of_near_copies_needs_few_links():
    import numpy as np

    sets = [np.unique(np.append(np.arange(1, 300), 1000 + k)).astype(np.uint64) for k in range(200)]
    assert len(list(tree_links(sets, 85))) == 199


def test_fuzzy_lines_keep_one_of_each_component(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank today and runs away"
    near = line.replace("today", "tonight")
    other = "an entirely different sentence about spark clusters and the shuffles that they have to do"
    docs = frame(spark, [(1, f"{other}\n{line}\n\nshort"), (2, f"{near}\nshort\n{near}"), (3, f"x\n{line}"), (3, None), *ODD])
    removed = repeated_lines(docs)
    assert {r.doc_id: r.removed for r in removed.collect()} == {2: [0, 1, 2], 3: [1]}
    left = remove_lines(docs, removed)
    assert left.columns == docs.columns and left.count() == docs.count()
    texts = {(r.doc_id, r.text) for r in left.collect()}
    assert {(1, f"{other}\n{line}\n\nshort"), (2, ""), (3, "x"), (3, None), (901, "")} <= texts


@pytest.mark.parametrize("low, high", [(1, 6), (3, 12)])
def test_lines_of_one_template_end_up_together(spark, low, high):
    """Against all pairs: lines made from one template, each with one or
    two words changed, of which many are similar but unlike the least line."""
    rng = random.Random(low)

    def word():
        return "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(low, high)))

    lines, grams = [], []
    for _ in range(40):
        template = [word() for _ in range(24)]
        for _ in range(24):
            copy = list(template)
            for k in rng.sample(range(24), rng.choice([1, 1, 2])):
                copy[k] = word()
            lines.append(" ".join(copy))
    lines = [line for line in dict.fromkeys(lines) if len(line) >= 30]
    grams = [{line[k : k + 5] for k in range(len(line) - 4)} for line in lines]
    keys = frame(spark, list(enumerate(lines))).selectExpr("doc_id", "xxhash64(text) AS key", "text AS line").persist()
    found = {r.key: r.component for r in linked_lines(keys, 0.8).collect()}
    label = [found.get(r.key, r.key) for r in keys.orderBy("doc_id").collect()]
    near = [(i, j) for i in range(len(lines)) for j in range(i) if len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])]
    together = sum(label[i] == label[j] for i, j in near)
    print(len(near), together)
    assert len(near) > 300 and together >= 0.99 * len(near)


def test_no_similar_lines_of_a_large_band_stay_apart(spark):
    """Against all pairs: hundreds of made-up lines that begin alike, most of
    which are unlike each other, so that no few of them stand for the rest."""
    rng = random.Random(4)

    def words(n):
        return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(6)) for _ in range(n))

    start = words(12)
    ends = [words(6) for _ in range(300)]
    lines = [f"{start} {end}{more}" for end in ends for more in ("", f" {words(1)}")]
    grams = [{line[k : k + 5] for k in range(len(line) - 4)} for line in lines]
    near = [(i, j) for i in range(len(lines)) for j in range(i) if len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])]
    keys = frame(spark, list(enumerate(lines))).selectExpr("doc_id", "xxhash64(text) AS key", "text AS line").persist()
    found = {r.key: r.component for r in linked_lines(keys, 0.8).collect()}
    label = [found.get(r.key, r.key) for r in keys.orderBy("doc_id").collect()]
    assert len(near) >= 300 and [pair for pair in near if label[pair[0]] != label[pair[1]]] == []
    assert len(set(label)) >= 250


def test_lines_with_a_phrase_in_common_seldom_share_a_band(spark):
    """Else the pairs to compare grow with the square of the lines."""
    # Made-up lines that begin alike and go on differently.
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(6)) for _ in range(n))
    start = words(8)
    lines = frame(spark, [(i, f"{start} {words(8)}") for i in range(400)])
    members = band_members(lines.selectExpr("xxhash64(text) AS key", "text AS line"))
    pairs = sum(n * (n - 1) // 2 for _, n in members.groupBy("band").count().collect())
    assert pairs < 0.5 * (400 * 399 // 2)


def test_parts_of_a_band_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr("issuelens.llm.line_dedup.TILE", 7)
    test_no_similar_lines_of_a_large_band_stay_apart(spark)


def test_shingle_sets_and_their_sketches():
    rng = random.Random(6)
    left = ["".join(rng.choice("abcé😀") for _ in range(rng.randrange(0, 90))) for _ in range(200)]
    right = [x[:40] + "b" + x[41:] for x in left]
    sets = [[{x[k : k + 5] for k in range(max(len(x) - 4, 1))} for x in side] for side in (left, right)]
    assert similarities(left, right, 5).tolist() == [len(a & b) / len(a | b) for a, b in zip(*sets)]
    (n, a), (m, b) = parity_sketches(left, 5), parity_sketches(right, 5)
    assert n.tolist() == [len(x) for x in sets[0]] and m.tolist() == [len(x) for x in sets[1]]
    differ = [sum(bin((int(v) ^ int(w)) % 2**64).count("1") for v, w in zip(*p)) for p in zip(a, b)]
    assert all(d <= len(x ^ y) for d, x, y in zip(differ, *sets)) and max(differ) > 5
    alone = [parity_sketches([x], 5)[1][0].tolist() for x in left]
    assert alone == a.tolist(), "a sketch does not depend on the other texts of its batch"


def test_lines_without_spaces_are_compared_whole(spark):
    # Made-up addresses and sentences that only begin alike.
    rng = random.Random(8)
    urls = ["https://www." + "".join(rng.choice("abcdefgh/") for _ in range(60)) for _ in range(4)]
    han = ["今天天气很好我们一起去公园" + "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(40)) for _ in range(3)]
    docs = frame(spark, [(i, t) for i, t in enumerate([*urls, *han, urls[0] + "x", han[1] + "。"])])
    assert {r.doc_id: r.removed for r in repeated_lines(docs).collect()} == {7: [0], 8: [0]}


def test_benchmark_items_are_found_whole_and_lightly_edited(spark):
    rng = random.Random(5)
    items = [" ".join(f"i{rng.randrange(99999)}" for _ in range(n)) for n in (20, 40, 60)]
    edited = items[2].split()
    edited[10] = "changed"
    texts = [(1, f"some words before {items[0].upper()} and after"), (2, items[1]), (3, "pre " + "\n ".join(edited) + " post")]
    texts += [(4, " ".join(items[1].split()[:12]) + " clean"), (5, "nothing of the kind in here at all"), *ODD]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "of the"), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in find_benchmark_items(frame(spark, texts), bench).collect()}
    assert got == {(1, 0, 3), (2, 1, 0), (3, 2, 1)}


def weighted_similarity(window, item):
    """Shared five-word shingles over all, each weighing its letters."""
    a, b = ({tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (window, item))
    weigh = lambda grams: sum(len(word) for gram in grams for word in gram)
    return weigh(a & b) / weigh(a | b)


def test_benchmark_search_equals_comparing_every_window(spark):
    rng = random.Random(12)
    items = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (18, 25, 40, 40, 60, 90)]
    texts = []
    for doc_id in range(90):
        item = list(items[doc_id % 6])
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(item))
            item[at : at + rng.randrange(2)] = [f"w{rng.randrange(300)}"] * rng.randrange(2)
        around = [[f"w{rng.randrange(300)}" for _ in range(rng.randrange(40))] for _ in "ab"]
        texts.append((doc_id, " ".join(around[0] + item + around[1])))
    expected = set()
    for doc_id, text in texts:
        words = text.split()
        for item_id, item in enumerate(items):
            starts = range(max(len(words) - len(item), 0) + 1)
            if max(weighted_similarity(words[k : k + len(item)], item) for k in starts) >= 0.8:
                expected.add((doc_id, item_id))
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(frame(spark, texts), bench).collect()}
    assert got == expected and 30 < len(got) < 90


def test_benchmark_items_cut_off_by_the_document_are_found(spark):
    rng = random.Random(6)
    item = [f"i{rng.randrange(99999)}" for _ in range(40)]
    other = [f"o{rng.randrange(99999)}" for _ in range(30)]
    parts = [item[2:] + other, other + item[:-2], item[1:], item[:-1], item[1:-1], item[:20] + other, item[:20]]
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    got = find_benchmark_items(frame(spark, [(i, " ".join(p)) for i, p in enumerate(parts)]), bench)
    assert {r.doc_id: r.start for r in got.collect()} == {0: 0, 1: 28, 2: 0, 3: 0, 4: 0}


def test_tokens_equal_the_reference_encoder_and_decode_back(spark):
    texts = near_copies(1, 5) + ODD + [(950, "don't  stop\n\n  漢字 😀 x y <|endoftext|> 12345 !!?")]
    path = vocabulary("byte_bpe_50k.tiktoken")
    encoder = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=read_ranks(path), special_tokens={})
    got = {r.doc_id: r for r in encode_texts(frame(spark, texts), path).collect()}
    for i, t in texts:
        ids = encoder.encode_ordinary(t or "")
        assert (got[i].n_tokens, bytes(got[i].ids)) == (len(ids), struct.pack(f"<{len(ids)}I", *ids))
        assert bytes(got[i].decoded).decode() == (t or "")


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "éж漢"])
def test_words_of_many_thousand_letters_are_encoded_whole(letters):
    ranks = read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    word = "".join(rng.choice(letters) for _ in range(20_000))
    coder = PieceCoder(ranks)
    coder.learn({word, "short"})
    assert coder.ids[word] == struct.pack(f"<{len(coder.ids[word]) // 4}I", *encoder.encode_ordinary(word))
    assert coder.bytes[word] == word.encode()


def test_text_counts_match_their_definitions():
    for text in ["", "a", "a b c a b c a\n\nx\nx\n x\n", "é# $$ <é> é# $$ <é>\n\n", " ".join("abcabcabdab")]:
        w = WORD.findall(text)
        grams = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        again = {k + d for k, g in enumerate(grams) if grams.count(g) > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert text_counts(text.encode()) == {
            "n_words": len(w),
            "word_chars": sum(map(len, w)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(again),
        }


def test_fertility_keeps_prose_and_drops_noise(spark, tables_root):
    docs = spark.read.parquet(str(tables_root / "sf0.01" / "documents.parquet"))
    labels = spark.read.parquet(str(tables_root / "sf0.01" / "labels.parquet"))
    kept = judge_fertility(docs, vocabulary("piece_bpe_32k.model"))
    rates = {r.quality: r.rate for r in kept.filter("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.5
    odd = judge_fertility(frame(spark, ODD), vocabulary("piece_bpe_32k.model")).collect()
    assert len(odd) == len(ODD) and not any(r.kept for r in odd if r.n_words < 50)


def test_short_clean_texts_are_kept_beside_long_ones(spark):
    # Made-up prose: common words often, rare ones seldom.
    model = vocabulary("piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=model)
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    words = [p[1:] for p in pieces if re.fullmatch("▁[a-z]{3,8}", p)][:3000]
    weights = [1 / (k + 3) for k in range(len(words))]
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choices(words, weights, k=60 if i < 40 else 800))) for i in range(120)]
    kept = {r.doc_id for r in judge_fertility(frame(spark, texts), model).filter("kept").collect()}
    assert len(kept & set(range(40))) >= 30 and len(kept) >= 108


def test_rare_insults_are_learned_from_texts_that_share_common_words(spark):
    # Made-up words stand for the insults; each is in 1 % of the toxic texts.
    rng = random.Random(4)
    rows = []
    for i in range(1000):
        words = ["the", "and", *(f"w{rng.randrange(300)}word" for _ in range(20))]
        rows.append((int(i < 500), " ".join([*words, f"{chr(97 + i % 100 // 10)}{chr(97 + i % 10)}zzgrub"] if i < 500 else words)))
    stems = learn_stems(spark.createDataFrame(rows, "toxic long, text string"))
    insults = {f"{a}{b}zzgrub" for a in "abcdefghij" for b in "abcdefghij"}
    assert all(any(w.startswith(s) for s in stems) for w in insults)


@pytest.mark.parametrize(
    "text, pattern",
    [
        ("You are a grubzzle.", "insult at target"),
        ("Grubzzle! Who, you?", "insult"),
        ("You are not a grubzzle.", "denied"),
        ("Not now, you grubzzle", "insult at target"),
        ("She said you are a grubzzle.", "reported"),
        ("I will kill you.", "threat at target"),
        ("Ich werde dich töten!", "threat at target"),
        ("Je vais te tuer", "threat at target"),
        ("Te mataré.", "threat at target"),
        ("I will not hurt you.", "denied"),
        ("The frost may kill plants. I told you.", None),
        ("", None),
    ],
)
def test_grammar_tells_clauses_apart(text, pattern):
    # A made-up word stands for the insult.
    found = dict(zip(PATTERNS, clause_patterns(text, {"grubz": FULL}, {})))
    assert {p for p, evidence in found.items() if evidence} == ({pattern} if pattern else set())


def test_a_threat_after_an_insult_keeps_both():
    found = dict(zip(PATTERNS, clause_patterns("I will kill you grubzzle", {"grubz": 3.0}, {})))
    assert (found["threat at target"], found["insult at target"]) == (FULL, 3.0)


def test_a_text_is_read_without_going_through_all_words_met_before():
    class Held(dict):
        def keys(self):
            raise AssertionError("the time for a text must not grow with the words held")

        __iter__ = items = values = keys

    known = Held({f"w{i}": None for i in range(1000)})
    found = dict(zip(PATTERNS, clause_patterns("w1, you grubzzle", {"grubz": FULL}, known)))
    assert found["insult at target"] == FULL and len(known) == 1003


def test_toxicity_of_odd_rows(spark):
    grammar = Grammar({"grubz": FULL}, tuple(PRIOR), -4.0)
    docs = frame(spark, [*ODD, (1, "You grubzzle"), (1, "You grubzzle"), (None, "I will hurt you")])
    scores = [(r.doc_id, r.score >= 0.7) for r in score_toxicity(docs, grammar).collect()]
    assert sorted(scores, key=str) == sorted([*((i, False) for i, _ in ODD), (1, True), (1, True), (None, True)], key=str)
    assert score_toxicity(frame(spark, []), grammar).count() == 0
    unlabelled = learn_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in score_toxicity(docs, unlabelled).collect()} == {0.0}


def test_toxicity_on_held_out_documents(spark, tables_root):
    folder = str(tables_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxic_documents(spark, folder).filter("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts[1, 0])
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_one(spark):
    docs = frame(spark, [(i, "é" * (i % 7)) for i in range(3000)] + [(5, None), (None, "x")])
    rows = place_documents(docs, even_tree(8), parts=16).collect()
    assert len(rows) == 3002
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 450
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    assert {r.size for r in rows if r.doc_id == 5} == {1, 11}


def test_url_rules_and_links(spark):
    urls = [
        ("https://WWW.Example.org/es/1?x#y", "example.org/es/", "block"),
        ("http://a.org/es/1", "org/", "allow"),
        ("http://example.org", None, "allow"),
        ("http://x.com/de/9", "com/de/", "block"),
        ("http://links-to-blocked.net/a", None, "block"),
        ("http://linked-by-trusted.net/a", None, "allow"),
        ("no scheme", None, "allow"),
        (None, None, "allow"),
    ]
    html = {1: '<a href="//linked-by-trusted.net/a">', 4: '<a href="http://X.com/de/9">'}
    pages = spark.createDataFrame([(i, u, html.get(i)) for i, (u, *_) in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(len(urls))] == [(r, v) for _, r, v in urls]
    assert (got[0].host, got[0].path, got[2].path, got[7].host) == ("www.example.org", "/es/1", "", "")


def test_rank_follows_links_forward_and_distrust_backward(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "c", 3), ("b", "d", 1)], "source string, target string, links long")
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("d", 0.0, 1.0)], "host string, trusted double, blocked double")
    got = {r.host: (round(r.trust, 4), round(r.distrust, 4)) for r in propagate(links, seeds, follow=0.5).collect()}
    assert got == {"a": (0.5, 0.125), "b": (0.25, 0.25), "c": (0.0938, 0.0), "d": (0.0312, 0.5)}


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        join_similar(none),
        repeated_lines(none),
        find_benchmark_items(none, items),
        judge_fertility(none, vocabulary("piece_bpe_32k.model")),
        place_documents(none, even_tree(8)),
        encode_texts(none, vocabulary("byte_bpe_50k.tiktoken")),
        judge_urls(pages, URL_RULES),
    ):
        assert found.count() == 0
