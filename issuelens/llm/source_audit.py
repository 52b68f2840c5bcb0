"""Audit of how the sources of a language differ in their use of words.

A corpus is mixed from sources, and one that uses words very unlike the others
(boilerplate, machine output, another topic) shows in its word counts. For each
source of a language this gives its divergence from every other one, and the
words that it uses more than the language does.

The shares p and q of a word in two sources contribute (p - q)**2 / (p + q),
in whole billionths. Nearly all words of a vocabulary are rare, so nearly all
counts are small and equal to many others. Counts are therefore held as
columns of runs: the vocabulary is put into an order in which words with the same
counts everywhere stand together, each source's column becomes runs of equal
counts, and two sources are compared by intersecting their runs. A contribution
is computed once for each common run and multiplied by its length.

The vocabulary is dealt into blocks of bounded size, whose sums are added up, so
neither a large language nor a large source is ever in one task.

Null texts, languages and sources count as empty strings. A source without
words, or a language without a vocabulary, still gets its rows. No rows in, no
rows out."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelens.llm.tables import map_rows, stored
from issuelens.llm.words import splitter

BILLION = 10**9


def count_words(docs: DataFrame, most: int = 400_000) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each word and documents
    with it, as partial counts. Every group also has a row without a word.
    ``most`` limits the words that a task holds before it passes them on."""
    split = splitter(digits=False)

    def flush(words: dict, holders: dict) -> dict:
        keys = [(*group, term) for group, found in words.items() for term in found]
        lang, source, term = zip(*keys)
        return {
            "lang": lang,
            "source": source,
            "term": [t and t.decode() for t in term],
            "n": [words[a, b][t] for a, b, t in keys],
            "docs": [holders[a, b][t] for a, b, t in keys],
        }

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        words, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        for lang, source, body in docs:
            group, found = words[lang, source], split(body)
            held -= len(group)
            group.update(found)
            group[None] += 0
            held += len(group)
            holders[lang, source].update(set(found))
            if held > most:
                yield flush(words, holders)
                words, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        if words:
            yield flush(words, holders)

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    counted = docs.select(*named, F.col("text").cast("binary"))
    return map_rows(counted, rows, "lang string, source string, term string, n long, docs long")


def kept_words(counts: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, n) of the words in enough documents of a language,
    and a row without a word for every source."""
    of_term = Window.partitionBy("lang", "term")
    # One shuffle by language and word serves the sums and the window.
    return (
        counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("holders", F.sum("docs").over(of_term))
        .filter(F.col("term").isNull() | (F.col("holders") >= min_docs))
        .select("lang", "source", "term", "n")
    )


def shares(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """The smoothed share of each count, in billionths."""
    # Exact whatever the size of the counts, which repeat a lot.
    values, at = np.unique(counts, return_inverse=True)
    found = [1 + BILLION * (int(c) + 2) // (total + 2 * vocabulary) for c in values]
    return np.array(found, dtype=np.int64)[at]


def contributions(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def cluster_equal(source: np.ndarray, term: np.ndarray, n: np.ndarray, terms: int) -> np.ndarray:
    """New places of the terms, such that those with equal counts in all
    sources stand together and those with similar totals are near."""
    pattern, total = np.zeros(terms, dtype=np.uint64), np.zeros(terms, dtype=np.int64)
    mixed = (source.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ n.astype(np.uint64)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    np.add.at(pattern, term, mixed ^ (mixed >> np.uint64(32)))
    np.add.at(total, term, n)
    place = np.empty(terms, dtype=np.int64)
    place[np.lexsort((pattern, total))] = np.arange(terms)
    return place


def run_lengths(places: np.ndarray, n: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and count of each run of equal counts; missing places are 0."""
    column = np.zeros(terms, dtype=np.int64)
    column[places] = n
    starts = np.append(0, np.flatnonzero(np.diff(column)) + 1)[: max(terms, 0)]
    return starts, column[starts]


def common_runs(a: np.ndarray, b: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the runs that start at ``a`` and ``b``: the run of each that every
    common run lies in, and its length."""
    starts = np.unique(np.concatenate([a, b]))
    lengths = np.diff(np.append(starts, terms))
    return np.searchsorted(a, starts, "right") - 1, np.searchsorted(b, starts, "right") - 1, lengths


def compare_block(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """One block of a language's vocabulary: for each pair of sources the sum of
    the contributions, and for each source its ``top`` words."""
    groups = rows[rows.term.isna()]
    lang, vocabulary = groups.lang.iloc[0], int(groups.vocabulary.iloc[0])
    names, totals = groups.source.to_numpy(), [int(t) for t in groups.n]
    rows = rows[rows.term.notna()]
    term, words = pd.factorize(rows.term)
    source = pd.Index(names).get_indexer(rows.source)
    n, terms = rows.n.to_numpy(), len(words)
    at = cluster_equal(source, term, n, terms)[term]
    order = np.argsort(source, kind="stable")
    edges = np.searchsorted(source[order], np.arange(len(names) + 1))
    own = [order[a:b] for a, b in zip(edges, edges[1:])]
    out = []

    columns = []
    for members, total in zip(own, totals):
        starts, values = run_lengths(at[members], n[members], terms)
        columns.append((starts, shares(values, total, vocabulary) if terms else values))
    for i, (a, p) in enumerate(columns):
        for j in range(i + 1, len(names)):
            b, q = columns[j]
            in_a, in_b, lengths = common_runs(a, b, terms)
            value = int((contributions(p[in_a], q[in_b]) * lengths).sum()) if terms else 0
            out += [(names[i], "pair", names[j], value), (names[j], "pair", names[i], value)]

    of_lang = np.zeros(terms, dtype=np.int64)
    np.add.at(of_lang, at, n)
    q = shares(of_lang, sum(totals), vocabulary) if terms else of_lang
    for name, members, total in zip(names, own, totals):
        if not len(members):
            continue
        p = shares(n[members], total, vocabulary)
        value = np.where(p > q[at[members]], contributions(p, q[at[members]]), -1)
        least = max(np.partition(value, -top)[-top] if len(value) > top else 0, 0)
        best = [(int(v), words[term[k]]) for v, k in zip(value, members) if v >= least]
        best.sort(key=lambda found: (-found[0], found[1]))
        out += [(name, "term", word, v) for v, word in best[:top]]
    found = pd.DataFrame(out, columns=["source", "part", "item", "value"])
    found.insert(0, "lang", lang)
    return found


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, block: int = 200_000) -> DataFrame:
    """(lang, source, part, item, value, rank). Part ``pair``: the divergence
    from every other source of the language, ``item``. Part ``term``: the
    ``top`` words that the source uses more than the language. A vocabulary is
    the words in at least ``min_docs`` documents of the language; ``block`` is
    the number of counts compared at once."""
    counts = stored(kept_words(count_words(docs), min_docs), "word-counts")
    blocks = counts.count() // block + 1
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("vocabulary"))
    # Every block of a vocabulary gets all the sources of its language.
    every = groups.join(sizes, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "source", F.lit(None).cast("string").alias("term"), "n", "vocabulary",
    )
    dealt = counts.filter("term IS NOT NULL").select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), "source", "term", "n",
        F.lit(None).cast("long").alias("vocabulary"),
    )
    schema = "lang string, source string, part string, item string, value long"
    found = stored(
        every.unionByName(dealt)
        .groupBy("lang", "block")
        .applyInPandas(lambda rows: compare_block(rows, top), schema),
        "source-blocks",
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(best))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
