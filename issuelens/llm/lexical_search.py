"""Ranked lexical search: the best documents of a whole collection for each item.

A document is a vector of impacts, one for each word that an item asks for:
the word's weight, which falls with the number of documents that hold it, times
its saturated frequency in a text of that length. The score of an item is the
sum of the impacts of its words, so it is the product of that vector with one
of ones and zeros.

Finding the greatest products without computing all of them follows from the
lengths of the vectors. The documents are sorted by length and cut into buckets
of similar length. No product exceeds the product of the two lengths, so once
an item has enough good documents, whole buckets are left out. Inside a bucket
the item's few heaviest coordinates are added up first; together with the
length of what remains they bound the score, and only documents that can
still enter the ranking are scored in full, with integers. The longest
documents are searched first, and the scores found there start the search of
all others.

Items are taken in blocks of bounded size, and each block is searched in all
documents. Null and empty texts have no words: as documents they are never
found, as items they find nothing. Texts with the same item_id are one item,
documents with the same doc_id are ranked each for itself, and documents without
one count in the statistics only. Without documents or items there are no rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issuelens.llm.tables import map_rows, stored, texts
from issuelens.llm.words import splitter

BUCKET = 4096
#: Coordinates that are added up to bound a score.
HEAVIEST = 8


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): the words of each document, and how often
    each word of the vocabulary occurs in it."""
    split = splitter(digits=True)

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        for doc_id, body in docs:
            words = split(body)
            found = Counter(map(vocabulary.get, words))
            found.pop(None, None)
            yield {"doc_id": [doc_id], "n": [len(words)], "terms": [list(found)], "counts": [list(found.values())]}

    return map_rows(texts(docs), rows, "doc_id long, n long, terms array<int>, counts array<int>")


def impact_vectors(counted: DataFrame, weights: np.ndarray, n_docs: int, n_words: int) -> DataFrame:
    """(doc_id, length, terms, impacts) of the documents with a word that an
    item asks for. ``weights`` are those of the vocabulary."""
    schema = to_arrow_schema(StructType.fromDDL("doc_id long, length double, terms array<int>, impacts array<long>"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, n, terms, counts = batch.columns
            if not len(doc_id):
                continue
            sizes = counts.value_lengths().to_numpy()
            tf = counts.flatten().to_numpy().astype(np.int64)
            m = np.repeat(10 + 90 * n.to_numpy() * n_docs // n_words, sizes)
            impacts = weights[terms.flatten().to_numpy()] * (10**9 * tf // (1000 * tf + 8 * m))
            edges = np.append(0, np.cumsum(sizes)).astype(np.int32)
            squares = np.add.reduceat(impacts.astype(float) ** 2, edges[:-1])
            columns = [doc_id, pa.array(np.sqrt(squares)), terms, pa.ListArray.from_arrays(edges, impacts)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    asked = counted.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return asked.mapInArrow(rows, "doc_id long, length double, terms array<int>, impacts array<long>")


class Bucket:
    """Vectors of similar length, the longest first, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        doc_id, length, terms, impacts = batch.columns
        self.ids, self.lengths = doc_id.to_numpy(), length.to_numpy()
        self.terms, self.impacts = terms.flatten().to_numpy(), impacts.flatten().to_numpy()
        self.sizes = terms.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        order = np.argsort(self.terms, kind="stable")
        self.edges = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.holders = np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        self.values = self.impacts[order].astype(float)
        self.peaks = np.zeros(n_terms)
        np.maximum.at(self.peaks, self.terms, self.impacts)

    def survivors(self, item: np.ndarray, least: int) -> np.ndarray:
        """Documents whose score can reach ``least``."""
        item = item[self.peaks[item] > 0]
        part, squares = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        heaviest = item[np.argsort(-self.peaks[item])[:HEAVIEST]]
        for term in heaviest:
            at = slice(self.edges[term], self.edges[term + 1])
            part[self.holders[at]] += self.values[at]
            squares[self.holders[at]] += self.values[at] ** 2
        rest = np.sqrt((len(item) - len(heaviest)) * np.maximum(self.lengths**2 - squares, 0))
        # The factor outweighs any rounding of the bound.
        return np.flatnonzero((part + rest) * (1 + 1e-9) >= least)

    def scores(self, item: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        asked = np.zeros(len(self.peaks), dtype=np.int64)
        asked[item] = 1
        sizes = self.sizes[docs]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[docs] - begins, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(self.impacts[at] * asked[self.terms[at]], begins)


def search(vectors: DataFrame, items: list[np.ndarray], n_terms: int, floors: np.ndarray, top: int) -> DataFrame:
    """(item, doc_id, score): the ``top`` documents of each partition for each
    item, without those that score less than the item's floor."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.maximum(floors, 1)
        ids = [np.zeros(0, dtype=np.int64) for _ in items]
        best = list(ids)
        for batch in batches:
            for start in range(0, len(batch), BUCKET):
                bucket = Bucket(batch.slice(start, BUCKET), n_terms)
                for i, item in enumerate(items):
                    if math.sqrt(len(item)) * bucket.lengths.max() * (1 + 1e-9) < least[i]:
                        continue
                    docs = bucket.survivors(item, least[i])
                    if not len(docs):
                        continue
                    scores = np.append(best[i], bucket.scores(item, docs))
                    found = np.append(ids[i], bucket.ids[docs])
                    first = np.lexsort((found, -scores))[:top]
                    first = first[scores[first] >= least[i]]
                    ids[i], best[i] = found[first], scores[first]
                    if len(first) == top:
                        least[i] = scores[first[-1]]
        sizes = [len(found) for found in ids]
        columns = [np.repeat(np.arange(len(items)), sizes), np.concatenate(ids), np.concatenate(best)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return vectors.mapInArrow(rows, "item long, doc_id long, score long")


def ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search_block(docs: DataFrame, words: dict[int, set[bytes]], top: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for items given as their sets of words."""
    spark = docs.sparkSession
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*words.values())))}
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_words = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    order = [F.desc("length"), F.col("doc_id")]
    vectors = impact_vectors(counted, weights, n_docs, max(n_words, 1))
    vectors = stored(vectors.repartitionByRange(*order).sortWithinPartitions(*order), "impact-vectors")

    items = [np.array([vocabulary[w] for w in found], dtype=np.int64) for found in words.values()]
    # The longest fiftieth sets the floors for the rest.
    cut = vectors.agg(F.percentile_approx("length", 0.98)).first()[0] or 0.0
    floors = np.zeros(len(items), dtype=np.int64)
    longest = search(vectors.filter(F.col("length") >= cut), items, len(vocabulary), floors, top)
    longest = stored(ranked(longest, top).drop("rank"), "longest-found")
    for item, score, n in longest.groupBy("item").agg(F.min("score"), F.count("*")).collect():
        if n == top:
            floors[item] = score
    rest = search(vectors.filter(F.col("length") < cut), items, len(vocabulary), floors, top)
    ids = spark.createDataFrame(list(enumerate(words)), "item long, item_id long")
    found = ranked(longest.unionByName(rest), top)
    return found.join(ids, "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with a score above
    0 for each item, the highest first and equal ones by doc_id. Items are
    searched in blocks of about ``block_chars`` characters."""
    split = splitter(digits=True)
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id IS NOT NULL")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        words: dict[int, set[bytes]] = {}
        for item_id, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            words.setdefault(item_id, set()).update(split((text or "").encode()))
        words = {item_id: asked for item_id, asked in words.items() if asked}
        if words:
            found = found.unionByName(search_block(docs, words, top))
    return found
