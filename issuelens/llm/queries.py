"""Named jobs over a folder of stored tables, with production parameters.

Each takes a session and the folder, and returns one row per document or page
with the decision and digests that let two runs be compared cheaply. The
operators underneath return the texts, spans and figures themselves.

Vocabulary files are read from the folder in ``TOKENIZER_DIR``, which every
Python process of the cluster must have."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.byte_bpe import encode_texts
from issuelens.llm.decontaminate import find_benchmark_items
from issuelens.llm.fertility import judge_fertility
from issuelens.llm.jaccard_join import join_similar
from issuelens.llm.lexical_search import rank_documents
from issuelens.llm.line_dedup import repeated_lines
from issuelens.llm.order_minhash import measure_edits
from issuelens.llm.sharding import even_tree, place_documents
from issuelens.llm.source_audit import audit_sources
from issuelens.llm.substring_dedup import remove_repeated_passages
from issuelens.llm.suffix_dedup import remove_repeated_strings
from issuelens.llm.tables import read_table
from issuelens.llm.toxicity import learn_grammar, score_toxicity
from issuelens.llm.url_filter import Rule, judge_urls

URL_RULES = [
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 35 words or more that stand anywhere
    else, so that a model does not learn them by heart."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"), min_words=35)
    return found.select("doc_id", "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, of which a corpus needs one."""
    return join_similar(read_table(spark, folder, "documents"), words=4, percent=85)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A third of the documents, by the checksum
    of their id, is held out from learning to measure accuracy on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    grammar = learn_grammar(docs, labels.filter(~held_out))
    return score_toxicity(docs, grammar).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, which would spoil an evaluation."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by its address and its host's links."""
    found = judge_urls(read_table(spark, folder, "pages"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict")


def fuzzy_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines to remove from each document because another line, there or
    elsewhere, says nearly the same."""
    return repeated_lines(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document reads like clean text of its language."""
    found = judge_fertility(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot in it for every document, such that adding a shard
    moves documents only into the new one."""
    return place_documents(read_table(spark, folder, "documents"), even_tree(8)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as tokens and back, with digests of both."""
    found = encode_texts(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return found.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the strings of 100 bytes or more that stood earlier
    in the collection, so that one copy of each is left."""
    found = remove_repeated_strings(read_table(spark, folder, "documents"), min_bytes=100)
    return found.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.col("sha256").alias("kept_sha256"),
    )


def item_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item in their words, to see
    where an evaluation may have leaked from."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of a language differs from the others in its words, and
    by which words, to find sources that spoil a mix."""
    return audit_sources(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of each document, with its likeness to an edited copy and
    to another document as a measure of how well it tells the two apart."""
    return measure_edits(read_table(spark, folder, "documents"))
