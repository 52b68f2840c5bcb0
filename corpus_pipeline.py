"""Cleaning of a document corpus for language-model training, stage by stage.

Every stage takes the session, the documents that the stage before it kept and
the folder of the stored tables. All but the last return documents with the
same columns; the last returns them as tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.byte_bpe import encode_texts
from issuelens.llm.decontaminate import find_benchmark_items
from issuelens.llm.fertility import judge_fertility
from issuelens.llm.jaccard_join import join_similar
from issuelens.llm.line_dedup import remove_lines, repeated_lines
from issuelens.llm.queries import vocabulary
from issuelens.llm.tables import matching, read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like clean text of their language."""
    judged = judge_fertility(docs, vocabulary("piece_bpe_32k.model"))
    return matching(docs, judged.filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat another line."""
    return remove_lines(docs, repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first, of each group of similar ones."""
    joined = join_similar(docs, words=5, percent=80)
    return matching(docs, joined.filter("doc_id <> component_id"), "left_anti")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return matching(docs, found, "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as token ids, with the checksum of what they decode to."""
    encoded = encode_texts(docs, vocabulary("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents. Each stage's result is written
    and read again, so a lost executor never sends the work back to the start."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
