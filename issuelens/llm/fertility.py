"""Quality rules from how well a public tokenizer fits a text.

Clean prose of a language takes a steady number of characters per token, needs
few byte fallbacks and uses many different tokens. Symbol noise, shouting,
menus and loops leave those bands. The middle of each band is the corpus's own
median for the language, so the bands fit any kind of text; their widths are
parameters. A longer text uses more different tokens, so entropy is compared
only with that of texts of similar length. Plain counts (words, symbols, repeats) are reported as well, and
texts that are too short or mostly repeat themselves fail before any band.

Null and empty texts have no words and fail. Documents without a language are
judged against each other. Repeated rows are judged alike. No rows in, no rows
out."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelens.llm import fingerprints as fp
from issuelens.llm.tables import map_rows, stored

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """How far a text may lie from its language's medians."""

    least_chars_per_token: float = 0.93  # share of the median
    most_chars_per_token: float = 1.2
    most_fallback_above: float = 0.06  # share of tokens
    least_entropy_below: float = 1.1  # bits


def text_counts(body: bytes) -> dict:
    """Words, their characters, symbols, repeated lines and repeated words."""
    data = np.frombuffer(body, dtype=np.uint8)
    starts, ends = fp.word_bounds(data)
    n = len(starts)
    inside = np.count_nonzero((data & 0xC0) != 0x80) - (len(data) - int((ends - starts).sum()))
    lines = Counter(line for line in body.split(b"\n") if line.split())
    repeated = 0
    if n >= 3:
        grams = fp.gram_hashes(fp.prefix_sums(fp.word_codes(data, starts, ends)), 3)
        _, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
        again = counts[place] > 1
        hit = np.zeros(n, dtype=bool)
        for k in range(3):
            hit[k : k + len(again)] |= again
        repeated = int(hit.sum())
    return {
        "n_words": n,
        "word_chars": int(inside),
        "n_symbols": sum(body.count(bytes([s])) for s in SYMBOLS),
        "n_dup_lines": sum(lines.values()) - len(lines),
        "n_repeat_words": repeated,
    }


def token_figures(text: str, ids: list[int], is_byte: np.ndarray) -> dict:
    """Tokens, characters per token, share of byte fallbacks and entropy in bits."""
    if not ids:
        return {"n_tokens": 0, "chars_per_token": 0.0, "fallback": 0.0, "entropy": 0.0}
    tokens = np.array(ids)
    share = np.unique(tokens, return_counts=True)[1] / len(tokens)
    return {
        "n_tokens": len(tokens),
        "chars_per_token": len(text) / len(tokens),
        "fallback": float(is_byte[tokens].mean()),
        "entropy": float(-(share * np.log2(share)).sum()),
    }


def measure(docs: DataFrame, model_file: str) -> DataFrame:
    """The counts and token figures of every document."""

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
        is_byte = np.array([tokenizer.is_byte(i) for i in range(tokenizer.get_piece_size())])
        for doc_id, lang, body in docs:
            body = body or b""
            text = body.decode("utf-8", "replace")
            ids = tokenizer.encode(text, num_threads=1)
            row = text_counts(body) | token_figures(text, ids, is_byte)
            yield {"doc_id": [doc_id], "lang": [lang]} | {k: [v] for k, v in row.items()}

    return map_rows(
        docs.select(
            F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("binary")
        ),
        rows,
        "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, n_tokens long, chars_per_token double, fallback double, entropy double",
    )


def usual_entropy(clean: DataFrame, enough: int = 30) -> DataFrame:
    """(language, length_class, usual_entropy): the median of each class of
    lengths. A class of fewer than ``enough`` texts says little, so it takes the
    median of the next shorter class that has them, which is no higher than its
    own would be. Without one it keeps its own."""
    medians = clean.groupBy("language", "length_class").agg(
        F.percentile(F.round("entropy", 2), 0.5).alias("own"), F.count("*").alias("n")
    )
    # One row for each language and class, so the window stays small.
    shorter = Window.partitionBy("language").orderBy("length_class")
    known = F.last(F.when(F.col("n") >= enough, F.col("own")), ignorenulls=True).over(shorter)
    return medians.select("language", "length_class", F.coalesce(known, "own").alias("usual_entropy"))


def judge_fertility(
    docs: DataFrame,
    model_file: str,
    bands: Bands = Bands(),
    min_words: int = 50,
    most_repeated_percent: int = 50,
) -> DataFrame:
    """Every document's figures with base_failed and kept."""
    figures = (
        stored(measure(docs, model_file), "fertility")
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")),
        )
        .withColumn("language", F.coalesce("lang", F.lit("")))
        # Two classes for each doubling of the length.
        .withColumn("length_class", F.round(2 * F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int"))
    )
    clean = figures.filter("not base_failed")

    def median(name: str, digits: int):
        # Rounded values keep the exact median's table of counts small.
        return F.percentile(F.round(name, digits), 0.5).alias(f"usual_{name}")

    usual = clean.groupBy("language").agg(median("chars_per_token", 2), median("fallback", 3))
    near = (
        F.col("chars_per_token").between(
            F.col("usual_chars_per_token") * bands.least_chars_per_token,
            F.col("usual_chars_per_token") * bands.most_chars_per_token,
        )
        & (F.col("fallback") <= F.col("usual_fallback") + bands.most_fallback_above)
        & (F.col("entropy") >= F.col("usual_entropy") - bands.least_entropy_below)
    )
    return (
        figures.join(usual, "language", "left")
        .join(usual_entropy(clean), ["language", "length_class"], "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(False)))
        .drop("language", "length_class")
    )
