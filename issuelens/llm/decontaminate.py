"""Search for benchmark items inside documents.

A window of a document, as many words long as an item, is compared with it as a
weighted set of five-word shingles. A window without a shingle of the item has
similarity 0, so only windows that hold one, at the same distance from their
start as in the item, are looked at; that leaves out none above the threshold.
Where such a window would reach past an end of the document, as with an item cut
off there, it is moved inside. A document shorter than the item is one window.
Each gets a SimHash fingerprint. Fingerprints are cut into one block more than
the Hamming radius, so that any two within the radius agree in a block, which
makes the search an equality join. The survivors are compared exactly: the
weight of the shared shingles over that of all, where a shingle weighs its
length in characters.

Letters count alike in either case, and any white space separates words. Items
of fewer than five words are too common to search for and are left out, as are
null texts. Repeated documents are reported alike and repeated items once each.
No rows in, no rows out.

Everything runs as DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelens.llm.tables import stored

SHINGLE = 5
BITS = 64


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingle_rows(df: DataFrame, id_col: str) -> DataFrame:
    """(id, n, at, h, size): each shingle's place, hash and characters."""
    w = df.select(F.col(id_col).cast("long").alias(id_col), words(F.col("text")).alias("w"))
    w = w.select(id_col, "w", F.size("w").alias("n")).filter(F.col("n") >= SHINGLE)

    def at(i: Column) -> Column:
        parts = [F.get("w", i + k) for k in range(SHINGLE)]
        return F.struct(F.xxhash64(*parts).alias("h"), sum(F.length(p) for p in parts).alias("size"))

    each = F.transform(F.sequence(F.lit(0), F.col("n") - SHINGLE), at)
    return w.select(id_col, "n", F.posexplode(each).alias("at", "s")).select(id_col, "n", "at", "s.h", "s.size")


def fingerprints(shingles: DataFrame, by: list[str]) -> DataFrame:
    """The SimHash of each group of weighted shingles: a bit is set where the
    shingles that have it outweigh the others."""
    votes = [
        F.sum(F.when(F.shiftright("h", b).bitwiseAND(F.lit(1)) == 1, F.col("size")).otherwise(-F.col("size"))).alias(f"v{b}")
        for b in range(BITS)
    ]
    bits = [F.when(F.col(f"v{b}") > 0, F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0)) for b in range(BITS)]
    whole = bits[0]
    for bit in bits[1:]:
        whole = whole.bitwiseOR(bit)
    return shingles.groupBy(*by).agg(*votes).select(*by, whole.alias("print"))


def blocks(fingerprint: Column, radius: int) -> Column:
    """radius + 1 blocks of bits, each with its number."""
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    return F.array(
        *[
            F.shiftright(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * 64 + k
            for k, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
    )


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 20
) -> DataFrame:
    """(doc_id, item_id, start, similarity): the word at which each item found
    in a document starts, at its most similar place."""
    of_items = shingle_rows(items, "item_id")
    asked = of_items.select("h", "item_id", F.col("n").alias("length"), F.col("at").alias("item_at")).distinct()
    # One row for each shingle of a document that an item has too.
    hits = shingle_rows(docs, "doc_id").join(asked, "h")
    last = F.greatest(F.col("n") - F.col("length"), F.lit(0))
    start = F.greatest(F.least(F.col("at") - F.col("item_at"), last), F.lit(0))
    # Stored, so that their number is known: the documents with a hit are few,
    # and their ids then go to the texts instead of all texts to the ids.
    pairs = stored(hits.select("doc_id", "item_id", start.alias("start"), "length").distinct(), "benchmark-hits")
    starts = pairs.select("doc_id", "start", "length").distinct()
    # The whole windows, for all shingles in them count.
    near = stored(starts.select("doc_id").distinct(), "benchmark-documents")
    texts = docs.select("doc_id", "text").join(near, "doc_id", "left_semi")
    inside = (F.col("at") >= F.col("start")) & (F.col("at") + SHINGLE <= F.col("start") + F.col("length"))
    windows = stored(
        shingle_rows(texts, "doc_id").join(starts, "doc_id").filter(inside).select("doc_id", "start", "length", "h", "size").distinct(),
        "benchmark-windows",
    )
    window, item = ["doc_id", "start", "length"], ["item_id", "n"]
    sets = of_items.select("item_id", "n", "h", "size").distinct()
    left = fingerprints(windows, window).withColumn("block", F.explode(blocks(F.col("print"), radius)))
    right = fingerprints(sets, item).withColumnRenamed("print", "item_print")
    right = right.withColumn("block", F.explode(blocks(F.col("item_print"), radius)))
    close = (
        left.join(pairs, window)
        .join(right, ["item_id", "block"])
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .select(*window, "item_id")
        .distinct()
    )
    total = windows.groupBy(*window).agg(F.sum("size").alias("window_weight"))
    item_total = sets.groupBy("item_id").agg(F.sum("size").alias("item_weight"))
    common = (
        close.join(windows, window)
        .join(sets.select("item_id", "h"), ["item_id", "h"])
        .groupBy(*window, "item_id")
        .agg(F.sum("size").alias("common"))
    )
    share = F.col("common") / (F.col("window_weight") + F.col("item_weight") - F.col("common"))
    return (
        common.join(total, window)
        .join(item_total, "item_id")
        .select("doc_id", "item_id", "start", share.alias("similarity"))
        .filter(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.similarity")
    )
