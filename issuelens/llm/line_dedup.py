"""Removal of lines that repeat or nearly repeat another line of the collection.

A line is compared as its set of character shingles: the five characters from
every position on, so that lines without spaces are read whole too. To find
candidates it is a set of slightly longer shingles, of seven characters.

MinHash signatures of those sets are cut into bands, and lines with a band in
common are candidates. First each is compared with the least line of every band,
which puts most copies into one component. Then all lines of a band that are
still in different components are compared with each other, however many they
are. Sketches of the sets rule out most pairs without error. A pair counts if the
exact Jaccard similarity of its sets of short shingles is high enough. Components
of linked lines keep one line, the first by doc_id and line number. Equal lines
are one node of that graph, however many there are.

Lines of fewer than ``min_chars`` characters are too short to compare, and only
go where they repeat exactly. Blank lines always stay. Null and empty texts have
no lines to lose. Rows that share a doc_id are one document. A row without an id
keeps its text. No rows in, no rows out.

Edits that bring the short shingles to a similarity of 0.8 leave the long ones at
0.73 or more. A band is four values of a signature, which seldom all agree for
lines that have only a phrase in common; 99 % of similar lines agree in one of
the fourteen."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issuelens.llm.shingles import SKETCH, in_parts, least_values, parity_sketches, similarities
from issuelens.llm.tables import stored
from issuelens.operators.components import connected_components

SHORT, LONG = 5, 7
BANDS, ROWS = 14, 4
#: Lines of a band that one part of it holds.
TILE = 1000


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, at, line, key) of all lines but the blank ones."""
    return (
        docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .filter(F.trim("line") != "")
        .withColumn("key", F.xxhash64("line"))
    )


def _mapped(df: DataFrame, columns: Callable[..., list], schema: str) -> DataFrame:
    """``df`` with its long columns unchanged and, in place of its texts, what
    ``columns`` makes of them."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [c for c in batch.columns if pa.types.is_int64(c.type)]
            lines = [c.to_pylist() for c in batch.columns if not pa.types.is_int64(c.type)]
            for part in in_parts(lines[0]):
                kept = [c.slice(part.start, part.stop - part.start) for c in keys]
                made = [pa.array(c) for c in columns(*(x[part] for x in lines))]
                yield pa.RecordBatch.from_arrays(kept + made, schema=target)

    return df.mapInArrow(run, schema)


def band_members(lines: DataFrame) -> DataFrame:
    """(band, key): the lines of every band that different lines share."""
    values = ", ".join(f"m{i} int" for i in range(BANDS * ROWS))
    signatures = _mapped(lines.select("key", F.lower("line")), lambda x: list(least_values(x, LONG, BANDS * ROWS).T), f"key long, {values}")
    bands = [F.xxhash64(F.lit(b), *[f"m{b * ROWS + i}" for i in range(ROWS)]).alias(f"b{b}") for b in range(BANDS)]
    each = F.explode(F.array(*[f"b{b}" for b in range(BANDS)])).alias("band")
    # Dealt once by band, for the count and for the join with it.
    banded = signatures.select("key", *bands).distinct().select("key", each).repartition("band")
    # Most bands belong to one line and end here.
    shared = banded.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low <> high")
    return stored(banded.join(shared.select("band"), "band").select("band", "key"), "line-members")


def texts_and_sketches(lines: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, line) and (key, n, s0, s1, ...): the lines to compare, each once,
    and the size of its set of short shingles with the sketch of that set."""
    # Stored, so that its size is known before the texts are moved.
    asked = stored(members.select("key").distinct(), "line-asked")
    texts = lines.join(asked, "key", "left_semi").groupBy("key").agg(F.lower(F.first("line")).alias("line"))
    texts = stored(texts, "line-texts")

    def sketch(x: list[str]) -> list:
        n, bits = parity_sketches(x, SHORT)
        return [n, *bits.T]

    words = ", ".join(f"s{i} long" for i in range(SKETCH))
    return texts, stored(_mapped(texts, sketch, f"key long, n long, {words}"), "line-sketches")


def may_be_similar(similarity: float) -> Column:
    """Whether the sketches of a row's lines ``a`` and ``b`` leave it open that
    they are similar: sets so alike differ in few elements for their sizes."""
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SKETCH)])
    return differ * (1 + similarity) <= (1 - similarity) * (F.col("a.n") + F.col("b.n")) + 1e-6


def similar_lines(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of keys whose shingle sets are similar enough."""
    a, b = (texts.select(F.col("key").alias(c), F.col("line").alias(f"line_{c}")) for c in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "line_a", "line_b")
    measured = _mapped(both, lambda x, y: [similarities(x, y, SHORT)], "a long, b long, similarity double")
    return stored(measured.filter(F.col("similarity") >= similarity - 1e-12).select("a", "b"), "line-links")


def pairs_apart(members: DataFrame, found: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """(a, b): all lines with a band in common that are in different components
    of ``found`` so far and may be similar.

    A band of very many lines is dealt to tiles, each of which compares two
    parts of it, so no task holds more than a part."""
    placed = members.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    sizes = placed.groupBy("band").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("parts"),
        F.count("*").alias("lines"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    # Bands of two lines have been compared.
    left = placed.join(sizes.filter("lines > 2 AND low <> high").select("band", "parts"), "band")
    left = stored(left.join(sketches, "key").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")), "line-open")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    a = left.select("*", F.col("part").alias("i"), other.alias("j")).alias("a")
    b = left.select("*", F.col("part").alias("j"), other.alias("i")).alias("b")
    same_tile = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("band", "i", "j")]
    apart = (F.col("a.key") < F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
    met = a.join(b, reduce(Column.__and__, same_tile) & apart & may_be_similar(similarity))
    return met.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def linked_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """(key, component) of the lines that are similar to another one."""
    members = band_members(lines)
    texts, sketches = texts_and_sketches(lines, members)
    hubs = members.groupBy("band").agg(F.min("key").alias("hub"))
    pairs = members.join(hubs, "band").filter("key <> hub").select("key", "hub").distinct()
    met = pairs.join(sketches.alias("a"), F.col("a.key") == pairs["key"]).join(
        sketches.alias("b"), F.col("b.key") == F.col("hub")
    )
    met = met.filter(may_be_similar(similarity)).select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))
    links = similar_lines(texts, met, similarity)
    found = connected_components(links, "a", "b")
    apart = stored(pairs_apart(members, found, sketches, similarity), "line-pairs")
    links = links.union(similar_lines(texts, apart, similarity))
    return connected_components(links, "a", "b").withColumnRenamed("node", "key")


def repeated_lines(docs: DataFrame, similarity: float = 0.8, min_chars: int = 30) -> DataFrame:
    """(doc_id, removed): the numbers, from 0, of the lines that another line
    stands for. Documents that lose no line are left out."""
    lines = lines_of(docs)
    components = linked_lines(lines.filter(F.length(F.trim("line")) >= min_chars), similarity)
    place = F.struct("doc_id", "at")
    places = (
        lines.select("doc_id", "at", "key")
        .join(components, "key", "left")
        .select("doc_id", "at", F.coalesce("component", "key").alias("component"))
    )
    places = stored(places, "line-places")
    first = places.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return (
        places.join(first, "component")
        .filter((F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") != F.col("first.at")))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("at")).alias("removed"))
    )


def remove_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the same columns and without the removed lines."""
    gone = F.col("r.removed")
    left = F.filter(F.split("d.text", "\n"), lambda _, at: ~F.array_contains(gone, at))
    text = F.when(gone.isNull(), F.col("d.text")).otherwise(F.array_join(left, "\n"))
    joined = docs.alias("d").join(removed.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
