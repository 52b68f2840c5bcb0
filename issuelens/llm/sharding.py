"""Placement of documents on storage shards by a hierarchical weighted hash
tree.

A document descends region, rack and shard levels. At each level every child
makes a hashed draw for the document, scaled by the weight below it, and the
best draw wins. A draw depends only on the document's id and the child's name,
so when a weight changes, documents move only into or out of that child. A new
shard comes as a branch of its own and takes documents only into itself.

Null ids all go to one shard. Repeated rows go to the same shard and get slots
of their own. Null texts have size 1. No rows in, no rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Region -> rack -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks: int = 2, regions: int = 2) -> Tree:
    """``shards`` equal shards dealt over racks and regions."""
    tree: Tree = {}
    for s in range(shards):
        region, rack = f"region-{s % regions}", f"rack-{s // regions % racks}"
        tree.setdefault(region, {}).setdefault(rack, {})[s] = 1.0
    return tree


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own."""
    number = sum(len(rack) for region in tree.values() for rack in region.values())
    return {**tree, f"region-of-{number}": {"rack-0": {number: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def shard_of(key: Column, tree: dict, path: str = "") -> Column:
    """The shard that ``key`` descends to."""
    draws, places = [], []
    for name, below in tree.items():
        node = f"{path}/{name}"
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node)), 11) + 0.5) / float(2**53)
        draws.append(F.log(uniform) / _weight(below))
        places.append(shard_of(key, below, node) if isinstance(below, dict) else F.lit(int(name)))
    if len(draws) == 1:
        return places[0]
    best = F.greatest(*draws)
    chosen = F.when(draws[0] == best, places[0])
    for draw, place in zip(draws[1:], places[1:]):
        chosen = chosen.when(draw == best, place)
    return chosen


def place_documents(docs: DataFrame, tree: Tree, parts: int = 256) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard, slot (gapless from 0 in
    each shard) and the shard after the tree has grown by one.

    Slots are numbered within ``parts`` hashed parts of each shard and shifted
    by the sizes of the parts before, so no task sees a whole shard. The table
    of part sizes has at most ``parts`` rows a shard."""
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    key = F.col("doc_id").cast("long")
    placed = docs.select(
        key.alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, grown(tree)).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)).alias("part"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("row", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("row") - 1).cast("long").alias("slot"),
            "grown_shard",
        )
    )
