"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.session import cut_lineage


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.filter("v > u")
        .join(least, "u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    rest = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that is not its component's least one;
    ``component`` is that least node.

    Alternates two steps that keep components whole and make their trees
    flatter, until all are stars. The number of rounds grows with the square of
    the logarithm of the largest component at most, whatever its shape. Every
    step aggregates before it shuffles, so a node with very many edges is no
    bottleneck, and the edges never become more."""
    edges = edges.select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    ).filter("u <> v")
    edges = cut_lineage(edges.distinct())
    state = None
    while True:
        sums = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if sums == state or sums[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = sums
        edges = cut_lineage(_link_smaller(_link_larger(edges)))
