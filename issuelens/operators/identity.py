"""Repository identity: ids and names linked by shared names or renames.

The (id, name) pairs form a bipartite graph; its connected components are
found over the linked part of the graph only (see ``components``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from issuelens.operators.components import connected_components
from issuelens.session import cut_lineage


def _labels(linked: DataFrame) -> DataFrame:
    """``(repoid, label)``: the smallest id of each id's component. Ids are
    linked when they share a name, so each is joined to the smallest id of
    every name it was stored under."""
    first = linked.groupBy("reponame").agg(F.min("repoid").alias("first"))
    found = connected_components(linked.join(first, "reponame"), "repoid", "first")
    return (
        linked.select("repoid")
        .distinct()
        .join(found.withColumnRenamed("node", "repoid"), "repoid", "left")
        .select("repoid", F.coalesce("component", "repoid").alias("label"))
    )


def repo_identity_groups(current: DataFrame) -> DataFrame:
    """One row per repository id: ``group_id`` (the smallest id of its
    component), and the number of ids and of names in that component.

    Almost every repository has one id and one name that no other id uses;
    those form their own groups directly, and only the linked part of the
    graph (ids with several names, names with several ids, and everything
    connected to them) goes through propagation."""
    pairs = cut_lineage(
        current.where(F.col("repoid").isNotNull() & F.col("reponame").isNotNull())
        .select("repoid", "reponame")
        .distinct()
    )
    ids_per_name = pairs.groupBy("reponame").agg(F.count(F.lit(1)).alias("_ids"))
    names_per_id = pairs.groupBy("repoid").agg(F.count(F.lit(1)).alias("_names"))
    flagged = pairs.join(ids_per_name, "reponame").join(names_per_id, "repoid")
    alone = flagged.where((F.col("_ids") == 1) & (F.col("_names") == 1)).select(
        "repoid",
        F.col("repoid").alias("group_id"),
        F.lit(1).cast("long").alias("ids"),
        F.lit(1).cast("long").alias("names"),
    )
    linked = flagged.where((F.col("_ids") > 1) | (F.col("_names") > 1)).select("repoid", "reponame")
    labels = _labels(linked)
    ids = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ids"))
    names = (
        linked.join(labels, "repoid")
        .select("label", "reponame")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("names"))
    )
    grouped = labels.join(ids, "label").join(names, "label").select(
        "repoid",
        F.col("label").alias("group_id"),
        F.col("ids").cast("long").alias("ids"),
        F.col("names").cast("long").alias("names"),
    )
    return alone.unionByName(grouped)
