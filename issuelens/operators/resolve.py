"""The repository a chat user meant, although its name was spoken, typed
loosely or is out of date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def match_key(name: Column) -> Column:
    """What two names must share to match: lower-cased letters, marks, numbers
    and slashes. A name without any of them only matches itself."""
    folded = F.regexp_replace(F.lower(name), r"[^/\p{L}\p{M}\p{N}]", "")
    return F.when(folded == "", name).otherwise(folded)


def asked_names(requests: DataFrame) -> DataFrame:
    """(repository, match): each distinct name that users gave."""
    named = requests.select("repository").where(F.col("repository") != "").distinct()
    return named.withColumn("match", match_key(F.col("repository")))


def rows_asked_about(log: DataFrame, asked: DataFrame) -> DataFrame:
    """All log rows of the repository ids ever stored under a matching name,
    so that the keyed read after it handles only those."""
    ids = log.join(asked, match_key(F.col("reponame")) == F.col("match"), "left_semi")
    return log.join(ids.select("repoid").distinct(), "repoid", "left_semi")


def resolve_request_repos(asked: DataFrame, current: DataFrame) -> DataFrame:
    """Per name: the id last stored under it, that id's present name and how
    many ids match. Exact matches come first; loose ones count only where no
    stored name is equal. Names that match nothing keep NULLs and 0 matches."""
    names = (
        current.where(F.col("reponame").isNotNull())
        .groupBy("repoid", "reponame")
        .agg(F.max(F.struct("eventtime", "seq")).alias("last"))
    )
    present = names.groupBy("repoid").agg(F.max_by("reponame", "last").alias("reponame"))
    exact = F.col("reponame") == F.col("repository")
    found = (
        asked.join(names.withColumn("match", match_key(F.col("reponame"))), "match")
        .groupBy("repository")
        .agg(
            F.max(F.struct(exact.alias("exact"), "last", "repoid")).alias("best"),
            F.count_if(exact).alias("equal"),
            F.count_distinct("repoid").alias("alike"),
        )
        .select(
            "repository",
            "best.repoid",
            F.when(F.col("equal") > 0, F.col("equal")).otherwise(F.col("alike")).alias("matches"),
        )
        .join(present, "repoid")
    )
    return asked.join(found, "repository", "left").select(
        "repository", "repoid", "reponame", F.coalesce("matches", F.lit(0)).alias("matches")
    )
