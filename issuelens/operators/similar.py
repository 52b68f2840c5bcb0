"""For each issue, the earlier issue of its repository with the most similar
title, so that repeated reports are found.

Titles are compared as sets of words (shared words over all words). Comparing
all issues of a busy repository with each other would not end, so equal word
sets are compared once, and the search goes by falling thresholds: two sets at
least so similar must share one of their rarest words, the fewer of them the
higher the threshold. An issue that finds a partner at a threshold has found
its best one and leaves the search. The last threshold is 0, so none is missed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from issuelens.session import cut_lineage

ISSUE = ["repoid", "number"]
THRESHOLDS = (80, 60, 40, 25, 12, 0)  # percent


def _word_sets(issues: DataFrame) -> DataFrame:
    """(repoid, number, words, n): each distinct set of words at its first
    issue, with the words that are rarest in the repository first."""
    sets = issues.groupBy("repoid", "words").agg(F.min("number").alias("number"))
    words = sets.select(*ISSUE, F.explode("words").alias("word"))
    counts = words.groupBy("repoid", "word").agg(F.count(F.lit(1)).alias("uses"))
    return (
        words.join(counts.hint("merge"), ["repoid", "word"])
        .groupBy(*ISSUE)
        .agg(F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
        .select(*ISSUE, F.col("ranked.word").alias("words"), F.size("ranked").alias("n"))
    )


def _best_partners(asking: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(repoid, number, similar_to, similarity) of the sets in ``asking`` whose
    best earlier partner is at least ``percent`` similar."""
    # Of n words at least this many are shared, so one is among the n - shared + 1 rarest.
    shared = F.greatest(F.lit(1), F.ceil(F.col("n") * percent / 100 - 1e-9).cast("int"))
    rare = F.explode(F.slice("words", 1, F.col("n") - shared + 1)).alias("word")
    left = asking.select(*ISSUE, "words", "n", rare)
    right = sets.select(
        "repoid", F.col("number").alias("earlier"), F.col("words").alias("others"), F.col("n").alias("m"), rare
    )
    common = F.size(F.array_intersect("words", "others"))
    return (
        left.join(right.hint("merge"), ["repoid", "word"])
        .where("earlier < number")
        .where((100 * F.col("m") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("m")))
        .withColumn("common", common)
        .withColumn("whole", F.col("n") + F.col("m") - F.col("common"))
        .where(100 * F.col("common") >= percent * F.col("whole"))
        .groupBy(*ISSUE)
        .agg(F.max(F.struct((F.col("common") / F.col("whole")).alias("similarity"), (-F.col("earlier")).alias("back"))).alias("best"))
        .select(*ISSUE, (-F.col("best.back")).alias("similar_to"), "best.similarity")
    )


def similar_issues(issues: DataFrame) -> DataFrame:
    """``issues`` holds repoid, number and title, once per issue. Issues that
    share no word with an earlier one are left out."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1))
    issues = issues.select(*ISSUE, "title", F.sort_array(found).alias("words"))
    issues = cut_lineage(issues.where(F.size("words") > 0))
    sets = cut_lineage(_word_sets(issues))
    asking, rounds = sets, []
    for percent in THRESHOLDS:
        rounds.append(cut_lineage(_best_partners(asking, sets, percent)))
        asking = asking.join(rounds[-1].hint("merge"), ISSUE, "left_anti")
    first = issues.groupBy("repoid", "words").agg(F.min("number").alias("similar_to"))
    again = (
        issues.join(first.hint("merge"), ["repoid", "words"])
        .where("similar_to < number")
        .select(*ISSUE, "similar_to", F.lit(1.0).alias("similarity"))
    )
    partners = reduce(DataFrame.unionByName, rounds, again)
    return issues.select(*ISSUE, "title").join(partners.hint("merge"), ISSUE)
