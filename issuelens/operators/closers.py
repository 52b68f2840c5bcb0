"""Who closes issues: closing events, per-user counts and top closers.

Closing events are counted, not issues: closing one issue twice counts twice.
Per-(repository, user) counts are combined map-side before any shuffle, so a
busy repository or a bot that closes a third of all issues costs one hash
aggregate, not one task holding all its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from issuelens.operators.issues import CLOSED, ISSUES_EVENT


def closed_issue_events(current: DataFrame, repo: str | None = None) -> DataFrame:
    """What the open-issues endpoint returns as coded: ``IssuesEvent`` rows in
    state ``closed``, both exact. The action is not tested, so a double close
    gives two rows and comments never appear. ``repo`` narrows to one exact
    name; the default keeps every repository."""
    rows = current.where(
        (F.col("eventtype") == ISSUES_EVENT) & (F.col("issuestate") == CLOSED)
    )
    if repo is not None:
        rows = rows.where(F.col("reponame") == repo)
    return rows


def count_closed_events(current: DataFrame) -> DataFrame:
    """Closed issue events per repository name, every stored name present and
    0 where there are none."""
    return (
        current.where(F.col("reponame").isNotNull())
        .groupBy("reponame")
        .agg(
            F.count(
                F.when(
                    (F.col("eventtype") == ISSUES_EVENT) & (F.col("issuestate") == CLOSED), F.lit(1)
                )
            ).alias("closed_events")
        )
    )


def user_close_counts(closed: DataFrame) -> DataFrame:
    """Closing events per (repository, user); a NULL user is a group of its
    own, logins compare exactly."""
    return (
        closed.where(F.col("reponame").isNotNull())
        .groupBy("reponame", "user")
        .agg(F.count(F.lit(1)).alias("closed_count"))
    )


def top_closer(counts: DataFrame) -> DataFrame:
    """Per repository, the user with the most closing events.

    Ties go to the smallest login by code point (Spark compares UTF-8 bytes,
    which is code-point order); a NULL user loses every tie. The pick is a
    ``min`` over ``(-count, user is null, user)``, an ordinary aggregate with a
    partial step, so no repository's users are ranked in one sorted window."""
    best = counts.groupBy("reponame").agg(
        F.min(
            F.struct(
                (-F.col("closed_count")).alias("neg_count"),
                F.col("user").isNull().alias("no_user"),
                F.col("user").alias("user"),
            )
        ).alias("_best")
    )
    return best.select(
        "reponame",
        F.col("_best.user").alias("user"),
        (-F.col("_best.neg_count")).alias("closed_count"),
    )


def top_closers_global(closed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most closing events over all repositories, ties
    by login, with the number of repositories they closed in. The top-k is a
    per-partition take-ordered step, then a merge of at most ``k`` rows per
    partition."""
    per_repo = (
        closed.where(F.col("user").isNotNull())
        .groupBy("user", "reponame")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_user = per_repo.groupBy("user").agg(
        F.sum("_n").alias("closed_count"),
        F.count("reponame").alias("repos"),
    )
    top = per_user.orderBy(F.desc("closed_count"), F.asc("user")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("closed_count"), F.asc("user")))
    return top.select(
        rank.cast("long").alias("rank"),
        "user",
        F.col("closed_count").cast("long").alias("closed_count"),
        F.col("repos").cast("long").alias("repos"),
    )


def approx_top_closer(closed: DataFrame) -> DataFrame:
    """Top closer per repository with its count as an estimate.

    The per-(repository, user) counts come from a hash aggregate whose memory
    per task is bounded (it spills), followed by an aggregate with a partial
    step, so even the busiest repository needs no per-group buffer; the result
    is exact, which is within any error bound."""
    counts = user_close_counts(closed.where(F.col("user").isNotNull()))
    top = top_closer(counts)
    return top.select("reponame", "user", F.col("closed_count").cast("double").alias("closed_estimate"))


# Logins of app accounts end with this suffix.
BOT_SUFFIX = "[bot]"


def bot_close_share(closed: DataFrame) -> DataFrame:
    """Per repository: closing events, those performed by bot accounts (login
    ending in ``[bot]``), and the bots' share. One hash aggregate."""
    is_bot = F.coalesce(F.col("user").endswith(BOT_SUFFIX), F.lit(False))
    agg = (
        closed.where(F.col("reponame").isNotNull())
        .groupBy("reponame")
        .agg(
            F.count(F.lit(1)).alias("closes"),
            F.count(F.when(is_bot, F.lit(1))).alias("bot_closes"),
        )
    )
    return agg.withColumn("bot_share", F.col("bot_closes") / F.col("closes"))
