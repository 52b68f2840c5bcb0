"""Answering a whole table of chat questions in one job.

A question arrives already parsed into an intent and an optional repository
name. Names are normalized, a question without one takes the last name of
its conversation, and the answers come from per-repository statistics joined
to the questions. The statistics hold one row per repository name; the join
strategy is left to adaptive execution, which broadcasts them only when their
measured size is under the broadcast threshold and else sort-merges, splitting
skewed partitions of a much-asked repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from issuelens.functions.text import open_issues_sentence, strip_spaces, top_closer_sentence

OPEN_ISSUES = "Open Issues"
MOST_CLOSED = "Most Issues Closed"
REQUEST_KEY = ("session_id", "turn")


def normalize_request_repos(requests: DataFrame) -> DataFrame:
    """Remove every ordinary space from the repository names; repeats kept."""
    return requests.withColumn("repository", strip_spaces(F.col("repository")))


def with_context(requests: DataFrame, block_turns: int = 1024) -> DataFrame:
    """Questions with ``repository`` carried: the last non-empty name at or
    before each turn of its session.

    A running "last value" over a whole session would put a session with
    a huge number of questions in one task, so the scan is split: turns are cut
    into blocks of ``block_turns`` turn numbers, the last name is carried
    within each block, and each block takes over the last name of the nearest
    earlier block that has one. The second window sees one row per block,
    not per question."""
    unique = normalize_request_repos(
        requests.select("session_id", "turn", "intent", "repository", "fallback_text").distinct()
    )
    named = F.nullif(F.col("repository"), F.lit(""))
    blocked = unique.withColumn("_block", F.floor(F.col("turn") / F.lit(block_turns))).withColumn(
        "_named", named
    )
    in_block = Window.partitionBy("session_id", "_block").orderBy("turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = blocked.withColumn("_in_block", F.last("_named", ignorenulls=True).over(in_block))
    # Taken from the in-block result, which is already partitioned by block:
    # the value at a block's last turn is the block's last name.
    last_in_block = carried.groupBy("session_id", "_block").agg(
        F.max_by("_in_block", "turn").alias("_last")
    )
    earlier = Window.partitionBy("session_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous = last_in_block.select(
        "session_id", "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    joined = carried.join(previous, ["session_id", "_block"], "left")
    return joined.select(
        "session_id",
        "turn",
        "intent",
        F.col("repository").alias("repository_given"),
        F.coalesce("_in_block", "_carry").alias("repository"),
        "fallback_text",
    )


def carry_repo_context(requests: DataFrame) -> DataFrame:
    """Give each question without a repository the last non-empty repository
    named at or before it in its conversation. Retried questions (same
    session and turn) count once; sessions never share context."""
    return with_context(requests).drop("fallback_text")


def asked_repos(requests: DataFrame) -> DataFrame:
    """The repository names in the questions. Carrying a name over to further
    questions adds none."""
    return normalize_request_repos(requests.select("repository")).where("repository <> ''").distinct()


def answer_statistics(counts: DataFrame, count_column: str, closers: DataFrame) -> DataFrame:
    """Per repository name: the count an open-issues answer reports (from
    ``count_column`` of ``counts``) and the top closer with its count. Both
    inputs come out of aggregates on the name, so the join adds no shuffle."""
    return counts.join(closers, "reponame", "full_outer").select(
        "reponame",
        F.col(count_column).alias("n"),
        "user",
        "closed_count",
    )


def answers_with_results(questions: DataFrame, stats: DataFrame) -> DataFrame:
    """Every question of :func:`with_context` with its text, whether it was computed, and the values
    behind it (``user``, ``closed_count``)."""
    joined = questions.join(
        stats, F.col("repository") == F.col("reponame"), "left"
    )
    asks_open = (F.col("intent") == OPEN_ISSUES) & F.col("repository").isNotNull()
    asks_closer = (
        (F.col("intent") == MOST_CLOSED)
        & F.col("repository").isNotNull()
        & F.col("user").isNotNull()
    )
    text = (
        F.when(asks_open, open_issues_sentence(F.coalesce("n", F.lit(0)), F.col("repository")))
        .when(asks_closer, top_closer_sentence(F.col("user"), F.col("closed_count"), F.col("repository")))
        .otherwise(F.col("fallback_text"))
    )
    answered = F.coalesce(asks_open | asks_closer, F.lit(False))
    return joined.select(
        *REQUEST_KEY,
        "intent",
        "repository",
        text.alias("text"),
        answered.alias("answered"),
        "user",
        "closed_count",
    )


def answer_chat_requests(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """One answer per question: the open-issues or top-closer sentence, else
    the assistant's own fallback text."""
    return answers_with_results(with_context(requests), stats).select(
        *REQUEST_KEY, "intent", "repository", "text", "answered"
    )


def answer_result_rows(answers: DataFrame, open_issue_rows: DataFrame) -> DataFrame:
    """The rows shown with each computed answer: the open issues of the
    repository (one row each), or the top closer and count."""
    answered = answers.where("answered")
    issues = (
        answered.where(F.col("intent") == OPEN_ISSUES)
        .select(*REQUEST_KEY, "repository")
        .join(
            open_issue_rows.select(F.col("reponame").alias("repository"), "seq"),
            "repository",
        )
        .select(
            *REQUEST_KEY,
            F.lit("issue").alias("kind"),
            "seq",
            F.lit(None).cast("string").alias("user"),
            F.lit(None).cast("long").alias("closed_count"),
        )
    )
    closers = answered.where(F.col("intent") == MOST_CLOSED).select(
        *REQUEST_KEY,
        F.lit("closer").alias("kind"),
        F.lit(None).cast("long").alias("seq"),
        "user",
        F.col("closed_count").cast("long").alias("closed_count"),
    )
    return issues.unionByName(closers)


def unmatched_request_repos(context: DataFrame, current: DataFrame) -> DataFrame:
    """Repository names asked about that match no stored name, with the
    number of questions naming each."""
    names = (
        current.select(F.col("reponame").alias("repository"))
        .where(F.col("repository").isNotNull())
        .distinct()
    )
    asked = context.where(
        F.col("intent").isin(OPEN_ISSUES, MOST_CLOSED) & F.col("repository").isNotNull()
    )
    return (
        asked.join(names, "repository", "left_anti")
        .groupBy("repository")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def chat_intent_summary(answers: DataFrame) -> DataFrame:
    """Per intent: questions, computed answers and distinct sessions."""
    return answers.groupBy("intent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("answered"), F.lit(1))).alias("answered"),
        F.count_distinct("session_id").alias("sessions"),
    )


def open_issue_answers(open_counts: DataFrame) -> DataFrame:
    """The open-issues sentence for every repository name."""
    return open_counts.select(
        "reponame", open_issues_sentence(F.col("open_issues"), F.col("reponame")).alias("text")
    )


def top_closer_answers(closers: DataFrame) -> DataFrame:
    """The top-closer sentence for every repository that has a named closer."""
    return closers.where(F.col("user").isNotNull()).select(
        "reponame",
        top_closer_sentence(F.col("user"), F.col("closed_count"), F.col("reponame")).alias("text"),
    )
