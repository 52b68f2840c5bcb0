"""Issues as people read them: each with its comments, and an index of the
words in them.

An issue's events each carry a snapshot of it, and comment events a comment as
well. Both are parts of a thread, of which the latest version counts. One
ranking per part finds it, so an event's texts are shuffled once for both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from issuelens.operators.ingest import archive_issue_events
from issuelens.operators.register import ISSUE, issue_number, json_long
from issuelens.operators.table import latest_per_key
from issuelens.schemas import REGISTER_SCHEMA

WORDS = r"([\p{L}\p{M}\p{N}]+)"
_SHARED = ["reponame", "title", "issuestate"]


def thread_parts(lines: DataFrame) -> DataFrame:
    """The latest version of every issue and of every comment, from archive
    lines: ``comment`` tells them apart, ``id`` is the comment's."""
    issue, comment = "_e.payload.issue", "_e.payload.comment"
    events = archive_issue_events(
        lines,
        REGISTER_SCHEMA,
        {
            "number": issue_number(),
            "author": F.col(f"{issue}.user.login"),
            "comment_id": json_long(F.col(f"{comment}.id")),
            "commenter": F.col(f"{comment}.user.login"),
            "commented_at": F.col(f"{comment}.created_at"),
        },
    ).where(F.col("number").isNotNull())

    def part(is_comment: bool, **columns: str | None) -> F.Column:
        texts = [F.col(c).alias(n) if c else F.lit(None).cast("string").alias(n) for n, c in columns.items()]
        part_id = F.col("comment_id") if is_comment else F.lit(0).cast("long")
        return F.struct(F.lit(is_comment).alias("comment"), part_id.alias("id"), *texts)

    whole = part(False, user="author", written_at="created_at", body="issuebody", **{c: c for c in _SHARED})
    one = part(True, user="commenter", written_at="commented_at", body="commentbody", **{c: None for c in _SHARED})
    parts = events.select(*ISSUE, "eventtime", "seq", F.inline(F.array(whole, one)))
    key = (*ISSUE, "comment", "id")
    return latest_per_key(parts, key, [*key, "user", "written_at", "body", *_SHARED], ("eventtime", "seq"))


def issue_threads(lines: DataFrame) -> DataFrame:
    """One row per issue with its texts and its comments in order of time."""
    latest = F.max(F.when(~F.col("comment"), F.struct(*_SHARED, "user", "written_at", "body"))).alias("_i")
    # Sorted by time, those without one first, then by id.
    comments = F.sort_array(F.collect_list(F.when(F.col("comment"), F.struct("written_at", "id", "user", "body"))))
    in_order = F.transform(
        comments,
        lambda c: F.struct(c["id"].alias("id"), c["user"].alias("user"), c["written_at"].alias("created_at"), c["body"].alias("body")),
    )
    threads = thread_parts(lines).groupBy(*ISSUE).agg(latest, in_order.alias("comments"))
    return threads.select(
        *ISSUE,
        "_i.reponame",
        "_i.title",
        F.col("_i.user").alias("author"),
        F.col("_i.body").alias("issuebody"),
        "_i.issuestate",
        F.col("_i.written_at").alias("created_at"),
        "comments",
    )


def search_index(lines: DataFrame) -> DataFrame:
    """How often each word occurs in an issue's title, and in its body and
    comments. A word is a run of letters, marks and digits, lower-cased."""
    parts = thread_parts(lines)
    texts = F.array(
        F.struct(F.col("title").alias("text"), F.lit(1).alias("title"), F.lit(0).alias("other")),
        F.struct(F.col("body").alias("text"), F.lit(0).alias("title"), F.lit(1).alias("other")),
    )
    words = parts.select(*ISSUE, F.inline(texts)).select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORDS), 1)).alias("word"), *ISSUE, "title", "other"
    )
    return words.groupBy("word", *ISSUE).agg(
        F.sum("title").alias("title_hits"), F.sum("other").alias("text_hits")
    )


def save_index(index: DataFrame, path: str) -> None:
    """Store an index in order of its words. Each file holds a range of them, so
    a lookup skips nearly all files by their statistics. The rows of a common
    word are spread over as many files as they need."""
    order = ("word", *ISSUE)
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The issues that hold a word, from a stored index."""
    return spark.read.parquet(path).where(F.col("word") == word.lower())
