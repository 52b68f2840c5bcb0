"""Issues by their number, which archive events carry and the stored issue
table lacks: a register of all issues and how soon each was answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from issuelens.functions.events import variant_kind
from issuelens.functions.times import parse_utc, utc_seconds
from issuelens.operators.ingest import archive_issue_events
from issuelens.operators.table import latest_per_key
from issuelens.schemas import REGISTER_SCHEMA

ISSUE = ("repoid", "number")


def json_long(value: F.Column) -> F.Column:
    """A VARIANT value where it is a 64-bit JSON integer."""
    whole = variant_kind(value).isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.when(whole, F.try_variant_get(value, "$", "bigint"))


def issue_number() -> F.Column:
    return json_long(F.col("_e.payload.issue.number"))


def issue_register(lines: DataFrame) -> DataFrame:
    """One row per issue (repository id and number) as of its latest event:
    name, title, author, state, labels and whether it is a pull request."""
    issue = "_e.payload.issue"
    pull_request = F.col(f"{issue}.pull_request")
    events = archive_issue_events(
        lines,
        REGISTER_SCHEMA,
        {
            "number": issue_number(),
            "author": F.col(f"{issue}.user.login"),
            "pull_request": F.coalesce(variant_kind(pull_request) != "VOID", F.lit(False)),
            "labels": F.coalesce(F.array_compact(F.col(f"{issue}.labels.name")), F.array().cast("array<string>")),
        },
    )
    columns = [
        *ISSUE,
        "reponame",
        "title",
        "author",
        "issuestate",
        "pull_request",
        "labels",
        "created_at",
        "closed_at",
        "eventtime",
    ]
    return latest_per_key(events, ISSUE, columns, ("eventtime", "seq")).select(*columns)


def first_response_time(lines: DataFrame) -> DataFrame:
    """Per issue, the first comment by someone other than its author and the
    seconds from the issue's creation to it; NULL while there is none."""
    author, user = F.col("_e.payload.issue.user.login"), F.col("_e.payload.comment.user.login")

    def valid(time: F.Column) -> F.Column:
        return F.when(parse_utc(time).isNotNull(), time)

    events = archive_issue_events(
        lines,
        REGISTER_SCHEMA,
        {
            "number": issue_number(),
            "opened": valid(F.col("_e.payload.issue.created_at")),
            "answered": F.when(author != user, valid(F.col("_e.payload.comment.created_at"))),
        },
    )
    # Valid times have one fixed form, so the least text is the earliest time.
    return (
        events.where(F.col("number").isNotNull())
        .groupBy(*ISSUE)
        .agg(F.min("opened").alias("created_at"), F.min("answered").alias("first_response_at"))
        .withColumn(
            "response_seconds",
            utc_seconds(F.col("first_response_at")) - utc_seconds(F.col("created_at")),
        )
    )
