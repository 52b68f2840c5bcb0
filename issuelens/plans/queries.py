"""The named batch queries. Each takes a session and the folder that holds
the stored tables and returns a lazy DataFrame.

Queries over the keyed issue table name the columns they need, so the
last-write-wins step carries and shuffles only those, and the Parquet scan
reads only those."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from issuelens.operators import (
    answers,
    closers,
    contributors,
    identity,
    ingest,
    issues,
    register,
    resolve,
    similar,
    table,
    threads,
)
from issuelens.schemas import ISSUE_COLUMNS
from issuelens.session import new_run_folder, stored
from issuelens.sources import tables

CLOSER_COLUMNS = ["repoid", "eventtime", "reponame", "user", "eventtype", "issuestate", "seq"]
ISSUE_VIEW_COLUMNS = [
    "repoid", "eventtime", "created_at", "reponame", "title", "issuestate", "seq",
]


def _current(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    repo: str | None = None,
) -> DataFrame:
    """The keyed table; with ``repo``, only the ids ever stored under that
    name (the caller still filters the result by name)."""
    log = tables.issue_log(spark, folder)
    if repo is not None:
        log = table.rows_of_repo(log, repo)
    return table.current_issues(log, columns)


def _restored(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return table.restore_null_text(_current(spark, folder, columns))


# --- the keyed table -------------------------------------------------------


def issue_table_current(spark: SparkSession, folder: str) -> DataFrame:
    """The issue log read as its keyed table: last write wins per
    (repoid, eventtime)."""
    return _current(spark, folder)


def issue_events_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event once, keyed by (repoid, seq)."""
    return table.events_by_seq(tables.issue_log(spark, folder))


def restore_null_text(spark: SparkSession, folder: str) -> DataFrame:
    """The issue log with the legacy text null turned into NULL."""
    return table.restore_null_text(tables.issue_log(spark, folder))


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys under which different events of one repository overwrite each other."""
    return table.key_collisions(tables.issue_log(spark, folder))


def list_repo_names(spark: SparkSession, folder: str) -> DataFrame:
    """One repository name per stored row, duplicates kept."""
    return table.list_repo_names(_current(spark, folder, ["repoid", "eventtime", "reponame", "seq"]))


def merge_issue_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after upserting the storable issue-topic messages."""
    merged = tables.issue_log(spark, folder).unionByName(
        ingest.valid_wire_rows(tables.issue_messages(spark, folder))
    )
    return table.current_issues(merged)


# --- closing events and closers --------------------------------------------


def closed_issue_events(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Stored IssuesEvent rows in state closed; every repository, or the one
    named ``repo`` exactly."""
    return closers.closed_issue_events(_current(spark, folder, repo=repo), repo)


def count_closed_events_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Closed issue events per repository name, 0 included."""
    return closers.count_closed_events(_current(spark, folder, CLOSER_COLUMNS))


def user_close_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Closing events per (repository, user)."""
    return closers.user_close_counts(
        closers.closed_issue_events(_current(spark, folder, CLOSER_COLUMNS))
    )


def _top_closers(spark: SparkSession, folder: str) -> DataFrame:
    closed = closers.closed_issue_events(_current(spark, folder, CLOSER_COLUMNS))
    return closers.top_closer(closers.user_close_counts(closed))


def top_closer_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Who closed the most issues in each repository."""
    return _top_closers(spark, folder)


def top_closers_global(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most closing events over all repositories."""
    return closers.top_closers_global(
        closers.closed_issue_events(_current(spark, folder, CLOSER_COLUMNS))
    )


def approx_top_closer_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Top closer per repository with its count as an estimate."""
    return closers.approx_top_closer(
        closers.closed_issue_events(_current(spark, folder, CLOSER_COLUMNS))
    )


def bot_close_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: closing events and the share done by bot accounts."""
    return closers.bot_close_share(
        closers.closed_issue_events(_current(spark, folder, CLOSER_COLUMNS))
    )


def top_closer_answer_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """The top-closer sentence for every repository that has one."""
    return answers.top_closer_answers(_top_closers(spark, folder))


# --- open issues -------------------------------------------------------------


def open_issues_per_repo(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Issues whose latest snapshot is open; every repository, or those whose
    latest snapshot carries the name ``repo``."""
    found = issues.open_issues(_current(spark, folder, ISSUE_VIEW_COLUMNS, repo))
    return found if repo is None else found.where(F.col("reponame") == repo)


def count_open_issues_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Open issues per repository name, 0 included."""
    return issues.count_open_issues(_current(spark, folder, ISSUE_VIEW_COLUMNS))


def open_issue_answer_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """The open-issues sentence for every repository name."""
    return answers.open_issue_answers(count_open_issues_per_repo(spark, folder))


def weekly_open_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Open issues at the end of each week, per repository name."""
    return issues.weekly_open_issues(_current(spark, folder, ISSUE_VIEW_COLUMNS))


def weekly_issue_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Issues opened, closed and open at the week's end, per repository and week."""
    cols = ISSUE_VIEW_COLUMNS + ["eventtype", "action"]
    return issues.weekly_issue_flow(_current(spark, folder, cols))


def stale_open_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Open issues idle for more than three days before the newest event."""
    return issues.stale_open_issues(_current(spark, folder, ISSUE_VIEW_COLUMNS))


# --- per-issue views -------------------------------------------------------


def _lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    cols = ISSUE_VIEW_COLUMNS + ["eventtype", "action"]
    return issues.issue_lifecycle(_current(spark, folder, cols))


def issue_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per issue: span, comments, closes, reopens, current state."""
    return _lifecycle(spark, folder)


def reopened_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues reopened at least once."""
    return issues.reopened_issues(_lifecycle(spark, folder))


def issue_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Issues whose title changed, with the latest title."""
    cols = ISSUE_VIEW_COLUMNS + ["eventtype", "action"]
    return issues.issue_title_history(_current(spark, folder, cols))


def _durations(spark: SparkSession, folder: str) -> DataFrame:
    cols = ISSUE_VIEW_COLUMNS + ["closed_at"]
    return issues.close_durations(_restored(spark, folder, cols))


def time_to_close_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, lower median and maximum time to close per repository."""
    return issues.time_to_close(_durations(spark, folder))


def approx_time_to_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of time to close per repository."""
    return issues.approx_close_quantiles(_durations(spark, folder))


def first_comment_latency_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: issues with a comment, and the mean, lower median and
    maximum time from creation to the first comment."""
    cols = ISSUE_VIEW_COLUMNS + ["eventtype"]
    durations = issues.first_comment_durations(_restored(spark, folder, cols))
    summary = issues.time_to_close(durations)
    return summary.select(
        "reponame",
        F.col("closed_issues").alias("commented_issues"),
        "mean_hours",
        "median_seconds",
        "max_seconds",
    )


# --- activity ----------------------------------------------------------------

_ACTIVITY_COLUMNS = ["repoid", "eventtime", "reponame", "user", "eventtype", "action", "seq"]


def repo_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Repository ids linked through shared names or renames."""
    cols = ["repoid", "eventtime", "reponame", "seq"]
    return identity.repo_identity_groups(_current(spark, folder, cols))


# --- API records and reports -------------------------------------------------


def encode_wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows as issue-topic wire lines, one per seq."""
    return ingest.encode_issue_rows(tables.issue_log(spark, folder))


# --- archive ---------------------------------------------------------------


def read_archive_events(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per archive line that parses as a JSON object."""
    return ingest.archive_events(tables.archive_lines(spark, folder))


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines that cannot become events, with the reason."""
    return ingest.archive_rejects(tables.archive_lines(spark, folder))


def archive_event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive events per type and whether the producer keeps them."""
    return ingest.archive_event_type_counts(tables.archive_lines(spark, folder))


def publish_issue_events(spark: SparkSession, folder: str) -> DataFrame:
    """The producer's messages: issue events keyed by repository id."""
    return ingest.publish_events(tables.archive_lines(spark, folder))


def archive_to_issue_table(spark: SparkSession, folder: str) -> DataFrame:
    """Flat issue rows from the archive, one per event id."""
    return ingest.archive_issue_rows(tables.archive_lines(spark, folder))


def issue_register(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue of the archive with number, author, labels and state."""
    return register.issue_register(tables.archive_lines(spark, folder))


def first_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue: the wait for the first comment by someone else."""
    return register.first_response_time(tables.archive_lines(spark, folder))


def issue_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue of the archive with all its comments in order."""
    return threads.issue_threads(tables.archive_lines(spark, folder))


def issue_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which words occur in which issues of the archive, stored for lookups."""
    path = new_run_folder(spark, "search-index")
    threads.save_index(threads.search_index(tables.archive_lines(spark, folder)), path)
    return spark.read.parquet(path)


def count_contributors_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts contributed code to each repository."""
    return contributors.count_contributors(tables.archive_lines(spark, folder))


def issue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue's versions with the period in which each was valid."""
    columns = ["repoid", "eventtime", "created_at", "reponame", "title", "issuebody", "issuestate", "closed_at"]
    return issues.issue_history(_restored(spark, folder, columns))


def similar_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Beside each issue, the earlier one with the most similar title."""
    issues = register.issue_register(tables.archive_lines(spark, folder))
    return similar.similar_issues(issues.where(~F.col("pull_request")))


def late_archive_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive file: events from before the file's hour."""
    return ingest.late_archive_events(tables.archive_lines(spark, folder))


def hourly_archive_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Archive events per hour of event time and type."""
    return ingest.hourly_archive_volume(tables.archive_lines(spark, folder))


def repeated_archive_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events found on more than one archive line."""
    return ingest.repeated_archive_events(tables.archive_lines(spark, folder))


def top_closer_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Who closed the most issues in each repository, from raw archive lines."""
    rows = ingest.archive_issue_rows(tables.archive_lines(spark, folder))
    current = table.current_issues(rows, CLOSER_COLUMNS)
    return closers.top_closer(closers.user_close_counts(closers.closed_issue_events(current)))


# --- topics ------------------------------------------------------------------


def decode_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic messages as text."""
    from issuelens.sources.topics import decode_messages

    return decode_messages(tables.event_messages(spark, folder))


def flatten_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve flat fields of every raw event message."""
    return ingest.flatten_event_messages(tables.event_messages(spark, folder))


def topic_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per key on the raw event topic, with each key's share."""
    return ingest.topic_key_counts(tables.event_messages(spark, folder))


def topic_replay_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent more than once to the raw event topic."""
    return ingest.topic_replay_duplicates(tables.event_messages(spark, folder))


def decode_wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Issue-topic wire lines decoded, with a verdict per message."""
    return ingest.decode_wire_lines(tables.issue_messages(spark, folder))


def wire_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Issue-topic messages that cannot be stored."""
    return ingest.wire_line_rejects(tables.issue_messages(spark, folder))


# --- chat ----------------------------------------------------------------------


def normalize_request_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Chat questions with spaces removed from repository names."""
    return answers.normalize_request_repos(tables.chat_requests(spark, folder))


def carry_repo_context(spark: SparkSession, folder: str) -> DataFrame:
    """Chat questions with the repository carried over within a session."""
    return answers.carry_repo_context(tables.chat_requests(spark, folder))


_ANSWER_COLUMNS = sorted(set(CLOSER_COLUMNS + ISSUE_VIEW_COLUMNS))


def _answer_stats(current: DataFrame, count_closed: bool) -> DataFrame:
    closed = closers.closed_issue_events(current)
    top = closers.top_closer(closers.user_close_counts(closed))
    if count_closed:
        return answers.answer_statistics(closers.count_closed_events(current), "closed_events", top)
    return answers.answer_statistics(issues.count_open_issues(current), "open_issues", top)


def _asked_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table of the repositories that the chat questions name. It is
    stored, for the counts and the closers all read it."""
    names = answers.asked_repos(tables.chat_requests(spark, folder))
    log = table.rows_of_repos(tables.issue_log(spark, folder), names)
    return stored(table.current_issues(log, _ANSWER_COLUMNS), "asked-issues")


def _answers(spark: SparkSession, folder: str, current: DataFrame, count_closed: bool = False) -> DataFrame:
    questions = answers.with_context(tables.chat_requests(spark, folder))
    return answers.answers_with_results(questions, _answer_stats(current, count_closed))


def answer_chat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to every chat question, counting open issues."""
    return _answers(spark, folder, _asked_issues(spark, folder)).select(*answers.REQUEST_KEY, "intent", "repository", "text", "answered")


def answer_chat_requests_closed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to every chat question, counting closed issue events as the
    original endpoint does."""
    return _answers(spark, folder, _asked_issues(spark, folder), count_closed=True).select(
        *answers.REQUEST_KEY, "intent", "repository", "text", "answered"
    )


def resolve_request_repos(spark: SparkSession, folder: str) -> DataFrame:
    """The stored repository behind each name that chat users gave."""
    asked = resolve.asked_names(tables.chat_requests(spark, folder))
    log = resolve.rows_asked_about(tables.issue_log(spark, folder), asked)
    current = table.current_issues(log, ["repoid", "eventtime", "reponame", "seq"])
    return resolve.resolve_request_repos(asked, table.restore_null_text(current, ["reponame"]))


def answer_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows accompanying each computed answer."""
    current = _asked_issues(spark, folder)
    return answers.answer_result_rows(_answers(spark, folder, current), issues.open_issues(current))


def unmatched_request_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Repository names asked about that match no stored repository."""
    context = answers.carry_repo_context(tables.chat_requests(spark, folder))
    return answers.unmatched_request_repos(
        context, _current(spark, folder, ["repoid", "eventtime", "reponame", "seq"])
    )


def chat_intent_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and computed answers per intent."""
    return answers.chat_intent_summary(_answers(spark, folder, _asked_issues(spark, folder)))
