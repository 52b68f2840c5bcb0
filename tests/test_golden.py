"""Hand-worked answers on the golden events: reopen, double close, a key
collision, a tie, and a repository without closes."""

from __future__ import annotations

from issuelens.operators import answers, closers, ingest, issues, table
from issuelens.schemas import ARCHIVE_LINE_SCHEMA
from tests.fixtures import golden_archive_lines, golden_issue_log, golden_requests


def _seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_producer_filter_keeps_comments_not_pushes(spark):
    lines = spark.createDataFrame(golden_archive_lines(), ARCHIVE_LINE_SCHEMA)
    published = ingest.publish_events(lines)
    assert sorted(int(r["event_id"]) for r in published.collect()) == list(range(1, 12))


def test_archive_rows_equal_stored_rows(spark):
    lines = spark.createDataFrame(golden_archive_lines(), ARCHIVE_LINE_SCHEMA)
    from_archive = ingest.archive_issue_rows(lines)
    stored = golden_issue_log(spark)
    assert sorted(map(tuple, from_archive.collect())) == sorted(map(tuple, stored.collect()))


def test_key_collision_keeps_latest_write(spark):
    log = golden_issue_log(spark)
    assert _seqs(table.current_issues(log)) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11]
    doubled = log.unionByName(log)
    assert _seqs(table.current_issues(doubled)) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11]


def test_listing_keeps_duplicates(spark):
    names = table.list_repo_names(table.current_issues(golden_issue_log(spark)))
    got = sorted(r[0] for r in names.collect())
    assert got == ["acme/api"] * 7 + ["acme/doc"] + ["acme/web"] * 2


def test_closed_events_exclude_comments_and_overwritten(spark):
    closed = closers.closed_issue_events(table.current_issues(golden_issue_log(spark)))
    assert _seqs(closed) == [3, 5, 9, 10]
    one = closers.closed_issue_events(table.current_issues(golden_issue_log(spark)), "acme/web")
    assert _seqs(one) == [9, 10]


def test_top_closer_double_close_tie_and_no_row(spark):
    current = table.current_issues(golden_issue_log(spark))
    top = closers.top_closer(closers.user_close_counts(closers.closed_issue_events(current)))
    assert sorted(map(tuple, top.collect())) == [("acme/api", "bob", 2), ("acme/web", "dan", 1)]


def test_open_issues_follow_latest_snapshot(spark):
    current = table.current_issues(golden_issue_log(spark))
    assert _seqs(issues.open_issues(current)) == [8, 11]


def test_request_answers(spark):
    current = table.current_issues(golden_issue_log(spark))
    top = closers.top_closer(closers.user_close_counts(closers.closed_issue_events(current)))
    stats = answers.answer_statistics(issues.count_open_issues(current), "open_issues", top)
    got = {
        (r["session_id"], r["turn"]): (r["text"], r["answered"])
        for r in answers.answer_chat_requests(golden_requests(spark), stats).collect()
    }
    assert got == {
        (1, 1): ("fallback 1", False),
        (1, 2): ("There are 1 open issues in acme/api", True),
        (1, 3): ("User bob has closed 2 issues in acme/api", True),
        (2, 1): ("fallback 4", False),
        (2, 2): ("There are 0 open issues in acme/web", True),
        (2, 3): ("fallback 6", False),
    }
    closed_stats = answers.answer_statistics(closers.count_closed_events(current), "closed_events", top)
    texts = {
        (r["session_id"], r["turn"]): r["text"]
        for r in answers.answer_chat_requests(golden_requests(spark), closed_stats).collect()
    }
    assert texts[(1, 2)] == "There are 2 open issues in acme/api"
    assert texts[(2, 2)] == "There are 2 open issues in acme/web"


def test_context_carries_last_named_repository(spark):
    ctx = answers.carry_repo_context(golden_requests(spark))
    got = {(r["session_id"], r["turn"]): (r["repository_given"], r["repository"]) for r in ctx.collect()}
    assert got == {
        (1, 1): ("acme/api", "acme/api"),
        (1, 2): ("", "acme/api"),
        (1, 3): (None, "acme/api"),
        (2, 1): (None, None),
        (2, 2): ("acme/web", "acme/web"),
        (2, 3): ("acme/doc", "acme/doc"),
    }
