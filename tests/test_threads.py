"""Threads, search index, history and contributors against answers worked out
by hand. All events are made up."""

from __future__ import annotations

import json

from issuelens.operators import contributors, issues, threads
from issuelens.schemas import ISSUE_ROW_SCHEMA
from tests.test_broken_input import event, lines_of


def comment(number, user, time, body):
    return {"id": number, "user": {"login": user}, "created_at": time, "body": body}


LINES = [
    event(1, title="Old Title", body="The body, the BODY", created_at="c"),
    event(2, title="New title", body="the body", created_at="c", comment=comment(70, "bob", "2", "first try")),
    event(3, title="New title", body="the body", created_at="c", comment=comment(70, "bob", "2", "edited don't")),
    event(4, title="New title", body="the body", created_at="c", comment=comment(69, "ann", "2", "ünï 漢字 x1")),
    event(5, title="New title", body="the body", created_at="c", comment=comment(90, None, None, None)),
    event(6, title="New title", body="the body", created_at="c", comment=comment("91", "eve", "1", "id is a text")),
    event(7, title=None, number=8),
    event(8, number="9"),
]


def test_threads_hold_each_comment_once_in_order(spark):
    rows = {r.number: r for r in threads.issue_threads(lines_of(spark, LINES + LINES[:4])).collect()}
    assert rows.keys() == {7, 8}
    thread = rows[7]
    assert (thread.repoid, thread.reponame, thread.title, thread.author, thread.issuebody) == (5, "a/b", "New title", "ann", "the body")
    assert [tuple(c) for c in thread.comments] == [
        (90, None, None, None),
        (69, "ann", "2", "ünï 漢字 x1"),
        (70, "bob", "2", "edited don't"),
    ]
    assert (rows[8].title, rows[8].comments) == (None, [])


def test_index_counts_words_of_titles_and_texts(spark, tmp_path):
    index = threads.search_index(lines_of(spark, LINES))
    got = {r.word: (r.number, r.title_hits, r.text_hits) for r in index.collect()}
    texts = ["the", "body", "edited", "don", "t", "ünï", "漢字", "x1"]
    assert got == {"new": (7, 1, 0), "title": (7, 1, 0)} | {word: (7, 0, 1) for word in texts}
    threads.save_index(index, str(tmp_path / "index"))
    assert [r.number for r in threads.find_word(spark, str(tmp_path / "index"), "Body").collect()] == [7]


def test_history_has_one_version_for_every_change(spark):
    def row(time, state, title="t", body=None, seq=1):
        return (1, "a/b", "IssuesEvent", "x", "u", title, body, state, None, "c", None, time, seq)

    rows = [row("3", "open"), row("1", "open"), row("2", "open"), row("4", "closed"), row("5", "open"),
            row("6", "open", body=""), row("7", "open", body=""), row(None, "closed"), (*row("8", "open")[:9], None, None, "8", 1)]
    got = issues.issue_history(spark.createDataFrame(rows, ISSUE_ROW_SCHEMA)).collect()
    assert sorted((r.valid_from, r.valid_to, r.issuestate, r.issuebody) for r in got) == [
        ("1", "4", "open", None), ("4", "5", "closed", None), ("5", "6", "open", None), ("6", None, "open", ""),
    ]


def test_contributors_push_or_open_pull_requests(spark):
    def line(kind, login, repo, name="a/b", time="2", action=None):
        return json.dumps({"type": kind, "actor": {"login": login}, "repo": {"id": repo, "name": name},
                           "created_at": time, "payload": {"action": action}})

    lines = [
        line("PushEvent", "ann", 1), line("PushEvent", "ann", 1, "old/b", "1"), line("PushEvent", "Ann", 1),
        line("PullRequestEvent", "bob", 1, action="opened"), line("PullRequestEvent", "eve", 1, action="closed"),
        line("PushEvent", None, 1), line("IssuesEvent", "zoe", "2", "z/z", "20"), line("WatchEvent", "zoe", 2, "y/y", "20"),
        line("WatchEvent", "zoe", 2, "a/a", "2"), line("PushEvent", "zoe", "x"), line("PushEvent", "zoe", 3, None), "{broken",
    ]
    got = contributors.count_contributors(lines_of(spark, lines * 2)).collect()
    assert sorted((r.repoid, r.reponame, r.contributors) for r in got) == [(1, "a/b", 3), (2, "y/y", 0), (3, None, 1)]
