"""Activity queries over a small made-up log whose answers are worked out by
hand: two issues of one repository over two weeks."""

from __future__ import annotations

import datetime
import json

import pytest

from issuelens.plans import queries
from issuelens.schemas import ARCHIVE_LINE_SCHEMA, ISSUE_ROW_SCHEMA

FIRST, SECOND = "2024-03-04T10:00:00Z", "2024-03-05T12:00:00Z"
# (event time, type, action, user, state after it, issue)
EVENTS = [
    ("2024-03-04T10:00:00Z", "IssuesEvent", "opened", "ann", "open", FIRST),
    ("2024-03-04T11:30:00Z", "IssueCommentEvent", "created", "eve", "open", FIRST),
    ("2024-03-05T10:05:00Z", "IssuesEvent", "closed", "fix[bot]", "closed", FIRST),
    ("2024-03-05T12:00:00Z", "IssuesEvent", "opened", "ann", "open", SECOND),
    ("2024-03-12T12:00:00Z", "IssuesEvent", "closed", "ann", "closed", SECOND),
    ("2024-03-12T13:00:00Z", "IssuesEvent", "reopened", "ann", "open", FIRST),
    ("2024-03-12T14:00:00Z", "IssueCommentEvent", "created", "bob", "closed", SECOND),
]
WEEK, NEXT = datetime.date(2024, 3, 4), datetime.date(2024, 3, 11)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [
        (1, "a/b", kind, action, user, "t", None, state, None, issue, None, time, seq)
        for seq, (time, kind, action, user, state, issue) in enumerate(EVENTS)
    ]
    spark.createDataFrame(rows + rows[:2], ISSUE_ROW_SCHEMA).write.parquet(str(folder / "issue_log.parquet"))
    types = [("IssuesEvent", "00:00"), ("IssuesEvent", "00:59"), ("PushEvent", "01:59"), (None, "01:00"), ("PushEvent", "1:00")]
    lines = [json.dumps({"type": t, "created_at": f"2024-03-05T{time}:07Z"}) for t, time in types]
    stored = [("f", i, line) for i, line in enumerate([*lines, "{broken"])]
    spark.createDataFrame(stored + stored[:1], ARCHIVE_LINE_SCHEMA).write.parquet(str(folder / "archive_lines.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("bot_close_share", [("a/b", 2, 1, 0.5)]),
        # The first issue is closed at the end of the first week, the second at the end of the next.
        ("weekly_open_issues", [("a/b", WEEK, 1), ("a/b", NEXT, 1)]),
        ("weekly_issue_flow", [("a/b", WEEK, 2, 1, 1), ("a/b", NEXT, 0, 1, 1)]),
        # Commented on after an hour and a half, and after a week and two hours.
        ("first_comment_latency_per_repo", [("a/b", 2, 85.75, 5400, 612000)]),
        ("hourly_archive_volume", [("2024-03-05T00:00:00Z", "IssuesEvent", 2), ("2024-03-05T01:00:00Z", None, 1), ("2024-03-05T01:00:00Z", "PushEvent", 1)]),
    ],
)
def test_answers_worked_out_by_hand(spark, folder, name, expected):
    assert sorted(map(tuple, getattr(queries, name)(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
