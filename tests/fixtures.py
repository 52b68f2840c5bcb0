"""Small hand-made inputs with known answers. All rows are made up for the
tests."""

from __future__ import annotations

import json

from issuelens.schemas import ISSUE_ROW_SCHEMA, REQUEST_SCHEMA

# (seq, repoid, reponame, eventtype, action, user, title, issuestate, minute, issue letter)
GOLDEN_EVENTS = [
    (1, 1, "acme/api", "IssuesEvent", "opened", "ann", "A", "open", 0, "A"),
    (2, 1, "acme/api", "IssueCommentEvent", "created", "bob", "A", "open", 1, "A"),
    (3, 1, "acme/api", "IssuesEvent", "closed", "bob", "A", "closed", 2, "A"),
    (4, 1, "acme/api", "IssuesEvent", "reopened", "ann", "A", "open", 3, "A"),
    (5, 1, "acme/api", "IssuesEvent", "closed", "bob", "A", "closed", 4, "A"),
    (6, 1, "acme/api", "IssueCommentEvent", "created", "cy", "A", "closed", 5, "A"),
    (7, 1, "acme/api", "IssuesEvent", "closed", "ann", "B", "closed", 6, "B"),
    (8, 1, "acme/api", "IssuesEvent", "opened", "cy", "C", "open", 6, "C"),
    (9, 2, "acme/web", "IssuesEvent", "closed", "eve", "D", "closed", 7, "D"),
    (10, 2, "acme/web", "IssuesEvent", "closed", "dan", "E", "closed", 8, "E"),
    (11, 3, "acme/doc", "IssuesEvent", "opened", "ann", "F", "open", 9, "F"),
    (12, 1, "acme/api", "PushEvent", None, "ann", None, None, 10, None),
]

_DAY = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6}


def _times(minute: int, letter: str | None, state: str | None):
    eventtime = f"2024-01-01T10:{minute:02d}:00Z"
    created = f"2023-12-{_DAY[letter]:02d}T00:00:00Z" if letter else None
    closed = eventtime if state == "closed" else None
    return created, closed, eventtime


def golden_issue_rows() -> list[tuple]:
    """The golden events as stored issue rows (issue events only)."""
    rows = []
    for seq, rid, name, etype, action, user, title, state, minute, letter in GOLDEN_EVENTS:
        if etype == "PushEvent":
            continue
        created, closed, eventtime = _times(minute, letter, state)
        comment = f"comment {seq}" if etype == "IssueCommentEvent" else None
        rows.append(
            (rid, name, etype, action, user, title, f"body {letter}", state, comment, created, closed, eventtime, seq)
        )
    return rows


def golden_issue_log(spark):
    return spark.createDataFrame(golden_issue_rows(), ISSUE_ROW_SCHEMA)


def golden_archive_lines() -> list[tuple]:
    """The golden events as archive lines of one file, JSON as GitHub writes it."""
    lines = []
    for seq, rid, name, etype, action, user, title, state, minute, letter in GOLDEN_EVENTS:
        created, closed, eventtime = _times(minute, letter, state)
        payload = {}
        if etype != "PushEvent":
            payload = {
                "action": action,
                "issue": {
                    "title": title,
                    "body": f"body {letter}",
                    "state": state,
                    "created_at": created,
                    "closed_at": closed,
                },
            }
            if etype == "IssueCommentEvent":
                payload["comment"] = {"body": f"comment {seq}"}
        event = {
            "id": str(seq),
            "type": etype,
            "actor": {"login": user},
            "repo": {"id": rid, "name": name},
            "payload": payload,
            "created_at": eventtime,
        }
        lines.append(("2024-01-01-10.json.gz", seq, json.dumps(event)))
    return lines


# (session_id, turn, intent, repository, fallback_text)
GOLDEN_REQUESTS = [
    (1, 1, "Other", "acme / api", "fallback 1"),
    (1, 2, "Open Issues", "", "fallback 2"),
    (1, 3, "Most Issues Closed", None, "fallback 3"),
    (2, 1, "Open Issues", None, "fallback 4"),
    (2, 2, "Open Issues", "acme/web", "fallback 5"),
    (2, 3, "Most Issues Closed", "acme/doc", "fallback 6"),
]


def golden_requests(spark):
    return spark.createDataFrame(GOLDEN_REQUESTS, REQUEST_SCHEMA)
