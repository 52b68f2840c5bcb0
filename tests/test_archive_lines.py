"""Archive line parsing on made-up odd lines: broken JSON, empty lines,
missing or non-text types, odd casing, string and large repository ids."""

from __future__ import annotations

import json

from issuelens.operators import ingest
from issuelens.schemas import ARCHIVE_LINE_SCHEMA


def _event(**fields):
    base = {
        "id": "100",
        "type": "IssuesEvent",
        "actor": {"login": "ann"},
        "repo": {"id": 7, "name": "a/b"},
        "payload": {"action": "closed", "issue": {"title": "t", "state": "closed", "created_at": "c"}},
        "created_at": "2024-03-04T10:00:00Z",
    }
    base.update(fields)
    return json.dumps(base)


# Made-up lines, one per odd case; the key is the line number.
LINES = {
    1: _event(),
    2: '{"id": "101", "type": "IssuesEvent", "repo": {"id": 7',  # truncated
    3: "",
    4: _event(id="103", type=None),
    5: json.dumps({"id": "104", "repo": {"id": 7}}),  # no type
    6: _event(id="105", type=5),
    7: _event(id="106", type="ISSUESEVENT"),
    8: _event(id="107", type="PushEvent"),
    9: _event(id="108", repo={"id": "12345", "name": "s/t"}),
    10: _event(id="109", repo={"id": "x", "name": "u/v"}),
    11: _event(id="110", repo={"id": 3104471905, "name": "big/id"}),
    12: _event(id="abc"),
    13: _event(id="112", created_at=None),
    14: _event(id="113", payload="not an object"),
    15: "[1, 2, 3]",
}


def _lines(spark):
    rows = [("2024-03-04-10.json.gz", n, text) for n, text in LINES.items()]
    return spark.createDataFrame(rows + rows[:3], ARCHIVE_LINE_SCHEMA)


def test_rejects_and_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in ingest.archive_rejects(_lines(spark)).collect()}
    assert got == {2: "bad_json", 3: "bad_json", 4: "no_type", 5: "no_type", 6: "no_type", 15: "bad_json"}


def test_issue_rows_and_ingest_rejects(spark):
    rows = {r["seq"]: r for r in ingest.archive_issue_rows(_lines(spark)).collect()}
    assert sorted(rows) == [100, 106, 108, 110, 113]
    assert rows[106]["eventtype"] == "ISSUESEVENT"
    assert rows[108]["repoid"] == 12345
    assert rows[110]["repoid"] == 3104471905
    assert rows[113]["title"] is None and rows[113]["reponame"] == "a/b"
    reasons = {r["line_no"]: r["reason"] for r in ingest.archive_issue_rejects(_lines(spark)).collect()}
    assert reasons == {
        2: "bad_json", 3: "bad_json", 4: "no_type", 5: "no_type", 6: "no_type", 15: "bad_json",
        10: "bad_repo_id", 12: "bad_id", 13: "no_eventtime",
    }


def test_producer_keeps_issue_types_and_raw_key_text(spark):
    got = {r["line_no"]: r["key"] for r in ingest.publish_events(_lines(spark)).collect()}
    assert set(got) == {1, 7, 9, 10, 11, 12, 13, 14}
    assert got[9] == "12345" and got[10] == "x" and got[11] == "3104471905"


def test_type_counts_keep_case_apart(spark):
    got = {r["type"]: (r["events"], r["kept"]) for r in ingest.archive_event_type_counts(_lines(spark)).collect()}
    assert got["IssuesEvent"][1] is True and got["ISSUESEVENT"] == (1, True)
    assert got["PushEvent"] == (1, False)
    assert got[None] == (3, False)  # missing, null and a number
