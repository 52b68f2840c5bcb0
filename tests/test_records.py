"""JSON records and frames parse back to exactly the values they carry."""

from __future__ import annotations

import json

from issuelens.plans import queries


def test_publish_value_parses_like_the_line(spark, tables_root):
    folder = str(tables_root / "odd")
    lines = {(r["file"], r["line_no"]): r["line"] for r in spark.read.parquet(f"{folder}/archive_lines.parquet").collect()}
    for r in queries.publish_issue_events(spark, folder).collect():
        event = json.loads(lines[(r["file"], r["line_no"])])
        assert json.loads(r["value"]) == event
        assert "issue" in event["type"].lower()
        assert r["key"] == (None if event.get("repo", {}).get("id") is None else str(event["repo"]["id"]))


def test_rejects_and_accepted_lines_partition_the_archive(spark, tables_root):
    folder = str(tables_root / "odd")
    lines = {(r["file"], r["line_no"]) for r in spark.read.parquet(f"{folder}/archive_lines.parquet").collect()}
    rejected = {(r["file"], r["line_no"]) for r in queries.archive_rejects(spark, folder).collect()}
    accepted = {
        (r["file"], r["line_no"])
        for r in queries.read_archive_events(spark, folder).where("type is not null").collect()
    }
    assert rejected.isdisjoint(accepted)
    assert rejected | accepted == lines
