"""Lines that only look like JSON, and runs that write into stored tables."""

from __future__ import annotations

import json

from issuelens.operators import ingest, register
from issuelens.plans import jobs
from issuelens.schemas import ARCHIVE_LINE_SCHEMA, MESSAGE_SCHEMA
from issuelens.sources import issue_table, tables
from issuelens.sources.topics import read_topic
from issuelens.streaming import jobs as streams
from issuelens.streaming import summaries


def event(seq, **issue):
    """A made-up issue event."""
    comment = issue.pop("comment", None)
    body = {"action": "opened", "issue": {"number": 7, "user": {"login": "ann"}, **issue}}
    if comment:
        body["comment"] = comment
    return json.dumps(
        {
            "id": str(seq),
            "type": "IssuesEvent",
            "created_at": "2024-03-05T00:00:00Z",
            "repo": {"id": 5, "name": "a/b"},
            "actor": {"login": "bob"},
            "payload": body,
        }
    )


def lines_of(spark, texts):
    return spark.createDataFrame([("2024-03-05-00.json.gz", i, t) for i, t in enumerate(texts)], ARCHIVE_LINE_SCHEMA)


def test_only_whole_json_objects_are_events(spark):
    good = event(1)
    broken = [good + " xyz", good + good, good + "}", good + ',"b":2', good.replace('"', "'"), '{"id":NaN}', "[1]", "1", ""]
    # Texts that close the list which they are parsed in.
    broken += [good + '],"event":[' + good, good + "]", good + ',{"end":"x"}]', good + "," + good]
    lines = lines_of(spark, [good, f" {good} ", *broken])
    assert {r.line_no for r in ingest.archive_events(lines).collect()} == {0, 1}
    rejects = {r.line_no: r.reason for r in ingest.archive_rejects(lines).collect()}
    assert rejects == {i: "bad_json" for i in range(2, len(broken) + 2)}


def test_types_are_counted_by_their_text_alone(spark):
    types = ['"5"', "5", "null", '{"a":1}', '"IssuesEvent"', '"IssuesEvent"']
    lines = lines_of(spark, [f'{{"type":{t}}}' for t in types] + ["{}"])
    counts = {r.type: (r.events, r.kept) for r in ingest.archive_event_type_counts(lines).collect()}
    assert counts == {"5": (1, False), None: (4, False), "IssuesEvent": (2, True)}


def test_long_ids_pass_through_unchanged(spark):
    digits = "7" * 42
    line = event(1).replace('"id": 5,', f'"id": {digits},')
    assert [r.key for r in ingest.publish_events(lines_of(spark, [line])).collect()] == [digits]


def test_ids_are_digits_to_the_last_character(spark):
    rows = ingest.archive_issue_rows(lines_of(spark, [event("9\n"), event("10")])).collect()
    assert [r.seq for r in rows] == [10]


def test_wire_lines_end_with_their_twelfth_field(spark):
    fields = json.dumps(["5", "a/b", *["x"] * 9, "2024-03-05T00:00:00Z"])[1:-1]
    values = [fields, fields + "] junk [", fields + ',"y"', fields + "]", fields.replace("5", "5\\n", 1)]
    rows = [(i, None, bytearray(v.encode()), None) for i, v in enumerate(values)]
    got = ingest.decode_wire_lines(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert {r.offset: r.reason for r in got} == {0: None, 1: "bad_line", 2: "bad_line", 3: "bad_line", 4: "bad_repo_id"}


def halves(spark, tmp_path, folder, name, number):
    """The two halves of a stored table, each as a stream of its own."""
    whole = tables.read_table(spark, folder, name)
    for k in (0, 1):
        part = str(tmp_path / f"half-{k}")
        whole.where(f"pmod({number}, 2) = {k}").coalesce(1).write.parquet(part)
        yield spark.readStream.schema(whole.schema).parquet(part)


def test_a_new_checkpoint_keeps_what_others_stored(spark, tmp_path, tables_root):
    folder = str(tables_root / "odd")
    log, rejects, state = (str(tmp_path / n) for n in ("log", "rejects", "state"))
    for k, half in enumerate(halves(spark, tmp_path, folder, "issue_messages", "offset")):
        streams.start_load(half, log, rejects, str(tmp_path / f"ck-{k}")).awaitTermination()
        summaries.start_summaries(half, state, str(tmp_path / f"ck-sum-{k}"), buckets=4).awaitTermination()
    messages = tables.issue_messages(spark, folder)
    valid = ingest.valid_wire_rows(messages).count()
    assert issue_table.read_issue_log(spark, log).count() == valid
    assert summaries.read_log(spark, state).count() == valid
    bad = ingest.wire_line_rejects(messages)
    assert issue_table.read_log(spark, rejects, bad.schema).count() == bad.count()


def test_archive_ingest_with_two_checkpoints(spark, tmp_path, tables_root):
    folder = str(tables_root / "odd")
    log, rejects = str(tmp_path / "log"), str(tmp_path / "rejects")
    for k, half in enumerate(halves(spark, tmp_path, folder, "archive_lines", "line_no")):
        streams.start_archive_ingest(half, log, rejects, str(tmp_path / f"ck-{k}")).awaitTermination()
    expected = ingest.archive_issue_rows(tables.archive_lines(spark, folder))
    assert sorted(map(repr, streams.read_archive_ingest(spark, log).collect())) == sorted(map(repr, expected.collect()))


def test_offsets_are_unique_over_runs_and_follow_the_events(spark, tmp_path):
    topic, rejects = str(tmp_path / "topic"), str(tmp_path / "rejects")
    jobs.publish_archive(lines_of(spark, [event(i) for i in (30, 4, 200, 11)]), topic, rejects)
    jobs.publish_archive(lines_of(spark, [event(i) for i in (7, 5)]), topic, rejects)
    sent = read_topic(spark, topic).orderBy("offset").collect()
    assert len({r.offset for r in sent}) == 6
    assert [json.loads(bytes(r.value))["id"] for r in sent] == ["4", "11", "30", "200", "5", "7"]


def test_register_and_first_response(spark):
    comment = {"user": {"login": "ann"}, "created_at": "2024-03-01T00:00:05Z"}
    lines = lines_of(
        spark,
        [
            event(1, title="old", created_at="2024-03-01T00:00:00Z", labels=[{"name": "x"}], comment=comment),
            event(2, title="new", created_at="2024-03-01T00:00:00Z", labels=[{"name": "b"}, {"name": None}, {"name": "a"}], pull_request={"url": "u"},
                  comment={"user": {"login": "bob"}, "created_at": "2024-03-01T00:01:00Z"}),
            event(3, number=8, pull_request=None),
            event(4, number="9"),
        ],
    )
    rows = {r.number: r for r in register.issue_register(lines).collect()}
    assert rows.keys() == {7, 8}
    assert (rows[7].title, rows[7].author, rows[7].labels, rows[7].pull_request) == ("new", "ann", ["b", "a"], True)
    assert (rows[8].title, rows[8].labels, rows[8].pull_request) == (None, [], False)
    waits = {r.number: (r.first_response_at, r.response_seconds) for r in register.first_response_time(lines).collect()}
    assert waits == {7: ("2024-03-01T00:01:00Z", 60), 8: (None, None)}
