"""The way of events from archive files to the issue log, compaction, and
subscribers that come and go. All events are made up."""

from __future__ import annotations

import gzip
import json

import pytest

from issuelens.operators import ingest
from issuelens.plans import jobs
from issuelens.schemas import ISSUE_COLUMNS, MESSAGE_SCHEMA, TEXT_COLUMNS
from issuelens.sources import issue_table, tables
from issuelens.sources.topics import append_once, read_topic
from issuelens.streaming import jobs as streams
from issuelens.streaming import surges
from tests.test_broken_input import event


def archive_file(folder, hour, texts):
    folder.mkdir(exist_ok=True)
    with gzip.open(folder / f"2024-03-05-{hour:02}.json.gz", "wt", encoding="utf-8") as f:
        f.write("".join(t + "\n" for t in texts))


def flat(df):
    return sorted(df.select("repoid", *TEXT_COLUMNS).collect(), key=repr)


def test_archive_files_are_ingested_once_across_restarts(spark, tmp_path):
    archive, root = tmp_path / "archive", str(tmp_path / "live")
    good = [event(i, title=f"t{i}") for i in range(9)]
    odd = ["", "{broken", '{"id":"7"}', event(20).replace('"id": 5', '"id": "x"'), '{"type":"PushEvent"}']
    archive_file(archive, 3, good[:4] + odd)
    archive_file(archive, 1, good[4:6])
    streams.start_live_ingest(spark, str(archive), root, options={"maxFilesPerTrigger": "1"})
    archive_file(archive, 2, good[5:])
    # Stops after publishing, as if the machine went down there.
    publish = streams.start_publish(
        streams.read_archive_files(spark, str(archive), stream=True),
        f"{root}/event_topic", f"{root}/rejected_lines", f"{root}/checkpoints/publish",
    )
    publish.awaitTermination()
    for _ in range(2):
        streams.start_live_ingest(spark, str(archive), root)

    log = issue_table.read_issue_log(spark, f"{root}/issue_log")
    expected = sorted([f"t{i}" for i in range(9)] + ["t5"])  # one event is in two files
    assert sorted(r.title for r in log.collect()) == expected
    assert log.select("seq").distinct().count() == 10
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/rejected_lines").collect()
    assert sorted((r.line_no, r.reason) for r in rejects) == [(5, "bad_json"), (6, "bad_json"), (7, "no_type")]
    bad = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/rejected_messages").collect()
    assert [r.reason for r in bad] == ["bad_repo_id"]


def test_a_retried_batch_gives_the_same_messages_once(spark, tmp_path):
    archive_file(tmp_path / "archive", 4, [event(i) for i in range(5)])
    lines = streams.read_archive_files(spark, str(tmp_path / "archive"))
    offsets = [sorted(r[0] for r in lines.repartition(n).select(ingest.archive_offset()).collect()) for n in (1, 3)]
    assert offsets[0] == offsets[1] and len(set(offsets[0])) == 5
    topic = str(tmp_path / "topic")
    messages = spark.createDataFrame([(1, None, bytearray(b"a"), None)], MESSAGE_SCHEMA)
    for _ in range(2):
        append_once(messages, topic, "writer-0")
    append_once(messages, topic, "writer-1")
    assert read_topic(spark, topic).count() == 2


def test_files_without_an_hour_are_refused(spark):
    with pytest.raises(Exception, match="no archive hour"):
        spark.createDataFrame([("notes.gz", 1)], "file string, line_no long").select(ingest.archive_offset()).collect()


def test_compaction_replaces_batches_in_place(spark, tmp_path, tables_root):
    rows = tables.issue_log(spark, str(tables_root / "odd")).persist()
    log, once = str(tmp_path / "log"), rows.dropDuplicates(["seq"])
    for k in range(4):
        issue_table.write_batch(rows.where(f"pmod(seq, 6) = {k}"), log, "load", k)
    begun = issue_table.read_issue_log(spark, log)
    found = issue_table.finished_batches(spark, log)
    # This batch comes while the others are being compacted.
    issue_table.write_batch(rows.where("pmod(seq, 6) = 4"), log, "load", 4)
    part = issue_table.read_parts(spark, [f"{log}/{b}" for b in found]).dropDuplicates(["seq"])
    issue_table.replace_batches(spark, log, part.select(*ISSUE_COLUMNS), found)
    stored = issue_table.read_issue_log(spark, log)
    assert stored.select("seq").distinct().count() == once.where("pmod(seq, 6) < 5").count()
    assert begun.count() == rows.where("pmod(seq, 6) < 4").count()

    issue_table.write_batch(rows.where("pmod(seq, 6) = 5"), log, "load", 5)
    issue_table.write_batch(rows.where("pmod(seq, 6) = 0"), log, "load", 0)  # a late retry
    for _ in range(2):
        jobs.compact_log(spark, log)
        stored = issue_table.read_issue_log(spark, log)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, once.select(*ISSUE_COLUMNS).collect()))
    assert len(stored.inputFiles()) < 6


def test_a_new_subscriber_gets_only_later_messages(spark, tmp_path):
    topic, sink, checkpoint = (str(tmp_path / n) for n in ("topic", "sink", "ck"))

    def send(offset):
        line = json.dumps(["5", "a/b", *["x"] * 9, "2024-03-05T00:00:00Z"])[1:-1]
        messages = spark.createDataFrame([(offset, None, bytearray(line.encode()))], "offset long, key binary, value binary")
        append_once(messages.selectExpr("*", "current_timestamp() AS timestamp"), topic, f"m-{offset}")

    def listen():
        streams.start_feed(read_topic(spark, topic, stream=True), sink, checkpoint, latest=True).awaitTermination()
        return sorted(r.offset for r in spark.read.parquet(sink).collect())

    send(9)
    assert listen() == []
    send(3)
    send(10)
    assert listen() == [3, 10]
    send(4)
    assert listen() == [3, 4, 10]


def test_late_events_raise_and_withdraw_surge_alerts(spark, tmp_path):
    topic, root, checkpoint = (str(tmp_path / n) for n in ("topic", "state", "ck"))

    def send(batch, *events):
        lines = [json.dumps(["5", name, *["x"] * 8, str(i), time])[1:-1] for i, (name, time) in enumerate(events)]
        rows = [(batch * 100 + i, None, bytearray(line.encode()), None) for i, line in enumerate(lines)]
        append_once(spark.createDataFrame(rows, MESSAGE_SCHEMA), topic, f"m-{batch}")
        messages = read_topic(spark, topic, stream=True)
        surges.start_surge_alerts(messages, root, checkpoint).awaitTermination()
        return [(r.hour[8:13], r.reponame, r.events, r.before) for r in surges.read_alerts(spark, root).collect()]

    noon = [("a/b", f"2024-03-05T12:0{i}:00Z") for i in range(3)]
    assert send(0, *noon[:2]) == []
    assert send(1, *noon) == [("05T12", "a/b", 3, 0)]  # two of these were sent before
    late = [("a/a", f"2024-03-04T13:{i}:59Z") for i in range(10, 34)]
    assert send(2, *late) == [("04T13", "a/a", 24, 0)]  # the warning at noon is taken back
