"""Streaming jobs: stream equals batch, across a stop, a restart with new
input, and a replay of offsets already read."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from issuelens.operators import ingest, table
from issuelens.sources import issue_table, tables
from issuelens.streaming import jobs


def _split(source: Path, target: Path, parts: int, order: str) -> list[Path]:
    """Write the rows of a stored table as ``parts`` files, in ``order``."""
    data = pq.read_table(source).sort_by(order)
    size = -(-data.num_rows // parts)
    target.mkdir(parents=True)
    files = []
    for i in range(parts):
        path = target.parent / f"pending-{target.name}-{i:03d}.parquet"
        pq.write_table(data.slice(i * size, size), path)
        files.append(path)
    return files


def _arrive(files: list[Path], target: Path) -> None:
    for f in files:
        f.rename(target / f.name.replace("pending-", "part-"))


@pytest.fixture()
def odd(tables_root) -> Path:
    return tables_root / "odd"


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_load_resumes_and_replays(spark, tmp_path, odd):
    topic = tmp_path / "in" / "issue_messages.parquet"
    files = _split(odd / "issue_messages.parquet", topic, 4, "offset")
    log, rejects, ck = (str(tmp_path / n) for n in ("log", "rejects", "ck"))

    _arrive(files[:2], topic)
    stream = tables.read_table_stream(spark, str(tmp_path / "in"), "issue_messages", 1)
    jobs.start_load(stream, log, rejects, ck).awaitTermination()
    _arrive(files[2:], topic)
    stream = tables.read_table_stream(spark, str(tmp_path / "in"), "issue_messages", 1)
    jobs.start_load(stream, log, rejects, ck).awaitTermination()

    batch = ingest.valid_wire_rows(tables.issue_messages(spark, str(odd)))
    stored = issue_table.read_issue_log(spark, log)
    assert _rows(stored) == _rows(batch)
    stored_rejects = issue_table.read_log(
        spark, rejects, ingest.wire_line_rejects(tables.issue_messages(spark, str(odd))).schema
    )
    expected_rejects = ingest.wire_line_rejects(tables.issue_messages(spark, str(odd)))
    assert sorted(r["offset"] for r in stored_rejects.collect()) == sorted(
        r["offset"] for r in expected_rejects.collect()
    )

    # A replay from the start under a new checkpoint adds copies, which the
    # keyed read absorbs.
    stream = tables.read_table_stream(spark, str(tmp_path / "in"), "issue_messages")
    jobs.start_load(stream, log, rejects, str(tmp_path / "ck2")).awaitTermination()
    replayed = table.current_issues(issue_table.read_issue_log(spark, log))
    assert _rows(replayed) == _rows(table.current_issues(batch))


def test_flatten_writes_every_offset_once(spark, tmp_path, odd):
    topic = tmp_path / "in" / "event_messages.parquet"
    files = _split(odd / "event_messages.parquet", topic, 3, "offset")
    sink, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for chunk in (files[:1], files[1:]):
        _arrive(chunk, topic)
        stream = tables.read_table_stream(spark, str(tmp_path / "in"), "event_messages")
        jobs.start_flatten(stream, sink, ck).awaitTermination()
    out = spark.read.parquet(sink)
    flat = {r["seq"]: r for r in ingest.flatten_event_messages(tables.event_messages(spark, str(odd))).collect()}
    keys = {r["offset"]: r["key"] for r in tables.event_messages(spark, str(odd)).collect()}
    got = out.collect()
    assert sorted(r["offset"] for r in got) == sorted(flat)
    for r in got:
        fields = json.loads("[" + r["value"] + "]")
        assert fields == [flat[r["offset"]][c] for c in flat[r["offset"]].__fields__[:12]]
        assert r["key"] == keys[r["offset"]]


def test_feed_starts_at_offset_and_names_events(spark, tmp_path, odd):
    messages = tables.issue_messages(spark, str(odd))
    offsets = sorted(r[0] for r in messages.select("offset").collect())
    start = offsets[len(offsets) // 2]
    stream = tables.read_table_stream(spark, str(odd), "issue_messages")
    sink = str(tmp_path / "frames")
    jobs.start_feed(stream, sink, str(tmp_path / "ck"), start=start, event="issue").awaitTermination()
    frames = spark.read.parquet(sink).collect()
    valid = ingest.decode_wire_lines(messages).where("reason is null and offset >= %d" % start)
    expected = {r["offset"]: r for r in valid.collect()}
    assert sorted(r["offset"] for r in frames) == sorted(expected)
    for r in frames:
        head, body = r["frame"].split("\n", 1)
        assert head == "event: issue"
        assert body.startswith("data: ") and body.endswith("\n\n")
        record = json.loads(body[len("data: "):])
        want = expected[r["offset"]]
        assert record["repoId"] == want["repoid"]
        assert record["eventTime"] == want["eventtime"]
        assert record["commentBody"] == want["commentbody"]
        assert len(record) == 12


def test_archive_stream_equals_batch(spark, tmp_path, odd):
    source = tmp_path / "in" / "archive_lines.parquet"
    files = _split(odd / "archive_lines.parquet", source, 4, "file")
    log, rejects, ck = (str(tmp_path / n) for n in ("log", "rejects", "ck"))
    for chunk in (files[:3], files[3:]):
        _arrive(chunk, source)
        stream = tables.read_table_stream(spark, str(tmp_path / "in"), "archive_lines", 1)
        jobs.start_archive_ingest(stream, log, rejects, ck).awaitTermination()
    streamed = jobs.read_archive_ingest(spark, log)
    batch = ingest.archive_issue_rows(tables.archive_lines(spark, str(odd)))
    assert _rows(streamed) == _rows(batch)


def test_feed_subscriber_resumes_after_last_delivered(spark, tmp_path, odd):
    topic = tmp_path / "in" / "issue_messages.parquet"
    files = _split(odd / "issue_messages.parquet", topic, 2, "offset")
    sink, ck = str(tmp_path / "frames"), str(tmp_path / "ck")
    for chunk in (files[:1], files[1:]):
        _arrive(chunk, topic)
        stream = tables.read_table_stream(spark, str(tmp_path / "in"), "issue_messages")
        jobs.start_feed(stream, sink, ck).awaitTermination()
    delivered = [r["offset"] for r in spark.read.parquet(sink).collect()]
    valid = ingest.decode_wire_lines(tables.issue_messages(spark, str(odd))).where("reason is null")
    assert sorted(delivered) == sorted(r["offset"] for r in valid.collect())


def test_preview_prints_and_finishes(spark, odd):
    stream = tables.read_table_stream(spark, str(odd), "chat_requests")
    query = jobs.preview_stream(stream)
    query.awaitTermination()
    assert query.exception() is None


def test_incremental_summaries_equal_batch(spark, tmp_path, odd):
    from issuelens.operators import closers, issues
    from issuelens.streaming import summaries

    topic = tmp_path / "in" / "issue_messages.parquet"
    files = _split(odd / "issue_messages.parquet", topic, 4, "offset")
    root, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    for chunk in (files[:2], files[2:]):
        _arrive(chunk, topic)
        stream = tables.read_table_stream(spark, str(tmp_path / "in"), "issue_messages", 1)
        summaries.start_summaries(stream, root, ck, buckets=8).awaitTermination()

    current = table.current_issues(ingest.valid_wire_rows(tables.issue_messages(spark, str(odd))))
    want_open = _rows(issues.count_open_issues(current))
    want_top = _rows(closers.top_closer(closers.user_close_counts(closers.closed_issue_events(current))))
    assert _rows(summaries.read_open_counts(spark, root)) == want_open
    assert _rows(summaries.read_top_closers(spark, root)) == want_top
    assert _rows(summaries.read_current(spark, root)) == _rows(current)

    # Replaying every offset under a new checkpoint changes no answer.
    stream = tables.read_table_stream(spark, str(tmp_path / "in"), "issue_messages", 2)
    summaries.start_summaries(stream, root, str(tmp_path / "ck2"), buckets=8).awaitTermination()
    assert _rows(summaries.read_open_counts(spark, root)) == want_open
    assert _rows(summaries.read_top_closers(spark, root)) == want_top


def test_summary_batch_reads_only_touched_buckets(spark, tmp_path, odd):
    import contextlib
    import io

    from pyspark.sql import functions as F

    from issuelens.streaming import summaries

    root = str(tmp_path / "state")
    messages = tables.issue_messages(spark, str(odd))
    summaries.summary_batch(messages, 0, root, buckets=8)
    touched = spark.createDataFrame([(3,)], "bucket int").where(F.col("bucket") >= 0)
    pruned = summaries.read_log(spark, root).join(touched, "bucket", "left_semi")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pruned.explain()
    assert "dynamicpruning" in out.getvalue()


def test_load_in_another_file_format(spark, tmp_path, odd):
    from issuelens.schemas import ISSUE_ROW_SCHEMA

    stream = tables.read_table_stream(spark, str(odd), "issue_messages")
    log = str(tmp_path / "log")
    jobs.start_load(stream, log, str(tmp_path / "rejects"), str(tmp_path / "ck"), fmt="orc").awaitTermination()
    stored = issue_table.read_log(spark, log, ISSUE_ROW_SCHEMA, fmt="orc")
    assert _rows(stored) == _rows(ingest.valid_wire_rows(tables.issue_messages(spark, str(odd))))


def test_key_level_state_equals_batch_across_restarts_and_redelivery(spark, tmp_path, odd):
    import shutil

    from issuelens.operators import closers, issues
    from issuelens.streaming import keyed_state

    topic = tmp_path / "in" / "issue_messages.parquet"
    files = _split(odd / "issue_messages.parquet", topic, 4, "offset")
    root, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    for chunk in (files[:2], files[2:]):
        _arrive(chunk, topic)
        stream = tables.read_table_stream(spark, str(tmp_path / "in"), "issue_messages", 1)
        keyed_state.run_pipeline(spark, stream, root, ck)

    current = table.current_issues(ingest.valid_wire_rows(tables.issue_messages(spark, str(odd))))
    want_open = _rows(issues.count_open_issues(current))
    want_top = _rows(closers.top_closer(closers.user_close_counts(closers.closed_issue_events(current))))
    assert _rows(keyed_state.read_open_counts(spark, root)) == want_open
    assert _rows(keyed_state.read_top_closers(spark, root)) == want_top

    # Messages delivered again (same offsets) change nothing.
    first = sorted(topic.iterdir())[0]
    shutil.copy(first, topic / "part-redelivered.parquet")
    stream = tables.read_table_stream(spark, str(tmp_path / "in"), "issue_messages", 1)
    keyed_state.run_pipeline(spark, stream, root, ck)
    assert _rows(keyed_state.read_open_counts(spark, root)) == want_open
    assert _rows(keyed_state.read_top_closers(spark, root)) == want_top


def test_named_streaming_summaries_agree_for_both_methods(spark, odd):
    from issuelens.plans import streams

    folder = str(odd)
    for name in ("streaming_open_issue_counts", "streaming_top_closer"):
        job = getattr(streams, name)
        assert _rows(job(spark, folder, method="keys")) == _rows(job(spark, folder))
