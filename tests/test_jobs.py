"""Batch jobs that write: ingest with rejects, the producer, the merge."""

from __future__ import annotations

from issuelens.operators import ingest, table
from issuelens.plans import jobs
from issuelens.sources import issue_table, tables
from issuelens.sources.topics import read_topic


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_appends_rows_and_rejects(spark, tmp_path, tables_root):
    folder = str(tables_root / "odd")
    lines = tables.archive_lines(spark, folder)
    log, rejects = str(tmp_path / "log"), str(tmp_path / "rejects")
    jobs.ingest_archive(lines, log, rejects)
    stored = issue_table.read_issue_log(spark, log)
    assert _rows(stored) == _rows(ingest.archive_issue_rows(lines))
    bad = spark.read.option("recursiveFileLookup", "true").parquet(rejects)
    assert set(bad.columns) == {"file", "line_no", "reason"}
    assert bad.count() >= ingest.archive_rejects(lines).count()


def test_producer_output_is_a_readable_topic(spark, tmp_path, tables_root):
    folder = str(tables_root / "odd")
    lines = tables.archive_lines(spark, folder)
    topic = str(tmp_path / "topic")
    jobs.publish_archive(lines, topic, str(tmp_path / "rejects"))
    messages = read_topic(spark, topic)
    assert messages.select("offset").distinct().count() == messages.count()
    assert messages.count() == ingest.publish_events(lines).count()
    flat = ingest.flatten_event_messages(messages)
    assert flat.where("lower(eventtype) not like '%issue%'").count() == 0


def test_merge_is_idempotent_and_equals_keyed_read(spark, tmp_path, tables_root):
    folder = str(tables_root / "odd")
    log = tables.issue_log(spark, folder)
    messages = tables.issue_messages(spark, folder)
    root, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    first = jobs.merge_messages(spark, root, messages, rejects, base=log)
    second = jobs.merge_messages(spark, root, messages, rejects)
    assert first != second
    once = spark.read.parquet(first)
    twice = jobs.read_keyed_table(spark, root)
    expected = table.current_issues(log.unionByName(ingest.valid_wire_rows(messages)))
    assert _rows(once) == _rows(expected)
    assert _rows(twice) == _rows(expected)


def test_unfinished_snapshot_is_never_read(spark, tmp_path, tables_root):
    folder = str(tables_root / "odd")
    log = tables.issue_log(spark, folder)
    messages = tables.issue_messages(spark, folder)
    root = tmp_path / "table"
    first = jobs.merge_messages(spark, str(root), messages, str(tmp_path / "rejects"), base=log)
    # A later run that died before committing leaves a folder without a marker.
    (root / "version=000002").mkdir()
    (root / "version=000002" / "part-0.parquet").write_bytes(b"not parquet")
    assert _rows(jobs.read_keyed_table(spark, str(root))) == _rows(spark.read.parquet(first))
    third = jobs.merge_messages(spark, str(root), messages, str(tmp_path / "rejects"))
    assert third.endswith("version=000003")
    assert _rows(jobs.read_keyed_table(spark, str(root))) == _rows(spark.read.parquet(first))
