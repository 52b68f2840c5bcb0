"""The command-line runner: listing, queries and the writing jobs."""

from __future__ import annotations

import gzip
import shutil

from issuelens import cli
from issuelens.operators import ingest
from issuelens.sources import issue_table, tables
from tests.fixtures import golden_archive_lines


def test_lists_every_query(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_closer_per_repo" in names and "load_issue_stream" in names


def test_ingest_archive_files(spark, tmp_path):
    archive = tmp_path / "archive"
    archive.mkdir()
    with gzip.open(archive / "2024-01-01-10.json.gz", "wt", encoding="utf-8") as f:
        for _, _, text in golden_archive_lines():
            f.write(text + "\n")
    log, rejects = tmp_path / "log", tmp_path / "rejects"
    cli.main(["ingest-archive", "--archive", str(archive), "--log", str(log), "--rejects", str(rejects)])
    assert issue_table.read_issue_log(spark, str(log)).count() == 11


def test_stream_load_command(spark, tmp_path, tables_root):
    topic = tmp_path / "topic"
    topic.mkdir()
    shutil.copy(tables_root / "odd" / "issue_messages.parquet", topic / "part-0.parquet")
    log = tmp_path / "log"
    cli.main(["stream-load", "--topic", str(topic), "--log", str(log), "--rejects", str(tmp_path / "rej"),
              "--checkpoint", str(tmp_path / "ck")])
    expected = ingest.valid_wire_rows(tables.issue_messages(spark, str(tables_root / "odd")))
    assert issue_table.read_issue_log(spark, str(log)).count() == expected.count()


def test_stream_summaries_command(spark, tmp_path, tables_root):
    from issuelens.operators import issues, table
    from issuelens.streaming import keyed_state, summaries

    topic = tmp_path / "topic"
    topic.mkdir()
    shutil.copy(tables_root / "odd" / "issue_messages.parquet", topic / "part-0.parquet")
    current = table.current_issues(ingest.valid_wire_rows(tables.issue_messages(spark, str(tables_root / "odd"))))
    want = sorted(map(tuple, issues.count_open_issues(current).collect()))
    for method, reader in (("buckets", summaries.read_open_counts), ("keys", keyed_state.read_open_counts)):
        out = tmp_path / method
        cli.main(["stream-summaries", "--topic", str(topic), "--out", str(out), "--checkpoint",
                  str(tmp_path / f"ck-{method}"), "--method", method, "--buckets", "8"])
        assert sorted(map(tuple, reader(spark, str(out)).collect())) == want


def test_archive_to_topic_to_log_commands(spark, tmp_path):
    archive = tmp_path / "archive"
    archive.mkdir()
    with gzip.open(archive / "2024-01-01-10.json.gz", "wt", encoding="utf-8") as f:
        for _, _, text in golden_archive_lines():
            f.write(text + "\n")
    topic, rejects, live = (str(tmp_path / n) for n in ("topic", "rejects", "live"))
    cli.main(["publish-archive", "--archive", str(archive), "--topic", topic, "--rejects", rejects])
    published = spark.read.parquet(topic).count()
    cli.main(["live-ingest", "--archive", str(archive), "--out", live])
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{live}/event_topic").count() == published > 0
    log = f"{live}/issue_log"
    before = issue_table.read_issue_log(spark, log).count()
    cli.main(["compact", "--log", log])
    assert issue_table.read_issue_log(spark, log).count() == before > 0
