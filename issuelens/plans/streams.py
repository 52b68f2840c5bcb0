"""The named streaming queries. Each starts its streaming job over a stored
table read as a stream, runs it until all available input is processed,
and returns the job's result read back as a batch DataFrame.

Outputs and checkpoints go to a fresh folder under the session's checkpoint
folder, so each call is a new subscriber with its own state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import table
from issuelens.session import new_run_folder
from issuelens.sources import issue_table, tables
from issuelens.streaming import jobs, keyed_state, summaries, surges


def _load_log(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Run the load job over the issue topic; return the log and rejects."""
    run = new_run_folder(spark, name)
    log, rejects = f"{run}/issue_log", f"{run}/rejects"
    messages = tables.read_table_stream(spark, folder, "issue_messages")
    jobs.start_load(messages, log, rejects, f"{run}/checkpoint").awaitTermination()
    return log, rejects


def flatten_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event topic to issue topic, one wire line per message."""
    run = new_run_folder(spark, "flatten_event_stream")
    messages = tables.read_table_stream(spark, folder, "event_messages")
    sink = f"{run}/issue_topic"
    jobs.start_flatten(messages, sink, f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(sink).select("offset", "key", "value")


def load_issue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Issue topic to the issue log: the appended rows."""
    log, _ = _load_log(spark, folder, "load_issue_stream")
    return issue_table.read_issue_log(spark, log)


def stream_current_issue_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed issue table over everything the load job has stored."""
    log, _ = _load_log(spark, folder, "stream_current_issue_table")
    return table.current_issues(issue_table.read_issue_log(spark, log))


def _summaries(spark: SparkSession, folder: str, name: str, buckets: int = 16) -> str:
    """Run the summary job over the issue topic; return its folder. The
    bucket count sets how finely a batch's re-read is cut; it changes no
    answer."""
    run = new_run_folder(spark, name)
    messages = tables.read_table_stream(spark, folder, "issue_messages")
    summaries.start_summaries(
        messages, f"{run}/state", f"{run}/checkpoint", buckets=buckets
    ).awaitTermination()
    return f"{run}/state"


def _keyed_state(spark: SparkSession, folder: str, name: str) -> str:
    """Run the key-level pipeline over the issue topic; return its folder."""
    run = new_run_folder(spark, name)
    messages = tables.read_table_stream(spark, folder, "issue_messages")
    keyed_state.run_pipeline(spark, messages, f"{run}/state", f"{run}/checkpoint")
    return f"{run}/state"


def streaming_open_issue_counts(
    spark: SparkSession, folder: str, method: str = "buckets"
) -> DataFrame:
    """Open issues per repository kept current while the issue topic streams
    in. ``method="buckets"`` refreshes the repository buckets each micro-batch
    touched; ``method="keys"`` keeps per-key and per-issue streaming state,
    whose work follows the input alone (the choice for very busy
    repositories)."""
    if method == "keys":
        return keyed_state.read_open_counts(
            spark, _keyed_state(spark, folder, "streaming_open_issue_counts")
        )
    return summaries.read_open_counts(spark, _summaries(spark, folder, "streaming_open_issue_counts"))


def streaming_top_closer(spark: SparkSession, folder: str, method: str = "buckets") -> DataFrame:
    """Top closer per repository kept current while the issue topic streams
    in; ``method`` as for the open-issue counts."""
    if method == "keys":
        return keyed_state.read_top_closers(spark, _keyed_state(spark, folder, "streaming_top_closer"))
    return summaries.read_top_closers(spark, _summaries(spark, folder, "streaming_top_closer"))


def live_issue_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One server-sent-event frame per storable issue-topic message."""
    run = new_run_folder(spark, "live_issue_feed")
    messages = tables.read_table_stream(spark, folder, "issue_messages")
    sink = f"{run}/frames"
    jobs.start_feed(messages, sink, f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(sink).select("offset", "frame")


def live_feed_from_latest(
    spark: SparkSession, folder: str, joined: str = "2024-03-08T00:00:00Z"
) -> DataFrame:
    """The live feed of a viewer who first connected at the time ``joined``:
    one frame per storable message written from then on."""
    run = new_run_folder(spark, "live_feed_from_latest")
    messages = tables.read_table_stream(spark, folder, "issue_messages")
    sink = f"{run}/frames"
    jobs.start_feed(messages, sink, f"{run}/checkpoint", latest=True, joined=joined).awaitTermination()
    return spark.read.parquet(sink).select("offset", "frame")


def issue_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a repository got far more issue activity than in the day
    before, kept current while the issue topic streams in."""
    run = new_run_folder(spark, "issue_surge_alerts")
    messages = tables.read_table_stream(spark, folder, "issue_messages")
    surges.start_surge_alerts(messages, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return surges.read_alerts(spark, f"{run}/state")


def stream_archive_to_issue_table(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines ingested as a stream into the issue table, read with one
    row per event id."""
    run = new_run_folder(spark, "stream_archive_to_issue_table")
    lines = tables.read_table_stream(spark, folder, "archive_lines")
    log, rejects = f"{run}/issue_log", f"{run}/rejects"
    jobs.start_archive_ingest(lines, log, rejects, f"{run}/checkpoint").awaitTermination()
    return jobs.read_archive_ingest(spark, log)
