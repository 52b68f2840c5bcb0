"""Batch jobs that write: archive ingest, the producer and the upsert of
issue-topic messages into the keyed table.

Each job writes its rejects next to its output instead of failing, so one
broken line never stops a run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from issuelens.functions.events import digits_to_long
from issuelens.operators import ingest, table
from issuelens.schemas import ISSUE_COLUMNS, ISSUE_ROW_SCHEMA
from issuelens.sources import files, issue_table
from issuelens.sources.topics import message_columns


def ingest_archive(lines: DataFrame, log: str, rejects: str, writer: str = "archive") -> str:
    """Append the flat issue rows of a batch of archive lines to the issue log
    and write the rejected lines with their reason. Returns the batch name."""
    batch = uuid.uuid4().hex
    lines = lines.persist()
    try:
        rows = ingest.archive_issue_rows(lines)
        issue_table.write_batch(rows.select(*ISSUE_COLUMNS), log, writer, batch)
        issue_table.write_batch(ingest.archive_issue_rejects(lines), rejects, writer, batch)
    finally:
        lines.unpersist()
    return batch


def compact_log(spark: SparkSession, log: str) -> None:
    """Replace the finished batches of an issue log by one that holds their
    events, each once, in files of the size that adaptive execution aims at.

    Readers and loads keep their path. They see the old batches until a single
    last step puts the new one in their place, so a run that dies before loses
    nothing, and batches that are written meanwhile stay. Every event stays,
    also those that the keyed read passes over; only copies, which have the
    same ``seq``, are dropped. The replaced folders are kept for readers that
    have already begun, and are no longer read afterwards."""
    batches = issue_table.finished_batches(spark, log)
    if not batches:
        return
    rows = issue_table.read_parts(spark, issue_table.compacted_part(spark, log) + [f"{log}/{b}" for b in batches])
    issue_table.replace_batches(spark, log, table.latest_per_key(rows, ("seq",)).select(*ISSUE_COLUMNS), batches)


def _next_offset(spark: SparkSession, topic: str, fmt: str) -> int:
    """One more than the greatest offset stored in a topic, 0 for a new one."""
    if not files.exists(spark, topic):
        return 0
    stored = spark.read.schema("offset long").option("recursiveFileLookup", "true").format(fmt).load(topic)
    return stored.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]


def publish_archive(
    lines: DataFrame,
    topic: str,
    rejects: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """The producer: publish every issue event of the archive to the raw event
    topic keyed by repository id, and quarantine lines that are not events.

    Events are sent in the order of their ids, then of their lines. With
    ``fmt="kafka"`` the broker assigns offsets. In a Parquet topic they go on
    from its greatest offset, so they are unique over all runs, and of two
    events the later one has the greater offset. They need not be gapless."""
    messages = ingest.publish_events(lines)
    order = [digits_to_long(F.col("event_id")), F.col("event_id"), F.col("file"), F.col("line_no")]
    messages = messages.repartitionByRange(*order).sortWithinPartitions(*order)
    if fmt == "kafka":
        out = messages.select(*message_columns("key", "value"))
        out.write.format("kafka").options(**(options or {})).option("topic", topic).save()
    else:
        first = _next_offset(lines.sparkSession, topic, fmt)
        out = messages.withColumn("offset", F.monotonically_increasing_id() + first).select(
            *message_columns("key", "value", "offset"), F.current_timestamp().alias("timestamp")
        )
        out.write.mode("append").format(fmt).options(**(options or {})).save(topic)
    ingest.archive_rejects(lines).write.mode("append").parquet(rejects)


# --- the keyed table as versioned snapshots -----------------------------------


def read_keyed_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot of a keyed issue table (empty when none exists)."""
    versions = files.versions(spark, root)
    if not versions:
        return spark.createDataFrame([], ISSUE_ROW_SCHEMA)
    return spark.read.schema(ISSUE_ROW_SCHEMA).parquet(files.version_path(root, versions[-1]))


def merge_messages(
    spark: SparkSession, root: str, messages: DataFrame, rejects: str, base: DataFrame | None = None
) -> str:
    """Upsert the storable messages of the issue topic into the keyed table.

    The merged table (last write wins per key over the old snapshot and the
    new rows, ``seq`` = offset) is written as the next snapshot, which readers
    then take in place of the old one; the old snapshot stays until removed.
    Merging the same messages again gives the same table. ``base`` seeds an
    empty table, for example with an existing issue log. Returns the path of
    the new snapshot."""
    versions = files.versions(spark, root)
    old = read_keyed_table(spark, root) if versions else base
    new_rows = ingest.valid_wire_rows(messages)
    merged = table.current_issues(old.unionByName(new_rows) if old is not None else new_rows)
    taken = files.versions(spark, root, complete_only=False)
    target = files.version_path(root, (taken[-1] + 1) if taken else 1)
    merged.write.mode("errorifexists").parquet(target)
    ingest.wire_line_rejects(messages).write.mode("overwrite").parquet(
        f"{rejects.rstrip('/')}/{target.rsplit('/', 1)[-1]}"
    )
    return target
