"""Streaming jobs: flatten the raw event topic, load the issue topic into the
issue log, ingest archive files as they arrive, and serve the live feed.

Every job requires a checkpoint folder, so a restarted job resumes after the
last committed micro-batch. No job drops late events: there is no watermark
on the ingest path, and the keyed read of the log decides what is current.
Micro-batch writes go to one folder per batch, replaced if the batch runs
again, so a retry after a failure leaves the table as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from issuelens.functions.text import api_record_json, sse_frame
from issuelens.functions.wire import encode_wire
from issuelens.operators import ingest
from issuelens.schemas import EVENT_TEXT_SCHEMA, ISSUE_ROW_SCHEMA, TEXT_COLUMNS
from issuelens.sources import files, issue_table
from issuelens.sources.archive import read_archive_files
from issuelens.sources.topics import append_once, decode_messages, message_columns, read_topic


def _start(writer, checkpoint: str, trigger: dict | None, query_name: str | None):
    if not checkpoint:
        raise ValueError("a durable checkpoint location is required")
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer


# --- archive files -> raw event topic ---------------------------------------


def start_publish(
    lines: DataFrame,
    topic: str,
    rejects: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run the producer on a stream of archive lines: issue events go to the raw
    event topic, keyed by repository id, and lines that are no events to the
    rejects. An offset follows from the file's hour and the line, so a batch
    that runs again gives the same messages, and it is added only once."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        writer = issue_table.stream_writer(batch.sparkSession, "archive", checkpoint)
        found = ingest.producer_lines(batch).persist()
        try:
            messages = found.where("reason IS NULL").withColumn("offset", ingest.archive_offset()).select(
                *message_columns("key", "line", "offset"), F.current_timestamp().alias("timestamp")
            )
            append_once(messages, topic, f"{writer}-{batch_id:012d}")
            bad = found.where("reason IS NOT NULL").select("file", "line_no", "reason", "line")
            issue_table.write_batch(bad, rejects, writer, batch_id)
        finally:
            found.unpersist()

    return _start(lines.writeStream.foreachBatch(each_batch), checkpoint, trigger, query_name).start()


def start_live_ingest(
    spark: SparkSession, archive: str, root: str, trigger: dict | None = None, options: dict[str, str] | None = None
) -> list[StreamingQuery]:
    """The whole way of an event: new archive files are published to the raw
    event topic, flattened onto the issue topic and loaded into the issue log,
    all under ``root``, where each step has its checkpoint.

    Without a ``trigger`` the steps run one after another over what is there
    and stop; with one they run side by side until stopped. Either way a later
    call goes on where the last one ended. ``options`` go to the readers, for
    example ``maxFilesPerTrigger``."""
    event_topic, issue_topic = f"{root}/event_topic", f"{root}/issue_topic"
    for topic in (event_topic, issue_topic):
        files.make_folder(spark, topic)
    steps = [
        lambda: start_publish(
            read_archive_files(spark, archive, stream=True, options=options),
            event_topic, f"{root}/rejected_lines", f"{root}/checkpoints/publish", trigger,
        ),
        lambda: start_flatten(
            read_topic(spark, event_topic, stream=True, options=options),
            issue_topic, f"{root}/checkpoints/flatten", trigger=trigger,
        ),
        lambda: start_load(
            read_topic(spark, issue_topic, stream=True, options=options),
            f"{root}/issue_log", f"{root}/rejected_messages", f"{root}/checkpoints/load", trigger=trigger,
        ),
    ]
    queries = []
    for step in steps:
        queries.append(step())
        if trigger is None:
            queries[-1].awaitTermination()
    return queries


# --- raw event topic -> issue topic -----------------------------------------


def start_flatten(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    sink_format: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run the flatten job from a streaming DataFrame of raw messages into an
    issue topic. With the Parquet sink the output folder carries its own
    commit log, so every input offset is written exactly once across
    restarts; with ``sink_format="kafka"`` the key and value go to a topic."""
    out = wire_messages(messages).withColumn("timestamp", F.current_timestamp())
    if sink_format == "kafka":
        out = out.select("key", F.col("value").cast("binary").alias("value"))
        writer = out.writeStream.format("kafka").options(**(options or {})).option("topic", sink)
        return _start(writer, checkpoint, trigger, query_name).start()
    writer = out.writeStream.format(sink_format).outputMode("append").options(**(options or {}))
    return _start(writer, checkpoint, trigger, query_name).start(sink)


def wire_messages(messages: DataFrame) -> DataFrame:
    """``(offset, key, value)``: the input offset and key, and the wire line of
    the message's twelve flat fields."""
    decoded = messages.select("offset", "key", F.col("value").cast("string").alias("value"))
    parsed = ingest.parse_events(decoded, "value", EVENT_TEXT_SCHEMA)
    fields = [F.col("_e.repo.id")] + ingest.flat_fields()
    return parsed.select("offset", "key", encode_wire(fields).alias("value"))


# --- issue topic -> issue log ----------------------------------------------


def preview_stream(
    stream: DataFrame, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Print the schema, then every micro-batch untruncated on the console, for
    checking a stream by eye. The console keeps no output, so the checkpoint
    is optional here."""
    stream.printSchema()
    writer = stream.writeStream.format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()



def load_batch(
    messages: DataFrame,
    batch_id: int,
    table: str,
    rejects: str,
    writer: str = "load",
    preview: bool = False,
    fmt: str = "parquet",
) -> None:
    """Store one micro-batch of issue-topic messages: valid lines to the issue
    log with ``seq`` = offset, the others to the rejects with their reason.
    The decoded batch is cached so the topic is read once for both writes."""
    decoded = ingest.decode_wire(decode_messages(messages), "value").persist()
    try:
        valid = decoded.where(F.col("reason").isNull()).select(
            "repoid", *TEXT_COLUMNS, F.col("offset").alias("seq")
        )
        if preview:
            valid.show(20, truncate=False)
        issue_table.write_batch(valid, table, writer, batch_id, fmt)
        bad = decoded.where(F.col("reason").isNotNull()).select("offset", "value", "reason")
        issue_table.write_batch(bad, rejects, writer, batch_id)
    finally:
        decoded.unpersist()


def start_load(
    messages: DataFrame,
    table: str,
    rejects: str,
    checkpoint: str,
    preview: bool = False,
    trigger: dict | None = None,
    query_name: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Run the load job: every micro-batch of the issue topic is appended to
    the issue log (in file format ``fmt``), rejects kept apart, optionally
    previewed on the console."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        writer = issue_table.stream_writer(batch.sparkSession, "load", checkpoint)
        load_batch(batch, batch_id, table, rejects, writer, preview=preview, fmt=fmt)

    writer = messages.writeStream.foreachBatch(each_batch)
    return _start(writer, checkpoint, trigger, query_name).start()


# --- archive files -> issue log ----------------------------------------------


def archive_batch(lines: DataFrame, batch_id: int, table: str, rejects: str, writer: str = "archive") -> None:
    """Store one micro-batch of archive lines: issue rows (with the source
    line, so that events repeated across batches reduce like the batch
    ingest) and rejected lines with their reason."""
    lines = lines.persist()
    try:
        rows = ingest.archive_issue_rows(lines, keep_source=True)
        issue_table.write_batch(rows, table, writer, batch_id)
        issue_table.write_batch(ingest.archive_issue_rejects(lines), rejects, writer, batch_id)
    finally:
        lines.unpersist()


def start_archive_ingest(
    lines: DataFrame,
    table: str,
    rejects: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run the archive ingest on a stream of ``(file, line_no, line)``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        writer = issue_table.stream_writer(batch.sparkSession, "archive", checkpoint)
        archive_batch(batch, batch_id, table, rejects, writer)

    writer = lines.writeStream.foreachBatch(each_batch)
    return _start(writer, checkpoint, trigger, query_name).start()


def read_archive_ingest(spark: SparkSession, table: str) -> DataFrame:
    """The rows of an archive ingest log, one per ``seq`` as in the batch
    ingest: the greatest source line wins across all batches."""
    schema = T.StructType(
        ISSUE_ROW_SCHEMA.fields
        + [T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType())]
    )
    return ingest.latest_by_source(issue_table.read_log(spark, table, schema))


# --- live feed -----------------------------------------------------------------


def live_feed(
    messages: DataFrame, start: int | None = None, event: str | None = None, joined: str | None = None
) -> DataFrame:
    """``(offset, frame)``: one server-sent-event frame per storable issue-topic
    message, across all repositories: all of them, those from offset ``start``
    on, or those written at or after the time ``joined``. The frame holds the
    API record of the decoded fields, NULL as JSON null."""
    if start is not None:
        messages = messages.where(F.col("offset") >= F.lit(start))
    if joined is not None:
        messages = messages.where(F.col("timestamp") >= F.lit(joined).cast("timestamp"))
    decoded = ingest.decode_wire(decode_messages(messages), "value").where(
        F.col("reason").isNull()
    )
    record = api_record_json(restore=False)
    return decoded.select("offset", sse_frame(record, event).alias("frame"))


def first_connection(spark: SparkSession, checkpoint: str, joined: str | None = None) -> str:
    """The time at which the subscriber of ``checkpoint`` first connected. The
    first call keeps it beside the checkpoint: ``joined``, or else now."""
    path = f"{checkpoint.rstrip('/')}-joined"
    if not files.exists(spark, f"{path}/_SUCCESS"):
        time = F.lit(joined).cast("timestamp") if joined else F.current_timestamp()
        text = F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        spark.range(1).select(text.alias("joined")).write.mode("overwrite").json(path)
    return spark.read.schema("joined string").json(path).first().joined


def start_feed(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    start: int | None = None,
    event: str | None = None,
    sink_format: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
    latest: bool = False,
    joined: str | None = None,
) -> StreamingQuery:
    """Deliver the feed to one subscriber's sink. Each subscriber has its own
    checkpoint, so a restart resumes after its last delivered offset.

    With ``latest`` a new subscriber gets only what is written after it first
    connected (or after the time ``joined``). That time is kept, so messages
    written while the subscriber is away reach it when it comes back."""
    since = first_connection(messages.sparkSession, checkpoint, joined) if latest else None
    out = live_feed(messages, start, event, since)
    writer = out.writeStream.format(sink_format).outputMode("append")
    writer = _start(writer, checkpoint, trigger, query_name)
    return writer.start() if sink_format in ("console", "memory") else writer.start(sink)

