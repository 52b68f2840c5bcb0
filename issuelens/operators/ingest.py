"""From raw input to flat issue rows: archive lines, raw event messages and
issue-topic wire lines.

Every line is parsed once with the declared event schema; the twelve flat
fields are then plain field accesses. Nothing here shuffles except the
de-duplication steps that the table semantics require."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from issuelens.functions.events import (
    digits_to_long,
    json_integer_id,
    json_string,
    parse_event,
    variant_text,
)
from issuelens.functions.times import file_hour_start, parse_utc
from issuelens.functions.wire import DECODED_FIELDS, decode_wire, encode_wire
from issuelens.operators.table import latest_per_key
from issuelens.schemas import EVENT_SCHEMA, EVENT_TEXT_SCHEMA, ISSUE_COLUMNS, TEXT_COLUMNS
from issuelens.sources.topics import decode_messages

BAD_JSON = "bad_json"
NO_TYPE = "no_type"
BAD_REPO_ID = "bad_repo_id"
BAD_ID = "bad_id"
NO_EVENTTIME = "no_eventtime"

# The producer keeps events whose type, lower-cased, contains this word.
ISSUE_WORD = "issue"

# Flat fields as paths of a parsed event ``_e``, in wire order after the id.
_FLAT_PATHS = {
    "reponame": "_e.repo.name",
    "eventtype": None,
    "action": "_e.payload.action",
    "user": "_e.actor.login",
    "title": "_e.payload.issue.title",
    "issuebody": "_e.payload.issue.body",
    "issuestate": "_e.payload.issue.state",
    "commentbody": "_e.payload.comment.body",
    "created_at": "_e.payload.issue.created_at",
    "closed_at": "_e.payload.issue.closed_at",
    "eventtime": "_e.created_at",
}


def parse_events(df: DataFrame, text: str, event: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Add ``_e`` (the parsed event), ``_object`` (the text is a JSON object)
    and ``type`` (the event type when it is a JSON string, else NULL)."""
    parsed = parse_event(df, text, event)
    return parsed.withColumn("_object", F.col("_e").isNotNull()).withColumn(
        "type", F.when(F.col("_object"), json_string(F.col("_e.type")))
    )


def flat_fields(event_type: F.Column | None = None) -> list[F.Column]:
    """The eleven text fields of a parsed event ``_e``; the event type comes as
    given, or as the type's text."""
    cols = []
    for name, path in _FLAT_PATHS.items():
        if name == "eventtype":
            c = event_type if event_type is not None else variant_text(F.col("_e.type"))
        else:
            c = F.col(path)
        cols.append(c.alias(name))
    return cols


def is_issue_type(type_col: F.Column) -> F.Column:
    """The producer filter: the type, lower-cased, contains ``issue``, so
    comment events and odd casings such as ISSUESEVENT pass."""
    return F.coalesce(F.lower(type_col).contains(ISSUE_WORD), F.lit(False))


# ----------------------------------------------------------------------------
# Archive lines


def _parsed_lines(lines: DataFrame, event: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Every stored line parsed, copies included. Copies of a line are whole-row
    copies, so callers project what they need first and then drop copies
    (``distinct()`` on small projections, one row per (file, line_no) where
    the line itself is kept): the shuffle carries only what is returned."""
    return parse_events(lines.select("file", "line_no", "line"), "line", event)


def _one_per_line(rows: DataFrame) -> DataFrame:
    """One row per (file, line_no) of rows that carry the raw line: copies are
    identical, so any one will do, and keying on the two small columns avoids
    hashing and comparing whole lines."""
    return latest_per_key(rows, ("file", "line_no"), rows.columns, ("line_no",))


def archive_events(lines: DataFrame) -> DataFrame:
    """One typed row per archive line that parses as a JSON object, all event
    types, with the raw line kept for republishing."""
    return (
        _parsed_lines(lines, EVENT_TEXT_SCHEMA)
        .where("_object")
        .select(
            "file",
            "line_no",
            F.col("_e.id").alias("event_id"),
            "type",
            F.col("_e.created_at").alias("created_at"),
            F.col("_e.repo.id").alias("repo_id"),
            F.col("_e.repo.name").alias("repo_name"),
            F.col("_e.actor.login").alias("actor_login"),
            F.col("_e.payload.action").alias("action"),
            "line",
        )
        .transform(_one_per_line)
    )


def _reject_reason() -> F.Column:
    return F.when(~F.col("_object"), F.lit(BAD_JSON)).when(F.col("type").isNull(), F.lit(NO_TYPE))


def archive_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become events: ``bad_json`` (including empty lines)
    or ``no_type`` (type missing, null or not a string); raw text unchanged.
    Rejects are filtered before copies are dropped, so only they shuffle."""
    return (
        _parsed_lines(lines)
        .withColumn("reason", _reject_reason())
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "reason", "line")
        .transform(_one_per_line)
    )


def archive_event_type_counts(lines: DataFrame) -> DataFrame:
    """Events per exact type among lines that parse as JSON objects, and whether
    the producer filter keeps them. Lines whose type is missing or not text
    are counted together under NULL."""
    typed = (
        _parsed_lines(lines)
        .where("_object")
        .select(
            "file",
            "line_no",
            "type",
        )
        .distinct()
    )
    counted = typed.groupBy("type").agg(F.count(F.lit(1)).alias("events"))
    return counted.withColumn("kept", is_issue_type(F.col("type")))


def publish_events(lines: DataFrame) -> DataFrame:
    """Messages of the producer: one per valid archive line of an issue type,
    keyed by the repository id's text, the event as JSON value. The line
    itself is valid JSON for the event, so it is published as it is."""
    return (
        _parsed_lines(lines, EVENT_TEXT_SCHEMA)
        .where(F.col("_object") & is_issue_type(F.col("type")))
        .select(
            "file",
            "line_no",
            F.col("_e.id").alias("event_id"),
            F.col("_e.repo.id").alias("key"),
            F.col("line").alias("value"),
        )
        .transform(_one_per_line)
    )


def producer_lines(lines: DataFrame) -> DataFrame:
    """The lines that concern the producer, parsed once: with ``reason`` NULL
    those it publishes under ``key``, else those it sets aside."""
    parsed = _parsed_lines(lines, EVENT_TEXT_SCHEMA).withColumn("reason", _reject_reason())
    concerned = parsed.where(F.col("reason").isNotNull() | is_issue_type(F.col("type")))
    return concerned.select("file", "line_no", F.col("_e.repo.id").alias("key"), "reason", "line")


def archive_offset() -> F.Column:
    """The topic offset of an archive line, from its hour and its number: the
    same however often and in whatever batch the file is read, and greater for
    later files. A file without an hour in its name is an error."""
    hour = F.unix_seconds(file_hour_start(F.col("file"))) / 3600
    wrong = F.raise_error(F.concat(F.lit("no archive hour in the file name "), F.col("file"))).cast("long")
    return F.coalesce(F.shiftleft(hour.cast("long"), 32) + F.col("line_no"), wrong)


def _archive_issue_candidates(
    lines: DataFrame, event: T.StructType = EVENT_SCHEMA, more: dict[str, F.Column] | None = None
) -> DataFrame:
    parsed = parse_events(lines.select("file", "line_no", "line"), "line", event)
    issues = parsed.where(F.col("_object") & is_issue_type(F.col("type")))
    return issues.select(
        "file",
        "line_no",
        json_integer_id(F.col("_e.repo.id")).alias("repoid"),
        *flat_fields(F.col("type")),
        digits_to_long(F.col("_e.id")).alias("seq"),
        *[c.alias(name) for name, c in (more or {}).items()],
    )


def archive_issue_events(
    lines: DataFrame, event: T.StructType, more: dict[str, F.Column]
) -> DataFrame:
    """The events of :func:`archive_issue_rows`, with ``more`` columns from the
    parsed ``event`` struct ``_e`` beside the flat ones."""
    rows = _archive_issue_candidates(lines, event, more).where(
        F.col("repoid").isNotNull() & F.col("seq").isNotNull() & F.col("eventtime").isNotNull()
    )
    return latest_per_key(rows, ("seq",), [*ISSUE_COLUMNS, *more], ("file", "line_no"))


def archive_issue_rows(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Flat issue rows from archive lines, one per event id: the same event in
    several lines or files gives one row, the greatest (file, line_no) winning.
    Lines without an integer repository id, event id or event time are left
    out (see :func:`archive_issue_rejects`). With ``keep_source`` the winning
    line's ``file`` and ``line_no`` are kept, so that rows from separate
    batches can be reduced the same way later."""
    rows = _archive_issue_candidates(lines).where(
        F.col("repoid").isNotNull() & F.col("seq").isNotNull() & F.col("eventtime").isNotNull()
    )
    return latest_by_source(rows, keep_source)


def latest_by_source(rows: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per ``seq``: the one from the greatest (file, line_no)."""
    source = ["file", "line_no"]
    latest = latest_per_key(rows, ("seq",), [*ISSUE_COLUMNS, *source], tuple(source))
    return latest.select(*ISSUE_COLUMNS, *(source if keep_source else []))


def archive_issue_rejects(lines: DataFrame) -> DataFrame:
    """Archive lines that the batch ingest cannot store, with the reason: the
    parse rejects of :func:`archive_rejects`, then issue events without an
    integer repository id, event id or event time."""
    parsed = _parsed_lines(lines)
    issue = F.col("_object") & is_issue_type(F.col("type"))
    reason = (
        _reject_reason()
        .when(~issue, F.lit(None))
        .when(json_integer_id(F.col("_e.repo.id")).isNull(), F.lit(BAD_REPO_ID))
        .when(digits_to_long(F.col("_e.id")).isNull(), F.lit(BAD_ID))
        .when(F.col("_e.created_at").isNull(), F.lit(NO_EVENTTIME))
    )
    return (
        parsed.select("file", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def late_archive_events(lines: DataFrame) -> DataFrame:
    """Per archive file: lines with a parseable event time, how many of them
    happened before the file's hour began, and the largest lag in seconds."""
    timed = (
        _parsed_lines(lines)
        .where("_object")
        .select(
            "file",
            "line_no",
            F.unix_seconds(file_hour_start(F.col("file"))).alias("_start"),
            F.unix_seconds(parse_utc(F.col("_e.created_at"))).alias("_t"),
        )
        .where(F.col("_start").isNotNull() & F.col("_t").isNotNull())
        .distinct()
    )
    lag = F.col("_start") - F.col("_t")
    return timed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > 0, F.lit(1))).alias("late_lines"),
        F.max(F.when(lag > 0, lag)).cast("long").alias("max_late_seconds"),
    )


def hourly_archive_volume(lines: DataFrame) -> DataFrame:
    """Archive events per hour of their own event time and per type, to size
    ingest and spot late hours. The hour is the event time's text cut to the
    hour (``yyyy-MM-ddTHH:00:00Z``), for times of the strict UTC form."""
    hourly = (
        _parsed_lines(lines)
        .where(F.col("_object") & parse_utc(F.col("_e.created_at")).isNotNull())
        .select(
            "file",
            "line_no",
            F.concat(F.substring(F.col("_e.created_at"), 1, 13), F.lit(":00:00Z")).alias("hour"),
            "type",
        )
        .distinct()
    )
    return hourly.groupBy("hour", "type").agg(F.count(F.lit(1)).alias("events"))


def repeated_archive_events(lines: DataFrame) -> DataFrame:
    """Event ids found on two or more distinct archive lines: the number of
    lines, of files, and whether all copies are the same text. Copies are
    compared by a SHA-256 digest of the line, so the aggregate keys stay small
    however long the lines are."""
    ids = (
        _parsed_lines(lines)
        .where("_object")
        .select(
            F.col("_e.id").alias("event_id"),
            "file",
            "line_no",
            F.sha2(F.col("line"), 256).alias("_digest"),
        )
        .where(F.col("event_id").isNotNull())
        .distinct()
    )
    agg = ids.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file").alias("files"),
        F.count_distinct("_digest").alias("_texts"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "event_id", "copies", "files", (F.col("_texts") == 1).alias("identical")
    )


# ----------------------------------------------------------------------------
# Raw event topic


def flatten_event_messages(messages: DataFrame) -> DataFrame:
    """The twelve flat fields of every raw event message, ``seq`` being the
    offset; no filter, repeats kept. The repository id stays unvalidated text."""
    parsed = parse_events(decode_messages(messages), "value", EVENT_TEXT_SCHEMA)
    return parsed.select(
        F.col("_e.repo.id").alias("repoid_text"),
        *flat_fields(),
        F.col("offset").alias("seq"),
    )


def topic_key_counts(messages: DataFrame) -> DataFrame:
    """Messages per key and each key's share of the whole topic. The total is
    a scalar subquery, computed once."""
    total = messages.select(F.count(F.lit(1))).scalar()
    per_key = messages.groupBy(F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return per_key.withColumn("share", F.col("messages") / total)


def topic_replay_duplicates(messages: DataFrame) -> DataFrame:
    """Groups of messages with identical key and value bytes, sent more than
    once: first and last offset and the number of copies. A digest stands for
    the value, so that no message body is shuffled."""
    return (
        messages.select("key", "offset", F.unhex(F.sha2("value", 256)).alias("digest"))
        .groupBy("key", "digest")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select("first_offset", "last_offset", "copies")
    )


# ----------------------------------------------------------------------------
# Issue topic


def decode_wire_lines(messages: DataFrame) -> DataFrame:
    """Every issue-topic message decoded: offset, typed id, the twelve fields
    and ``reason`` (NULL when the line can be stored)."""
    decoded = decode_wire(decode_messages(messages), "value")
    return decoded.select("offset", "repoid", *DECODED_FIELDS, "reason")


def valid_wire_rows(messages: DataFrame) -> DataFrame:
    """Issue rows of the storable messages, ``seq`` being the offset."""
    decoded = decode_wire_lines(messages).where(F.col("reason").isNull())
    return decoded.select(
        "repoid", *TEXT_COLUMNS, F.col("offset").alias("seq")
    )


def wire_line_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be stored, with the reason and the raw text."""
    decoded = decode_wire(decode_messages(messages), "value")
    return decoded.where(F.col("reason").isNotNull()).select("offset", "reason", "value")


def encode_issue_rows(rows: DataFrame) -> DataFrame:
    """Stored issue rows as wire lines for republishing, one per ``seq``."""
    unique = latest_per_key(rows, ("seq",), ISSUE_COLUMNS, ("seq",))
    fields = [F.col("repoid").cast("string")] + [F.col(c) for c in TEXT_COLUMNS]
    return unique.select("seq", encode_wire(fields).alias("value"))
