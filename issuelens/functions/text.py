"""Text rules shared by the queries: legacy null text, request names, answer
sentences, API records and server-sent-event frames."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from issuelens.schemas import API_KEYS, WIRE_FIELDS

# Older stored rows hold this exact text where a value was missing.
NULL_TEXT = "null"


def restore_null(col: Column) -> Column:
    """The exact four letters ``null`` become SQL NULL; everything else stays."""
    return F.nullif(col, F.lit(NULL_TEXT))


def strip_spaces(col: Column) -> Column:
    """Remove every ordinary space (U+0020). Tabs, no-break spaces and case stay."""
    return F.replace(col, F.lit(" "), F.lit(""))


def open_issues_sentence(count: Column, repo: Column) -> Column:
    """``There are {n} open issues in {repo}`` (no singular form)."""
    return F.concat(F.lit("There are "), count.cast("string"), F.lit(" open issues in "), repo)


def top_closer_sentence(user: Column, count: Column, repo: Column) -> Column:
    """``User {user} has closed {n} issues in {repo}`` (no singular form)."""
    return F.concat(
        F.lit("User "), user, F.lit(" has closed "), count.cast("string"), F.lit(" issues in "), repo
    )


def api_record_columns(restore: bool = True) -> list[Column]:
    """The twelve stored columns renamed to the API keys, legacy null text restored."""
    cols = []
    for name in WIRE_FIELDS:
        c = F.col(name)
        if restore and name != "repoid":
            c = restore_null(c)
        cols.append(c.alias(API_KEYS[name]))
    return cols


def api_record_json(restore: bool = True) -> Column:
    """The API record as one JSON object; NULL values are written as JSON null,
    so no key is ever omitted."""
    return F.to_json(F.struct(*api_record_columns(restore)), {"ignoreNullFields": "false"})


def sse_frame(record: Column, event: str | None = None) -> Column:
    """A server-sent-event frame: ``data: {record}`` and a blank line, after an
    optional ``event: {name}`` line."""
    parts = []
    if event is not None:
        parts.append(F.lit(f"event: {event}\n"))
    parts += [F.lit("data: "), record, F.lit("\n\n")]
    return F.concat(*parts)


def falling(text: Column) -> Column:
    """A text that sorts the other way round, so that one ``min`` can prefer
    late times and, among them, early names."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
