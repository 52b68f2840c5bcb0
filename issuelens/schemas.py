"""Declared schemas and column orders. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve flat issue fields, in the order they travel on the issue topic
# ("wire order"), with their stored column names.
WIRE_FIELDS = [
    "repoid",
    "reponame",
    "eventtype",
    "action",
    "user",
    "title",
    "issuebody",
    "issuestate",
    "commentbody",
    "created_at",
    "closed_at",
    "eventtime",
]

# The eleven text columns of a stored issue row.
TEXT_COLUMNS = WIRE_FIELDS[1:]

# Stored issue row: the twelve fields plus the write order `seq`.
ISSUE_COLUMNS = WIRE_FIELDS + ["seq"]

ISSUE_ROW_SCHEMA = T.StructType(
    [T.StructField("repoid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField("seq", T.LongType())]
)

# Keys of the API record for each stored column, in stored column order.
API_KEYS = {
    "repoid": "repoId",
    "reponame": "reponame",
    "eventtype": "eventType",
    "action": "action",
    "user": "user",
    "title": "title",
    "issuebody": "issueBody",
    "issuestate": "issueState",
    "commentbody": "commentBody",
    "created_at": "created_at",
    "closed_at": "closed_at",
    "eventtime": "eventTime",
}

_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# One event of the archive or the raw event topic. Only the paths the jobs read
# are declared; every other field of the JSON is skipped by the parser.
# `type` and `repo.id` are VARIANT so that a JSON string can be told apart from
# a number or an object without a second parse.
EVENT_SCHEMA = _struct(
    ("id", _S),
    ("type", T.VariantType()),
    ("created_at", _S),
    ("actor", _struct(("login", _S))),
    ("repo", _struct(("id", T.VariantType()), ("name", _S))),
    (
        "payload",
        _struct(
            ("action", _S),
            (
                "issue",
                _struct(
                    ("title", _S),
                    ("body", _S),
                    ("state", _S),
                    ("created_at", _S),
                    ("closed_at", _S),
                ),
            ),
            ("comment", _struct(("body", _S))),
        ),
    ),
)

# The same with the repository id as text, for jobs that pass it on unread:
# a string's content or a number's digits, however many.
EVENT_TEXT_SCHEMA = _struct(
    *[(f.name, f.dataType) for f in EVENT_SCHEMA.fields if f.name != "repo"],
    ("repo", _struct(("id", _S), ("name", _S))),
)

_LOGIN = _struct(("login", _S))

# What the register of issues reads besides: an issue's number, author and
# labels, and who commented when.
REGISTER_SCHEMA = _struct(
    *[(f.name, f.dataType) for f in EVENT_SCHEMA.fields if f.name != "payload"],
    (
        "payload",
        _struct(
            ("action", _S),
            (
                "issue",
                _struct(
                    *[(f.name, f.dataType) for f in EVENT_SCHEMA["payload"].dataType["issue"].dataType.fields],
                    ("number", T.VariantType()),
                    ("user", _LOGIN),
                    ("labels", T.ArrayType(_struct(("name", _S)))),
                    ("pull_request", T.VariantType()),
                ),
            ),
            ("comment", _struct(("body", _S), ("id", T.VariantType()), ("user", _LOGIN), ("created_at", _S))),
        ),
    ),
)

# Archive lines as stored in a table: the file they came from and their line.
ARCHIVE_LINE_SCHEMA = _struct(("file", _S), ("line_no", T.LongType()), ("line", _S))

# A topic message. Offline, a topic is a Parquet folder of these rows.
MESSAGE_SCHEMA = _struct(
    ("offset", T.LongType()),
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("timestamp", T.TimestampType()),
)

# A chat question that an intent detector already parsed.
REQUEST_SCHEMA = _struct(
    ("session_id", T.LongType()),
    ("turn", T.LongType()),
    ("intent", _S),
    ("repository", _S),
    ("fallback_text", _S),
)
