"""The issue-topic "wire line": the twelve flat fields as a JSON array of
strings and nulls, written without its outer brackets."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from issuelens.functions.events import digits_to_long

WIRE_LENGTH = 12

# Field names of a decoded wire line, in wire order.
DECODED_FIELDS = [
    "repoid_text",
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

# Reasons a message cannot be stored.
BAD_LINE = "bad_line"
BAD_REPO_ID = "bad_repo_id"
NO_EVENTTIME = "no_eventtime"


def encode_wire(fields: list[Column]) -> Column:
    """Twelve columns to a wire line. NULL becomes JSON null, text is
    JSON-escaped, elements are separated by single commas."""
    arr = F.to_json(F.array(*[f.cast("string") for f in fields]))
    return F.substr(arr, F.lit(2), F.length(arr) - 2)


def decode_wire(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded fields of the wire line in column ``value``: the twelve
    fields, the typed ``repoid`` and ``reason`` (NULL when the line can be
    stored).

    The line is wrapped in brackets and parsed once as JSON, with a marker of
    this query as the last element; it is well formed when that gives an array
    of exactly twelve strings or nulls and the marker. Without it, text behind
    a closing bracket in the line would go unnoticed."""
    marker = uuid.uuid4().hex
    # Each step is a generator output, so a filter on the verdict or a field is
    # not pushed below it and does not re-run the parse or the array walk.
    wrapped = F.concat(F.lit("["), F.col(value), F.lit(f',"{marker}"]'))
    parsed = df.select("*", F.inline(F.array(F.struct(F.try_parse_json(wrapped).alias("_wire_json")))))
    typed = parsed.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    F.schema_of_variant("_wire_json").alias("_wire_kind"),
                    F.col("_wire_json").cast("array<string>").alias("_wire_arr"),
                )
            )
        ),
    )
    checked = typed.withColumn(
        "_wire_ok",
        F.coalesce(
            (F.col("_wire_kind") == "ARRAY<STRING>")
            & (F.array_size("_wire_arr") == WIRE_LENGTH + 1)
            & (F.get("_wire_arr", WIRE_LENGTH) == marker),
            F.lit(False),
        ),
    )
    ok = F.col("_wire_ok")
    arr = F.col("_wire_arr")
    fields = [F.when(ok, F.get(arr, i)).alias(n) for i, n in enumerate(DECODED_FIELDS)]
    decoded = checked.select("*", *fields).withColumn(
        "repoid", digits_to_long(F.col("repoid_text"))
    )
    reason = (
        F.when(~ok, F.lit(BAD_LINE))
        .when(F.col("repoid").isNull(), F.lit(BAD_REPO_ID))
        .when(F.col("eventtime").isNull(), F.lit(NO_EVENTTIME))
    )
    return decoded.withColumn("reason", reason).drop(
        "_wire_json", "_wire_kind", "_wire_arr", "_wire_ok"
    )
