"""Parsing of event JSON (archive lines and raw topic messages): each line is
parsed once, with a declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F, types as T

from issuelens.schemas import EVENT_SCHEMA

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A plain decimal integer, as ids are written.
DIGITS = r"\A[0-9]+\z"


def parse_event(df: DataFrame, text: str, event: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """``df`` with ``_e``: the declared paths of an ``event``, or NULL when the
    text is not one JSON object. Paths that are missing or null are NULL.

    A JSON parser stops at the end of the first value and so accepts anything
    behind it. The text is therefore parsed as the first of two elements of a
    list. The second holds a marker that is new for each query. A text that
    closes the list itself loses the marker, and one with further values makes
    the list longer."""
    marker = uuid.uuid4().hex
    listed = F.concat(F.lit("["), F.col(text), F.lit(f',{{"end":"{marker}"}}]'))
    schema = T.ArrayType(T.StructType([*event.fields, T.StructField("end", T.StringType())]))
    # A generator makes the parsed list, for the optimizer would copy a plain
    # expression into every field that is read from it, and parse once for each.
    parsed = F.from_json(listed, schema, _PARSE_OPTIONS)
    df = df.select("*", F.inline(F.array(F.struct(parsed.alias("_list")))))
    whole = (F.size("_list") == 2) & (F.get("_list", F.lit(1))["end"] == marker)
    return df.withColumn("_e", F.when(whole, F.get("_list", F.lit(0)))).drop("_list")


def variant_kind(v: Column) -> Column:
    """The JSON kind of a VARIANT value: STRING, BIGINT, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def variant_text(v: Column) -> Column:
    """A JSON string's content or a number's digits; NULL for JSON null."""
    return v.cast("string")


def json_string(v: Column) -> Column:
    """The content of a VARIANT that is a JSON string, else NULL."""
    return F.when(variant_kind(v) == "STRING", v.cast("string"))


def json_integer_id(v: Column) -> Column:
    """A 64-bit id from a JSON integer or a string of plain decimal digits."""
    kind = variant_kind(v)
    return (
        F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "bigint"))
        .when((kind == "STRING") & v.cast("string").rlike(DIGITS), v.cast("string").try_cast("bigint"))
    )


def digits_to_long(text: Column) -> Column:
    """A 64-bit integer from plain decimal digits in range, else NULL."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))
