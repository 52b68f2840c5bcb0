"""Strict parsing of the fixed-width UTC times carried as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Event and issue times are written as yyyy-MM-ddTHH:mm:ssZ.
UTC_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_utc(col: Column) -> Column:
    """TIMESTAMP for text of the exact form yyyy-MM-ddTHH:mm:ssZ, else NULL.
    The trailing Z is parsed as the zero offset, so the session time zone does
    not matter."""
    return F.when(
        col.rlike(UTC_TEXT_PATTERN),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def utc_seconds(col: Column) -> Column:
    """Seconds since the epoch of a strict UTC time text, else NULL."""
    return F.unix_seconds(parse_utc(col))


def leading_date(col: Column) -> Column:
    """The calendar date in the first ten characters, NULL unless they form a
    valid yyyy-MM-dd date."""
    return F.when(
        col.rlike(DATE_PREFIX_PATTERN),
        F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"),
    )


def file_hour_start(file_name: Column) -> Column:
    """Start of the hour named by an archive file ``yyyy-MM-dd-HH.json.gz``."""
    stamp = F.regexp_extract(file_name, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.json\.gz$", 1)
    return F.when(
        stamp != "",
        F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd-HHX")),
    )
