"""Reading the stored input tables of a folder, each with its declared schema.

A folder holds one Parquet table per name (``{folder}/{name}.parquet``), which
may be a single file or a directory of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.schemas import (
    ARCHIVE_LINE_SCHEMA,
    ISSUE_ROW_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
)

SCHEMAS = {
    "archive_lines": ARCHIVE_LINE_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "issue_messages": MESSAGE_SCHEMA,
    "issue_log": ISSUE_ROW_SCHEMA,
    "chat_requests": REQUEST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail when a stored table lacks a declared column. With a declared
    schema Spark would read a missing column as NULL, and a query would
    quietly count nothing; the check reads only file footers."""
    stored = set(spark.read.parquet(path).schema.fieldNames())
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in stored]
    if missing:
        raise ValueError(f"table {name} at {path} lacks columns {missing}")


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    path = table_path(folder, name)
    if check:
        check_columns(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one stored table: each new Parquet file is new input.

    The path is given as a glob so that a table stored as one file and a
    table stored as a directory of part files are both a valid stream source
    (a file stream needs a directory unless its path is a pattern)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(folder, name) + "*")


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_lines")


def event_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_messages")


def issue_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "issue_messages")


def issue_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "issue_log")


def chat_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_requests")
