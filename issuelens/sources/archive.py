"""Event archives: hourly gzip files with one JSON event per line.

The archive is handled as a table of lines ``(file, line_no, line)``. Stored
line tables are read with :mod:`issuelens.sources.tables`; raw ``.json.gz``
files are turned into the same shape here."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from issuelens.schemas import ARCHIVE_LINE_SCHEMA


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's number within its file. Files come one after another."""
    last, count = None, 0
    for batch in batches:
        numbers = np.empty(len(batch), dtype=np.int64)
        for i, file in enumerate(batch["file"].to_pylist()):
            count = count + 1 if file == last else 1
            last, numbers[i] = file, count
        yield pa.RecordBatch.from_arrays([batch["file"], pa.array(numbers), batch["line"]], ["file", "line_no", "line"])


def read_archive_files(
    spark: SparkSession, path: str, stream: bool = False, options: dict[str, str] | None = None
) -> DataFrame:
    """Lines of raw archive files as ``(file, line_no, line)``, in batch or as
    a stream that takes up new files as they arrive.

    Gzip files cannot be split, so each file is read whole by one task and its
    lines arrive in file order; parallelism comes from the number of files.
    ``line_no`` counts lines within their file, starting at 1. The numbering
    relies on that: uncompressed files can be split across tasks, so archives
    are read as they are published, gzip-compressed."""
    reader = spark.readStream if stream else spark.read
    raw = reader.options(**(options or {})).text(path)
    raw = raw.select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))
    return raw.mapInArrow(_number_lines, ARCHIVE_LINE_SCHEMA)
