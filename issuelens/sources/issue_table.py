"""The stored issue table as an append-only log of Parquet folders.

Every writer appends one folder per batch, named by the writer and the batch
number. A streaming query's writer carries the query's id, which its
checkpoint keeps: after a restart a retried micro-batch replaces its own
folder, while a query with a new checkpoint, which counts its batches from 0
again, never touches what others stored. A message read again by such a query
adds a row with the same ``seq``, which the keyed read absorbs.

Compaction writes the rows of many batches into one hidden folder and then a
numbered note that names this folder and the batches it stands for. Readers go
by the latest note, so they change over in one step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from issuelens.schemas import ISSUE_COLUMNS, ISSUE_ROW_SCHEMA
from issuelens.sources import files

COMPACTED = "_compacted"
NOTE_SCHEMA = "part string, replaced array<string>"


def batch_folder(root: str, writer: str, batch_id: int | str) -> str:
    if isinstance(batch_id, int):
        batch_id = f"{batch_id:012d}"
    return f"{root.rstrip('/')}/{writer}-{batch_id}"


def stream_writer(spark: SparkSession, writer: str, checkpoint: str) -> str:
    """The writer's name for the streaming query of ``checkpoint``. Spark
    stores the query's id there before its first batch."""
    metadata = spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata")
    return f"{writer}-{metadata.first()['id']}"


def write_batch(
    rows: DataFrame, root: str, writer: str, batch_id: int | str, fmt: str = "parquet"
) -> None:
    """Write one batch of rows as its own folder of the log (idempotent). Any
    file format Spark writes will do; Parquet is the default."""
    rows.write.mode("overwrite").format(fmt).save(batch_folder(root, writer, batch_id))


def _latest_note(spark: SparkSession, root: str):
    """What the last compaction replaced and by what, or None."""
    notes = f"{root.rstrip('/')}/{COMPACTED}"
    found = files.versions(spark, notes)
    return spark.read.schema(NOTE_SCHEMA).json(files.version_path(notes, found[-1])).first() if found else None


def compacted_part(spark: SparkSession, root: str) -> list[str]:
    """The folder of the compacted rows, in a list that is empty if there is none."""
    note = _latest_note(spark, root)
    return [f"{root.rstrip('/')}/{COMPACTED}/{note.part}"] if note else []


def finished_batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the batches that are written and not yet compacted."""
    note = _latest_note(spark, root)
    return sorted(set(files.finished(spark, root)) - set(note.replaced if note else []))


def replace_batches(spark: SparkSession, root: str, rows: DataFrame, batches: list[str]) -> None:
    """Let ``rows`` stand for everything compacted before and for ``batches``."""
    notes, note = f"{root.rstrip('/')}/{COMPACTED}", _latest_note(spark, root)
    last = max(files.versions(spark, notes, complete_only=False), default=0)
    part = f"part-{uuid.uuid4().hex}"
    rows.write.parquet(f"{notes}/{part}")
    replaced = sorted({*batches, *(note.replaced if note else [])})
    # Fails if another compaction has taken the number meanwhile.
    spark.createDataFrame([(part, replaced)], NOTE_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        files.version_path(notes, last + 1)
    )


def read_parts(spark: SparkSession, paths: list[str], schema=ISSUE_ROW_SCHEMA, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").format(fmt).load(paths)


def read_log(
    spark: SparkSession,
    root: str,
    schema=ISSUE_ROW_SCHEMA,
    columns: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """All rows of a log, every batch folder, with the declared schema."""
    note, paths = _latest_note(spark, root), [root]
    if note:
        later = [name for name in files.visible(spark, root) if name not in set(note.replaced)]
        paths = [f"{root.rstrip('/')}/{name}" for name in (f"{COMPACTED}/{note.part}", *later)]
    return read_parts(spark, paths, schema, fmt).select(*(columns or [f.name for f in schema.fields]))


def read_issue_log(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, root, ISSUE_ROW_SCHEMA, ISSUE_COLUMNS)


def issue_rows(df: DataFrame) -> DataFrame:
    """The stored columns of an issue row, in stored order."""
    return df.select(*[F.col(c) for c in ISSUE_COLUMNS])


def save_bucketed(rows: DataFrame, table_name: str, buckets: int, mode: str = "overwrite") -> None:
    """Store issue rows as a catalog table bucketed and sorted by the table key
    (repoid, eventtime).

    Reading the keyed table from it needs no shuffle: each bucket already holds
    every row of its keys, so the last-write-wins step runs where the data
    lies. Bucketing by the whole key, not by repository alone, keeps a busy
    repository spread over all buckets."""
    (
        rows.select(*ISSUE_COLUMNS)
        .write.mode(mode)
        .bucketBy(buckets, "repoid", "eventtime")
        .sortBy("repoid", "eventtime")
        .saveAsTable(table_name)
    )


def read_bucketed(spark: SparkSession, table_name: str) -> DataFrame:
    """Issue rows of a bucketed catalog table, in stored column order."""
    return issue_rows(spark.table(table_name))
