"""Per-repository summaries kept up to date while the issue topic streams in.

The issue log is stored partitioned by a hash bucket of the repository id,
so all rows of a repository id, and therefore of its keys and issues, sit in
one bucket. After each micro-batch only the buckets the batch touched are
re-read (dynamic partition pruning: the batch's buckets become the partition
filter of the log scan at run time) and their summary partitions replaced.
The work per batch follows the touched buckets, not the whole table, and the
answer read at any time equals the batch answer over everything stored.

Summaries hold contributions per bucket: open issues per name (with a zero
row for every stored name) and closing events per (name, user). Reading
sums the contributions over buckets, which is exact because a name's issues
may sit under several repository ids but every issue sits in one bucket."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from issuelens.functions.wire import decode_wire
from issuelens.operators import closers, issues, table
from issuelens.schemas import ISSUE_ROW_SCHEMA, TEXT_COLUMNS
from issuelens.sources.issue_table import stream_writer, write_batch
from issuelens.sources.topics import decode_messages

BUCKET = "bucket"
BATCH = "batch"
# Tasks that share the writing of one bucket's new rows.
TASKS_PER_BUCKET = 8
# What the summaries need of an issue row.
SUMMARY_COLUMNS = [
    "repoid", "reponame", "eventtype", "user", "issuestate", "created_at", "eventtime", "seq", BUCKET,
]

LOG_SCHEMA = T.StructType(
    ISSUE_ROW_SCHEMA.fields
    + [T.StructField(BUCKET, T.IntegerType()), T.StructField(BATCH, T.StringType())]
)
OPEN_SCHEMA = T.StructType(
    [
        T.StructField("reponame", T.StringType()),
        T.StructField("open_issues", T.LongType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)
CLOSER_SCHEMA = T.StructType(
    [
        T.StructField("reponame", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("closed_count", T.LongType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)


def bucket_of(repoid: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(repoid), F.lit(buckets)).cast("int")


def _write_partitions(
    rows: DataFrame, path: str, *partition_by: str, spread: F.Column | None = None
) -> None:
    """Replace exactly the partitions present in ``rows`` (a retried batch
    replaces its own partitions again). Rows are first gathered by partition,
    so each touched partition gets few files per batch instead of one per
    task. ``spread`` deals the rows of one partition to several tasks, for
    partitions that one busy repository can fill."""
    (
        rows.repartition(*partition_by, *([] if spread is None else [spread]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _contributions(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open issues per (bucket, name) with zero rows for stored names, and
    closing events per (bucket, name, user), from the keyed rows of whole
    buckets."""
    names = current.where(F.col("reponame").isNotNull()).select(
        BUCKET, "reponame", F.lit(0).alias("_one")
    )
    opened = _open_with_bucket(current)
    open_rows = (
        names.unionByName(opened)
        .where(F.col("reponame").isNotNull())
        .groupBy(BUCKET, "reponame")
        .agg(F.sum("_one").cast("long").alias("open_issues"))
    )
    closed = closers.closed_issue_events(current).where(F.col("reponame").isNotNull())
    closer_rows = closed.groupBy(BUCKET, "reponame", "user").agg(
        F.count(F.lit(1)).alias("closed_count")
    )
    return open_rows, closer_rows


def _open_with_bucket(current: DataFrame) -> DataFrame:
    latest = issues.latest_snapshots(current, ["reponame", "issuestate", BUCKET])
    return latest.where(F.col("issuestate") == issues.OPEN).select(
        BUCKET, "reponame", F.lit(1).alias("_one")
    )


def summary_batch(
    messages: DataFrame,
    batch_id: int,
    root: str,
    buckets: int,
    writer: str = "summary",
) -> None:
    """Store one micro-batch and refresh the summaries of the buckets it
    touched. Everything written is keyed by batch or bucket, so running the
    same batch again leaves the same state."""
    spark = messages.sparkSession
    decoded = decode_wire(decode_messages(messages), "value").persist()
    current = None
    try:
        batch_name = f"{writer}-{batch_id:012d}"
        valid = decoded.where(F.col("reason").isNull()).select(
            "repoid",
            *TEXT_COLUMNS,
            F.col("offset").alias("seq"),
            bucket_of(F.col("repoid"), buckets).alias(BUCKET),
            F.lit(batch_name).alias(BATCH),
        )
        spread = F.pmod(F.xxhash64("repoid", "eventtime"), F.lit(TASKS_PER_BUCKET))
        _write_partitions(valid, f"{root}/log", BUCKET, BATCH, spread=spread)
        write_batch(
            decoded.where(F.col("reason").isNotNull()).select("offset", "value", "reason"),
            f"{root}/rejects",
            writer,
            batch_id,
        )
        # The range condition marks the batch side as selective, which is what
        # lets the optimizer turn it into a run-time partition filter.
        touched = valid.select(BUCKET).where(F.col(BUCKET) >= 0).distinct()
        stored = read_log(spark, root).join(touched, BUCKET, "left_semi")
        # The keyed rows of the touched buckets feed both summaries; keep them
        # (spilling to disk if large) instead of computing them twice.
        current = table.current_issues(stored, SUMMARY_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        open_rows, closer_rows = _contributions(current)
        # Every touched bucket gets a row, so a bucket whose names all went
        # away is still replaced.
        marker = touched.select(
            F.lit(None).cast("string").alias("reponame"), F.lit(0).cast("long").alias("open_issues"), BUCKET
        )
        _write_partitions(open_rows.unionByName(marker), f"{root}/open", BUCKET)
        closer_marker = touched.select(
            F.lit(None).cast("string").alias("reponame"),
            F.lit(None).cast("string").alias("user"),
            F.lit(0).cast("long").alias("closed_count"),
            BUCKET,
        )
        _write_partitions(closer_rows.unionByName(closer_marker), f"{root}/closers", BUCKET)
    finally:
        if current is not None:
            current.unpersist()
        decoded.unpersist()


def start_summaries(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    buckets: int = 64,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run the issue topic into a bucketed issue log with summaries refreshed
    after every micro-batch."""
    if not checkpoint:
        raise ValueError("a durable checkpoint location is required")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        name = stream_writer(batch.sparkSession, "summary", checkpoint)
        summary_batch(batch, batch_id, root, buckets, name)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The bucketed issue log, with its bucket and batch partition columns."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The keyed issue table over everything stored."""
    log = read_log(spark, root)
    return table.current_issues(log.select(*[f.name for f in ISSUE_ROW_SCHEMA.fields]))


def read_open_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open issues per repository name, 0 included, as of the last batch."""
    rows = spark.read.schema(OPEN_SCHEMA).parquet(f"{root}/open")
    return (
        rows.where(F.col("reponame").isNotNull())
        .groupBy("reponame")
        .agg(F.sum("open_issues").cast("long").alias("open_issues"))
    )


def read_top_closers(spark: SparkSession, root: str) -> DataFrame:
    """The top closer per repository name, as of the last batch."""
    rows = spark.read.schema(CLOSER_SCHEMA).parquet(f"{root}/closers")
    counts = (
        rows.where(F.col("reponame").isNotNull())
        .groupBy("reponame", "user")
        .agg(F.sum("closed_count").cast("long").alias("closed_count"))
    )
    return closers.top_closer(counts)
