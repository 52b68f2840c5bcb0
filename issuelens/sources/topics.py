"""Topics: keyed message logs of ``(offset, key, value, timestamp)``.

With a Kafka connector on the classpath, ``fmt="kafka"`` reads a real topic;
offline, a topic is a Parquet folder of the same columns. Both give the same
DataFrame shape, so every job downstream is the same."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from issuelens.schemas import MESSAGE_SCHEMA
from issuelens.sources import files


def read_topic(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    stream: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages of a topic from the earliest offset, batch or streaming.

    For Kafka, ``location`` is the topic name and ``options`` must carry
    ``kafka.bootstrap.servers``; this path needs the Kafka connector jars."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", location)
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if stream else spark.read
        df = reader.format("kafka").options(**opts).load()
        return df.select("offset", "key", "value", "timestamp")
    opts.setdefault("recursiveFileLookup", "true")
    reader = (spark.readStream if stream else spark.read).schema(MESSAGE_SCHEMA).options(**opts)
    return reader.format(fmt).load(location)


def append_once(messages: DataFrame, topic: str, batch: str) -> None:
    """Add a batch of messages to a Parquet topic, unless it is there already.
    It appears whole, in one step, so a retried batch repeats nothing and a
    subscriber never reads half of one."""
    spark, target = messages.sparkSession, f"{topic.rstrip('/')}/{batch}"
    if files.exists(spark, target):
        return
    hidden = f"{topic.rstrip('/')}/_{batch}-{uuid.uuid4().hex}"
    messages.select(*MESSAGE_SCHEMA.names).write.parquet(hidden)
    files.rename(spark, hidden, target)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message bytes to UTF-8 text, key and value, nothing else changed."""
    return messages.select(
        "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def message_columns(key: str | None, value: str, offset: str | None = None) -> list:
    """Columns of an outgoing message: binary key and value (and an offset for
    file topics, where no broker assigns one)."""
    cols = [
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.col(value).cast("binary").alias("value"),
    ]
    if offset:
        cols.insert(0, F.col(offset).cast("long").alias("offset"))
    return cols
