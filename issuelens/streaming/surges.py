"""Warnings when a repository suddenly gets far more issue activity than usual,
kept current while the issue topic streams in.

Spark's state holds which messages were counted, by a digest, and the number
of events of each repository and hour. After each micro-batch the hours that
changed, and the day after each, are judged anew. Late events can so raise a
warning or take one back. Both the counts and the verdicts are logs with one
folder per batch, replaced when a batch runs again; the latest batch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from issuelens.functions.text import falling
from issuelens.functions.times import utc_seconds
from issuelens.functions.wire import decode_wire
from issuelens.operators.table import latest_per_key
from issuelens.sources.issue_table import read_parts, write_batch
from issuelens.sources.topics import decode_messages

COUNT_SCHEMA = "repoid long, hour long, events long, reponame string, batch long"
VERDICT_SCHEMA = "repoid long, hour long, events long, before long, reponame string, alert boolean, batch long"
HOUR = ("repoid", "hour")


def hourly_events(messages: DataFrame) -> DataFrame:
    """(repoid, hour, events, reponame): the events of each repository and hour
    of event time, in hours since 1970, with the latest name. Equal messages are
    one event."""
    decoded = decode_wire(decode_messages(messages), "value").where("reason IS NULL")
    events = decoded.select(
        "repoid",
        F.floor(utc_seconds(F.col("eventtime")) / 3600).alias("hour"),
        F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("digest"),
        F.when(F.col("reponame").isNotNull(), F.struct(falling(F.col("eventtime")), F.col("reponame").alias("name"))).alias("named"),
    )
    counted = events.where("hour IS NOT NULL").dropDuplicates(["digest"]).groupBy(*HOUR)
    return counted.agg(F.count("*").alias("events"), F.min("named")["name"].alias("reponame"))


def judge_hours(counts: DataFrame, least: int, factor: int) -> DataFrame:
    """``counts`` with the events of the 24 hours before, and whether the hour
    has at least ``least`` events and more than ``factor`` times the average."""
    day = Window.partitionBy("repoid").orderBy("hour").rangeBetween(-24, -1)
    judged = counts.withColumn("before", F.coalesce(F.sum("events").over(day), F.lit(0)))
    events = F.col("events")
    return judged.withColumn("alert", (events >= least) & (24 * events > factor * F.col("before")))


def start_surge_alerts(
    messages: DataFrame, root: str, checkpoint: str, least: int = 3, factor: int = 3, trigger: dict | None = None
) -> StreamingQuery:
    """Run the watch on a stream of issue-topic messages."""
    if not checkpoint:
        raise ValueError("a durable checkpoint location is required")

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        write_batch(changed.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/counts", "hours", batch_id)
        counts = read_parts(spark, [f"{root}/counts"], COUNT_SCHEMA)
        hours = F.explode(F.sequence("hour", F.col("hour") + 24)).alias("hour")
        touched = counts.where(F.col("batch") == batch_id).select("repoid", hours).distinct()
        of_touched = counts.join(touched.select("repoid").distinct(), "repoid", "left_semi")
        current = latest_per_key(of_touched, HOUR, [*HOUR, "events", "reponame"], ("batch",)).drop("batch")
        judged = judge_hours(current, least, factor).join(touched, list(HOUR), "left_semi")
        verdicts = judged.withColumn("batch", F.lit(batch_id).cast("long"))
        write_batch(verdicts, f"{root}/verdicts", "hours", batch_id)

    writer = hourly_events(messages).writeStream.outputMode("update").foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def as_alerts(judged: DataFrame) -> DataFrame:
    """(repoid, hour, reponame, events, before) of the hours with a warning."""
    time = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int")).cast("string")
    text = F.concat(time, F.lit("T"), F.lpad(F.pmod("hour", F.lit(24)).cast("string"), 2, "0"), F.lit(":00:00Z"))
    return judged.where("alert").select("repoid", text.alias("hour"), "reponame", "events", "before")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The warnings as they stand after the latest batch."""
    verdicts = read_parts(spark, [f"{root}/verdicts"], VERDICT_SCHEMA)
    columns = [*HOUR, "events", "before", "reponame", "alert"]
    return as_alerts(latest_per_key(verdicts, HOUR, columns, ("batch",)))
