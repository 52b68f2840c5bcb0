"""Per-repository summaries maintained key by key in streaming state.

Three stateful stages, each its own streaming query, chained through
append-only change logs (like topics):

1. Keyed table. State per table key (repoid, eventtime): the winning row.
   A message with a greater offset replaces it and the stage emits the
   change: the old row retracted (-1), the new row inserted (+1). A replayed
   or older message changes nothing.
2. Issues. State per issue (repoid, created_at): its live rows. Applying the
   changes of stage 1 gives the issue's latest snapshot; when its name or
   open state changes, the stage emits -1 for the old name and +1 for the new.
3. Names. Plain streaming sums over the two change logs: live rows per name
   (a name is stored while it has any) with open issues per name, and closing
   events per (name, user).

Work per micro-batch follows the keys and issues it touches; no stage re-reads
stored rows. State is kept in Spark's state store and checkpointed, so every
stage resumes after a stop."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from issuelens.functions.wire import decode_wire
from issuelens.operators import closers
from issuelens.sources.topics import decode_messages

ROW_FIELDS = ["seq", "created_at", "reponame", "issuestate", "eventtype", "user"]
KEY_STATE = "seq long, created_at string, reponame string, issuestate string, eventtype string, user string"
CHANGES = (
    "repoid long, eventtime string, seq long, created_at string, reponame string, "
    "issuestate string, eventtype string, user string, sign int"
)
ISSUE_STATE = (
    "eventtimes array<string>, seqs array<long>, names array<string>, states array<string>, "
    "cur_name string, cur_open boolean"
)
ISSUE_CHANGES = "reponame string, open_delta long"

# The per-group steps below run in Python workers. Sending this module's
# functions by value means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _clean(value):
    return None if value is None or (isinstance(value, float) and pd.isna(value)) else value


def _key_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Stage 1 for one table key: keep the row with the greatest offset."""
    best = None
    for pdf in batches:
        if len(pdf):
            row = pdf.loc[pdf["seq"].idxmax()]
            if best is None or int(row["seq"]) > int(best["seq"]):
                best = row
    if best is None:
        return
    old = state.get if state.exists else None
    if old is not None and int(old[0]) >= int(best["seq"]):
        return
    repoid, eventtime = key
    out = []
    if old is not None:
        out.append((repoid, eventtime, *old, -1))
    new = tuple(_clean(best[f]) for f in ROW_FIELDS)
    new = (int(new[0]), *new[1:])
    out.append((repoid, eventtime, *new, 1))
    state.update(new)
    yield pd.DataFrame(
        out,
        columns=["repoid", "eventtime", *ROW_FIELDS, "sign"],
    ).astype({"repoid": "int64", "seq": "int64", "sign": "int32"})


def _issue_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Stage 2 for one issue: apply row changes, emit open-count changes."""
    live: dict[tuple, tuple] = {}
    cur_name, cur_open = None, False
    if state.exists:
        times, seqs, names, states, cur_name, cur_open = state.get
        for t, s, n, st in zip(times, seqs, names, states):
            live[(t, int(s))] = (_clean(n), _clean(st))
        cur_open = bool(cur_open)
    changes = pd.concat(list(batches), ignore_index=True)
    cols = ["eventtime", "seq", "reponame", "issuestate"]
    for t, s, n, st in changes.loc[changes["sign"] > 0, cols].itertuples(index=False):
        live[(t, int(s))] = (_clean(n), _clean(st))
    for t, s, _, _ in changes.loc[changes["sign"] < 0, cols].itertuples(index=False):
        live.pop((t, int(s)), None)
    if live:
        latest = max(live)
        new_name, new_state = live[latest]
        new_open = new_state == "open"
    else:
        new_name, new_open = None, False
    out = []
    if (cur_name, cur_open) != (new_name, new_open):
        if cur_open and cur_name is not None:
            out.append((cur_name, -1))
        if new_open and new_name is not None:
            out.append((new_name, 1))
    if live:
        keys = sorted(live)
        state.update(
            (
                [k[0] for k in keys],
                [k[1] for k in keys],
                [live[k][0] for k in keys],
                [live[k][1] for k in keys],
                new_name,
                new_open,
            )
        )
    elif state.exists:
        state.remove()
    if out:
        yield pd.DataFrame(out, columns=["reponame", "open_delta"]).astype({"open_delta": "int64"})


def key_changes(messages: DataFrame) -> DataFrame:
    """Stage 1: change rows of the keyed table from a stream of issue-topic
    messages (storable lines only, ``seq`` = offset)."""
    decoded = decode_wire(decode_messages(messages), "value").where(F.col("reason").isNull())
    rows = decoded.select(
        "repoid", "eventtime", F.col("offset").alias("seq"), "created_at", "reponame", "issuestate", "eventtype", "user"
    )
    return rows.groupBy("repoid", "eventtime").applyInPandasWithState(
        _key_step, CHANGES, KEY_STATE, "append", GroupStateTimeout.NoTimeout
    )


def issue_changes(changes: DataFrame) -> DataFrame:
    """Stage 2: open-issue changes per name from the keyed-table changes."""
    issues = changes.where(F.col("repoid").isNotNull() & F.col("created_at").isNotNull())
    return issues.groupBy("repoid", "created_at").applyInPandasWithState(
        _issue_step, ISSUE_CHANGES, ISSUE_STATE, "append", GroupStateTimeout.NoTimeout
    )


def _overwrite_each(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_pipeline(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list:
    """Start the stages in order over a stream of issue-topic messages.

    With the default trigger every stage processes what is available and
    stops (each waits for the previous one); with a processing-time trigger
    all stages keep running side by side."""
    trigger = trigger or {"availableNow": True}
    once = "availableNow" in trigger
    started = []

    def go(query):
        started.append(query)
        if once:
            query.awaitTermination()
        return query

    changes_path, issues_path = f"{root}/key_changes", f"{root}/issue_changes"
    go(
        key_changes(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/keys")
        .trigger(**trigger)
        .start(changes_path)
    )
    changes = spark.readStream.schema(CHANGES).parquet(changes_path)
    go(
        issue_changes(changes)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/issues")
        .trigger(**trigger)
        .start(issues_path)
    )
    open_deltas = spark.readStream.schema(ISSUE_CHANGES).parquet(issues_path)
    per_name = changes.where(F.col("reponame").isNotNull()).select(
        "reponame", F.col("sign").cast("long").alias("live"), F.lit(0).cast("long").alias("open")
    ).unionByName(
        open_deltas.select("reponame", F.lit(0).cast("long").alias("live"), F.col("open_delta").alias("open"))
    )
    go(
        per_name.groupBy("reponame")
        .agg(F.sum("live").alias("live"), F.sum("open").alias("open_issues"))
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each(f"{root}/open_counts"))
        .option("checkpointLocation", f"{checkpoint}/names")
        .trigger(**trigger)
        .start()
    )
    closes = closers.closed_issue_events(changes).where(F.col("reponame").isNotNull())
    go(
        closes.groupBy("reponame", "user")
        .agg(F.sum("sign").cast("long").alias("closed_count"))
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each(f"{root}/closer_counts"))
        .option("checkpointLocation", f"{checkpoint}/closers")
        .trigger(**trigger)
        .start()
    )
    return started


def read_open_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open issues per stored repository name, 0 included."""
    counts = spark.read.parquet(f"{root}/open_counts")
    return counts.where(F.col("live") > 0).select(
        "reponame", F.col("open_issues").cast("long").alias("open_issues")
    )


def read_top_closers(spark: SparkSession, root: str) -> DataFrame:
    """The top closer per repository name."""
    counts = spark.read.parquet(f"{root}/closer_counts").where(F.col("closed_count") > 0)
    return closers.top_closer(counts.select("reponame", "user", "closed_count"))
