"""The stored issue table.

The table is an append-only log of issue rows; the keyed table it stands for
is read from it with last-write-wins per key. Appending a batch twice, or in
any order, leaves the keyed table unchanged, so every writer may retry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from issuelens.functions.text import restore_null
from issuelens.schemas import ISSUE_COLUMNS, TEXT_COLUMNS

# The table key: events of one repository in one second overwrite each other.
TABLE_KEY = ("repoid", "eventtime")


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str] = TABLE_KEY,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order``.

    Rows with a NULL key column cannot be keyed and are left out. Only
    ``columns`` are carried (default: all issue columns), so a caller that needs
    four columns reads and shuffles four columns. The pick is ``row_number() =
    1``, which Spark plans with a partial group limit before the shuffle: each
    task keeps only its latest row per key, so replayed batches are dropped
    before they are sent anywhere."""
    wanted = list(columns or ISSUE_COLUMNS)
    for c in list(key) + list(order):
        if c not in wanted:
            wanted.append(c)
    ranking = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return (
        rows.where(_all_not_null(key))
        .select(*wanted)
        .withColumn("_rank", F.row_number().over(ranking))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def _all_not_null(cols: Sequence[str]):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def current_issues(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The keyed issue table: last write (greatest ``seq``) wins per
    ``(repoid, eventtime)``, eventtime compared as exact text. All kept columns
    are unchanged."""
    return latest_per_key(log, TABLE_KEY, columns)


def rows_of_repo(log: DataFrame, repo: str) -> DataFrame:
    """All log rows of the repository ids that were ever stored under the name
    ``repo``, so that a one-repository question reads only those ids.

    The name filter runs on the scan (pushed down to Parquet), the few ids it
    finds drive a semi join, and the keyed read then sees every row of those
    ids, including rows stored under another name of the same id. Filtering
    by name after the keyed read stays the caller's job."""
    ids = log.where(F.col("reponame") == repo).select("repoid").distinct()
    return log.join(ids, "repoid", "left_semi")


def rows_of_repos(log: DataFrame, names: DataFrame) -> DataFrame:
    """As :func:`rows_of_repo`, for all names in the column ``repository``."""
    ids = log.join(names, F.col("reponame") == F.col("repository"), "left_semi")
    return log.join(ids.select("repoid").distinct(), "repoid", "left_semi")


def restore_null_text(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn the legacy text ``null`` into SQL NULL in every text column; any
    other value, including ``NULL`` and ``Null`` written as text, stays."""
    targets = set(columns or TEXT_COLUMNS)
    return rows.select(
        *[restore_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in rows.columns]
    )


def events_by_seq(log: DataFrame) -> DataFrame:
    """Every stored event once: one row per ``(repoid, seq)``. Replayed rows are
    whole-row copies, so any one of them will do, and two events in one second
    both stay. Keyed on the two numbers rather than compared as whole rows, so
    long bodies are never hashed or compared."""
    return latest_per_key(log, ("repoid", "seq"), ISSUE_COLUMNS, ("seq",))


def key_collisions(log: DataFrame) -> DataFrame:
    """Keys ``(repoid, eventtime)`` that more than one event was written under:
    how many distinct events, the one the keyed table keeps and how many
    distinct users acted."""
    events = (
        log.where(_all_not_null(TABLE_KEY))
        .select("repoid", "eventtime", "seq", "user")
        .distinct()
    )
    return (
        events.groupBy("repoid", "eventtime")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("seq").alias("kept_seq"),
            F.count_distinct("user").alias("users"),
        )
        .where(F.col("events") > 1)
    )


def list_repo_names(current: DataFrame) -> DataFrame:
    """The listing endpoint: one name per stored row, duplicates kept."""
    return current.select("reponame")
