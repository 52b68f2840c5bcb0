"""Issue-level views of the keyed table.

Rows are events that each carry a snapshot of their issue. An issue is
identified by ``(repoid, created_at)``; its latest snapshot is its row with the
greatest event time, then the greatest ``seq``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from issuelens.functions.times import utc_seconds
from issuelens.operators.table import latest_per_key

ISSUE_KEY = ("repoid", "created_at")
OPEN = "open"
CLOSED = "closed"
ISSUES_EVENT = "IssuesEvent"
COMMENT_EVENT = "IssueCommentEvent"


def _snapshot_order():
    return F.struct("eventtime", "seq")


def _is_action(action: str):
    return (F.col("eventtype") == ISSUES_EVENT) & (F.col("action") == action)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def latest_snapshots(
    current: DataFrame, columns: Sequence[str], issue_key: Sequence[str] = ISSUE_KEY
) -> DataFrame:
    """One row per issue with ``columns`` of its latest snapshot. The columns
    that identify an issue are a parameter: the flat rows carry no issue
    number, and ``(repoid, created_at)`` merges issues created in one
    repository in the same second."""
    issues = current
    for c in issue_key:
        issues = issues.where(F.col(c).isNotNull())
    carried = [*issue_key, *[c for c in columns if c not in issue_key]]
    latest = latest_per_key(issues, tuple(issue_key), carried, ("eventtime", "seq"))
    return latest.select(*carried)


def open_issues(current: DataFrame, issue_key: Sequence[str] = ISSUE_KEY) -> DataFrame:
    """Issues whose latest snapshot is in state ``open``: what the open-issues
    question claims to answer. A closed issue that was reopened is open."""
    latest = latest_snapshots(
        current, ["reponame", "title", "eventtime", "seq", "issuestate"], issue_key
    )
    return latest.where(F.col("issuestate") == OPEN).drop("issuestate")


def count_open_issues(current: DataFrame) -> DataFrame:
    """Open issues per repository name (the name of each issue's latest
    snapshot), with every stored name present and 0 where none is open.

    Stored names contribute 0 and open issues 1 to one union, summed by a
    single aggregate: no join, and both sides combine map-side."""
    names = current.where(F.col("reponame").isNotNull()).select(
        "reponame", F.lit(0).alias("_one")
    )
    opened = open_issues(current).select("reponame", F.lit(1).alias("_one"))
    return (
        names.unionByName(opened)
        .where(F.col("reponame").isNotNull())
        .groupBy("reponame")
        .agg(F.sum("_one").cast("long").alias("open_issues"))
    )


def issue_lifecycle(current: DataFrame) -> DataFrame:
    """One row per issue: latest name, title and state, first and last event
    time, and counts of events, comments, closes and reopens. One aggregate,
    one shuffle."""
    issues = current.where(F.col("repoid").isNotNull() & F.col("created_at").isNotNull())
    agg = issues.groupBy(*ISSUE_KEY).agg(
        F.max_by(F.struct("reponame", "title", "issuestate"), _snapshot_order()).alias("_latest"),
        F.min("eventtime").alias("first_event"),
        F.max("eventtime").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("eventtype") == COMMENT_EVENT).alias("comments"),
        _count_if(_is_action("closed")).alias("closes"),
        _count_if(_is_action("reopened")).alias("reopens"),
    )
    return agg.select(
        *ISSUE_KEY,
        F.col("_latest.reponame").alias("reponame"),
        F.col("_latest.title").alias("title"),
        F.col("_latest.issuestate").alias("state"),
        "first_event",
        "last_event",
        "events",
        "comments",
        "closes",
        "reopens",
    )


def issue_history(current: DataFrame, issue_key: Sequence[str] = ISSUE_KEY) -> DataFrame:
    """Every issue's history as versions with a period of validity. A version is
    a run of events that leave name, title, body, state and closing time as
    they were; it is valid from its first event until the next version's."""
    shown = F.struct("reponame", "title", "issuebody", "issuestate", "closed_at")
    rows = current.where(F.col("eventtime").isNotNull())
    for c in issue_key:
        rows = rows.where(F.col(c).isNotNull())
    in_time = Window.partitionBy(*issue_key).orderBy("eventtime")
    versions = (
        rows.withColumn("_shown", shown)
        .withColumn("_before", F.lag("_shown").over(in_time))
        .where(~F.col("_shown").eqNullSafe(F.col("_before")))
    )
    return versions.select(
        *issue_key,
        F.col("eventtime").alias("valid_from"),
        F.lead("eventtime").over(in_time).alias("valid_to"),
        "_shown.*",
    )


def week_start(seconds: F.Column) -> F.Column:
    """The Monday (UTC) starting the week of an epoch-seconds time, as a DATE.
    Computed from day numbers, so the session time zone does not matter."""
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days - F.pmod(days + F.lit(3), F.lit(7)))


def weekly_open_issues(current: DataFrame) -> DataFrame:
    """Per repository name and week: the issues open at the end of that week
    by their latest snapshot as of then, counted under that snapshot's name.

    Each issue's last snapshot per week is found by an aggregate; a window
    over the weeks of each issue turns the week-end states into +1/-1 changes
    per name; a running sum over the weeks of each name gives the counts.
    Both windows see weeks, never raw events, so no issue or repository is
    gathered whole. One row per (name, week) in which some issue's week-end
    snapshot carried or left the name."""
    timed = current.withColumn("_t", utc_seconds(F.col("eventtime"))).where(
        F.col("repoid").isNotNull() & F.col("created_at").isNotNull() & F.col("_t").isNotNull()
    )
    weekly = (
        timed.withColumn("week", week_start(F.col("_t")))
        .groupBy(*ISSUE_KEY, "week")
        .agg(F.max_by(F.struct("reponame", "issuestate"), _snapshot_order()).alias("_s"))
    )
    by_week = Window.partitionBy(*ISSUE_KEY).orderBy("week")
    states = weekly.select(
        *ISSUE_KEY,
        "week",
        F.col("_s.reponame").alias("name"),
        (F.col("_s.issuestate") == OPEN).alias("is_open"),
        F.lag(F.col("_s.reponame")).over(by_week).alias("prev_name"),
        F.lag(F.col("_s.issuestate") == OPEN).over(by_week).alias("prev_open"),
        F.lag("week").over(by_week).alias("prev_week"),
    )
    arrive = states.select(
        F.col("name").alias("reponame"), "week", F.when(F.col("is_open"), 1).otherwise(0).alias("_d")
    )
    leave = states.where(F.col("prev_week").isNotNull()).select(
        F.col("prev_name").alias("reponame"), "week", F.when(F.col("prev_open"), -1).otherwise(0).alias("_d")
    )
    changes = (
        arrive.unionByName(leave)
        .where(F.col("reponame").isNotNull())
        .groupBy("reponame", "week")
        .agg(F.sum("_d").alias("_d"))
    )
    running = Window.partitionBy("reponame").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return changes.select("reponame", "week", F.sum("_d").over(running).cast("long").alias("open_issues"))


def weekly_issue_flow(current: DataFrame) -> DataFrame:
    """Per repository name and week: issues opened and closed that week (by
    their events' time) and the issues open at the week's end.

    Both sides hold at most one row per (name, week), so the full outer join
    between them moves aggregated rows, never events."""
    timed = current.withColumn("_t", utc_seconds(F.col("eventtime"))).where(
        F.col("_t").isNotNull() & F.col("reponame").isNotNull()
    )
    flow = (
        timed.withColumn("week", week_start(F.col("_t")))
        .groupBy("reponame", "week")
        .agg(
            _count_if(_is_action("opened")).alias("opened"),
            _count_if(_is_action("closed")).alias("closed"),
        )
    )
    return flow.join(weekly_open_issues(current), ["reponame", "week"], "full_outer").select(
        "reponame",
        "week",
        F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
        "open_issues",
    )


def reopened_issues(lifecycle: DataFrame) -> DataFrame:
    """Issues reopened at least once, with closes and current state."""
    return lifecycle.where(F.col("reopens") >= 1).select(
        *ISSUE_KEY, "reponame", "reopens", "closes", "state"
    )


def issue_title_history(current: DataFrame) -> DataFrame:
    """Issues that carried two or more distinct titles, with the latest title
    and the number of edit events. The distinct count is planned as a two-level
    aggregate on (issue, title), so no issue's titles are gathered in one
    place."""
    issues = current.where(F.col("repoid").isNotNull() & F.col("created_at").isNotNull())
    agg = issues.groupBy(*ISSUE_KEY).agg(
        F.count_distinct("title").alias("titles"),
        F.max_by(F.struct("title"), _snapshot_order()).alias("_latest"),
        _count_if(_is_action("edited")).alias("edits"),
    )
    return agg.where(F.col("titles") >= 2).select(
        *ISSUE_KEY, "titles", F.col("_latest.title").alias("latest_title"), "edits"
    )


def stale_open_issues(current: DataFrame, idle_hours: float = 72.0) -> DataFrame:
    """Open issues whose latest event lies more than ``idle_hours`` before the
    newest parseable event time of the table. That newest time is a scalar
    subquery: computed once, then used as a constant by every task."""
    newest = current.select(F.max(utc_seconds(F.col("eventtime")))).scalar()
    latest = open_issues(current).withColumn("_t", utc_seconds(F.col("eventtime")))
    idle = (newest - F.col("_t")) / F.lit(3600.0)
    return latest.where(
        F.col("_t").isNotNull() & ((newest - F.col("_t")) > F.lit(idle_hours * 3600.0))
    ).select(*ISSUE_KEY, "reponame", "eventtime", idle.alias("idle_hours"))


def close_durations(current: DataFrame) -> DataFrame:
    """``(reponame, duration)`` in seconds from creation to close, for issues
    whose latest snapshot is closed and whose times both parse."""
    latest = latest_snapshots(current, ["reponame", "issuestate", "closed_at"])
    duration = utc_seconds(F.col("closed_at")) - utc_seconds(F.col("created_at"))
    return (
        latest.where((F.col("issuestate") == CLOSED) & F.col("reponame").isNotNull())
        .select("reponame", duration.alias("duration"))
        .where(F.col("duration").isNotNull())
    )


def first_comment_durations(current: DataFrame) -> DataFrame:
    """``(reponame, duration)``: seconds from an issue's creation to its first
    comment, for issues with a comment and parseable times, under the name of
    the issue's latest snapshot. One aggregate per issue."""
    issues = current.where(F.col("repoid").isNotNull() & F.col("created_at").isNotNull())
    comment_time = F.when(F.col("eventtype") == COMMENT_EVENT, utc_seconds(F.col("eventtime")))
    per_issue = issues.groupBy(*ISSUE_KEY).agg(
        F.max_by(F.struct("reponame"), _snapshot_order()).alias("_latest"),
        F.min(comment_time).alias("_first"),
    )
    duration = F.col("_first") - utc_seconds(F.col("created_at"))
    return per_issue.select(F.col("_latest.reponame").alias("reponame"), duration.alias("duration")).where(
        F.col("reponame").isNotNull() & F.col("duration").isNotNull()
    )


def time_to_close(durations: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per repository: closed issues, mean hours, exact lower median (the
    ceil(n/2)-th smallest duration) and maximum.

    The median is found in two bounded steps, so a repository holding a third
    of all issues is never ranked in one task: durations are first counted per
    (repository, bucket of ``bucket_seconds``), a running count over the
    buckets of each repository finds the bucket holding the median and its
    rank there, and only the durations of that one bucket are then counted
    and ranked. Each step's window sees at most the buckets of a repository
    or the distinct durations of one bucket."""
    binned = durations.withColumn("_bucket", F.floor(F.col("duration") / F.lit(bucket_seconds)))
    per_bucket = binned.groupBy("reponame", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("duration").alias("_sum"),
        F.max("duration").alias("_max"),
    )
    whole = Window.partitionBy("reponame")
    upto = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_bucket.select(
        "reponame",
        "_bucket",
        "_n",
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(whole).alias("closed_issues"),
        F.sum("_sum").over(whole).alias("_total"),
        F.max("_max").over(whole).alias("max_seconds"),
    )
    half = F.ceil(F.col("closed_issues") / F.lit(2))
    target = ranked.where((F.col("_cum") >= half) & (F.col("_cum") - F.col("_n") < half)).select(
        "reponame",
        "_bucket",
        (half - (F.col("_cum") - F.col("_n"))).alias("_rank"),
        "closed_issues",
        "_total",
        "max_seconds",
    )
    # The per-repository figures ride along as grouping keys (one value per
    # repository), so no join is needed after the ranking.
    carried = ["reponame", "_rank", "closed_issues", "_total", "max_seconds"]
    in_bucket = (
        binned.join(target, ["reponame", "_bucket"])
        .groupBy(*carried, "duration")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    running = Window.partitionBy("reponame").orderBy("duration").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    located = in_bucket.withColumn("_upto", F.sum("_k").over(running))
    median = located.where(
        (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_k") < F.col("_rank"))
    )
    return median.select(
        "reponame",
        F.col("closed_issues").cast("long").alias("closed_issues"),
        (F.col("_total") / F.col("closed_issues") / F.lit(3600.0)).alias("mean_hours"),
        F.col("duration").cast("long").alias("median_seconds"),
        F.col("max_seconds").cast("long").alias("max_seconds"),
    )


def approx_close_quantiles(durations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of close durations per
    repository, from a bounded-size quantile sketch per group (rank error about
    1/accuracy of the group size)."""
    agg = durations.groupBy("reponame").agg(
        F.count(F.lit(1)).alias("closed_issues"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "reponame",
        F.col("closed_issues").cast("long").alias("closed_issues"),
        F.get("_q", 0).cast("double").alias("p50"),
        F.get("_q", 1).cast("double").alias("p90"),
    )
