"""Who contributed code to each repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from issuelens.functions.events import digits_to_long
from issuelens.functions.text import falling
from issuelens.operators.ingest import parse_events
from issuelens.schemas import EVENT_TEXT_SCHEMA


def count_contributors(lines: DataFrame) -> DataFrame:
    """Per repository, the accounts that pushed to it or opened a pull request,
    and its latest name. Accounts are made distinct before they are counted, so
    a busy repository is spread over all tasks, and repeated lines count once."""
    kind, action = F.col("type"), F.col("_e.payload.action")
    contributed = (kind == "PushEvent") | ((kind == "PullRequestEvent") & (action == "opened"))
    name, time = F.col("_e.repo.name"), F.col("_e.created_at")
    events = parse_events(lines.select("line"), "line", EVENT_TEXT_SCHEMA).select(
        digits_to_long(F.col("_e.repo.id")).alias("repoid"),
        F.when(contributed, F.col("_e.actor.login")).alias("login"),
        F.when(name.isNotNull() & time.isNotNull(), F.struct(falling(time), name.alias("name"))).alias("named"),
    )
    per_account = events.where(F.col("repoid").isNotNull()).groupBy("repoid", "login").agg(F.min("named").alias("named"))
    return per_account.groupBy("repoid").agg(
        F.min("named")["name"].alias("reponame"), F.count("login").alias("contributors")
    )
