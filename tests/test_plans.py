"""Plan shape: no Python evaluation, no cross products, pruned scans, and no
driver-side collection in library code."""

from __future__ import annotations

import contextlib
import inspect
import io
import re
from pathlib import Path

import pytest

from issuelens.operators import answers
from issuelens.plans import queries
from issuelens.sources import tables

BATCH = [
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == queries.__name__
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_or_cross_products(spark, tables_root, name):
    plan = _plan(getattr(queries, name)(spark, str(tables_root / "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan


# Queries allowed a single-partition step, and why it stays small: a global
# maximum or total (one partial row per task), or the merge of a top ten.
SINGLE_PARTITION_OK = {
    "stale_open_issues": "newest event time over the whole table",
    "topic_key_counts": "total number of messages",
    "top_closers_global": "ranking the ten users already taken",
}


@pytest.mark.parametrize("name", BATCH)
def test_single_partition_steps_only_where_bounded(spark, tables_root, name):
    plan = _plan(getattr(queries, name)(spark, str(tables_root / "sf0.001")))
    if "SinglePartition" in plan:
        assert name in SINGLE_PARTITION_OK


@pytest.mark.parametrize(
    "name", ["top_closer_per_repo", "count_open_issues_per_repo", "key_collisions"]
)
def test_scans_read_only_needed_columns(spark, tables_root, name):
    plan = _plan(getattr(queries, name)(spark, str(tables_root / "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert schemas
    for schema in schemas:
        for wide in ("issuebody", "commentbody"):
            assert wide not in schema


def test_keyed_read_pushes_null_filters_to_the_scan(spark, tables_root):
    plan = _plan(queries.issue_table_current(spark, str(tables_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(repoid), IsNotNull(eventtime)]" in plan


def test_library_never_collects():
    root = Path(queries.__file__).resolve().parents[1]
    for path in root.rglob("*.py"):
        if path.parent.name == "llm":
            continue  # models are fitted there, on samples of a bounded size
        text = path.read_text()
        for call in (".collect()", ".toPandas()", ".toLocalIterator("):
            assert call not in text, f"{path.name} uses {call}"


def test_chat_answers_share_one_read_of_the_repositories_asked_about(spark, tables_root):
    folder = str(tables_root / "odd")
    plan = queries.answer_chat_requests(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 12 and "issue_log" not in plan
    asked = {r.repository for r in answers.asked_repos(tables.chat_requests(spark, folder)).collect()}
    log = tables.issue_log(spark, folder)
    ids = {r.repoid for r in log.where("repoid IS NOT NULL").collect() if r.reponame in asked}
    stored = {r.repoid for r in queries._asked_issues(spark, folder).collect()}
    assert stored == ids and len(ids) < log.select("repoid").distinct().count()


@pytest.mark.parametrize("name", ["archive_to_issue_table", "read_archive_events", "flatten_event_messages", "issue_register"])
def test_each_line_is_parsed_once(spark, tables_root, name):
    df = getattr(queries, name)(spark, str(tables_root / "sf0.001"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
