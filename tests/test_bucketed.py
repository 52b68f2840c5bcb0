"""A bucketed issue table gives the same keyed table without a shuffle."""

from __future__ import annotations

import contextlib
import io

from issuelens.operators import closers, table
from issuelens.sources import issue_table, tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_keyed_read_of_bucketed_table_has_no_exchange(spark, tables_root):
    log = tables.issue_log(spark, str(tables_root / "odd"))
    issue_table.save_bucketed(log, "issue_log_bucketed", 8)
    stored = issue_table.read_bucketed(spark, "issue_log_bucketed")
    current = table.current_issues(stored)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        current.explain()
    assert "Exchange" not in out.getvalue()
    assert _rows(current) == _rows(table.current_issues(log))
    top = closers.top_closer(closers.user_close_counts(closers.closed_issue_events(current)))
    expected = closers.top_closer(closers.user_close_counts(closers.closed_issue_events(table.current_issues(log))))
    assert _rows(top) == _rows(expected)
