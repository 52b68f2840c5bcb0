"""Random small issue logs (made up for the test) against brute-force
Python: the keyed table, the top closer with its tie rules, and open issues
by latest snapshot."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings, strategies as st

from issuelens.operators import closers, issues, table
from issuelens.schemas import ISSUE_ROW_SCHEMA

USERS = st.sampled_from([None, "ann", "Ann", "bob", "zed", "dep[bot]", "émile"])
TYPES = st.sampled_from(["IssuesEvent", "IssueCommentEvent", "ISSUESEVENT"])
STATES = st.sampled_from(["open", "closed", None])
ROW = st.tuples(
    st.sampled_from([1, 2, None]),  # repoid
    st.sampled_from(["a/x", "b/y", None]),  # reponame
    TYPES,
    st.sampled_from(["opened", "closed", "reopened", "created"]),
    USERS,
    STATES,
    st.sampled_from(["2023-01-01T00:00:00Z", "2023-01-02T00:00:00Z", None]),  # created_at
    st.sampled_from(["2024-03-04T00:00:0%dZ" % i for i in range(4)] + [None]),  # eventtime
)


def _log(rows):
    """Rows with unique seqs, plus exact copies of some of them."""
    out = []
    for seq, (rid, name, etype, action, user, state, created, etime) in enumerate(rows):
        out.append((rid, name, etype, action, user, "t", None, state, None, created, None, etime, seq))
    return out + out[: len(out) // 3]


def _current(log):
    best = {}
    for r in log:
        if r[0] is None or r[11] is None:
            continue
        key = (r[0], r[11])
        if key not in best or r[12] > best[key][12]:
            best[key] = r
    return list(best.values())


def _top(current):
    counts = defaultdict(Counter)
    for r in current:
        if r[2] == "IssuesEvent" and r[7] == "closed" and r[1] is not None:
            counts[r[1]][r[4]] += 1
    out = set()
    for name, c in counts.items():
        user = min(c, key=lambda u: (-c[u], u is None, u or ""))
        out.add((name, user, c[user]))
    return out


def _open(current):
    latest = {}
    for r in current:
        if r[0] is None or r[9] is None:
            continue
        key = (r[0], r[9])
        if key not in latest or (r[11], r[12]) > (latest[key][11], latest[key][12]):
            latest[key] = r
    return {r[12] for r in latest.values() if r[7] == "open"}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_keyed_table_closers_and_open_issues(spark, rows):
    log = _log(rows)
    df = spark.createDataFrame(log, ISSUE_ROW_SCHEMA)
    current = table.current_issues(df)
    expected_current = _current(log)
    assert sorted(map(tuple, current.collect()), key=repr) == sorted(expected_current, key=repr)
    top = closers.top_closer(closers.user_close_counts(closers.closed_issue_events(current)))
    assert set(map(tuple, top.collect())) == _top(expected_current)
    assert {r["seq"] for r in issues.open_issues(current).collect()} == _open(expected_current)
