"""Approximate queries stay within their error bounds, checked against exact
counts computed with plain Python over the collected rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from issuelens.plans import queries


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_root):
    return str(tables_root / request.param)


def test_quantiles_within_rank_bounds(spark, folder):
    durations = defaultdict(list)
    for r in queries._durations(spark, folder).collect():
        durations[r["reponame"]].append(r["duration"])
    got = {r["reponame"]: r for r in queries.approx_time_to_close_quantiles(spark, folder).collect()}
    assert set(got) == set(durations)
    for name, values in durations.items():
        values.sort()
        n = len(values)
        assert got[name]["closed_issues"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[name][col] <= values[hi - 1]


def test_top_closer_estimate_within_bounds(spark, folder):
    counts = defaultdict(Counter)
    for r in queries.closed_issue_events(spark, folder).collect():
        if r["reponame"] is not None and r["user"] is not None:
            counts[r["reponame"]][r["user"]] += 1
    got = {r["reponame"]: r for r in queries.approx_top_closer_per_repo(spark, folder).collect()}
    assert set(got) == set(counts)
    for name, c in counts.items():
        n, m = sum(c.values()), max(c.values())
        row = got[name]
        assert c[row["user"]] >= m - 0.01 * n
        assert abs(row["closed_estimate"] - c[row["user"]]) <= 0.01 * n
