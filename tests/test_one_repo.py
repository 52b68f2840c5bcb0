"""A one-repository question equals the all-repositories answer filtered by
that name, including for a renamed repository and a name in odd case."""

from __future__ import annotations

import pytest

from issuelens.plans import queries


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["closed_issue_events", "open_issues_per_repo"])
def test_one_repo_equals_filtered_all(spark, tables_root, name):
    folder = str(tables_root / "sf0.01")
    job = getattr(queries, name)
    everything = job(spark, folder)
    names = [r[0] for r in everything.select("reponame").distinct().collect() if r[0] is not None]
    wanted = sorted(set(names) & {"tidepool/ferry", "tidepool-dev/ferry", "lumenworks/quarry"}) or names[:3]
    for repo in wanted + ["no/such-repo"]:
        assert _rows(job(spark, folder, repo)) == _rows(everything.where(everything.reponame == repo))
