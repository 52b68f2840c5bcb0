"""Similar issues and loosely named repositories against plain Python, over
small rows made up for these tests."""

from __future__ import annotations

import random
import re

from issuelens.operators import similar
from issuelens.operators.resolve import asked_names, resolve_request_repos, rows_asked_about
from issuelens.operators.similar import similar_issues


def test_similar_issues_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["crash", "on", "start", "the", "login", "page", "é1", "slow", "test", "null"]
    rows = [
        (repo, number, " ".join(rng.choices(words, k=rng.randint(1, 9))).title() + rng.choice(["", "!", " ?"]))
        for repo in (1, 2)
        for number in range(1, 90)
    ]
    rows += [(1, 200, None), (1, 201, " -- "), (2, 202, "unheard"), (3, 1, "crash")]

    def word_set(title):
        return set(re.findall(r"\w+", (title or "").lower()))

    expected = {}
    for repo, number, title in rows:
        mine = word_set(title)
        scores = [
            (len(mine & other) / len(mine | other), -n)
            for r, n, t in rows
            if r == repo and n < number and mine & (other := word_set(t))
        ]
        if scores:
            similarity, back = max(scores)
            expected[repo, number] = (title, -back, similarity)
    frame = spark.createDataFrame(rows, "repoid long, number long, title string")
    got = similar_issues(frame).collect()
    assert len(got) == len(expected)
    assert {(r.repoid, r.number): (r.title, r.similar_to, r.similarity) for r in got} == expected
    assert similar_issues(frame.limit(0)).count() == 0


def test_no_table_of_issues_passes_through_the_driver(spark, monkeypatch):
    """Small tables would be broadcast if the joins did not say otherwise."""
    plans, cut_lineage = [], similar.cut_lineage

    def planned(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(similar, "cut_lineage", lambda df: cut_lineage(planned(df)))
    rows = [(1, 1, "crash on start"), (1, 2, "crash on login"), (1, 3, "Crash on start!")]
    planned(similar_issues(spark.createDataFrame(rows, "repoid long, number long, title string")))
    assert sum("SortMergeJoin" in p for p in plans) > 6
    assert not any("Broadcast" in p for p in plans)


def test_loose_and_old_names_lead_to_the_present_repository(spark):
    log = spark.createDataFrame(
        [
            (1, "2024-01-01", "Ann/My-App", 1),
            (1, "2024-01-05", "ann/new-app", 2),
            (1, "2024-01-06", None, 3),
            (2, "2024-01-02", "ann/myapp", 4),
            (3, "2024-01-03", "!!!", 5),
            (4, "2024-01-04", "other/x", 6),
        ],
        "repoid long, eventtime string, reponame string, seq long",
    )
    names = ["ann / my app", "Ann/My-App", "!!!", "??", "nobody/x", "", None, "!!!"]
    asked = asked_names(spark.createDataFrame([(n,) for n in names], "repository string"))
    rows = rows_asked_about(log, asked)
    assert {r.repoid for r in rows.collect()} == {1, 2, 3}
    got = {r.repository: (r.repoid, r.reponame, r.matches) for r in resolve_request_repos(asked, rows).collect()}
    assert got == {
        "ann / my app": (2, "ann/myapp", 2),
        "Ann/My-App": (1, "ann/new-app", 1),
        "!!!": (3, "!!!", 1),
        "??": (None, None, 0),
        "nobody/x": (None, None, 0),
    }
