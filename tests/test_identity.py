"""Repository identity groups against a brute-force union-find."""

from __future__ import annotations

from issuelens.operators import identity
from issuelens.plans import queries
from issuelens.schemas import ISSUE_ROW_SCHEMA


def _brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for rid, name in pairs:
        parent[find(("id", rid))] = find(("name", name))
    groups = {}
    for rid, name in pairs:
        groups.setdefault(find(("id", rid)), (set(), set()))
    for rid, name in pairs:
        ids, names = groups[find(("id", rid))]
        ids.add(rid)
        names.add(name)
    out = {}
    for ids, names in groups.values():
        for rid in ids:
            out[rid] = (min(ids), len(ids), len(names))
    return out


def test_chain_of_renames_and_shared_names(spark):
    # Made-up ids and names: 1-2-3 linked through a chain, 4 alone, 5 and 6
    # sharing one name.
    pairs = [(1, "a/x"), (2, "a/x"), (2, "b/y"), (3, "b/y"), (3, "c/z"), (4, "d/w"), (5, "e/v"), (6, "e/v"), (7, None)]
    rows = [
        (rid, name, "IssuesEvent", "opened", "u", "t", None, "open", None, "c", None, f"2024-01-01T00:00:{i:02d}Z", i)
        for i, (rid, name) in enumerate(pairs)
    ]
    df = spark.createDataFrame(rows, ISSUE_ROW_SCHEMA)
    got = {r["repoid"]: (r["group_id"], r["ids"], r["names"]) for r in identity.repo_identity_groups(df).collect()}
    assert got == _brute_force([p for p in pairs if p[1] is not None])


def test_stored_table_matches_brute_force(spark, tables_root):
    folder = str(tables_root / "odd")
    current = queries.issue_table_current(spark, folder)
    pairs = {
        (r["repoid"], r["reponame"])
        for r in current.select("repoid", "reponame").collect()
        if r["repoid"] is not None and r["reponame"] is not None
    }
    got = {r["repoid"]: (r["group_id"], r["ids"], r["names"]) for r in queries.repo_identity_groups(spark, folder).collect()}
    assert got == _brute_force(sorted(pairs))


def test_long_chain_converges(spark):
    # A made-up chain of 40 renames: id i shares a name with id i + 1.
    pairs = [(i, f"n{i}") for i in range(40)] + [(i + 1, f"n{i}") for i in range(39)] + [(100, "solo")]
    rows = [
        (rid, name, "IssuesEvent", "opened", "u", "t", None, "open", None, "c", None, f"2024-01-01T00:{i // 60:02d}:{i % 60:02d}Z", i)
        for i, (rid, name) in enumerate(pairs)
    ]
    df = spark.createDataFrame(rows, ISSUE_ROW_SCHEMA)
    got = {r["repoid"]: (r["group_id"], r["ids"], r["names"]) for r in identity.repo_identity_groups(df).collect()}
    assert got == _brute_force(pairs)
