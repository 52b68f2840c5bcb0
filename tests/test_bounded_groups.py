"""The two-level computations that keep a huge group out of one task give
the same answers as a direct computation, whatever the block size."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from issuelens.operators import answers, issues
from issuelens.schemas import REQUEST_SCHEMA


def _made_up_requests(seed: int) -> list[tuple]:
    # Made-up questions: a few sessions with gaps in turn numbers, names,
    # empty names, spaces and NULLs, and one retried question.
    rng = random.Random(seed)
    rows = []
    for session in range(5):
        turn = rng.randint(0, 5)
        for _ in range(rng.randint(1, 40)):
            turn += rng.randint(1, 4)
            repo = rng.choice([None, "", "a/b", "c / d", "e/f", " ", "G/H"])
            rows.append((session, turn, rng.choice(["Open Issues", "Most Issues Closed", None]), repo, "x"))
    rows.append(rows[3])
    return rows


def _expected_context(rows):
    unique = sorted(set(rows), key=lambda r: (r[0], r[1]))
    out, last = {}, {}
    for session, turn, intent, repo, _ in unique:
        given = None if repo is None else repo.replace(" ", "")
        if given:
            last[session] = given
        out[(session, turn)] = (intent, given, last.get(session))
    return out


@pytest.mark.parametrize("block", [1, 2, 3, 10, 1024])
def test_context_carry_is_independent_of_block_size(spark, block):
    rows = _made_up_requests(block)
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = {
        (r["session_id"], r["turn"]): (r["intent"], r["repository_given"], r["repository"])
        for r in answers.with_context(df, block_turns=block).collect()
    }
    assert got == _expected_context(rows)


def _lower_median(values):
    values = sorted(values)
    return values[math.ceil(len(values) / 2) - 1]


@pytest.mark.parametrize("bucket", [1, 7, 100, 3600, 10**9])
def test_median_is_independent_of_bucket_size(spark, bucket):
    rng = random.Random(bucket)
    rows = [(f"r{rng.randint(0, 4)}", rng.choice([rng.randint(-50, 50), rng.randint(0, 10**6)])) for _ in range(400)]
    rows += [("one", 5), ("two", 9), ("two", -3)]
    schema = T.StructType([T.StructField("reponame", T.StringType()), T.StructField("duration", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    by_repo = defaultdict(list)
    for name, d in rows:
        by_repo[name].append(d)
    got = {r["reponame"]: r for r in issues.time_to_close(df, bucket_seconds=bucket).collect()}
    assert set(got) == set(by_repo)
    for name, values in by_repo.items():
        row = got[name]
        assert row["closed_issues"] == len(values)
        assert row["median_seconds"] == _lower_median(values)
        assert row["max_seconds"] == max(values)
        assert math.isclose(row["mean_hours"], sum(values) / len(values) / 3600.0)
