"""Connected components on shapes that take simple label passing many steps."""

from __future__ import annotations

import random

import pytest

from issuelens.operators.components import connected_components


def expected(edges):
    label = {}

    def find(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        label[max(a, b)] = min(a, b)
    return {x: find(x) for x in label if find(x) != x}


def alternating_chain(n):
    """0 - n-1 - 1 - n-2 - ...: the least label has to pass every node."""
    order = [i // 2 if i % 2 == 0 else n - 1 - i // 2 for i in range(n)]
    return list(zip(order, order[1:]))


def shuffled_chain(n, seed):
    order = random.Random(seed).sample(range(n), n)
    return list(zip(order, order[1:]))


@pytest.mark.parametrize(
    "edges",
    [
        alternating_chain(300),
        shuffled_chain(300, 1),
        [(0, i) for i in range(1, 50)] + [(100, 100), (101, 102), (102, 101), (101, 102)],
        [],
    ],
    ids=["alternating", "shuffled", "star and loops", "empty"],
)
def test_components_match_union_find(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == expected(edges)
    assert len(found) == len({r.node for r in found})
