"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

import pytest

from vulnspark.operators.components import connected_components


def _expected(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        return x if root[x] == x else find(root[x])

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


@pytest.mark.parametrize("edges", [
    [],
    [(1, 1), (None, 2)],
    [(5, 1), (1, 7), (1, 9), (5, 1)],
    [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (95, 90), (3, None)],
    [tuple(random.Random(n).sample(range(150), 2)) for n in range(90)],
], ids=["none", "loops", "star", "chain", "random"])
def test_components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == _expected(edges)
