"""Connected components against a plain search, on made-up graphs."""

import random

import pytest

from quoteflow.llm.components import connected_components


def _roots(edges):
    root = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _graph():
    path = list(range(300))
    random.Random(1).shuffle(path)
    chain = list(zip(path, path[1:]))
    star = [(1000, 1000 + i) for i in range(1, 200)]
    return chain + star + star[:5] + [(-7, 2000), (2000, -7), (2001, 2001)]


@pytest.mark.parametrize("edges", [_graph(), []])
def test_roots_are_the_least_nodes(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = _roots([(a, b) for a, b in edges if a != b])  # an edge to itself links nothing
    assert len(got) == len(want) and {r.node: r.root for r in got} == want
