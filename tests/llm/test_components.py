"""Connected components against a plain search, on small made-up graphs."""

from __future__ import annotations

import random

import pytest

from tallyframe.llm.components import connected_components

LINKS = "a long, b long"


def _smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    """Component of every node that can reach a smaller one."""
    of = {node: node for link in links for node in link}
    while True:
        before = dict(of)
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
        if of == before:
            return {node: least for node, least in of.items() if least < node}


def _graph(kind: str) -> list[tuple[int, int]]:
    rng = random.Random(3)
    if kind == "chain":
        order = rng.sample(range(60), 60)
        return list(zip(order, order[1:]))
    if kind == "hub":
        return [(99, i) for i in range(40)] + [(i, 200 + i) for i in range(40)]
    if kind == "sparse":
        return [(rng.randrange(-50, 150), rng.randrange(-50, 150)) for _ in range(110)]
    return [(5, 5), (7, 6), (6, 7), (7, 6)]


@pytest.mark.parametrize("kind", ["chain", "hub", "sparse", "loops and repeats"])
def test_components(spark, kind):
    links = _graph(kind)
    whole = connected_components(spark.createDataFrame(links, LINKS))
    assert dict(map(tuple, whole.collect())) == _smallest_reachable(links)
    half = len(links) // 2
    first = connected_components(spark.createDataFrame(links[:half], LINKS))
    both = connected_components(spark.createDataFrame(links[half:], LINKS), first)
    assert sorted(map(tuple, both.collect())) == sorted(_smallest_reachable(links).items())


def test_no_links(spark):
    none = spark.createDataFrame([], LINKS)
    known = connected_components(spark.createDataFrame([(1, 2)], LINKS))
    assert connected_components(none).collect() == []
    assert [tuple(row) for row in connected_components(none, known).collect()] == [(2, 1)]
