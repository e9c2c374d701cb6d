"""Connected components against a plain search."""

import random

import pytest

from eventrules.functions.components import components


def by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        waiting = [node]
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = node
                waiting += near[at]
    return {k: v for k, v in found.items() if k != v}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 50)] + [(7, 7)],
    [],
    [(random.Random(i).randrange(120), random.Random(-i).randrange(120)) for i in range(1, 70)],
])
def test_components(spark, links):
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == by_search(links)
