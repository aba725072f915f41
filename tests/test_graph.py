"""Test connected components and root finding against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from faultlens.operators.graph import connected_components, find_roots
from tests.rows import values


def tangle() -> list[tuple[int, int]]:
    """Build an edge list with a long chain, a star, duplicate edges, a self-loop and a sparse random subgraph."""
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, -leaf) for leaf in range(2, 200)]
    sparse = [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(220)
    ]
    return [*chain, *chain[:5], *star, *sparse, (2**62, 2**62)]


@pytest.mark.parametrize(
    "edges", [[], [(5, 5)], tangle()], ids=["empty", "only a loop", "tangle"]
)
def test_connected_components_match_disjoint_set_reference(spark, edges):
    expected: list[set[int]] = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [group for group in expected if group & endpoints]
        expected = [group for group in expected if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]

    actual = defaultdict(list)
    for node, component in values(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_roots_and_depths_match_recursive_traversal(spark):
    rng = random.Random(2)
    parents = {node: node - 1 for node in range(1, 40)} | {
        node: rng.randrange(100, node) for node in range(103, 200)
    }

    def find_root_and_depth(node: int, depth: int = 0) -> tuple[int, int]:
        return (
            find_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    roots = find_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert values(roots) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]
