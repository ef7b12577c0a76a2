"""Tests for connected components and chain positions on graphs too large for a single task."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

from ringfence.operators.graphs import compute_chain_positions, connected_components
from tests.compare import rows
from tests.tables import make_dataframe


def test_connected_components_of_long_path_star_and_isolated_pairs(spark):
    path = [f"path {n}" for n in range(400)]
    star = [f"star {n}" for n in range(200)]
    isolated_pairs = [(f"left {n}", f"right {n}") for n in range(30)]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star),
        *isolated_pairs,
        *isolated_pairs,
    ]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(
            make_dataframe(spark, edges, "x string, y string"), rows_per_task=50
        )
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [path, star, *isolated_pairs])
    )


def test_chain_positions_span_tasks_and_cycle_nodes_become_singletons(spark):
    node_ids = random.Random(9).sample(range(1000), 200)
    chains = [node_ids[:120], node_ids[120:122], node_ids[122:123]]
    cycles = [node_ids[123:198], node_ids[198:]]
    edges = [
        (node, previous)
        for chain in chains
        for previous, node in pairwise([None, *chain])
    ]
    edges += [
        (node, previous)
        for cycle in cycles
        for previous, node in pairwise([cycle[-1], *cycle])
    ]
    nodes = make_dataframe(
        spark, sorted(edges), "node bigint, previous bigint"
    ).selectExpr("*", "'one' AS path")
    expected = [
        (node, chain[0], position)
        for chain in chains
        for position, node in enumerate(chain)
    ]
    expected += [(node, node, 0) for cycle in cycles for node in cycle]
    assert rows(compute_chain_positions(nodes, "path", rows_per_task=60)) == sorted(
        expected
    )
