"""Connected components and list ranking in a logarithmic number of iterations, even for long paths."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from ringfence.operators.joins import skew_aware_join
from ringfence.operators.tiles import coalesce_batches
from ringfence.session import materialize

ROWS_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with the representative of its ``component``.

    ``edges`` has two columns of the same type. In each iteration, tasks find the components within their
    own blocks of edges, and every node is merged into the node with the smallest random hash that it is
    connected to in any block. This randomized contraction shrinks the graph by at least a constant factor
    (Bögeholz, Brand and Todor, 2020) and repeats until the remaining edges fit in one block.
    """

    def merge_within_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _find_block_representatives,
            coalesce_batches(batches, rows_per_task, max_bytes=math.inf),
        )

    def find_merge_candidates(n_tasks: int) -> DataFrame:
        hashed = edges.selectExpr(
            "*",
            *(
                f"xxhash64({len(merges)}, {endpoint}) AS {endpoint}_draw"
                for endpoint in ("a", "b")
            ),
        )
        return hashed.coalesce(n_tasks).mapInArrow(
            merge_within_blocks, f"node {node_type}, draw bigint, target {node_type}"
        )

    merges, node_type = [], edges.dtypes[0][1]
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    while (n_blocks := math.ceil(edges.count() / rows_per_task)) > 1:
        targets = (
            find_merge_candidates(n_blocks)
            .groupBy("node")
            .agg(expr("min(struct(draw, target)).target AS target"))
        )
        merges.append(materialize(targets))
        for endpoint in ("a", "b"):
            merged = skew_aware_join(
                edges, merges[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = merged.drop(endpoint).withColumnRenamed("target", endpoint)
        edges = _deduplicate_edges(edges)

    components = materialize(
        find_merge_candidates(1).selectExpr("node", "target AS component")
    )
    for merge in reversed(merges):
        joined = skew_aware_join(
            merge, components.withColumnRenamed("node", "target"), "target", "left"
        )
        components = materialize(
            joined.select("node", coalesce("component", "target").alias("component"))
        )
    return components


def compute_chain_positions(
    nodes: DataFrame, near: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its chain's ``head`` and its ``position``. Nodes on a cycle become single-node chains.

    ``nodes`` has integer columns ``node`` and ``previous``, and no two nodes share a ``previous``. Rows
    with the same ``near`` value are co-located, as far as they fit in a task, and traversed locally.
    Chains that span tasks are resolved by pointer doubling.
    """

    def traverse_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_traverse_chains_in_block, coalesce_batches(batches, rows_per_task))

    colocated = (
        nodes.hint("rebalance", near)
        .sortWithinPartitions(near)
        .select("node", "previous")
    )
    state = materialize(
        colocated.mapInArrow(
            traverse_blocks, "node bigint, head bigint, position bigint, done boolean"
        )
    )
    done = state.filter("done")
    pending = state.filter("NOT done")
    n_pending, prev_n_pending = pending.count(), None
    # Each iteration resolves a node of every unfinished chain, so no progress means only cycles remain.
    while n_pending and n_pending != prev_n_pending:
        pointers = done.unionByName(pending).toDF(
            "head", "next_head", "steps", "reached"
        )
        state = materialize(
            pending.join(pointers, "head").selectExpr(
                "node",
                "next_head AS head",
                "position + steps AS position",
                "reached AS done",
            )
        )
        done = done.unionByName(state.filter("done"))
        pending = state.filter("NOT done")
        n_pending, prev_n_pending = pending.count(), n_pending
    return done.drop("done").unionByName(
        pending.selectExpr("node", "node AS head", "0L AS position")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_block_representatives(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the ``target`` with the smallest hash (``draw``) in its component within this block."""
    endpoints = pa.concat_tables(
        edges.select([endpoint, f"{endpoint}_draw"]).rename_columns(["node", "draw"])
        for endpoint in ("a", "b")
    )
    nodes = (
        endpoints.group_by(["draw", "node"])
        .aggregate([])
        .sort_by([("draw", "ascending"), ("node", "ascending")])
    )
    node_ids = nodes["node"].combine_chunks()
    hashes = nodes["draw"].combine_chunks()
    roots = _find_component_roots(
        len(nodes), *pc.index_in(endpoints["node"], node_ids).to_numpy().reshape(2, -1)
    )
    return pa.record_batch(
        {"node": node_ids, "draw": hashes.take(roots), "target": node_ids.take(roots)}
    )


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, using hooking and shortcutting."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _traverse_chains_in_block(block: pa.Table) -> pa.RecordBatch:
    """Follow ``previous`` back to the chain's head, or to the first node outside the block."""
    nodes = block["node"].to_numpy()
    row_indices = np.arange(len(block))
    is_head = block["previous"].is_null().to_numpy()
    previous_row = (
        pc.index_in(block["previous"], block["node"]).fill_null(-1).to_numpy()
    )
    is_terminal = previous_row < 0
    pointers = np.where(is_terminal, row_indices, previous_row)
    steps = (~is_terminal).astype(np.int64)
    for _ in range(len(block).bit_length()):
        pointers, steps = pointers[pointers], steps + steps[pointers]
    on_cycle = ~is_terminal[pointers]
    exits_block = is_terminal[pointers] & ~is_head[pointers]
    heads = np.select(
        [on_cycle, exits_block],
        [nodes, block["previous"].fill_null(0).to_numpy()[pointers]],
        nodes[pointers],
    )
    positions = np.where(on_cycle, 0, steps + exits_block)
    return pa.record_batch(
        {"node": nodes, "head": heads, "position": positions, "done": ~exits_block}
    )
