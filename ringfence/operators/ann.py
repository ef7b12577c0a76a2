"""Filtered approximate nearest neighbour search over chunks assigned to the cells of an inverted file (IVF) index.

A query without rules has one *scope*, the whole index, and a query that filters on labels has one per label. In each
scope it probes the nearest cells until they cover a set number of that scope's chunks. Filtering therefore never
reduces the number of hits, and results depend only on the query and the index. Rules on other columns use exact search.

Shuffling a query costs as much as comparing it with thousands of chunks. Cells are therefore grouped into
buckets (*shelves*) of about one tile, and a query is shuffled once to each shelf containing a cell it probes.
Within a shelf, its ``radius`` selects the cells. Shelves are expressed as rules of the exact join, so access
control is never approximate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    when,
)

from ringfence.functions.access import (
    UNRESTRICTED_ROUTE,
    get_query_routes,
    is_enforceable,
    offered_route,
)
from ringfence.functions.vectors import (
    pairwise_distances,
    row_slices,
    squared_norms,
    to_matrix,
)
from ringfence.operators.joins import broadcast_if_small, skew_aware_join
from ringfence.operators.kmeans import fit_kmeans, nearest_centre
from ringfence.operators.knn import find_nearest
from ringfence.operators.scoring import Ranking
from ringfence.operators.tiles import TileShape
from ringfence.session import materialize

# High enough for vectors that cluster poorly, such as hashed word counts.
PROBE_DEPTH = 4.5
# Further passes reassign rows between cells but no longer improve recall.
_TRAINING_PASSES = 3
# Pads the radius so that the farthest probed cell stays in range when another task recomputes the distance.
_RADIUS_TOLERANCE = 1e-9
# Ranking the cells for a batch of queries allocates over a dozen matrices of this size.
_DISTANCES_PER_BATCH = 2**17


@dataclass(frozen=True)
class IvfCells:
    """IVF cell ``centres`` and ``sizes``: ``count_chunks_per_cell`` rows that sum to the count per label and cell.

    A search scans ``probe_depth * n ** 0.75`` of a scope's ``n`` chunks. The scanned fraction falls as the
    scope grows, while recall stays roughly constant. Small scopes are scanned in full.
    """

    centres: np.ndarray
    sizes: DataFrame
    probe_depth: float = PROBE_DEPTH


def train_cell_centres(vectors: DataFrame) -> np.ndarray:
    """Fit about ``sqrt(n)`` centres to ``n`` vectors, ordered so that nearby centres tend to share a shelf."""
    centres = fit_kmeans(vectors, passes=_TRAINING_PASSES).means[0]
    if not len(centres):
        return centres
    return centres[np.argsort(nearest_centre(centres, centres[::4]), kind="stable")]


def count_chunks_per_cell(chunks: DataFrame, weight: Column | int = 1) -> DataFrame:
    return chunks.groupBy("departments", "cell").agg(
        F.sum(lit(weight)).alias("n_chunks")
    )


def find_approximate_nearest(
    queries: DataFrame,
    chunks: DataFrame,
    ranking: Ranking,
    rule_columns: Sequence[str],
    cells: IvfCells,
    tiles: TileShape | None = None,
) -> DataFrame:
    """Run an approximate version of ``knn.find_nearest``.

    Returns the same number of hits per query, with exact distances, but may miss some of the nearest chunks.
    Cells that no query probes are pruned from the scan.
    """
    tiles = tiles or TileShape.for_search(ranking.k, cells.centres.shape[1])
    ranking = replace(
        ranking, centres=queries.sparkSession.sparkContext.broadcast(cells.centres)
    )
    probes = materialize(
        _probes(queries, _compute_scope_stats(cells, ranking.k, tiles), ranking.centres)
    )
    # Collects at most two rows per cell to the driver.
    spans_shelves = expr(
        f"scope != '{UNRESTRICTED_ROUTE}' AND width < {len(cells.centres)}"
    )
    cell_probes = probes.select(explode("cells"), spans_shelves).distinct().collect()

    chunks = chunks.withColumn("scope", offered_route("departments"))
    if any(is_multi_shelf for _, is_multi_shelf in cell_probes):
        widths = broadcast_if_small(
            probes.filter(spans_shelves).select("scope", "width").distinct()
        )
        chunks = skew_aware_join(chunks, widths, "scope", "left")
    else:
        chunks = chunks.withColumn("width", lit(None).cast("bigint"))
    unrestricted_probe = (
        probes.filter(col("scope") == UNRESTRICTED_ROUTE).select("width").first()
    )
    bucketed_chunks = chunks.selectExpr(
        "*",
        f"concat(cell DIV {unrestricted_probe.width if unrestricted_probe else 1}, '/{UNRESTRICTED_ROUTE}') AS shelf",
        "concat(coalesce(cell DIV width, 0), '/', scope) AS label_shelf",
    )

    def search(query_subset: DataFrame, candidates: DataFrame) -> DataFrame:
        return find_nearest(
            query_subset,
            candidates,
            ranking,
            [*rule_columns, "label_shelf", "shelf"],
            tiles=tiles,
        )

    probed_cells = {cell for cell, _ in cell_probes}
    if len(probed_cells) in (0, len(cells.centres)):
        return search(probes, bucketed_chunks)
    pruned_chunks = bucketed_chunks.filter(
        f"cell IN ({', '.join(map(str, probed_cells))})"
    )
    return search(probes.filter("scope IS NOT NULL"), pruned_chunks).union(
        search(probes.filter("scope IS NULL"), bucketed_chunks)
    )


def _compute_scope_stats(cells: IvfCells, k: int, tiles: TileShape) -> DataFrame:
    """Compute each ``scope``'s ``occupied`` cells, ``budget`` of chunks to scan, and shelf ``width`` in cells.

    A shelf holds half a shard on average, which leaves headroom for skewed cell sizes.
    """
    routes = array(offered_route("departments"), lit(UNRESTRICTED_ROUTE))
    scoped_counts = cells.sizes.withColumn("scope", explode(routes))
    sizes = scoped_counts.groupBy("scope", "cell").agg(F.sum("n_chunks").alias("n"))
    return sizes.groupBy("scope").agg(
        collect_list(struct("cell", "n")).alias("occupied"),
        expr(f"greatest({k}, {cells.probe_depth}D * pow(sum(n), 0.75)) AS budget"),
        expr(
            f"greatest(1, {tiles.shard_rows // 2 * len(cells.centres)}L DIV greatest(1, sum(n))) AS width"
        ),
    )


def _probes(
    queries: DataFrame, scope_stats: DataFrame, centres: Broadcast
) -> DataFrame:
    """Build one probe per query and ``scope``, with rules that select shelves. Unscoped queries keep their rules."""
    query_routes = when(
        is_enforceable(["departments"]), get_query_routes(["departments"])
    )
    scoped_queries = skew_aware_join(
        queries.withColumn("scope", explode_outer(query_routes)),
        scope_stats,
        "scope",
        "left",
    )
    shelves_sql = "transform(array_distinct(transform(reach.cells, cell -> cell DIV width)), n -> concat(n, '/', scope))"
    return (
        scoped_queries.filter("scope IS NULL OR occupied IS NOT NULL")
        .withColumn("reach", _select_probe_cells(centres))
        .selectExpr(
            *(
                name
                for name in ("query_id", "embedding", "as_of")
                if name in queries.columns
            ),
            "scope",
            "width",
            "if(scope IS NULL, NULL, reach.radius) AS radius",
            "reach.cells",
            f"if(scope IS NULL, rules, map(if(scope = '{UNRESTRICTED_ROUTE}', 'shelf', 'label_shelf'), {shelves_sql})) AS rules",
        )
    )


def _select_probe_cells(centres: Broadcast) -> Column:
    """Return the ``radius`` around a query's embedding that covers its chunk budget, and the ``cells`` within it."""

    @arrow_udf("struct<radius: double, cells: array<bigint>>")
    def select_cells(
        embeddings: pa.Array, occupied: pa.Array, budgets: pa.Array
    ) -> pa.Array:
        radii = np.zeros(len(budgets))
        counts = np.zeros(len(budgets), dtype=int)
        probed_cells = [np.empty(0, dtype=int)]
        for rows in row_slices(
            np.flatnonzero(budgets.is_valid()), len(centres.value), _DISTANCES_PER_BATCH
        ):
            vectors = to_matrix(embeddings.take(rows))
            cell_lists = occupied.take(rows)
            indices = (
                pc.list_parent_indices(cell_lists).to_numpy(),
                cell_lists.flatten().field("cell").to_numpy(),
            )
            distances, sizes = np.full(
                (len(rows), len(centres.value)), np.inf
            ), np.zeros((len(rows), len(centres.value)))
            distances[indices], sizes[indices] = pairwise_distances(
                vectors, centres.value
            )[indices], cell_lists.flatten().field("n")

            order = np.argsort(distances, axis=1)
            sorted_distances, sizes = (
                np.take_along_axis(values, order, axis=1)
                for values in (distances, sizes)
            )
            is_needed = (
                sizes.cumsum(axis=1) - sizes < budgets.take(rows).to_numpy()[:, None]
            ) & (sorted_distances < np.inf)
            max_distances = sorted_distances.max(axis=1, where=is_needed, initial=0)
            radii[rows] = max_distances + _RADIUS_TOLERANCE * (
                max_distances + squared_norms(vectors)
            )
            within_radius = distances <= radii[rows, None]
            counts[rows] = within_radius.sum(axis=1)
            probed_cells.append(np.nonzero(within_radius)[1])
        cell_lists = pa.ListArray.from_arrays(
            np.append(0, counts.cumsum()).astype(np.int32), np.concatenate(probed_cells)
        )
        return pa.StructArray.from_arrays([radii, cell_lists], ["radius", "cells"])

    return select_cells("embedding", "occupied", "budget")
