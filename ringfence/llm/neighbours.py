"""Approximate maximum inner product search (MIPS) using learned partitions.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is trained to predict a
vector's partition. Each row is stored in its top-scoring partition. A query probes several of its top partitions and
ranks their rows by exact inner product. The number of probes is calibrated against brute-force search at build time.

Input tables have an integer ``vec_id`` and an ``embedding``. Rows are ignored if the id is null, or if the vector is
null, all zeros, contains a null or non-finite value, or does not have the most common dimension in the index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ringfence.llm.partitioning import Router, partition_graph, fit_router
from ringfence.session import materialize, scratch_path

# Approximate number of rows and queries that a task scores at once, regardless of partition size.
TILE_ROWS, TILE_QUERIES = 8192, 1024
_GRAPH_NEIGHBOURS = 10
_MIN_SAMPLES_PER_PARTITION = 32


@dataclass(frozen=True)
class PartitionIndex:
    """An index of valid ``rows`` with their ``part``, partition ``sizes``, and ``recall`` measured at ``n_probes``."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    dimension: int
    n_probes: int
    recall: float

    def search(
        self, queries: DataFrame, k: int = 20, n_probes: int | None = None
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, excluding the row with the query's own id.

        The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score`` (the double-precision inner product).
        Ties go to the smaller id. Additional partitions are probed if the first ``n_probes`` contain too few rows.
        """
        probe_parts = _select_probe_partitions(
            self.router, n_probes or self.n_probes, self.sizes, k + 1
        )
        routed = materialize(
            _filter_valid_vectors(queries, self.dimension).withColumn(
                "parts", probe_parts
            )
        )
        probes = routed.select("vec_id", "embedding", explode("parts").alias("part"))
        # Identical vectors tie on score, so only the k + 1 smallest ids of each can be returned.
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        probe_counts = _count_partition_rows(probes, self.router.n_parts)
        probed_rows = self.rows.filter(
            col("part").isin(np.flatnonzero(probe_counts).tolist())
        )
        candidates = (
            probed_rows.withColumn("place", duplicate_rank)
            .filter(col("place") <= k + 1)
            .drop("place")
        )
        return _search_partitions(probes, probe_counts, candidates, self.sizes, k)


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    sample_rows: int = 20_000,
    validation_rows: int = 200,
    n_parts: int | None = None,
    seed: int = 0,
) -> PartitionIndex:
    """Build an index over all valid rows, deduplicating by id and keeping the lexicographically greatest vector.

    Partitions are learned from a seeded sample of at most ``sample_rows`` rows. ``n_parts`` defaults to a
    quarter of the square root of the row count and is capped to allow 32 sampled rows per partition, so finer
    partitioning of a very large table needs a larger sample. Up to ``validation_rows`` held-out rows are searched
    against all rows by brute force, and ``n_probes`` is the fewest probes that reach ``target_recall`` at ``k``.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("dimension"))
        .count()
    )
    dimension, n_rows = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0)
    rows = materialize(_filter_valid_vectors(vectors, dimension))
    n_validation = min(validation_rows, n_rows // 5)
    n_sampled = min(sample_rows, n_rows - n_validation)
    n_parts = max(
        1,
        min(
            n_parts or math.isqrt(n_rows) // 4, n_sampled // _MIN_SAMPLES_PER_PARTITION
        ),
    )

    sample_window = Window.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id")
    sample = rows.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(
        n_sampled + n_validation
    )
    sample = materialize(
        sample.withColumn("is_trial", row_number().over(sample_window) <= n_validation)
    )
    router = _train_router(sample.filter("NOT is_trial"), dimension, n_parts, seed)

    path = scratch_path(rows.sparkSession)
    partitioned = rows.withColumn("part", _select_probe_partitions(router, 1)[0])
    partitioned.hint("rebalance", "part").sortWithinPartitions("part").write.parquet(
        path
    )
    partitioned = rows.sparkSession.read.schema(partitioned.schema).parquet(path)
    recalls = _compute_recall_curve(sample.filter("is_trial"), partitioned, router, k)
    n_probes = min(n_parts, int(recalls.searchsorted(target_recall)) + 1)
    return PartitionIndex(
        partitioned,
        router,
        _count_partition_rows(partitioned, n_parts),
        dimension,
        n_probes,
        float(recalls[n_probes - 1]),
    )


def exact_search(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """Run a tiled brute-force search with the output format of ``PartitionIndex.search``. All input rows must be valid."""
    queries, rows = (
        df.select("vec_id", "embedding", lit(0).alias("part")) for df in (queries, rows)
    )
    return _search_partitions(queries, [queries.count()], rows, [rows.count()], k)


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Drop invalid rows. If ``dimension`` is given, keep only vectors of that length and deduplicate by id."""
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
           AND greatest(array_max(embedding), -array_min(embedding)) BETWEEN 4.9E-324 AND 1.7976931348623157E308"""
    )
    if dimension is None:
        return rows
    duplicate_rank = row_number().over(
        Window.partitionBy("vec_id").orderBy(desc("embedding"))
    )
    return (
        rows.filter(size("embedding") == dimension)
        .withColumn("place", duplicate_rank)
        .filter("place = 1")
        .drop("place")
    )


def _count_partition_rows(rows: DataFrame, n_parts: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(n_parts)])


def _train_router(sample: DataFrame, dimension: int, n_parts: int, seed: int) -> Router:
    if n_parts == 1:
        return Router(np.zeros((dimension + 1, 1), np.float32))
    nodes = sample.toArrow().sort_by("vec_id")
    graph = (
        exact_search(sample, sample, _GRAPH_NEIGHBOURS)
        .select("query_id", "vec_id")
        .toArrow()
    )
    edges = (
        nodes["vec_id"]
        .to_numpy()
        .searchsorted(np.column_stack([column.to_numpy() for column in graph.columns]))
    )
    points = _to_matrix(nodes["embedding"].combine_chunks())
    return fit_router(
        points, edges, partition_graph(points, edges, n_parts, seed=seed), n_parts
    )


def _compute_recall_curve(
    queries: DataFrame, rows: DataFrame, router: Router, k: int
) -> np.ndarray:
    """Return recall at ``k`` for the validation ``queries`` when probing their top 1, 2, ... partitions."""
    ground_truth = exact_search(queries, rows, k).select("query_id", "vec_id")
    probe_parts = queries.select(
        col("vec_id").alias("query_id"),
        _select_probe_partitions(router, router.n_parts).alias("parts"),
    )
    # Safe to broadcast: the validation set is bounded, with at most k rows per query.
    neighbours = rows.join(broadcast(ground_truth), "vec_id").join(
        broadcast(probe_parts), "query_id"
    )
    cumulative_hits = _count_partition_rows(
        neighbours.selectExpr("array_position(parts, part) - 1 AS part"), router.n_parts
    ).cumsum()
    return (
        cumulative_hits / cumulative_hits[-1]
        if cumulative_hits[-1]
        else np.ones(router.n_parts)
    )


def _select_probe_partitions(
    router: Router, min_probes: int, sizes: np.ndarray | None = None, min_rows: int = 0
) -> Column:
    """Return the top partitions per ``embedding``, best first: at least ``min_probes`` and enough for ``min_rows``."""

    @arrow_udf("array<int>")
    def predict_partitions(vectors: pa.Array) -> pa.Array:
        probe_parts = []
        for start in range(0, len(vectors), TILE_QUERIES):
            rankings = np.argsort(
                -router.logits(_to_matrix(vectors.slice(start, TILE_QUERIES))),
                axis=1,
                kind="stable",
            )
            cutoffs = (
                (sizes[rankings].cumsum(axis=1) < min_rows).sum(axis=1)
                if min_rows
                else np.zeros(len(rankings), int)
            )
            probe_parts += [
                ranking[: max(cutoff + 1, min_probes)].astype(np.int32)
                for ranking, cutoff in zip(rankings, cutoffs)
            ]
        return pa.array(probe_parts, pa.list_(pa.int32()))

    return predict_partitions("embedding")


def _search_partitions(
    queries: DataFrame,
    n_queries: Sequence[int],
    rows: DataFrame,
    n_rows: Sequence[int],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows per query, tiling each ``part`` by query block (``lane``) and row block (``shard``)."""

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = df.withColumn(salt_col, pmod(F.hash("vec_id"), block_counts[salt_col]))
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), block_counts[replica_col] - 1))
        )
        return replicated.groupBy("part", "lane", "shard")

    def count_blocks(counts: Sequence[int], block_size: int) -> Column:
        return expr(
            f"array({', '.join(str(max(1, math.ceil(count / block_size))) for count in counts)})[part]"
        )

    block_counts = {
        "lane": count_blocks(n_queries, TILE_QUERIES),
        "shard": count_blocks(n_rows, TILE_ROWS),
    }
    tiles = group_by_tile(queries, "lane", "shard").cogroup(
        group_by_tile(rows, "shard", "lane")
    )
    candidates = tiles.applyInArrow(
        lambda a, b: _top_k_in_tile(a, b, k),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _top_k_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows per query, selecting candidates by matrix product and rescoring them term by term.

    Rounding in the matrix product depends on a row's position in the tile and must not affect tie-breaking.
    """
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    if not len(queries) or not len(rows):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": row_ids[:0], "score": np.zeros(0)}
        )
    query_matrix, row_matrix = (
        _to_matrix(table["embedding"].combine_chunks()) for table in (queries, rows)
    )
    products = query_matrix @ row_matrix.T
    # Select k + 1 candidates because one of them may be the query's own row.
    cutoff_idx = max(0, len(rows) - k - 1)
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max()
    )
    query_idx, row_idx = np.nonzero(
        products
        >= (np.partition(products, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance)[
            :, None
        ]
    )
    not_self = query_ids[query_idx] != row_ids[row_idx]
    query_idx = query_idx[not_self]
    row_idx = row_idx[not_self]
    scores = np.zeros(not_self.sum())
    for query_terms, row_terms in zip(query_matrix.T.copy(), row_matrix.T.copy()):
        scores += query_terms[query_idx] * row_terms[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
