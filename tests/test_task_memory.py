"""Tests that per-task memory stays bounded as input size grows. All texts, prompts and vectors are synthetic."""

from __future__ import annotations

import sys
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ringfence.functions.access import empty_rules
from ringfence.functions.batches import slice_by_bytes
from ringfence.functions.vectors import matrix_to_list_array, to_matrix
from ringfence.models.embedders import HashedWords
from ringfence.models.hosted import HostedChatModel
from ringfence.operators import ann
from ringfence.operators.knn import BROADCAST_SETTING, find_nearest
from ringfence.operators.scoring import BlockScorer, Ranking
from ringfence.operators.tiles import TileShape, map_tiles
from tests.compare import rows

MIB = 2**20


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_collinear_vectors(spark, n_queries, n_chunks, dimension=1):
    embedding = expr(f"array_repeat(double(id), {dimension}) AS embedding")
    queries = spark.range(n_queries).select(
        col("id").alias("query_id"), embedding, empty_rules().alias("rules")
    )
    return queries, spark.range(n_chunks, numPartitions=1).select(
        expr("string(id) AS chunk_id"), embedding
    )


def test_slice_by_bytes_preserves_rows_in_order_and_isolates_oversized_rows():
    texts = ["a" * 40, None, "b" * 500, "", "c" * 40, "d" * 40, "e" * 40]
    batches = list(slice_by_bytes(pa.array(texts), 100))
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert all(batch.nbytes <= 100 or len(batch) == 1 for batch in batches)


def test_hosted_model_deserializes_prompts_in_small_batches(spark):
    def create_client():
        # Warm up Arrow: its first list conversion imports pandas, which would inflate the allocation count.
        pa.array([0])
        baseline_blocks = sys.getallocatedblocks()
        return (
            lambda messages, **_: f"{messages[1]['content']} {sys.getallocatedblocks() - baseline_blocks}"
        )

    messages_expr = "transform(array(repeat('word ', 400), string(id)), text -> struct('user' AS role, text AS content))"
    prompts = spark.range(9000, numPartitions=1).selectExpr(
        "id", f"{messages_expr} AS messages"
    )
    replies = rows(
        HostedChatModel(create_client)
        .complete(prompts, 10, 0.0)
        .select("id", "reply.answer")
    )
    echoed_ids, allocated_blocks = zip(
        *(map(int, answer.split()) for _, answer in replies)
    )
    assert (
        list(echoed_ids) == [prompt_id for prompt_id, _ in replies]
        and len(replies) == 9000
    )
    assert max(allocated_blocks) < 30_000


def test_scoring_limits_block_bytes_for_high_dimensional_vectors(spark):
    def decode(vectors):
        assert vectors.nbytes < 6 * MIB
        return to_matrix(vectors)

    hits = find_nearest(
        *make_collinear_vectors(spark, 2, 4000, dimension=512),
        Ranking(1, decode=decode),
        [],
    )
    assert rows(hits) == [(0, 1, "0", 0.0), (1, 1, "1", 0.0)]


def test_scoring_tied_candidates_uses_bounded_memory():
    hypercube_vertices = (np.arange(2048)[:, None] >> np.arange(11) & 1) * 2.0 - 1
    validity_columns = {
        "valid_from": np.zeros(2048, dtype=int),
        "valid_to": np.full(2048, 9),
    }
    block = pa.table(
        {
            "chunk_id": [f"{n:04}" for n in range(2048)],
            "embedding": matrix_to_list_array(hypercube_vertices),
            **validity_columns,
        }
    )
    queries = pa.table(
        {
            "query_id": range(1024),
            "embedding": matrix_to_list_array(np.zeros((1024, 11))),
            "as_of": [1] * 1024,
        }
    )
    hits, peak_bytes = measure_peak_memory(
        lambda: BlockScorer(queries, [], Ranking(2)).search([block])
    )
    assert hits["chunk_id"].to_pylist() == ["0000", "0001"] * 1024
    assert peak_bytes < 100 * MIB


def test_queries_are_broadcast_only_if_results_also_fit_threshold(
    spark, configure, capsys
):
    configure(BROADCAST_SETTING, MIB)
    for k, expect_tiled in ((1, False), (100, True)):
        find_nearest(*make_collinear_vectors(spark, 200, 200), Ranking(k), []).explain()
        assert ("FlatMapCoGroupsInArrow" in capsys.readouterr().out) == expect_tiled


def test_probe_cell_selection_uses_bounded_memory(spark, monkeypatch):
    centroids = np.arange(1000.0)[:, None]
    cell_counts = pa.array([[{"cell": cell, "n": 1} for cell in range(1000)]]).take(
        [0] * 1000
    )
    batch = matrix_to_list_array(centroids), cell_counts, pa.array([1.0] * 1000)
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: lambda *_: func(*batch))
    probes, peak_bytes = measure_peak_memory(
        lambda: ann._select_probe_cells(spark.sparkContext.broadcast(centroids))
    )
    assert probes.field("cells").to_pylist() == [[cell] for cell in range(1000)]
    assert peak_bytes < 20 * MIB


def test_embedding_long_texts_uses_bounded_memory():
    model = HashedWords().load()
    texts = [f"leave{i % 7} ok " * 1000 for i in range(2100)]
    batch = pa.array(texts)
    vectors, peak_bytes = measure_peak_memory(lambda: model(batch))
    assert np.array_equal(vectors, np.tile(model(pa.array(texts[:7])), (300, 1)))
    assert peak_bytes < 25 * MIB


def test_scoring_limits_block_rows_for_low_dimensional_vectors(spark):
    def decode(vectors):
        assert len(vectors) < 20_000
        return to_matrix(vectors)

    hits = find_nearest(
        *make_collinear_vectors(spark, 2, 50_000), Ranking(1, decode=decode), []
    )
    assert rows(hits) == [(0, 1, "0", 0.0), (1, 1, "1", 0.0)]


def test_queries_per_tile_stay_bounded_with_large_shard_size(spark):
    n_routes = 50 * spark.sparkContext.defaultParallelism
    left, right = (
        spark.range(n * n_routes).selectExpr(
            f"string(id DIV {n}) AS route", "id AS salt"
        )
        for n in (8, 1)
    )

    def count_left_rows(left_rows, _):
        return pa.table({"n_left": [len(left_rows)]})

    row_counts = [
        n_left
        for (n_left,) in rows(
            map_tiles(
                left, right, count_left_rows, "n_left bigint", TileShape(100, 100_000)
            )
        )
    ]
    assert sum(row_counts) == 8 * n_routes
    assert max(row_counts) < 300
