"""Tests for approximate nearest neighbour search over learned partitions, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ringfence.llm import jobs, neighbours
from ringfence.llm.partitioning import partition_graph
from tests.compare import rows
from tests.llm.corpus import SCHEMAS, with_conflicting_columns, write_corpus
from tests.tables import make_dataframe

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0] * 15,
    *(
        [invalid_value] + [1.0] * 15
        for invalid_value in (None, np.nan, np.inf, -np.inf)
    ),
]


def brute_force(vectors, k=20):
    matrix = np.array(vectors, np.float32).astype(float)
    for query_id in range(0, len(matrix), 20):
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


@pytest.mark.parametrize("spread", [0.3, 100])
def test_search_reaches_90_percent_recall_with_exact_scores(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[
        rng.integers(30, size=3000)
    ] + spread * rng.normal(size=(3000, 16))
    vectors = (vectors * rng.uniform(0.8, 1.2, (3000, 1))).astype(np.float32)
    embeddings_df = make_dataframe(
        spark,
        list(enumerate([*vectors.tolist(), *INVALID_VECTORS])),
        SCHEMAS["embeddings"],
    )
    index = neighbours.build_index(embeddings_df, sample_rows=1500)
    actual = rows(index.search(embeddings_df.filter("vec_id % 20 = 0")))
    expected = list(brute_force(vectors))

    assert index.sizes.sum() == 3000 and index.n_probes < len(index.sizes) / (
        1 if spread > 1 else 3
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == (vectors[a].astype(float) * vectors[b]).cumsum()[-1]
        for a, _, b, score in actual
    )
    assert len(
        {(a, b) for a, _, b, _ in actual} & {(a, b) for a, _, b, _ in expected}
    ) >= 0.9 * len(expected)


def test_probing_all_partitions_matches_brute_force_with_small_tiles_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 50)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 7)
    vectors = np.random.default_rng(2).normal(size=(600, 16))
    vectors[::3] = vectors[0]
    input_rows = list(enumerate(vectors.tolist()))
    embeddings_df = with_conflicting_columns(
        make_dataframe(
            spark,
            [*input_rows, *input_rows[:50], (None, [9.0] * 16)],
            SCHEMAS["embeddings"],
        )
    )
    result_df = neighbours.build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), n_probes=99
    )
    assert rows(result_df) == list(brute_force(vectors))


def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path):
    vectors = [[1.0] * 16, [-1.0] * 16, [2.0] * 16]
    data_dir = write_corpus(
        tmp_path,
        embeddings=[
            *enumerate(vectors),
            *((20 * i, v) for i, v in enumerate(INVALID_VECTORS, 1)),
        ],
    )
    assert rows(jobs.nearest_neighbours(spark, data_dir)) == [
        (0, 1, 2, 32),
        (0, 2, 1, -16),
    ]


def test_partitions_are_balanced_and_cut_fewer_edges_than_median_splits():
    vectors = np.random.default_rng(3).normal(size=(800, 8))
    nearest_ids = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:9]
    edges = np.column_stack([np.repeat(np.arange(800), 8), nearest_ids.ravel()])
    initial, refined = (
        partition_graph(vectors, edges, 10, passes=passes) for passes in (0, 40)
    )
    assert np.bincount(refined).max() <= 89
    assert (
        np.diff(refined[edges]).astype(bool).sum()
        < 0.9 * np.diff(initial[edges]).astype(bool).sum()
    )
