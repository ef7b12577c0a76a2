"""Compare ANN search and clustering with brute force, using synthetic vectors with duplicates and invalid rows."""

from __future__ import annotations

import math
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ringfence.functions.access import rules_from_lists
from ringfence.functions.vectors import matrix_to_list_array
from ringfence.operators import ann, kmeans
from ringfence.operators.codes import ProductQuantizer
from ringfence.operators.evaluation import compute_recall_curve
from ringfence.operators.kmeans import split_parts, with_cells
from ringfence.operators.knn import BROADCAST_SETTING
from ringfence.operators.near_copies import find_cross_label_near_duplicates
from ringfence.operators.scoring import Ranking
from ringfence.operators.tiles import TileShape
from ringfence.plans import audits, search
from ringfence.plans.inputs import VECTOR_RULE_COLUMNS, Inputs
from ringfence.session import materialize
from ringfence.stores.code_index import QuantizedIndex
from ringfence.stores.vector_index import CELL_SIZES, VectorIndex
from tests.brute_force import (
    validate_hits_and_get_recall,
    squared_distance,
    exact_hits,
    filter_valid_vectors,
    compute_visible_distances,
)
from tests.compare import rows
from tests.tables import at, make_clustered_vectors, make_dataframe, write_tables

TABLES = make_clustered_vectors(seed=3, n_chunks=2000, n_queries=150)
CHUNKS = filter_valid_vectors(TABLES["chunk_vectors"])
QUERIES = filter_valid_vectors(TABLES["vector_queries"])
UNFILTERED_QUERY_IDS = [
    query_id
    for query_id, labels, paths, _ in QUERIES
    if labels is None and paths is None
]
CENTRES = np.array([vector for *_, vector in CHUNKS[:16]])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("vectors"), **TABLES)


@pytest.fixture(scope="module")
def visible():
    return compute_visible_distances(**TABLES)


def pairwise_squared_distances(vectors, centroids):
    return ((np.array(vectors)[:, None] - centroids) ** 2).sum(axis=2)


def assert_converged(vectors, assignments):
    """Assert that at least 95% of vectors are assigned to their nearest centroid.

    Return each vector's squared distance to its assigned centroid.
    """
    cluster_ids, assignments = np.unique(assignments, return_inverse=True)
    assert 0 <= cluster_ids[0] and cluster_ids[-1] < math.ceil(
        math.sqrt(len(vectors))
    ) <= 2 * len(cluster_ids)
    assert len(set(zip(map(tuple, vectors), assignments))) == len(
        set(map(tuple, vectors))
    )
    distances = pairwise_squared_distances(
        vectors,
        np.array(
            [
                np.array(vectors)[assignments == n].mean(axis=0)
                for n in range(len(cluster_ids))
            ]
        ),
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    return distances[np.arange(len(vectors)), assignments]


@pytest.mark.parametrize("job", [search.ann_knn_join, search.compressed_knn_join])
def test_ann_join_has_high_recall_and_respects_access_rules(
    spark, data_dir, visible, job
):
    recall = validate_hits_and_get_recall(job(spark, data_dir), visible)
    assert recall(visible) >= 0.9
    assert recall(UNFILTERED_QUERY_IDS) >= 0.9


def test_min_probe_depth_reduces_recall_but_not_hit_count_in_both_strategies(
    spark, data_dir, visible, configure
):
    inputs = Inputs(spark, data_dir)
    centroids = np.random.default_rng(0).normal(size=(16, 64)) / 100
    chunks = materialize(with_cells(inputs.vectors(), centroids))

    def measure_recall():
        search_args = (
            Ranking(20),
            VECTOR_RULE_COLUMNS,
            ann.IvfCells(centroids, ann.count_chunks_per_cell(chunks), probe_depth=0),
        )
        hits = ann.find_approximate_nearest(
            inputs.vector_queries(), chunks, *search_args, tiles=TileShape(700, 700)
        )
        return validate_hits_and_get_recall(hits, visible, k=20)(UNFILTERED_QUERY_IDS)

    broadcast_recall = measure_recall()
    configure(BROADCAST_SETTING, 0)
    assert 0.2 < broadcast_recall < 0.9
    assert measure_recall() == pytest.approx(broadcast_recall, abs=0.02)


def test_probing_is_independent_of_query_batch_with_hundreds_of_labels(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(300 * 12, 64)).astype(np.float32).tolist()
    )
    chunk_rows = [
        (str(i), None, f"team {i % 300}", vector) for i, vector in enumerate(vectors)
    ]
    query_rows = [(i, [f"team {i}"], None, vectors[i - 1]) for i in range(300)]
    chunks = materialize(
        with_cells(make_dataframe(spark, chunk_rows, "chunk_vectors"), CENTRES)
    )
    rules = rules_from_lists(departments="allowed_departments")
    queries = make_dataframe(spark, query_rows, "vector_queries").withColumn(
        "rules", rules
    )

    def find_hits(query_batch):
        cells = ann.IvfCells(CENTRES, ann.count_chunks_per_cell(chunks), probe_depth=0)
        hits = ann.find_approximate_nearest(
            query_batch, chunks, Ranking(1), VECTOR_RULE_COLUMNS, cells
        )
        return rows(hits, "query_id", "chunk_id")

    cell_by_chunk = pairwise_squared_distances(vectors, CENTRES).argmin(axis=1)
    visible = compute_visible_distances(query_rows, chunk_rows)
    nearest_cell_hits = [
        (
            query_id,
            min(
                (
                    pairwise_squared_distances([vector], CENTRES)[
                        0, cell_by_chunk[int(key)]
                    ],
                    d,
                    key,
                )
                for key, d in visible[query_id].items()
            )[-1],
        )
        for query_id, _, _, vector in query_rows
    ]
    assert find_hits(queries) == nearest_cell_hits
    assert find_hits(queries.filter("query_id = 299")) == nearest_cell_hits[-1:]


def test_search_pushes_down_cell_filter_and_scans_smaller_fraction_of_larger_index(
    spark, data_dir, warehouse, capsys
):
    inputs = Inputs(spark, data_dir)
    scan_fractions = []
    for n_chunks in (200, 2000):
        index = VectorIndex.from_vectors(
            warehouse.table(f"n{n_chunks}"),
            inputs.vectors().limit(n_chunks),
            64,
            None,
            2,
        )
        index.search_vectors(
            inputs.vector_queries().filter(f"query_id = {UNFILTERED_QUERY_IDS[0]}"),
            5,
            True,
        ).explain("formatted")
        (cells,) = re.findall(
            r"PushedFilters: .*In\(cell, \[([\d,]+)\]", capsys.readouterr().out
        )
        scan_fractions.append(
            index.chunks().filter(f"cell IN ({cells})").count() / n_chunks
        )
    assert 1 > scan_fractions[0] > scan_fractions[1]


def test_kmeans_raises_on_too_many_clusters_or_non_convergence(
    spark, data_dir, monkeypatch
):
    vectors = Inputs(spark, data_dir).vectors()
    with pytest.raises(ValueError, match="too many"):
        kmeans.fit_kmeans(vectors, 10**6)
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans.fit_kmeans(vectors)


def test_applies_change_feed_without_retraining_centroids(spark, tmp_path, warehouse):
    deleted = CHUNKS[:300]
    updated = CHUNKS[300:700]
    unchanged = CHUNKS[700:]
    changes = [(None, None, key, None, "delete", 2) for key, *_ in deleted]
    changes += [
        ("doc/0", "text", key, "Finance", "update_postimage", 2) for key, *_ in updated
    ]
    changes += [
        ("old", "text", key, "HR", "insert", 1)
        for key in ["never indexed", *(row[0] for row in CHUNKS[:700])]
    ]
    change_feed = [(i, *change, at(0), at(0)) for i, change in enumerate(changes)]
    data_dir = write_tables(tmp_path / "data", **TABLES, chunk_changes=change_feed)
    index = VectorIndex.from_vectors(
        warehouse.table(search.VECTOR_INDEX), Inputs(spark, data_dir).vectors(), 64
    )
    centroids = index.centres()

    expected_chunks = [
        (key, "doc/0", "Finance", vector) for key, *_, vector in updated
    ] + unchanged
    visible = compute_visible_distances(QUERIES, expected_chunks)
    assert (
        validate_hits_and_get_recall(
            search.sync_ann_index(spark, data_dir, warehouse.root), visible
        )(visible)
        >= 0.9
    )
    index.apply_changes(make_dataframe(spark, change_feed[500:], "chunk_changes"))
    assert rows(
        index.chunks(), "chunk_id", "path", "departments", "embedding"
    ) == sorted(expected_chunks)
    assert np.array_equal(index.centres(), centroids)
    sizes = ann.count_chunks_per_cell(index.cells().sizes, col("n_chunks")).filter(
        "n_chunks != 0"
    )
    assert rows(sizes) == rows(ann.count_chunks_per_cell(index.chunks()))


def test_stored_pq_codes_are_compact_and_reproducible(spark, data_dir, warehouse):
    QuantizedIndex.create(
        warehouse.table("codes"), Inputs(spark, data_dir).table("chunk_vectors"), 64
    )
    index = QuantizedIndex(warehouse.table("codes"))
    codes = rows(
        index.with_codes(index.table.read().selectExpr("code AS stored", "embedding")),
        "stored",
        "code",
    )
    assert len(codes) == len(CHUNKS)
    assert all(
        len(stored) == 16 and stored == recomputed for stored, recomputed in codes
    )


@pytest.mark.parametrize("n_cells", [256, 300])
def test_quantizer_encodes_nearest_cell_and_nearest_codeword_per_subvector(n_cells):
    centroids = np.arange(n_cells)[:, None] * np.full(3, 100.0)
    quantizer = ProductQuantizer(
        centroids, split_parts(np.array([[0.0, 0, 0], [1, 2, 3]]), 2)
    )
    vectors = centroids[[0, -1]] + [[1, 0, 3], [0, 2, 0]]
    codes = quantizer.encode(matrix_to_list_array(vectors + 0.1)).field("code")
    assert np.array_equal(quantizer.decode(pa.chunked_array([codes])), vectors)


def test_cell_training_converges_and_persists_cell_sizes(spark, data_dir, warehouse):
    keys, labels, cells, distances = zip(
        *rows(search.train_index_cells(spark, data_dir, warehouse.root))
    )
    assert list(zip(keys, labels)) == [
        (key, label) for key, _, label, _ in sorted(CHUNKS)
    ]
    vectors = [vector for *_, vector in sorted(CHUNKS)]
    assert distances == pytest.approx(assert_converged(vectors, cells), abs=1e-9)
    assert (
        sum(distances)
        < 0.75
        * pairwise_squared_distances(
            vectors, np.mean(vectors, axis=0, keepdims=True)
        ).sum()
    )
    sizes = rows(warehouse.table(search.VECTOR_INDEX).read(CELL_SIZES))
    assert all(
        list(zip(labels, cells)).count((label, cell)) == size
        for label, cell, size in sizes
    )


def test_topics_converge_and_gap_is_mean_nearest_distance(spark, data_dir, visible):
    query_ids, topics, min_distances, topic_gaps = zip(
        *rows(search.question_topics(spark, data_dir))
    )
    assert list(query_ids) == list(visible)
    assert_converged([vector for *_, vector in QUERIES], topics)
    assert list(min_distances) == [
        min(distances.values(), default=None) for distances in visible.values()
    ]
    for topic, gap in set(zip(topics, topic_gaps)):
        topic_distances = [
            distance
            for query_topic, distance in zip(topics, min_distances)
            if query_topic == topic and distance is not None
        ]
        assert gap == (
            pytest.approx(np.mean(topic_distances)) if topic_distances else None
        )


def test_recall_curve_matches_brute_force_cell_probing(spark, data_dir, visible):
    cell_by_chunk = dict(
        zip(
            (row[0] for row in CHUNKS),
            pairwise_squared_distances([row[-1] for row in CHUNKS], CENTRES).argmin(
                axis=1
            ),
        )
    )
    ground_truth = {(query_id, key) for query_id, _, key, _ in exact_hits(visible)}
    n_pairs = sum(map(len, visible.values()))

    def compute_expected_row(n_probes):
        scanned = {}
        for query_id, *_, vector in QUERIES:
            candidate_cells = {cell_by_chunk[key] for key in visible[query_id]}
            probed_cells = sorted(
                candidate_cells,
                key=pairwise_squared_distances([vector], CENTRES)[0].__getitem__,
            )[:n_probes]
            scanned[query_id] = {
                key: distance
                for key, distance in visible[query_id].items()
                if cell_by_chunk[key] in probed_cells
            }
        true_positives = ground_truth & {
            (query_id, key) for query_id, _, key, _ in exact_hits(scanned)
        }
        return (
            n_probes,
            len(ground_truth),
            n_pairs,
            len(true_positives) / len(ground_truth),
            sum(map(len, scanned.values())) / n_pairs,
        )

    inputs = Inputs(spark, data_dir)
    chunks = materialize(with_cells(inputs.vectors(), CENTRES))
    curve = compute_recall_curve(
        inputs.vector_queries(), chunks, CENTRES, 5, [1, 2, 16], VECTOR_RULE_COLUMNS
    )
    assert rows(curve) == [
        pytest.approx(compute_expected_row(n_probes)) for n_probes in (1, 2, 16)
    ]


def test_recall_curve_of_trained_cells_increases_to_one(spark, data_dir):
    recalls, scan_fractions = zip(
        *(row[3:] for row in rows(search.ann_recall_curve(spark, data_dir)))
    )
    assert sorted(recalls) == list(recalls) and recalls[3] >= 0.9 and recalls[4] == 1
    assert (
        sorted(scan_fractions) == list(scan_fractions)
        and scan_fractions[0] <= 0.5
        and scan_fractions[4] == 1
    )


def test_near_duplicates_have_no_false_positives_and_full_recall_at_default_reach(
    spark, tmp_path
):
    tables = make_clustered_vectors(seed=4, n_chunks=300, n_queries=0)
    tables["chunk_vectors"].append(("another zero", None, "only here", [0.0] * 64))
    chunks = sorted(
        row for row in filter_valid_vectors(tables["chunk_vectors"]) if any(row[-1])
    )
    pairs = (
        (a[0], b[0], a[2], b[2], squared_distance(a[3], b[3]))
        for a, b in combinations(chunks, 2)
        if a[2] != b[2]
    )
    expected_pairs = [pair for pair in pairs if pair[-1] <= 0.05]

    actual_pairs = rows(
        audits.near_copies_across_labels(
            spark, write_tables(tmp_path, **tables), reach=0.5
        )
    )
    assert (
        {pair for pair in expected_pairs if pair[-1] == 0}
        < set(actual_pairs)
        <= set(expected_pairs)
    )
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.9 * len(expected_pairs)
    assert (
        rows(
            find_cross_label_near_duplicates(
                make_dataframe(spark, chunks, "chunk_vectors"),
                0.05,
                tiles=TileShape(8, 8),
            )
        )
        == expected_pairs
    )
