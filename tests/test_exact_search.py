"""Compare the broadcast and tiled strategies of the filtered nearest-neighbour join with brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringfence.functions.access import RULES_TYPE
from ringfence.operators.knn import BROADCAST_SETTING, find_nearest
from ringfence.operators.scoring import BlockScorer, Ranking
from ringfence.operators.tiles import TileShape, map_tiles
from ringfence.plans.inputs import VECTOR_RULE_COLUMNS, Inputs
from tests import brute_force
from tests.compare import rows
from tests.tables import make_clustered_vectors, make_dataframe, write_tables

QUERY_SCHEMA = f"query_id bigint, embedding array<float>, rules {RULES_TYPE}"


@pytest.fixture(params=["broadcast", "tiles"])
def search(request, configure):
    if request.param == "tiles":
        configure(BROADCAST_SETTING, 0)
    tiles = TileShape(lane_rows=30, shard_rows=40)
    return lambda queries, chunks, k=5: find_nearest(
        queries, chunks, Ranking(k), VECTOR_RULE_COLUMNS, tiles=tiles
    )


def test_hits_match_brute_force_exactly(spark, tmp_path, search):
    tables = make_clustered_vectors(seed=2, n_chunks=400, n_queries=150)
    inputs = Inputs(spark, write_tables(tmp_path, **tables))
    hits = search(inputs.vector_queries(), inputs.vectors().repartition(5))
    assert rows(hits) == brute_force.exact_hits(
        brute_force.compute_visible_distances(**tables)
    )


def test_filters_before_top_k_and_breaks_ties_by_ascending_key(spark, search):
    restricted_rows = [(f"secret {i}", "a", "HR", [0.0, 0.0]) for i in range(300)]
    tied_rows = [
        (key, "b", "Finance", [1.0, 1.0]) for key in ("\U0001f600", "\uff5e", "b", "B")
    ]
    queries = make_dataframe(
        spark, [(1, [0.0, 0.0], {"departments": ["Finance"]})], QUERY_SCHEMA
    )
    hits = search(
        queries,
        make_dataframe(spark, restricted_rows + tied_rows, "chunk_vectors"),
        k=3,
    )
    assert rows(hits) == [(1, 1, "B", 2.0), (1, 2, "b", 2.0), (1, 3, "\uff5e", 2.0)]


def test_ambiguous_access_rules_fail_closed(spark, search):
    chunks = make_dataframe(
        spark, [("a", "p", "HR", [0.0]), ("b", None, None, [1.0])], "chunk_vectors"
    )
    ambiguous_rules = [
        None,
        {"departments": None},
        {"departments": []},
        {"departments": [None]},
        {"owner": ["HR"]},
    ]
    rule_sets = [{}, {"departments": ["*"]}, *ambiguous_rules]
    queries = make_dataframe(
        spark,
        [(query_id, [0.0], rules) for query_id, rules in enumerate(rule_sets)],
        QUERY_SCHEMA,
    )
    assert rows(search(queries, chunks), "query_id", "chunk_id") == [(0, "a"), (0, "b")]


def test_skewed_join_key_is_split_into_small_tiles_covering_each_pair_once(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 1000, 'hot', string(id % 400)) AS route", "xxhash64(id) AS salt"
    )

    def count_rows_per_patch(left, right):
        counts = [
            table.group_by("patch").aggregate([([], "count_all")]).sort_by("patch")
            for table in (left, right)
        ]
        return pa.table(
            [table["count_all"] for table in counts], names=["n_left", "n_right"]
        )

    patch_sizes = rows(
        map_tiles(
            skewed_df,
            skewed_df,
            count_rows_per_patch,
            "n_left bigint, n_right bigint",
            TileShape(100, 100),
        )
    )
    assert max(map(max, patch_sizes)) < 150
    assert (
        sum(n_left * n_right for n_left, n_right in patch_sizes) == 1000**2 + 400 * 5**2
    )


def test_join_key_skewed_on_both_sides_is_streamed_with_bounded_replication(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 1000, 'hot', string(id % 400)) AS route", "xxhash64(id) AS salt"
    )

    def count_pairs(left, right, swept=False):
        n_pairs = len(left.join(right, "patch", join_type="inner"))
        return pa.table({"swept": [swept], "n_left": [len(left)], "n_pairs": [n_pairs]})

    def count_streamed_pairs(left, batches):
        return count_pairs(left, pa.Table.from_batches(list(batches)), swept=True)

    schema = "swept boolean, n_left bigint, n_pairs bigint"
    counts = rows(
        map_tiles(
            skewed_df,
            skewed_df,
            lambda left, right: count_pairs(left, right),
            schema,
            TileShape(250, 5),
            count_streamed_pairs,
        )
    )
    n_left, n_pairs = map(sum, zip(*(sizes for swept, *sizes in counts if swept)))
    assert n_pairs == 1000**2 and n_left <= 1000 * max(
        4, spark.sparkContext.defaultParallelism
    )
    assert sum(n_pairs for swept, _, n_pairs in counts if not swept) == 400 * 5**2


def test_streamed_hits_match_brute_force_with_empty_query_buckets(
    spark, tmp_path, capsys
):
    chunks = [
        (f"c{n:02}", f"p{n % 3}", "HR" if n % 4 else None, [float(n % 9)] * 64)
        for n in range(40)
    ]
    queries = [
        (n, ["HR"] if n % 2 else None, ["p1"] if n > 7 else None, [n / 2] * 64)
        for n in range(10)
    ]
    tables = {"chunk_vectors": chunks, "vector_queries": queries}
    inputs = Inputs(spark, write_tables(tmp_path, **tables))
    search_args = (
        inputs.vector_queries(),
        inputs.vectors().repartition(3),
        Ranking(5),
        VECTOR_RULE_COLUMNS,
    )
    hits = find_nearest(*search_args, allow_broadcast=False, tiles=TileShape(1, 10))
    hits.explain()
    assert capsys.readouterr().out.count("CartesianProduct") == 2
    assert rows(hits) == brute_force.exact_hits(
        brute_force.compute_visible_distances(**tables)
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    k=st.integers(1, 7),
    block_rows=st.sampled_from([7, 90, 1000]),
    scale=st.sampled_from([1e-30, 1e-7, 1.0, 1e18, 1e36]),
    offset=st.sampled_from([0.0, 1.0]),
    timed=st.booleans(),
)
def test_block_scorer_is_exact_at_any_magnitude_and_block_size(
    seed, k, block_rows, scale, offset, timed
):
    rng = np.random.default_rng(seed)

    def sample_vector():
        return (offset + scale * rng.integers(-2, 3, size=2)).tolist()

    def sample_allowlist():
        return [None, ["a"], ["a", "b"], []][rng.integers(4)]

    def sample_label():
        return [None, "a", "a", "b"][rng.integers(4)]

    query_rows = [
        {
            "query_id": n,
            "embedding": sample_vector(),
            "x": sample_allowlist(),
            "y": sample_allowlist(),
            "as_of": n % 3,
        }
        for n in range(20)
    ]
    chunk_rows = [
        {
            "chunk_id": str(n),
            "embedding": sample_vector(),
            "x": sample_label(),
            "y": sample_label(),
            "valid_from": n % 2,
            "valid_to": n % 4,
        }
        for n in range(200)
    ]

    def is_visible(query, chunk):
        in_validity_window = (
            not timed or chunk["valid_from"] <= query["as_of"] < chunk["valid_to"]
        )
        return in_validity_window and all(
            query[column] is None or chunk[column] in query[column] for column in "xy"
        )

    visible = {
        query["query_id"]: {
            chunk["chunk_id"]: brute_force.squared_distance(
                query["embedding"], chunk["embedding"]
            )
            for chunk in chunk_rows
            if is_visible(query, chunk)
        }
        for query in query_rows
    }
    queries = pa.Table.from_pylist(query_rows)
    chunks = pa.Table.from_pylist(chunk_rows)
    scorer = BlockScorer(
        queries if timed else queries.drop_columns("as_of"), ["x", "y"], Ranking(k)
    )
    hits = scorer.search(
        chunks.slice(start, block_rows) for start in range(0, len(chunks), block_rows)
    )
    expected = [
        (query_id, distance, key)
        for query_id, _, key, distance in brute_force.exact_hits(visible, k)
    ]
    assert rows(hits) == expected
