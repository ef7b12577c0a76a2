"""Plain Python reference implementations of embedding and brute-force search."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Mapping
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from tests.compare import rows
from tests.tables import md5

# Maps each query to its distance from every chunk that it is allowed to access.
VisibleDistances = Mapping[Hashable, Mapping[str, float]]


def tokens(text: str) -> list[str]:
    runs = groupby(
        text.lower(), lambda character: unicodedata.category(character)[0] in "LN"
    )
    return ["".join(run) for is_token, run in runs if is_token]


def embed(text: str, dimension: int = 64) -> list[float]:
    counts = np.bincount(
        [int(md5(token)[:8], 16) % dimension for token in tokens(text)],
        minlength=dimension,
    )
    return (counts / max(math.sqrt(counts @ counts), 1)).tolist()


def squared_distance(left: list[float], right: list[float]) -> float:
    return float(np.cumsum((np.array(left) - np.array(right)) ** 2)[-1])


def filter_valid_vectors(table: list[tuple]) -> list[tuple]:
    """Return the rows whose last field is a vector of 64 finite numbers."""
    return [
        row
        for row in table
        if len(row[-1] or ()) == 64
        and np.isfinite(np.array(row[-1], dtype=float)).all()
    ]


def compute_visible_distances(
    vector_queries: list[tuple], chunk_vectors: list[tuple]
) -> VisibleDistances:
    def is_allowed(allowlist: list | None, value: str | None) -> bool:
        return allowlist is None or (value is not None and value in allowlist)

    chunks = filter_valid_vectors(chunk_vectors)
    return {
        query_id: {
            chunk_id: squared_distance(query_vector, chunk_vector)
            for chunk_id, path, label, chunk_vector in chunks
            if is_allowed(labels, label) and is_allowed(paths, path)
        }
        for query_id, labels, paths, query_vector in filter_valid_vectors(
            vector_queries
        )
    }


def exact_hits(visible_distances: VisibleDistances, k: int = 5) -> list[tuple]:
    return [
        (query_id, rank, chunk_id, distances[chunk_id])
        for query_id, distances in sorted(visible_distances.items())
        for rank, chunk_id in enumerate(
            sorted(sorted(distances), key=distances.get)[:k], 1
        )
    ]


def validate_hits_and_get_recall(
    hits: DataFrame, visible_distances: VisibleDistances, k: int = 5
) -> Callable[[Collection], float]:
    """Check hit visibility, distances, ranks and counts, and return a function that computes recall for given query IDs."""
    hits_by_query = defaultdict(list)
    for query_id, rank, chunk_id, distance in rows(
        hits, hits.columns[0], "rank", "chunk_id", "distance"
    ):
        assert math.isclose(
            distance, visible_distances[query_id][chunk_id], rel_tol=1e-12, abs_tol=1e-9
        )
        hits_by_query[query_id].append((distance, chunk_id))
        assert rank == len(hits_by_query[query_id])
    in_top_k = {}
    for query_id, distances in visible_distances.items():
        assert hits_by_query[query_id] == sorted(set(hits_by_query[query_id]))
        assert len(hits_by_query[query_id]) == min(k, len(distances))
        kth_distance = max(sorted(distances.values())[:k], default=0)
        in_top_k[query_id] = [
            distances[chunk_id] <= kth_distance + 1e-9
            for _, chunk_id in hits_by_query[query_id]
        ]
    return lambda query_ids: np.mean(
        [is_match for query_id in query_ids for is_match in in_top_k[query_id]]
    )
