"""K-means over an embedding column, on full vectors or on subvectors that are clustered in parallel.

A single part yields the cells of an inverted file (IVF) index, and multiple parts yield the
codebooks of a product quantiser (Jégou, Douze and Schmid, 2011). Each iteration scans all rows:
tasks compute partial sums per centre using matrix products, and a small aggregation merges them.
MLlib's KMeans would need one job per part, and cannot use the fraction of reassigned rows as its
convergence criterion.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from ringfence.functions.vectors import (
    ApproximateDistances,
    paired_distances,
    sparse_nonzero,
    to_matrix,
)

# Centres are collected and broadcast, so requesting more values than this (256 MiB) is an error.
MAX_CENTRE_VALUES = 2**25
MAX_PASSES = 100
# Counting reassigned rows doubles the cost of an iteration, and the first iterations rarely converge.
_UNCHECKED_PASSES = 3


@dataclass(frozen=True)
class Clustering:
    """K-means result: vectors are assigned to the nearest of ``centres``, and ``means`` holds each cluster's mean.

    Both have shape (parts, centres, subvector width). Empty clusters are omitted.
    """

    centres: np.ndarray
    means: np.ndarray


def square_root(n_rows: int) -> int:
    return math.isqrt(n_rows - 1) + 1


def fit_kmeans(
    vectors: DataFrame,
    n_centres: int | Callable[[int], int] = square_root,
    *,
    parts: int = 1,
    tolerance: float = 0.045,
    passes: int | None = None,
) -> Clustering:
    """Fit k-means on an ``embedding`` column of valid vectors. ``n_centres`` may be a function of the row count.

    Runs ``passes`` iterations if given. Otherwise, iterates until the fraction of rows closer to
    another cluster's mean than to their own is at most ``tolerance``, and raises ``RuntimeError``
    if that takes more than ``MAX_PASSES``. ``vectors`` should be cheap to rescan.
    """
    vectors = vectors.select("embedding")
    seeds = _init_centres(vectors, n_centres)
    centres = split_parts(seeds, parts)
    result = Clustering(centres, centres)
    for iteration in range(passes or MAX_PASSES) if len(seeds) else ():
        can_stop = passes is None and iteration >= _UNCHECKED_PASSES
        means, non_empty, reassignment_rate = _run_lloyd_iteration(
            vectors, result.means, result.centres if can_stop else None
        )
        if can_stop and reassignment_rate <= tolerance:
            return result
        result = Clustering(result.means[:, non_empty], means[:, non_empty])
    if passes is None and len(seeds):
        raise RuntimeError(f"The clusters did not settle in {MAX_PASSES} passes")
    return result


def with_cells(
    vectors: DataFrame, centres: np.ndarray, means: np.ndarray | None = None
) -> DataFrame:
    """Add each row's nearest centre as ``cell`` and, if ``means`` is given, its ``distance`` to that cell's mean.

    Both columns are null when ``embedding`` is null.
    """
    centres_bc = vectors.sparkSession.sparkContext.broadcast(
        (centres, centres if means is None else means)
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        not_null = embeddings.is_valid().to_numpy(zero_copy_only=False)
        cells = np.zeros(len(not_null), dtype=np.int64)
        distances = np.zeros(len(not_null))
        if not_null.any():
            matrix = to_matrix(embeddings.drop_null())
            cells[not_null] = nearest_centre(matrix, centres_bc.value[0])
            distances[not_null] = paired_distances(
                matrix, np.arange(len(matrix)), centres_bc.value[1], cells[not_null]
            )
        return pa.StructArray.from_arrays(
            [cells, distances], ["cell", "distance"], mask=pa.array(~not_null)
        )

    assignment = arrow_udf(assign_cells, "struct<cell: bigint, distance: double>")(
        "embedding"
    )
    fields = ["cell"] if means is None else ["cell", "distance"]
    new_columns = {name: col("_located")[name] for name in fields}
    return (
        vectors.withColumn("_located", assignment)
        .withColumns(new_columns)
        .drop("_located")
    )


def nearest_centre(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each row's nearest centre. Near ties use exact distances, so identical rows get the same centre."""
    nearest = np.empty(len(matrix), dtype=np.int64)
    for rows, scores, errors in ApproximateDistances(matrix, centres).slices():
        thresholds = (scores.min(axis=1) + 2 * errors).astype(scores.dtype)
        row_idx, centre_idx = sparse_nonzero(scores <= thresholds[:, None])
        ambiguous = np.bincount(row_idx)[row_idx] > 1
        distances = np.zeros(len(row_idx))
        distances[ambiguous] = paired_distances(
            matrix, rows[row_idx[ambiguous]], centres, centre_idx[ambiguous]
        )
        nearest[rows] = centre_idx[np.lexsort((distances, row_idx))][
            np.searchsorted(row_idx, np.arange(len(rows)))
        ]
    return nearest


def split_parts(matrix: np.ndarray, parts: int) -> np.ndarray:
    """Split the columns round-robin into zero-padded parts of equal width, with shape (parts, rows, width)."""
    width = math.ceil(matrix.shape[1] / parts)
    padded = np.pad(matrix, ((0, 0), (0, parts * width - matrix.shape[1])))
    return np.ascontiguousarray(
        padded.reshape(len(matrix), width, parts).transpose(2, 0, 1)
    )


def join_parts(parts: np.ndarray) -> np.ndarray:
    """Reassemble a matrix from the output of ``split_parts``, keeping the padding."""
    return parts.transpose(1, 2, 0).reshape(parts.shape[1], -1)


def _init_centres(
    vectors: DataFrame, n_centres: int | Callable[[int], int]
) -> np.ndarray:
    """Select the distinct vectors with the smallest hashes as initial centres, so runs are reproducible."""
    hashed = vectors.withColumn("draw", xxhash64("embedding"))
    stats = hashed.selectExpr(
        "count(*)", "approx_count_distinct(draw)", "max(size(embedding))"
    )
    n_rows, n_distinct, dimension = stats.first()
    if not n_rows:
        return np.empty((0, 0))
    k = n_centres(n_rows) if callable(n_centres) else n_centres
    if k * dimension > MAX_CENTRE_VALUES:
        raise ValueError(
            f"{k} centres of {dimension} numbers are too many to broadcast: ask for fewer"
        )
    fraction = (2 * k + 64) / n_distinct
    seeds = (
        hashed.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(k)
    )
    return to_matrix(seeds.toArrow()["embedding"])


def _run_lloyd_iteration(
    vectors: DataFrame, centres: np.ndarray, previous_centres: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return cluster means, a non-empty cluster mask and the fraction of rows reassigned since ``previous_centres``."""
    centres_bc = vectors.sparkSession.sparkContext.broadcast(
        (centres, previous_centres)
    )
    parts, n_centres, width = centres.shape
    shape = (parts, n_centres, width + 2)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = centres_bc.value
        totals = np.zeros(shape)
        for batch in filter(len, batches):
            for part, rows in enumerate(
                split_parts(to_matrix(batch["embedding"]), parts)
            ):
                cells = nearest_centre(rows, current[part])
                reassigned = cells != (
                    cells if previous is None else nearest_centre(rows, previous[part])
                )
                for column, values in enumerate(
                    [*rows.T, np.ones(len(rows)), reassigned]
                ):
                    totals[part, :, column] += np.bincount(cells, values, n_centres)
        flat_idx = np.flatnonzero(totals)
        yield pa.record_batch({"place": flat_idx, "value": totals.ravel()[flat_idx]})

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "place bigint, value double"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    centres_bc.destroy()
    totals = np.zeros(shape)
    totals.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    counts = totals[..., width, None]
    reassigned = totals[..., width + 1]
    means = np.where(counts > 0, totals[..., :width] / np.maximum(counts, 1), centres)
    return means, counts.any(axis=(0, 2)), reassigned.sum() / counts.sum()
