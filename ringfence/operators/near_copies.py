"""Embedding-based detection of near-duplicate chunks that have different labels."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    struct,
    xxhash64,
)

from ringfence.functions.vectors import (
    ApproximateDistances,
    paired_distances,
    sparse_nonzero,
    to_matrix,
    vector_key,
)
from ringfence.operators.joins import skew_aware_join
from ringfence.operators.kmeans import fit_kmeans, nearest_centre
from ringfence.operators.tiles import MatchGroups, TileShape, map_tiles
from ringfence.session import materialize


def find_cross_label_near_duplicates(
    vectors: DataFrame,
    max_distance: float,
    margin_factor: float = 1.0,
    tiles: TileShape = TileShape(),
) -> DataFrame:
    """Return pairs of valid ``vectors`` with different labels and a squared distance of at most ``max_distance``.

    Chunks with the same vector and label are deduplicated into one point. Points are clustered, and
    each probes its own cell and any cell with a nearby boundary. A ``margin_factor`` of 1 guarantees
    full recall. A smaller value misses only pairs that cross a boundary roughly along its normal,
    which is rare in high dimensions. Identical vectors are always found.
    """
    point_key = vector_key("embedding", "departments").alias("point")
    keyed_chunks = vectors.select("chunk_id", "departments", "embedding", point_key)
    points = materialize(keyed_chunks.drop("chunk_id").dropDuplicates(["point"]))
    centres = fit_kmeans(points, passes=2).means[0]
    cells = _find_cells_within_margin(
        points, centres, margin_factor * math.sqrt(max_distance) / 2
    ).cast("array<string>")
    assigned_points = materialize(
        points.withColumns({"cells": cells, "salt": xxhash64("point")})
    )
    members = assigned_points.withColumn("route", col("cells")[0]).drop("cells")
    probes = _drop_same_label_probes(
        assigned_points.withColumn("route", explode("cells")).drop("cells"), members
    )

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return _find_close_pairs(left, right, max_distance)

    pairs = (
        map_tiles(
            probes,
            members,
            compare_tile,
            "one string, other string, distance double",
            tiles,
        )
        .selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other", "distance"
        )
        .distinct()
    )
    for side in ("one", "other"):
        chunks = keyed_chunks.select(
            col("point").alias(side),
            struct("chunk_id", "departments").alias(f"{side}_chunk"),
        )
        pairs = skew_aware_join(chunks, pairs, side)
    ordered = pairs.selectExpr(
        "least(one_chunk, other_chunk) AS a",
        "greatest(one_chunk, other_chunk) AS b",
        "*",
    )
    return ordered.selectExpr(
        "a.chunk_id AS chunk_a",
        "b.chunk_id AS chunk_b",
        "a.departments AS departments_a",
        "b.departments AS departments_b",
        "distance",
    )


def _drop_same_label_probes(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Drop probes of cells that contain only the probe's own label, such as large groups of its near-duplicates."""
    single_label_cells = (
        members.groupBy(col("route").alias("cell"))
        .agg(
            expr("min(struct(departments)) AS least"),
            expr("max(struct(departments)) AS greatest"),
        )
        .filter("least = greatest")
        .selectExpr("cell", "least.departments AS only_label")
    )
    # Safe to broadcast: there is at most one row per centre, and the number of centres is bounded.
    return probes.join(
        broadcast(single_label_cells),
        expr("route = cell AND departments <=> only_label"),
        "left_anti",
    )


def _find_cells_within_margin(
    points: DataFrame, centres: np.ndarray, margin: float
) -> Column:
    """Return each point's own cell, followed by every cell whose boundary with it is within ``margin`` of the point."""
    centres_bc = points.sparkSession.sparkContext.broadcast(centres)

    def select_cells(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings)
        centres = centres_bc.value
        nearest_cells = nearest_centre(matrix, centres)
        rows = [np.arange(len(matrix))]
        cells = [nearest_cells]
        centre_slices = ApproximateDistances(centres, centres).slices(nearest_cells)
        for (row_batch, scores, errors), (_, centre_distances, _) in zip(
            ApproximateDistances(matrix, centres).slices(), centre_slices
        ):
            scores -= (scores.min(axis=1) + 2 * errors)[:, None]
            within_margin = scores <= 2 * margin * np.sqrt(np.abs(centre_distances))
            np.put_along_axis(
                within_margin, nearest_cells[row_batch, None], False, axis=1
            )
            row_idx, cell_idx = sparse_nonzero(within_margin)
            rows.append(row_batch[row_idx])
            cells.append(cell_idx)
        rows = np.concatenate(rows)
        cells = np.concatenate(cells)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, cells[np.argsort(rows, kind="stable")])

    return arrow_udf(select_cells, "array<bigint>")("embedding")


def _find_close_pairs(left: pa.Table, right: pa.Table, max_distance: float) -> pa.Table:
    def encode_column(column: str) -> list[np.ndarray]:
        combined = pa.chunked_array(
            left[column].chunks + right[column].chunks
        ).combine_chunks()
        return np.split(
            combined.dictionary_encode(null_encoding="encode").indices.to_numpy(),
            [len(left)],
        )

    left_vectors = to_matrix(left["embedding"])
    right_vectors = to_matrix(right["embedding"])
    approx = ApproximateDistances(left_vectors, right_vectors)
    candidates = []
    left_labels, right_labels = encode_column("departments")
    for probes, members in MatchGroups.of(*encode_column("patch")).groups():
        for probe_batch, scores, errors in approx.slices(probes, members):
            probe_idx, member_idx = sparse_nonzero(
                scores <= (max_distance + errors).astype(scores.dtype)[:, None]
            )
            left_idx = probe_batch[probe_idx]
            right_idx = members[member_idx]
            labels_differ = left_labels[left_idx] != right_labels[right_idx]
            candidates.append((left_idx[labels_differ], right_idx[labels_differ]))
    left_idx, right_idx = map(np.concatenate, zip(*candidates))
    distances = paired_distances(left_vectors, left_idx, right_vectors, right_idx)
    left_keys = left["point"].take(left_idx)
    right_keys = right["point"].take(right_idx)
    pairs = pa.table({"one": left_keys, "other": right_keys, "distance": distances})
    return pairs.filter(distances <= max_distance)
