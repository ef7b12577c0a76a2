"""Learn a space partitioning from a bounded sample of vectors and its neighbour graph (Dong et al., 2020)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts from a vector's direction which partitions contain its neighbours."""

    weights: np.ndarray

    @property
    def n_parts(self) -> int:
        return self.weights.shape[1]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return _build_router_features(vectors) @ self.weights


def partition_graph(
    vectors: np.ndarray,
    edges: np.ndarray,
    n_parts: int,
    max_imbalance: float = 0.1,
    passes: int = 40,
    seed: int = 0,
) -> np.ndarray:
    """Assign nodes to partitions that cut few ``edges`` and exceed the mean size by at most ``max_imbalance``.

    Partitions are initialised by median splits of ``vectors``. Each pass samples half of the nodes and moves
    them to the partition containing most of their neighbours, highest gain first, while it has capacity.
    """
    nodes = np.arange(len(vectors))
    rng = np.random.default_rng(seed)
    assignments = _partition_by_median(_build_router_features(vectors), n_parts)
    capacity = math.ceil(len(nodes) / n_parts * (1 + max_imbalance))
    symmetric_edges = np.concatenate([edges, edges[:, ::-1]])
    for _ in range(passes):
        neighbour_counts = _count_neighbours_by_partition(
            symmetric_edges, assignments, n_parts
        )
        targets = neighbour_counts.argmax(axis=1)
        gains = neighbour_counts[nodes, targets] - neighbour_counts[nodes, assignments]
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(nodes)) < 0.5))
        candidates = candidates[np.lexsort((-gains[candidates], targets[candidates]))]
        rank_in_target = np.arange(len(candidates)) - targets[candidates].searchsorted(
            targets[candidates]
        )
        remaining_capacity = capacity - np.bincount(assignments, minlength=n_parts)
        accepted = candidates[rank_in_target < remaining_capacity[targets[candidates]]]
        assignments[accepted] = targets[accepted]
    return assignments


def fit_router(
    vectors: np.ndarray,
    edges: np.ndarray,
    assignments: np.ndarray,
    n_parts: int,
    steps: int = 100,
    rate: float = 0.5,
) -> Router:
    """Train a router to predict the partitions of each node and its neighbours, using Adam with cross-entropy loss."""
    features = _build_router_features(vectors)
    targets = _count_neighbours_by_partition(edges, assignments, n_parts).astype(
        np.float32
    )
    targets[np.arange(len(assignments)), assignments] += 1
    targets /= targets.sum(axis=1, keepdims=True)
    weights, moment1, moment2 = np.zeros((3, features.shape[1], n_parts), np.float32)
    for step in range(1, steps + 1):
        logits = features @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            features.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            / len(features)
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights -= (
            rate
            * (1 - step / steps)
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
    return Router(weights)


def _build_router_features(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors and append a constant bias feature."""
    normalised = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
    return np.column_stack([normalised, np.full(len(vectors), 0.1)]).astype(np.float32)


def _partition_by_median(points: np.ndarray, n_parts: int) -> np.ndarray:
    """Assign points to equal-sized partitions by recursively splitting on the first principal component."""
    assignments = np.zeros(len(points), np.int64)
    if n_parts > 1:
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1],
            kind="stable",
        )
        n_low = n_parts // 2
        low, high = np.split(order, [len(points) * n_low // n_parts])
        assignments[low], assignments[high] = _partition_by_median(
            points[low], n_low
        ), n_low + _partition_by_median(points[high], n_parts - n_low)
    return assignments


def _count_neighbours_by_partition(
    edges: np.ndarray, assignments: np.ndarray, n_parts: int
) -> np.ndarray:
    """Count the edges from each node to each partition."""
    return np.bincount(
        edges[:, 0] * n_parts + assignments[edges[:, 1]],
        minlength=len(assignments) * n_parts,
    ).reshape(-1, n_parts)
