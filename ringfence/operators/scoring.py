"""Executor-side step of the nearest-neighbour join: score blocks of chunks against a set of queries.

Single-precision matrix products select each query's nearest visible chunks as candidates, with a
margin that covers their rounding error. Exact distances are computed only for those candidates, so
results do not depend on how rows are split into blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from ringfence.functions.vectors import (
    ApproximateDistances,
    pairwise_distances,
    paired_distances,
    row_slices,
    sparse_nonzero,
    to_matrix,
)
from ringfence.operators.sight import QueryRules, BlockVisibility

# The scores for this many chunks fit in the CPU cache.
_ROWS_PER_PRODUCT = 1024
# Computing exact distances takes about 100 bytes per candidate.
_CANDIDATES_PER_BATCH = 2**18
# Up to this many pairs are cheaper to score individually than with a matrix product.
_SMALL_PAIR_COUNT = 128

# Query row indices, chunk row indices, and a lower bound on each pair's distance.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ranking:
    """Configuration for scoring chunks and selecting each query's hits.

    ``decimals`` sets the precision at which distances tie, ``carry`` lists the chunk columns to pass
    through to the hits, and ``decode`` converts the chunks' ``embedding`` column to a matrix. If
    ``centres`` is set, a query with a ``radius`` skips every ``cell`` whose centre is outside it.
    """

    k: int
    decimals: int | None = None
    carry: tuple[str, ...] = ()
    decode: Callable[[pa.ChunkedArray], np.ndarray] = to_matrix
    centres: Broadcast | None = None


class BlockScorer:
    """Finds the nearest visible chunks for a table of queries over a single sequence of chunk blocks.

    The queries have ``query_id``, ``embedding``, and their rules for ``columns`` in the format ``QueryRules`` expects.
    """

    def __init__(self, queries: pa.Table, columns: Iterable[str], ranking: Ranking):
        self._ranking = ranking
        self._tie_width = 0 if ranking.decimals is None else 2 * 10.0**-ranking.decimals
        self._ids = queries["query_id"]
        self._vectors = to_matrix(queries["embedding"])
        self._rules = QueryRules(queries, columns)
        self._radii = (
            None
            if ranking.centres is None
            else queries["radius"].fill_null(np.inf).to_numpy()
        )
        # Upper bounds on each query's k smallest distances so far, and the distance cutoff for new hits.
        self._best_bounds = np.full((len(queries), ranking.k), np.inf)
        self._cutoffs = np.full(len(queries), np.inf)

    def search(self, blocks: Iterable[pa.Table]) -> pa.Table | None:
        """Return at most ``k`` rows per query: ``query_id``, ``distance``, ``chunk_id`` and the passthrough columns."""
        hit_tables = []
        max_buffered_rows = 2 * self._ranking.k * len(self._ids)
        for block in blocks:
            for hits in self._hits_in(block.sort_by("chunk_id")):
                hit_tables.append(hits)
                if sum(map(len, hit_tables)) > max_buffered_rows:
                    hit_tables = [self._best(hit_tables)]
        if not hit_tables:
            return None
        top_hits = hit_tables[0] if len(hit_tables) == 1 else self._best(hit_tables)
        return top_hits.set_column(0, "query_id", self._ids.take(top_hits["query"]))

    def _best(self, hit_tables: list[pa.Table]) -> pa.Table:
        hits = pa.concat_tables(hit_tables).combine_chunks()
        hits = hits.sort_by(
            [(name, "ascending") for name in ("query", "distance", "chunk_id")]
        )
        return hits.filter(_first_k_mask(hits["query"].to_numpy(), self._ranking.k))

    def _hits_in(self, block: pa.Table) -> Iterator[pa.Table]:
        vectors = self._ranking.decode(block["embedding"])
        empty_candidates = (np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))
        buffer, n_buffered = [empty_candidates], 0
        for candidates in self._candidates(block, vectors):
            buffer.append(candidates)
            n_buffered += len(candidates[0])
            if n_buffered > _CANDIDATES_PER_BATCH:
                yield self._measure(block, vectors, buffer)
                buffer, n_buffered = [empty_candidates], 0
        yield self._measure(block, vectors, buffer)

    def _measure(
        self, block: pa.Table, vectors: np.ndarray, candidates: list[Candidates]
    ) -> pa.Table:
        """Compute exact distances for the candidates still within the cutoff, and keep the top ``k`` per query."""
        queries, rows, lower_bounds = map(np.concatenate, zip(*candidates))
        within_cutoff = lower_bounds <= self._cutoffs[queries]
        queries = queries[within_cutoff]
        rows = rows[within_cutoff]
        distances = paired_distances(self._vectors, queries, vectors, rows)
        if self._ranking.decimals is not None:
            distances = np.round(distances, self._ranking.decimals)
        order = np.lexsort((rows, distances, queries))
        order = order[_first_k_mask(queries[order], self._ranking.k)]
        hits = block.select(["chunk_id", *self._ranking.carry]).take(rows[order])
        return hits.add_column(0, "query", [queries[order]]).add_column(
            1, "distance", [distances[order]]
        )

    def _candidates(self, block: pa.Table, vectors: np.ndarray) -> Iterator[Candidates]:
        visibility = BlockVisibility(self._rules, block)
        approx = ApproximateDistances(self._vectors, vectors)
        vector_duplicates = _DuplicateGroups(vectors, self._ranking.k)
        same_access_duplicates = _DuplicateGroups(
            np.column_stack([vector_duplicates.groups, *visibility.traits]),
            self._ranking.k,
        )
        cells = None if self._radii is None else block["cell"].to_numpy()

        def iter_group_candidates(
            queries: np.ndarray, rows: np.ndarray
        ) -> Iterator[Candidates]:
            needs_check = self._rules.needs_check[queries]
            yield from self._shortlist(
                approx,
                queries[needs_check],
                same_access_duplicates.thinned(rows),
                visibility,
            )
            for probe_queries, probed_rows in self._probes(
                queries[~needs_check], vector_duplicates.thinned(rows), cells
            ):
                yield from self._shortlist(approx, probe_queries, probed_rows)

        yield from iter_group_candidates(
            self._rules.unrestricted, np.arange(len(block))
        )
        for matches in visibility.matches():
            small_matches, large_matches = matches.split(_SMALL_PAIR_COUNT)
            for group in large_matches.groups():
                yield from iter_group_candidates(*group)
            queries, rows = small_matches.pairs()
            allowed = visibility.visible(queries, rows)
            if cells is not None:
                centre_distances = paired_distances(
                    self._vectors, queries, self._ranking.centres.value, cells[rows]
                )
                allowed &= centre_distances <= self._radii[queries]
            yield queries[allowed], rows[allowed], np.zeros(allowed.sum())

    def _probes(
        self, queries: np.ndarray, rows: np.ndarray, cells: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield exact queries with all rows, then each cell's rows with the queries whose radius covers its centre."""
        is_exact = (
            np.ones(len(queries), dtype=bool)
            if cells is None
            else np.isinf(self._radii[queries])
        )
        yield queries[is_exact], rows
        if is_exact.all():
            return
        rows = rows[np.argsort(cells[rows], kind="stable")]
        cell_ids, offsets = np.unique(cells[rows], return_index=True)
        centres = self._ranking.centres.value[cell_ids]
        members = np.split(rows, offsets[1:])
        for batch in row_slices(queries[~is_exact], len(centres)):
            for in_radius, cell_rows in zip(
                pairwise_distances(centres, self._vectors[batch]) <= self._radii[batch],
                members,
            ):
                yield batch[in_radius], cell_rows

    def _shortlist(
        self,
        approx: ApproximateDistances,
        queries: np.ndarray,
        rows: np.ndarray,
        visibility: BlockVisibility | None = None,
    ) -> Iterator[Candidates]:
        """Yield the pairs within their query's cutoff, tightening the cutoff with each slice of ``rows``."""
        k = self._ranking.k
        for start in range(0, len(rows) if len(queries) else 0, _ROWS_PER_PRODUCT):
            row_batch = rows[start : start + _ROWS_PER_PRODUCT]
            for query_batch, scores, errors in approx.slices(queries, row_batch):
                if visibility:
                    np.putmask(
                        scores,
                        ~visibility.visible(query_batch[:, None], row_batch),
                        np.inf,
                    )
                within_cutoff = self._beats_cutoff(query_batch, scores, errors)
                too_many_candidates = np.count_nonzero(within_cutoff) > 4 * k * len(
                    query_batch
                )
                if too_many_candidates:
                    self._lower_cutoffs(
                        query_batch, _stripe_minima(scores, 8 * k) + errors[:, None]
                    )
                    within_cutoff = self._beats_cutoff(query_batch, scores, errors)
                query_idx, row_idx = sparse_nonzero(within_cutoff)
                pair_scores = scores[query_idx, row_idx]
                if not too_many_candidates:
                    minima = np.full((len(query_batch), k), np.inf)
                    np.minimum.at(
                        minima.reshape(-1),
                        query_idx * k + np.arange(len(pair_scores)) % k,
                        pair_scores.astype(float),
                    )
                    self._lower_cutoffs(query_batch, minima + errors[:, None])
                yield query_batch[query_idx], row_batch[row_idx], pair_scores - errors[
                    query_idx
                ]

    def _beats_cutoff(
        self, queries: np.ndarray, scores: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        thresholds = np.minimum(
            self._cutoffs[queries] + errors, np.finfo(scores.dtype).max
        )
        return scores <= thresholds.astype(scores.dtype)[:, None]

    def _lower_cutoffs(self, queries: np.ndarray, upper_bounds: np.ndarray) -> None:
        """Tighten each query's cutoff using ``upper_bounds`` on its distances to chunks it has not already counted."""
        k = self._ranking.k
        top_k = np.partition(
            np.hstack([self._best_bounds[queries], upper_bounds]), k - 1, axis=1
        )[:, :k]
        self._best_bounds[queries], self._cutoffs[queries] = (
            top_k,
            top_k[:, -1] + self._tie_width,
        )


class _DuplicateGroups:
    """Groups of identical rows in a block's matrix. Only the ``k`` rows with the smallest keys in each can be hits."""

    def __init__(self, matrix: np.ndarray, k: int):
        buffer = pa.py_buffer(np.ascontiguousarray(matrix))
        rows = pa.Array.from_buffers(
            pa.binary(matrix[0].nbytes), len(matrix), [None, buffer]
        )
        self.groups = rows.dictionary_encode().indices.to_numpy()
        self._crowded = np.bincount(self.groups)[self.groups] > k
        self._k = k

    def thinned(self, rows: np.ndarray) -> np.ndarray:
        """Keep only the first ``k`` rows of each duplicate group. ``rows`` must be in ascending order."""
        if not self._crowded[rows].any():
            return rows
        rows = rows[np.argsort(self.groups[rows], kind="stable")]
        return rows[_first_k_mask(self.groups[rows], self._k)]


def _stripe_minima(scores: np.ndarray, n_stripes: int) -> np.ndarray:
    """Reduce a wide matrix to the minima of interleaved column stripes, retaining most of a row's smallest scores."""
    n_rows, width = scores.shape
    if width < 4 * n_stripes:
        return scores
    aligned_width = width - width % n_stripes
    return np.hstack(
        [
            scores[:, :aligned_width].reshape(n_rows, -1, n_stripes).min(axis=1),
            scores[:, aligned_width:],
        ]
    )


def _first_k_mask(sorted_groups: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``k`` positions of each run of equal values."""
    mask = np.ones(len(sorted_groups), dtype=bool)
    mask[k:] = sorted_groups[k:] != sorted_groups[:-k]
    return mask
