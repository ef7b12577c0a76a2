"""Evaluate access rules within a search task to determine which chunks in a block are visible to each query."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringfence.operators.tiles import MatchGroups


class AllowedValues:
    """Per-query allowlists for one column, dictionary-encoded as (query index, value code) pairs."""

    def __init__(self, allowlists: pa.ListArray):
        encoded = allowlists.flatten().dictionary_encode()
        self.is_set = allowlists.is_valid().to_numpy(zero_copy_only=False)
        self.queries = pc.list_parent_indices(allowlists).to_numpy()
        self.codes = encoded.indices.to_numpy()
        self._values = encoded.dictionary
        self._pairs = np.append(
            np.sort(self._pair(self.queries, self.codes)), np.iinfo(np.int64).max
        )

    def encode(self, column: pa.ChunkedArray) -> np.ndarray:
        """Dictionary-encode a chunk column. Nulls and values absent from every allowlist get an unused code."""
        return pc.index_in(column, self._values).fill_null(len(self._values)).to_numpy()

    def allows(self, query_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Check codes against the allowlists element-wise, or as a matrix if ``query_indices`` is a column vector."""
        lookup_codes, inverse = (
            np.unique(codes, return_inverse=True)
            if query_indices.ndim == 2
            else (codes, slice(None))
        )
        pair_keys = self._pair(query_indices, lookup_codes)
        in_allowlist = self._pairs[np.searchsorted(self._pairs, pair_keys)] == pair_keys
        return (in_allowlist | ~self.is_set[query_indices])[..., inverse]

    def _pair(self, query_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return query_indices.astype(np.int64) * (len(self._values) + 1) + codes


class QueryRules:
    """Access rules for a table of queries: a nullable allowlist for each of ``columns``, and an optional ``as_of``.

    A query's first non-null allowlist is its primary filter, stored in ``leads``, and selects its candidate chunks.
    ``needs_check`` flags queries with additional conditions, and ``unrestricted`` lists those with no allowlist.
    """

    def __init__(self, queries: pa.Table, columns: Iterable[str]):
        self.as_of = (
            queries["as_of"].to_numpy() if "as_of" in queries.column_names else None
        )
        self.allowed = {
            name: AllowedValues(queries[name].combine_chunks()) for name in columns
        }
        self.leads = {}
        n_allowlists = np.zeros(len(queries), dtype=int)
        for name, allowed in self.allowed.items():
            is_primary = n_allowlists[allowed.queries] == 0
            self.leads[name] = (allowed.queries[is_primary], allowed.codes[is_primary])
            n_allowlists += allowed.is_set
        self.unrestricted = np.flatnonzero(n_allowlists == 0)
        self.needs_check = (n_allowlists > 1) | (self.as_of is not None)


class BlockVisibility:
    """Evaluates query access ``rules`` against one block of chunks."""

    def __init__(self, rules: QueryRules, block: pa.Table):
        self._rules = rules
        self._codes = {
            name: allowed.encode(block[name]) for name, allowed in rules.allowed.items()
        }
        self._validity = [
            block[name].to_numpy()
            for name in ("valid_from", "valid_to")
            if rules.as_of is not None
        ]

    @property
    def traits(self) -> list[np.ndarray]:
        """Integer columns that determine visibility. Rows equal in all of them are visible to the same queries."""
        return [*self._codes.values(), *self._validity]

    def matches(self) -> Iterator[MatchGroups]:
        """For each column, yield groups that match queries to rows on the values of their primary filter."""
        for name, (query_indices, query_codes) in self._rules.leads.items():
            groups = MatchGroups.of(query_codes, self._codes[name])
            yield MatchGroups(query_indices[groups.left], groups.right, groups.runs)

    def visible(self, query_indices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Check all conditions element-wise, or as a matrix if ``query_indices`` is a column vector."""
        mask = np.ones(
            np.broadcast_shapes(query_indices.shape, row_indices.shape), dtype=bool
        )
        for name, allowed in self._rules.allowed.items():
            if allowed.is_set[query_indices].any():
                mask &= allowed.allows(query_indices, self._codes[name][row_indices])
        if self._validity:
            (valid_from, valid_to), as_of = (
                self._validity,
                self._rules.as_of[query_indices],
            )
            mask &= (valid_from[row_indices] <= as_of) & (as_of < valid_to[row_indices])
        return mask
