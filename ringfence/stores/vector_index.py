"""A persistent index of labelled vectors that supports exact and approximate (IVF) search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ringfence.functions.vectors import matrix_to_list_array, is_valid_vector, to_matrix
from ringfence.operators.ann import (
    PROBE_DEPTH,
    IvfCells,
    find_approximate_nearest,
    count_chunks_per_cell,
    train_cell_centres,
)
from ringfence.operators.changes import get_latest_changes
from ringfence.operators.joins import prune_scan, filter_by_batch_keys
from ringfence.operators.kmeans import with_cells
from ringfence.operators.knn import find_nearest
from ringfence.operators.scoring import Ranking
from ringfence.session import materialize, scratch_scope, task_count
from ringfence.settings import CHUNK_COLUMNS
from ringfence.sources.catalog import BucketSpec
from ringfence.sources.warehouse import REMOVED, Table

CENTRES = "centres"
CELL_SIZES = "cell_sizes"
ENTRY_COLUMNS = ("chunk_id", "path", "departments")

# Columns of the existing row that are needed to apply a change.
_STATE_COLUMNS = (
    "departments",
    "cell",
    "text_digest",
    "last_version",
    "last_change",
    REMOVED,
)


class VectorIndex:
    """An index of precomputed vectors, keyed by ``chunk_id``, with ``path`` and ``departments``.

    Each row records its last applied change, and deletes leave a tombstone, so a late or
    replayed change never restores a deleted chunk or a stale label.
    """

    distance_decimals: int | None = None
    # SQL predicate that is true when a change can reuse the stored vector.
    _KEEPS_VECTOR = "stored IS NOT NULL"

    def __init__(self, table: Table):
        if not table.exists():
            raise LookupError(f"There is no index called {table.name!r}")
        self.table = table

    @classmethod
    def from_vectors(
        cls,
        table: Table,
        vectors: DataFrame,
        dimension: int,
        centres: np.ndarray | None = None,
        probe_depth: float = PROBE_DEPTH,
    ) -> VectorIndex:
        """Build an IVF index of the valid ``vectors``, training the cell centres unless ``centres`` is given.

        An existing index keeps its rows, which are only reassigned to ``centres`` if given.
        """
        if not table.exists():
            valid_vectors = vectors.select(*ENTRY_COLUMNS, "embedding").filter(
                is_valid_vector("embedding", dimension)
            )
            with table.transaction():
                store_in_cells(
                    table,
                    repartition_by_bucket(with_initial_version(valid_vectors)),
                    centres,
                )
                table.set_properties(
                    dimension=dimension, synced_version=0, probe_depth=probe_depth
                )
        elif centres is not None:
            store_in_cells(
                table, repartition_by_bucket(table.read(with_removed=True)), centres
            )
        return cls(table)

    @property
    def synced_version(self) -> int:
        return self.table.properties["synced_version"]

    @property
    def rule_columns(self) -> Sequence[str]:
        return ENTRY_COLUMNS

    @property
    def source_columns(self) -> Sequence[str]:
        return CHUNK_COLUMNS

    def chunks(self) -> DataFrame:
        return self.table.read()

    def centres(self) -> np.ndarray:
        if not self.table.exists(CENTRES):
            raise ValueError(
                f"Index {self.table.name!r} has no cells: search it exactly, or call add_cells first"
            )
        return read_matrix(self.table, CENTRES)

    def cells(self) -> IvfCells:
        return IvfCells(
            self.centres(),
            self.table.read(CELL_SIZES),
            self.table.properties.get("probe_depth", PROBE_DEPTH),
        )

    def set_probe_depth(self, probe_depth: float) -> None:
        """Set the cost/recall trade-off for subsequent approximate searches. See ``ann.IvfCells``."""
        self.table.set_properties(probe_depth=probe_depth)

    def add_cells(self) -> None:
        """Build IVF cells for approximate search if the index has none, without re-embedding."""
        with self.table.transaction():
            if not self.table.exists(CENTRES):
                store_in_cells(
                    self.table,
                    repartition_by_bucket(self.table.read(with_removed=True)),
                )

    def search_vectors(
        self,
        queries: DataFrame,
        k: int,
        approximate: bool = False,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the top-k hits for ``queries``. See ``knn.find_nearest`` for the input and output schemas."""
        ranking = Ranking(k, self.distance_decimals, tuple(passthrough_columns))
        with self.table.transaction():
            if approximate:
                return find_approximate_nearest(
                    queries, self.chunks(), ranking, self.rule_columns, self.cells()
                )
            return find_nearest(queries, self.chunks(), ranking, self.rule_columns)

    def apply_changes(self, feed: DataFrame) -> None:
        """Apply any subset of a change feed in one commit, and record the highest version seen."""
        require_same_source(self.table, None)
        version = feed.agg(F.max("commit_version")).first()[0]
        if version is not None:
            self._apply(get_latest_changes(feed, self.source_columns), version)

    def _apply(self, changes: DataFrame, version: int) -> None:
        """Upsert changes newer than the stored rows. The key lookup skips vectors; a pruned scan fetches reusable ones."""
        with scratch_scope(self.table.spark), self.table.transaction():
            rows = self.table.read(with_removed=True)
            state_struct = struct(
                *(name for name in _STATE_COLUMNS if name in rows.columns)
            ).alias("stored")
            stored_state = filter_by_batch_keys(rows, changes, "chunk_id").select(
                "chunk_id", state_struct
            )
            newer_changes = changes.join(stored_state, "chunk_id", "left").filter(
                "stored.last_change IS NULL OR (last_version, last_change) > (stored.last_version, stored.last_change)"
            )
            newer_changes = materialize(newer_changes)
            reusable_rows = newer_changes.filter(self._KEEPS_VECTOR).select(
                "chunk_id", "stored.*"
            )
            vectors = filter_by_batch_keys(
                prune_scan(rows, reusable_rows, _sort_order(rows)[0]),
                reusable_rows,
                "chunk_id",
            )
            updates = newer_changes.join(
                vectors.selectExpr("chunk_id", "embedding AS kept"), "chunk_id", "left"
            )
            self._upsert(
                self._with_embeddings(updates),
                newer_changes.select("stored.*").filter(f"NOT {REMOVED}"),
            )
            self.table.set_properties(synced_version=max(self.synced_version, version))

    def _with_embeddings(self, changes: DataFrame) -> DataFrame:
        """Reuse the ``kept`` vector as ``embedding``. Unknown keys are dropped, as there is no model to embed them."""
        return changes.filter("kept IS NOT NULL").withColumnRenamed("kept", "embedding")

    def _upsert(self, rows: DataFrame, replaced_rows: DataFrame) -> None:
        """Upsert ``rows`` and, for an IVF index, append the cell size deltas relative to ``replaced_rows``."""
        rows = rows.withColumnRenamed("removed", REMOVED)
        columns = [*self.chunks().columns, REMOVED]
        if not self.table.exists(CENTRES):
            self.table.upsert(rows.select(columns), ["chunk_id"])
            return
        centres = self.centres()
        if not len(centres):
            centres = np.zeros((1, self.table.properties["dimension"]))
            store_matrix(self.table, CENTRES, centres)
        upserted = self.table.upsert(
            with_cells(rows, centres).select(columns), ["chunk_id"]
        )
        self.table.append(
            count_chunks_per_cell(upserted.filter(f"NOT {REMOVED}")).union(
                count_chunks_per_cell(replaced_rows, -1)
            ),
            CELL_SIZES,
        )


def require_same_source(index: Table, chunk_table: str | None) -> None:
    """Raise if an existing index syncs from another source: mixing their versions could skip an access revocation."""
    current_source = index.properties.get("chunk_table")
    if index.exists() and current_source != chunk_table:
        raise ValueError(
            f"Index {index.name!r} follows {current_source or 'an outside change feed'}"
        )


def with_initial_version(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "0L AS last_version", "bigint(NULL) AS last_change")


def repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Repartition rows into the bucket layout that ``store_rows`` expects."""
    return _build_bucket_spec(rows).deal(rows)


def store_rows(table: Table, bucketed_rows: DataFrame) -> DataFrame:
    """Overwrite an index's rows. Bucketing avoids a shuffle on key lookups, and sorting lets scans skip cells or labels."""
    return table.replace(bucketed_rows, buckets=_build_bucket_spec(bucketed_rows))


def store_in_cells(
    table: Table, bucketed_rows: DataFrame, centres: np.ndarray | None = None
) -> None:
    """Assign rows to IVF cells, then overwrite the index's rows, cell centres and row counts per label and cell."""
    with scratch_scope(table.spark), table.transaction():
        if centres is None:
            bucketed_rows = materialize(bucketed_rows)
            centres = train_cell_centres(bucketed_rows.filter("embedding IS NOT NULL"))
        store_rows(table, with_cells(bucketed_rows, centres))
        table.replace(count_chunks_per_cell(table.read()), CELL_SIZES)
        store_matrix(table, CENTRES, centres)


def store_matrix(table: Table, section: str, matrix: np.ndarray) -> None:
    """Persist a bounded-size matrix, such as cell centres, as one numbered row per vector."""
    rows = pa.table(
        {"number": np.arange(len(matrix)), "vector": matrix_to_list_array(matrix)}
    )
    table.replace(
        table.spark.createDataFrame(rows, "number bigint, vector array<double>"),
        section,
    )


def read_matrix(table: Table, section: str) -> np.ndarray:
    return to_matrix(table.read(section).toArrow().sort_by("number")["vector"])


def _sort_order(rows: DataFrame) -> list[str]:
    return [
        name for name in ("cell", "departments", "chunk_id") if name in rows.columns
    ]


def _build_bucket_spec(rows: DataFrame) -> BucketSpec:
    return BucketSpec(task_count(rows.sparkSession), "chunk_id", _sort_order(rows))
