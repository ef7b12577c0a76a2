"""The chunk table and the change feed that downstream indexes consume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ringfence.functions.text import apply_renames
from ringfence.operators.changes import diff_snapshots
from ringfence.operators.keys import require_string_columns
from ringfence.settings import ColumnRoles
from ringfence.sources.chunk_csv import (
    filter_malformed,
    read_records,
    filter_well_formed,
)
from ringfence.sources.warehouse import REMOVED, Table

CHANGES = "changes"
QUARANTINE = "quarantine"


class ChunkTable:
    """A versioned table of chunks, stored as ingested without key validation.

    The initial load is version 0. Each later write that changes a key's rows creates a new version. Rows
    and change feed entries are committed atomically, so a retry neither loses nor duplicates changes.
    """

    def __init__(self, table: Table, roles: ColumnRoles = ColumnRoles()):
        self.table = table
        self.roles = roles

    @property
    def version(self) -> int:
        return self.table.properties["version"]

    def read(self) -> DataFrame:
        return self.table.read()

    def changes(self) -> DataFrame:
        """Return the change feed: the table's columns plus ``change_type`` and ``commit_version``."""
        if self.table.exists(CHANGES):
            return self.table.read(CHANGES)
        return (
            self.read()
            .selectExpr("*", "'' AS change_type", "0L AS commit_version")
            .filter("false")
        )

    def quarantine(self) -> DataFrame:
        """Return the records rejected by the most recent load."""
        return self.table.read(QUARANTINE)

    def load_csv(self, folder: str) -> None:
        """Overwrite the table with the well-formed CSV records in ``folder`` and quarantine the malformed ones."""
        records = read_records(self.table.spark, folder, self.roles)
        with self.table.transaction():
            self.replace(filter_well_formed(records).select(self.roles.columns))
            self.table.replace(filter_malformed(records), QUARANTINE)

    def replace(self, chunks: DataFrame) -> None:
        """Overwrite the table with ``chunks``. The first write enables change tracking."""
        require_string_columns(chunks, self.roles.columns)
        with self.table.transaction():
            if self.table.exists():
                self._record(self.read(), self.table.replace(chunks))
            else:
                self.table.replace(chunks)
                self.table.set_properties(version=0, change_tracking=True)

    def merge(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df`` with ``new_df``, writing only the keys that changed.

        ``old_df`` must contain all stored rows for the affected keys.
        """
        with self.table.transaction():
            changes = self._record(old_df, new_df)
            if changes is not None:
                rows = changes.filter("change_type != 'update_preimage'")
                rows = rows.withColumn(REMOVED, col("change_type") == "delete").drop(
                    "change_type", "commit_version"
                )
                self.table.upsert(rows, [self.roles.primary_key])

    def restore(self, snapshot: DataFrame) -> None:
        """Restore an earlier snapshot as a new version."""
        self.merge(self.read(), snapshot.select(self.read().columns))

    def relabel(self, label_mapping: Mapping[str, str | None]) -> None:
        """Rename labels by exact match in a single version.

        Mapping a label to None deletes its chunks, except those with a null key.
        """
        renames = {old: new for old, new in label_mapping.items() if new is not None}
        revoked = [old for old in label_mapping if old not in renames]
        key = self.roles.primary_key
        label_col = self.roles.access_label
        label = col(label_col)
        rows = self.read()
        old_df = rows.join(
            rows.filter(label.isin(list(label_mapping))).select(key).distinct(),
            key,
            "left_semi",
        )
        new_df = old_df.filter(label.isNull() | ~label.isin(revoked)).withColumn(
            label_col, apply_renames(label, renames)
        )
        self.merge(old_df, new_df)

    def _record(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame | None:
        """Append the diff to the change feed as the next version and return it, or None if nothing changed."""
        version = self.version + 1
        diff_df = diff_snapshots(old_df, new_df, self.roles.primary_key).select(
            *self.read().columns, "change_type"
        )
        changes = self.table.append(
            diff_df.withColumn("commit_version", lit(version).cast("bigint")), CHANGES
        )
        if changes.isEmpty():
            return None
        self.table.set_properties(version=version)
        return changes
