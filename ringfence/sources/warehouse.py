"""Named Parquet tables with atomic commits.

Plain Parquet has no atomic overwrite or MERGE, and a partially applied access label update would
leak data. Every write therefore goes to a new folder, and a numbered JSON commit file, written last,
lists the folders that make up the table. A job that fails before committing leaves the table unchanged.

A table has sections that are committed together: the main ``rows`` and auxiliary data such as a change
feed or a quarantine. A single writer per table is assumed. This module never deletes data files.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from ringfence.session import scratch_path
from ringfence.sources import catalog
from ringfence.sources.filesystem import Folder

ROWS = "rows"
REMOVED = "_removed"
_COMMIT = "_commit"
MAX_INCREMENTS = 32


class Warehouse:
    """A folder of named tables. Without a ``root``, it uses scratch space that lasts until Spark exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark)).rstrip("/")

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name`` or ``catalog.schema.name``, which need not exist yet."""
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", name):
            raise ValueError(f"Not a table name: {name!r}")
        return Table(self.spark, name, f"{self.root}/tables/{name}")

    def files(self, name: str) -> str:
        """Return a folder path for non-table files, such as exports and models."""
        return f"{self.root}/files/{name}"


class Table:
    """A named table. Each write is committed separately unless it runs inside ``transaction``."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, path)
        self._published = (
            0,
            json.dumps({"number": 0, "sections": {}, "properties": {}}),
        )
        self._thread = threading.local()
        self._bucketed: dict[str, DataFrame] = {}

    def exists(self, section: str = ROWS) -> bool:
        return section in self._state()["sections"]

    @property
    def properties(self) -> dict[str, Any]:
        return dict(self._state()["properties"])

    def read(self, section: str = ROWS, *, with_removed: bool = False) -> DataFrame:
        """Return a snapshot of the section that later commits do not affect.

        ``with_removed`` includes tombstones for deleted keys, flagged in the ``REMOVED`` column.
        """
        metadata = self._state()["sections"].get(section)
        if metadata is None:
            raise LookupError(
                f"Table {self.name!r} has no {section!r} in {self.folder.path}"
            )
        rows = self._merged(metadata)
        if with_removed:
            return rows.withColumn(REMOVED, expr(f"{REMOVED} IS TRUE")).drop(_COMMIT)
        return rows.filter(f"{REMOVED} IS NOT TRUE").drop(REMOVED, _COMMIT)

    def live_folders(self) -> list[str]:
        """Return the data folders in use. A retention policy may delete the others once their readers finish."""
        sections = self._state()["sections"].values()
        return [
            self.folder.child(name)
            for metadata in sections
            for name in [metadata["base"], *metadata["increments"]]
        ]

    def expose(self) -> None:
        """Register a catalog view of the current rows under the table's name. Every later commit refreshes it."""
        metadata = self._state()["sections"][ROWS]
        non_empty = [
            name
            for name in (metadata["base"], *metadata["increments"])
            if self.folder.count(f"{name}/part-*")
        ]
        schema = StructType.fromJson(metadata["schema"])
        folders = [f"{self.folder.uri}/{name}" for name in non_empty]
        catalog.define_view(
            self.spark, self.name, schema, folders, metadata["key"], _COMMIT, REMOVED
        )
        self.set_properties(in_catalog=True)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or none if it raises.

        Reads inside the block see a consistent snapshot of the table plus the block's own writes.
        """
        if self._draft is not None:
            yield
            return
        self._thread.draft = self._state()
        initial_json = json.dumps(self._draft)
        try:
            yield
            if json.dumps(self._draft) != initial_json:
                self._draft["number"] += 1
                number = self._draft["number"]
                commit_json = json.dumps(self._draft)
                self.folder.publish_text(_commit_file(number), commit_json)
                self._published = (number, commit_json)
                if self._draft["properties"].get("in_catalog"):
                    self.expose()
        finally:
            self._thread.draft = None

    def set_properties(self, **properties: Any) -> None:
        with self.transaction():
            self._draft["properties"].update(properties)

    def replace(
        self,
        rows: DataFrame,
        section: str = ROWS,
        buckets: catalog.BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite the section with ``rows`` and return them as stored.

        If ``buckets`` uses the same key as later upserts, these rows can be read without shuffling them.
        """
        with self.transaction():
            self.drop(section)
            return self._add(rows, section, None, buckets)

    def append(self, rows: DataFrame, section: str = ROWS) -> DataFrame:
        """Append ``rows`` and return them as stored."""
        return self._add(rows, section, None)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], section: str = ROWS
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same non-null ``key``.

        A row whose optional ``REMOVED`` column is true is a tombstone that deletes its key. Only the
        given rows are written, so the cost scales with the size of the change rather than the table.
        """
        return self._add(rows, section, list(key))

    def drop(self, section: str) -> None:
        """Drop a section from the table without deleting its files."""
        with self.transaction():
            self._draft["sections"].pop(section, None)

    @property
    def _draft(self) -> dict[str, Any] | None:
        """The uncommitted state of this thread's open transaction, which other threads must not see."""
        return getattr(self._thread, "draft", None)

    def _state(self) -> dict[str, Any]:
        if self._draft is not None:
            return self._draft
        # Commit numbers are contiguous, so exponential search finds the latest without a directory listing.
        number, step = self._published[0], 1
        while step:
            found = self.folder.count(_commit_file(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if number != self._published[0]:
            self._published = (number, self.folder.read_text(_commit_file(number)))
        return json.loads(self._published[1])

    def _add(
        self,
        rows: DataFrame,
        section: str,
        key: list[str] | None,
        buckets: catalog.BucketSpec | None = None,
    ) -> DataFrame:
        with self.transaction():
            sections = self._draft["sections"]
            schema = StructType(
                [field for field in rows.schema if field.name != REMOVED]
            )
            if section not in sections:
                name = self._write(rows, buckets)
                metadata = {
                    "schema": schema.jsonValue(),
                    "key": key,
                    "buckets": buckets,
                }
                sections[section] = {
                    **metadata,
                    "base": name,
                    "increments": [],
                    "writes": 0,
                }
            else:
                metadata = sections[section]
                self._check_fit(metadata, schema, key)
                metadata["key"] = metadata["key"] or key
                metadata["writes"] += 1
                name = self._write(
                    rows.withColumn(_COMMIT, lit(metadata["writes"]).cast("bigint"))
                )
                metadata["increments"].append(name)
                if len(metadata["increments"]) > MAX_INCREMENTS:
                    self._compact(metadata)
            return self.spark.read.schema(rows.schema).parquet(self.folder.child(name))

    def _check_fit(
        self, metadata: dict[str, Any], schema: StructType, key: list[str] | None
    ) -> None:
        stored_schema = StructType.fromJson(metadata["schema"])
        if {field.simpleString() for field in stored_schema} != {
            field.simpleString() for field in schema
        }:
            raise ValueError(
                f"Table {self.name!r} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )
        if key and metadata["key"] not in (None, key):
            raise ValueError(
                f"Table {self.name!r} is keyed by {metadata['key']}, not {key}"
            )

    def _compact(self, metadata: dict[str, Any]) -> None:
        """Compact the newest folders into one, including an older folder only once they total a quarter of its size."""
        names = [metadata["base"], *metadata["increments"]]
        sizes = list(map(self.folder.size, names))
        start = len(names) - 2
        while start and sizes[start - 1] <= 4 * sum(sizes[start:]):
            start -= 1
        if start:
            compacted_df = self._increments({**metadata, "increments": names[start:]})
            metadata["increments"] = [
                *names[1:start],
                self._write(compacted_df.hint("rebalance")),
            ]
        else:
            rows = self._merged(metadata)
            buckets = _get_bucket_spec(metadata)
            metadata.update(
                base=self._write(buckets.deal(rows) if buckets else rows, buckets),
                increments=[],
            )

    def _merged(self, metadata: dict[str, Any]) -> DataFrame:
        base = self._scan(metadata, [metadata["base"]])
        if not metadata["increments"]:
            return base
        if metadata["key"]:
            upserted_keys = self._scan(metadata, metadata["increments"]).select(
                metadata["key"]
            )
            base = base.join(upserted_keys, metadata["key"], "left_anti").select(
                *map(_quote_identifier, base.columns)
            )
        return base.unionByName(self._increments(metadata))

    def _increments(self, metadata: dict[str, Any]) -> DataFrame:
        rows = self._scan(metadata, metadata["increments"])
        if not metadata["key"] or len(metadata["increments"]) == 1:
            return rows
        latest_commits = rows.groupBy(metadata["key"]).agg(
            F.max(_COMMIT).alias(_COMMIT)
        )
        return rows.join(latest_commits, [*metadata["key"], _COMMIT], "left_semi")

    def _scan(self, metadata: dict[str, Any], names: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(metadata["schema"])
            .add(REMOVED, "boolean")
            .add(_COMMIT, "long")
        )
        if names == [metadata["base"]] and _get_bucket_spec(metadata):
            if names[0] not in self._bucketed:
                self._bucketed[names[0]] = _get_bucket_spec(metadata).read(
                    self.spark, self.folder.child(names[0]), schema
                )
            return self._bucketed[names[0]]
        return self.spark.read.schema(schema).parquet(*map(self.folder.child, names))

    def _write(self, rows: DataFrame, buckets: catalog.BucketSpec | None = None) -> str:
        name = f"data/{uuid.uuid4().hex}"
        defaults = {REMOVED: "false", _COMMIT: "0L"}
        rows = rows.withColumns(
            {
                col: expr(value)
                for col, value in defaults.items()
                if col not in rows.columns
            }
        )
        if buckets:
            buckets.write(rows, self.folder.child(name))
        else:
            rows.write.parquet(self.folder.child(name))
        return name


def _get_bucket_spec(metadata: dict[str, Any]) -> catalog.BucketSpec | None:
    return catalog.BucketSpec(*metadata["buckets"]) if metadata.get("buckets") else None


def _commit_file(number: int) -> str:
    return f"commits/{number:012d}.json"


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
