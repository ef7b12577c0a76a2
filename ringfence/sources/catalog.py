"""Spark catalog helpers for views, external tables and bucketed Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringfence.sources.filesystem import Folder


class BucketSpec(NamedTuple):
    """A Parquet layout with ``n`` buckets on ``key``, each sorted by ``order``.

    Spark keeps bucketing metadata only in the catalog, so the folder is registered as an external table for planning.
    """

    n: int
    key: str
    order: Sequence[str]

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n, self.key)

    def write(self, partitioned_df: DataFrame, folder: str) -> None:
        writer = (
            partitioned_df.write.format("parquet")
            .bucketBy(self.n, self.key)
            .sortBy(*self.order)
        )
        with _temporary_table_name(partitioned_df.sparkSession) as name:
            writer.saveAsTable(
                name, path=_qualified_path(partitioned_df.sparkSession, folder)
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        table_ddl = f"({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({self.key}) INTO {self.n} BUCKETS"
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} {table_ddl} LOCATION {_qualified_path(spark, folder)!r}"
            )
            return spark.table(name)


def define_view(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folders: Sequence[str],
    key: Sequence[str] | None,
    order_col: str,
    tombstone_col: str,
) -> None:
    """Atomically create or replace the view ``name`` over Parquet ``folders``, excluding tombstones.

    For each ``key``, only rows with the highest ``order_col`` are visible. A table of that name is never replaced.
    """
    columns = ", ".join(f"`{field.name}`" for field in schema)
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    scans = [
        f"SELECT {columns}, {order_col}, {tombstone_col} FROM parquet.`{unquote(folder)}`"
        for folder in folders
    ]
    query = " UNION ALL ".join(
        [f"SELECT {typed_nulls}, 0L AS {order_col}, true AS {tombstone_col}", *scans]
    )
    if key:
        latest = f"SELECT {', '.join(key)}, max({order_col}) AS latest FROM ({query}) WHERE {order_col} > 0 GROUP BY ALL"
        joined = f"({query}) LEFT JOIN ({latest}) USING ({', '.join(key)})"
        query = f"SELECT * FROM {joined} WHERE ({order_col} < latest) IS NOT TRUE"
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM ({query}) WHERE {tombstone_col} IS NOT TRUE"
    )


def publish(
    df: DataFrame, name: str, folder: str, file_format: str = "parquet"
) -> None:
    """Create or replace the external table ``name`` with the contents of ``df``.

    Files are first written to a new location under ``folder``, so ``df`` may derive from the table
    itself, and a failed write leaves the old data in place. The table switches to the new location
    atomically unless its schema or format changes. No data is deleted.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table, and replacing it would delete its data"
        )
    location = _qualified_path(spark, f"{folder}/{uuid.uuid4().hex}")
    signature = f"{file_format} {df.schema.simpleString()}"
    df.write.format(file_format).save(location)
    if exists and spark.catalog.getTable(name).description == signature:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {location!r}", {"name": name}
        )
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        spark.catalog.createTable(name, location, file_format, df.schema, signature)


def _qualified_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against its warehouse directory."""
    return unquote(Folder(spark, folder).uri)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"spark_catalog.default.ringfence_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
