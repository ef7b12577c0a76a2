"""Helpers for deriving narrow intermediate tables from a corpus and joining their results back to it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Document join key that tolerates null or duplicate ids. Only rows with the same id and text share a key.
KEY = ["key_id", "key_hash"]


def key_columns() -> list[Column]:
    """Build the ``KEY`` columns from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("key_id"),
        xxhash64("doc_id", "text").alias("key_hash"),
    ]


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left join ``results``, which must be unique by ``KEY``.

    Uses a shuffle hash join with ``results`` as the build side to avoid sorting the texts.
    """
    return docs.select(*key_columns(), struct("*").alias("doc")).join(
        results.hint("shuffle_hash"), KEY, "left"
    )


def unpack_doc(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``doc`` struct into columns. ``results`` replace columns of the same name or are appended."""
    fields = {
        name.lower(): col("doc")[name].alias(name)
        for name in packed.schema["doc"].dataType.names
    }
    return packed.select(
        *(
            fields | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def exclude_docs(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``KEY`` is not in ``excluded_keys``."""
    return unpack_doc(
        join_doc_results(
            docs, excluded_keys.select(KEY).distinct().withColumn("found", lit(True))
        ).filter("found IS NULL")
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch. Spark limits batch size in both rows and bytes."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(batch) for batch in batches if len(batch))

    return df.mapInArrow(apply, schema)
