"""Primary key validation for the chunk table: select indexable rows and report why others are rejected.

A distinct row is *valid* if its key and text are non-null and no other distinct row has the same key.
All rows with a conflicting key are rejected, because keeping one would change who can access the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, first, struct

from ringfence.functions.text import digest
from ringfence.operators.joins import skew_aware_join
from ringfence.session import materialize


def require_string_columns(df: DataFrame, columns: Sequence[str]) -> None:
    types = dict(df.dtypes)
    invalid_cols = {
        name: types.get(name, "missing")
        for name in columns
        if types.get(name) != "string"
    }
    if invalid_cols:
        raise ValueError(f"These columns must be strings: {invalid_cols}")


def find_duplicate_keys(chunks: DataFrame) -> DataFrame:
    """Find and materialize the non-null keys that occur in multiple rows, reading only the key column."""
    return materialize(
        chunks.groupBy("chunk_id")
        .count()
        .filter("chunk_id IS NOT NULL AND count > 1")
        .drop("count")
    )


def sound_chunks(
    chunks: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row per valid chunk, with its ``text_digest`` added.

    As long as ``duplicate_keys`` is small, rows with unique keys are not shuffled. A duplicate key has no
    conflict if its minimum and maximum rows are equal. Both are partially aggregated before the shuffle,
    so even a key with a billion rows shuffles only one row per task.
    """
    other_cols = [
        name for name in chunks.columns if name not in ("chunk_id", "chunked_text")
    ]
    keyed = chunks.filter("chunk_id IS NOT NULL").withColumn(
        "text_digest", digest("chunked_text")
    )
    duplicate_keys = (
        find_duplicate_keys(chunks) if duplicate_keys is None else duplicate_keys
    )
    deduplicated = (
        skew_aware_join(keyed, duplicate_keys, "chunk_id", "left_semi")
        .select(
            "chunk_id", "chunked_text", struct("text_digest", *other_cols).alias("row")
        )
        .groupBy("chunk_id")
        .agg(
            F.min("row").alias("row"),
            F.max("row").alias("greatest"),
            first("chunked_text").alias("chunked_text"),
        )
        .filter("row = greatest AND row.text_digest IS NOT NULL")
        .select("chunk_id", "chunked_text", "row.*")
    )
    return skew_aware_join(
        keyed.filter("chunked_text IS NOT NULL"),
        duplicate_keys,
        "chunk_id",
        "left_anti",
    ).unionByName(deduplicated)


def get_rejected_chunks(
    chunks: DataFrame, duplicate_keys: DataFrame, valid_chunks: DataFrame
) -> DataFrame:
    """Return the invalid rows of ``chunks``, each with a rejection ``reason``."""
    conflicting_keys = duplicate_keys.join(valid_chunks, "chunk_id", "left_anti")
    duplicate_rows = skew_aware_join(
        chunks.filter("chunked_text IS NOT NULL"),
        duplicate_keys,
        "chunk_id",
        "left_semi",
    )
    incomplete_rows = chunks.filter("chunk_id IS NULL OR chunked_text IS NULL")
    return incomplete_rows.union(
        skew_aware_join(duplicate_rows, conflicting_keys, "chunk_id", "left_semi")
    ).withColumn(
        "reason",
        expr("""CASE WHEN chunk_id IS NULL THEN 'null_key'
                    WHEN chunked_text IS NULL THEN 'null_text'
                    ELSE 'disputed_key' END"""),
    )


def find_key_violations(chunks: DataFrame) -> DataFrame:
    """Return one row per key that is null, conflicting, duplicated, missing its text or not the MD5 of its text."""
    row_counts = (
        chunks.select(
            "chunk_id",
            "path",
            "departments",
            digest("chunked_text").alias("text_digest"),
            expr("chunk_id <=> md5(chunked_text) AS fits"),
        )
        .groupBy("chunk_id", "path", "departments", "text_digest", "fits")
        .count()
    )
    return (
        row_counts.groupBy("chunk_id")
        .agg(
            F.sum("count").alias("n_rows"),
            expr("count(DISTINCT struct(departments)) AS n_labels"),
            expr("count(DISTINCT struct(path)) AS n_paths"),
            expr("count(DISTINCT struct(text_digest)) AS n_texts"),
            expr("bool_and(text_digest IS NULL) AS textless"),
            bool_and("fits").alias("fits"),
        )
        .selectExpr(
            "chunk_id",
            """CASE WHEN chunk_id IS NULL THEN 'null_key'
                    WHEN n_labels > 1 THEN 'label_conflict'
                    WHEN n_paths > 1 OR n_texts > 1 THEN 'row_conflict'
                    WHEN textless THEN 'null_text'
                    WHEN n_rows > 1 THEN 'repeated'
                    WHEN NOT fits THEN 'hash_mismatch' END AS problem""",
            "n_rows",
            "n_labels",
            "n_paths",
            "n_texts",
        )
        .filter("problem IS NOT NULL")
        .withColumn(
            "blocks_indexing", ~col("problem").isin("repeated", "hash_mismatch")
        )
    )
