"""Join and aggregation helpers that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from ringfence.session import task_count

BROADCAST_BYTES = 32 * 2**20
_KEYS_PER_TASK = 2**20


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``facts`` (many rows per key) to ``dimension`` (few rows per key) so that Spark can split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle and no later step relies on their partitioning. An aggregate on the same key, before
    or after the join, would prevent that. Adding the key's hash to the join condition gives the join
    its own shuffles. A side that is small enough is still broadcast.

    ``where`` is an additional join condition. The result keeps the join key columns of ``facts``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {name: f"_their_{name}" for name in keys}
    key_conditions = [
        f"`{left_key}` = `{right_key}`" for left_key, right_key in key_aliases.items()
    ]
    hashes = [
        f"xxhash64(`{'`, `'.join(names)}`)"
        for names in (key_aliases, key_aliases.values())
    ]
    condition = expr(" AND ".join([*key_conditions, " = ".join(hashes)]))
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined.drop(*key_aliases.values())


def broadcast_if_small(
    stored_df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``stored_df`` if its size, serialized as JSON, is at most ``max_bytes``."""
    size_bytes = (
        stored_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return broadcast(stored_df) if size_bytes <= max_bytes else stored_df


def prune_scan(
    stored_df: DataFrame, lookup_df: DataFrame, column: str, max_values: int = 200
) -> DataFrame:
    """Filter ``stored_df`` to the ``column`` values in ``lookup_df``, using a predicate that can be pushed down.

    Matching rows are never dropped. No filter is applied if there are more than ``max_values`` distinct values.
    """
    values = [
        value
        for (value,) in lookup_df.select(column)
        .distinct()
        .limit(max_values + 1)
        .collect()
    ]
    return (
        stored_df
        if len(values) > max_values
        else stored_df.filter(null_safe_isin(column, values))
    )


def null_safe_isin(column: str, values: Sequence[str | int | None]) -> Column:
    """Build a null-safe ``isin`` that sends all values in one JVM call. Strings are hex-encoded to avoid escaping."""
    literals = [
        f"string(X'{v.encode().hex()}')" if isinstance(v, str) else str(v)
        for v in values
        if v is not None
    ]
    in_values = expr(f"`{column}` IN ({', '.join(literals)})" if literals else "false")
    return in_values | col(column).isNull() if None in values else in_values


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of a large table whose ``key`` is in ``batch_df``. A table bucketed by it is not shuffled."""
    return stored_df.join(batch_df.select(key).distinct(), key, "left_semi")


def shuffle_semi_join(
    df: DataFrame, stored_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``stored_df`` when there are too many keys to broadcast and too many rows to sort.

    Rows are shuffled once and streamed against a bounded hash table of keys, so none are buffered or spilled.
    """
    n_partitions = max(
        task_count(df.sparkSession), math.ceil(stored_df.count() / _KEYS_PER_TASK)
    )
    keys = stored_df.select(*on).repartition(n_partitions, *on).hint("shuffle_hash")
    return df.repartition(n_partitions, *on).join(keys, list(on), "left_semi")


def anti_join_stored(
    df: DataFrame, stored_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``stored_df``. If ``df`` is small, stored keys are scanned but not shuffled."""
    keys = [on] if isinstance(on, str) else list(on)
    existing_keys = stored_df.select(keys).join(df.select(keys), keys, "left_semi")
    return df.join(existing_keys, keys, "left_anti")


def set_signature(*member_cols: str) -> Column:
    """Aggregate a group's distinct members into an order-independent 128-bit hash, without collecting them."""
    return struct(
        *(
            bit_xor(xxhash64(lit(half), *member_cols)).alias(half)
            for half in ("low", "high")
        )
    )


def with_pushdown_barrier(
    df: DataFrame, passthrough_cols: Sequence[str], **columns: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and add expensive ``columns`` so that later filters reuse the computed values.

    The optimizer would otherwise push such filters down and duplicate the whole expression.
    """
    return df.select(
        *passthrough_cols,
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
