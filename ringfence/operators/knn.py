"""Filtered k-nearest-neighbour join: match each query to the nearest chunks that its access rules allow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from ringfence.functions.access import (
    UNRESTRICTED_ROUTE,
    get_query_routes,
    is_enforceable,
    offered_route,
)
from ringfence.functions.batches import slice_by_bytes
from ringfence.operators.joins import null_safe_isin
from ringfence.operators.scoring import BlockScorer, Ranking
from ringfence.operators.tiles import TileShape, coalesce_batches, map_tiles
from ringfence.session import empty_dataframe

BROADCAST_SETTING = "spark.ringfence.search.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Task memory per potential hit: its distance bound, its row, and the copies made while merging hits.
_HIT_BYTES = 384
# Scoring holds about six copies of a block's vectors in memory.
_BLOCK_ROWS = 8192
_BLOCK_BYTES = 4 * 2**20


def find_nearest(
    queries: DataFrame,
    chunks: DataFrame,
    ranking: Ranking,
    rule_columns: Sequence[str],
    *,
    allow_broadcast: bool = True,
    tiles: TileShape | None = None,
) -> DataFrame:
    """Return the exact top-k hits: ``query_id``, ``rank``, ``chunk_id``, ``distance`` and the passthrough columns.

    ``queries`` has a unique ``query_id``, an ``embedding`` and ``rules``. ``chunks`` has ``chunk_id``,
    ``embedding`` and the string ``rule_columns``, listed most selective first. All vectors must be
    valid. If the queries have an ``as_of``, they only match chunks with ``valid_from <= as_of <
    valid_to``. Both inputs are read more than once, so materialize expensive ones first.

    Rules are applied before top-k selection, so filtered-out chunks never displace a hit. The
    distance is squared Euclidean, and ties are broken by the smaller ``chunk_id``.

    If the queries and their hits fit in ``BROADCAST_SETTING`` bytes of task memory, the queries are
    broadcast and the chunks are searched without a shuffle. Otherwise both sides are shuffled into
    tiles by route. In both cases a task emits at most ``k`` rows per query.
    """
    queries = queries.filter(is_enforceable(rule_columns))
    total_bytes, dimension, has_unrestricted, *used_flags = queries.agg(
        F.sum(_estimate_query_bytes() + ranking.k * _HIT_BYTES),
        F.max(size("embedding")),
        expr("bool_or(cardinality(rules) = 0)"),
        *(expr(f"bool_or(rules['{name}'] IS NOT NULL)") for name in rule_columns),
    ).first()
    columns = [name for name, is_used in zip(rule_columns, used_flags) if is_used]
    hit_columns = ["chunk_id", *ranking.carry]
    validity_columns = ["valid_from", "valid_to"] if "as_of" in queries.columns else []
    cell_columns = [] if ranking.centres is None else ["cell"]
    chunks = chunks.select(
        *dict.fromkeys(
            [*hit_columns, "embedding", *columns, *validity_columns, *cell_columns]
        )
    )
    fields = [
        queries.schema["query_id"],
        StructField("distance", DoubleType()),
        *(chunks.schema[c] for c in hit_columns),
    ]
    schema = StructType([StructField(field.name, field.dataType) for field in fields])

    spark = queries.sparkSession
    if total_bytes is None:
        candidates = empty_dataframe(spark, schema)
    elif allow_broadcast and total_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    ):
        candidates = _search_broadcast(queries, chunks, ranking, columns, schema)
    else:
        tiles = tiles or TileShape.for_search(ranking.k, dimension)
        candidates = _search_tiles(
            queries, chunks, ranking, columns, schema, has_unrestricted, tiles
        )
    return keep_top_k(candidates, ranking.k, ranking.carry)


def keep_top_k(
    candidates: DataFrame, k: int, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Rank each query's scored candidates and keep the top ``k``. Tasks also apply the limit before the shuffle."""
    window = Window.partitionBy("query_id").orderBy("distance", "chunk_id")
    return (
        candidates.withColumn("rank", row_number().over(window))
        .filter(col("rank") <= k)
        .select(
            "query_id",
            col("rank").cast("bigint"),
            "chunk_id",
            "distance",
            *passthrough_columns,
        )
    )


def _estimate_query_bytes() -> Column:
    return expr(
        "64 + octet_length(string(query_id)) + 8L * size(embedding) + 2L * octet_length(to_json(rules))"
    )


def _iter_chunk_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch chunks into blocks of bounded size, regardless of vector dimension."""
    slices = (
        part for batch in batches for part in slice_by_bytes(batch, _BLOCK_BYTES // 4)
    )
    return coalesce_batches(slices, _BLOCK_ROWS, _BLOCK_BYTES)


def _query_columns(queries: DataFrame) -> list[str]:
    return [
        name
        for name in ("query_id", "embedding", "as_of", "radius")
        if name in queries.columns
    ]


def _allowed_values(name: str) -> Column:
    return expr(f"array_distinct(array_compact(rules['{name}']))")


def _search_broadcast(
    queries: DataFrame,
    chunks: DataFrame,
    ranking: Ranking,
    columns: list[str],
    schema: StructType,
) -> DataFrame:
    table = queries.select(
        *_query_columns(queries),
        *(_allowed_values(name).alias(name) for name in columns),
    ).toArrow()
    queries_bc = queries.sparkSession.sparkContext.broadcast(table)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = BlockScorer(queries_bc.value, columns, ranking).search(
            _iter_chunk_blocks(batches)
        )
        if hits is not None:
            yield from hits.to_batches()

    return _prune_chunks(chunks, table, columns).mapInArrow(search_partition, schema)


def _prune_chunks(
    chunks: DataFrame, queries: pa.Table, columns: list[str], max_values: int = 100
) -> DataFrame:
    """Push a filter down to the chunk scan if every query's first allowlist falls within a small set of values."""
    predicate = lit(False)
    for name in columns:
        values = queries[name].combine_chunks().flatten().unique()
        if len(values) > max_values:
            return chunks
        predicate = predicate | null_safe_isin(name, values.to_pylist())
        queries = queries.filter(queries[name].is_null())
    return chunks if len(queries) else chunks.filter(predicate)


def _search_tiles(
    queries: DataFrame,
    chunks: DataFrame,
    ranking: Ranking,
    columns: list[str],
    schema: StructType,
    has_unrestricted: bool,
    tiles: TileShape,
) -> DataFrame:
    # Routing enforces a query's first allowlist, so only the remaining ones are shuffled with it.
    remaining_allowlists = [
        when(
            coalesce(*map(_allowed_values, columns[:position])).isNotNull(),
            _allowed_values(name),
        ).alias(name)
        for position, name in enumerate(columns[1:], 1)
    ]
    routed_queries = queries.select(
        *_query_columns(queries),
        *remaining_allowlists,
        xxhash64("query_id").alias("salt"),
        get_query_routes(columns).alias("route"),
    ).withColumn("route", explode("route"))
    routes = [
        *map(offered_route, columns),
        *([lit(UNRESTRICTED_ROUTE)] if has_unrestricted else []),
    ]
    key_columns = [
        name for name in ("chunk_id", "valid_from") if name in chunks.columns
    ]
    routed_chunks = chunks.select(
        "*",
        xxhash64(*key_columns).alias("salt"),
        explode(array(*routes)).alias("route"),
    )

    def search_batches(
        tile_queries: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> pa.Table:
        patches = tile_queries["patch"].combine_chunks()
        patch_lists = pa.ListArray.from_arrays(
            pa.array(range(len(patches) + 1), pa.int32()), patches
        )
        tile_queries = tile_queries.drop_columns("patch").append_column(
            "patch", patch_lists
        )
        hits = BlockScorer(tile_queries, ["patch", *columns[1:]], ranking).search(
            _iter_chunk_blocks(batches)
        )
        return pa.table(hits.columns, names=hits.column_names)

    def search_tile(tile_queries: pa.Table, tile_chunks: pa.Table) -> pa.Table:
        return search_batches(tile_queries, tile_chunks.to_batches(_BLOCK_ROWS))

    return map_tiles(
        routed_queries, routed_chunks, search_tile, schema, tiles, search_batches
    )
