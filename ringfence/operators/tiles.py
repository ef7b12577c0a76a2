"""Cogroup vectors that share a join key (``route``) into tiles of bounded size.

A route with many rows on either side is salted on both: left rows are bucketed into *lanes*, right
rows into *shards*, and each (lane, shard) combination is a *patch*. Small patches are packed into
shared tiles. A task processes one tile at a time using matrix products, so row pairs are never
shuffled and every group fits in a task, regardless of key skew.

Patches replicate each row once per bucket on the other side, so the cost is quadratic for a route
that is large on both sides. Such a route can be streamed instead (a *sweep*): both sides are written
once, and each task holds one lane in memory while streaming a partition of the right rows (a *stripe*).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from ringfence.operators.joins import (
    broadcast_if_small,
    null_safe_isin,
    skew_aware_join,
)
from ringfence.session import materialize

MAX_TILES_PER_TASK = 16
TASKS_PER_CORE = 8
MAX_SIDE_BYTES = 128 * 2**20
MAX_BLOCK_BYTES = 32 * 2**20
# A route is streamed if both its lane count and its shard count exceed this threshold.
MAX_REPLICATION = 2
# Each streamed route adds a branch to the query plan. Beyond this limit, the smaller routes stay tiled.
MAX_SWEEPS = 32
MIN_STRIPES = 4

Sweep = Callable[[pa.Table, Iterable[pa.RecordBatch]], pa.Table]


@dataclass(frozen=True)
class TileShape:
    """Target row counts for a left bucket (lane) and a right bucket (shard)."""

    lane_rows: int = 16384
    shard_rows: int = 16384

    @classmethod
    def for_search(cls, k: int, dimension: int) -> TileShape:
        """Size tiles for a top-k search.

        Each shard returns ``k`` rows per query, so a larger ``k`` uses larger shards and smaller lanes.
        """
        max_rows = MAX_SIDE_BYTES // (8 * max(dimension, 1))
        target_sizes = (2 * cls.lane_rows / math.sqrt(k), cls.shard_rows * math.sqrt(k))
        return cls(*(min(math.ceil(n_rows), max_rows) for n_rows in target_sizes))


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    shape: TileShape = TileShape(),
    stream_fn: Sweep | None = None,
) -> DataFrame:
    """Apply ``tile_fn`` to the left and right rows of every tile.

    Both inputs need a string ``route`` and a deterministic, evenly distributed integer ``salt``. ``tile_fn``
    receives a string ``patch`` column instead: a left and a right row with the same route share exactly one patch.

    ``stream_fn`` is the equivalent of ``tile_fn`` for right rows that do not fit in memory and arrive as batches.
    If provided, it handles the routes that are large on both sides.
    """
    spark = left.sparkSession
    left_counts = materialize(left.groupBy("route").agg(count("*").alias("n_left")))
    right_keys = skew_aware_join(
        right.select("route"),
        broadcast_if_small(left_counts.select("route")),
        "route",
        "left_semi",
    )
    route_stats = materialize(
        right_keys.groupBy("route")
        .agg(count("*").alias("n_right"))
        .join(left_counts, "route")
        .selectExpr(
            "*",
            f"ceil(n_left / {shape.lane_rows}) AS lanes",
            f"ceil(n_right / {shape.shard_rows}) AS shards",
        )
    )
    hot_routes = route_stats.filter(
        f"least(lanes, shards) > {MAX_REPLICATION}"
    ).orderBy(expr("lanes * shards").desc(), "route")
    streamed_routes = (
        hot_routes.select("route", "lanes", "shards").take(MAX_SWEEPS)
        if stream_fn
        else []
    )
    route_stats = route_stats.filter(
        ~null_safe_isin("route", [row.route for row in streamed_routes])
    )
    # Normalize each side by its own bucket size, so large shards do not let a tile take more than a lane of left rows.
    load_expr = f"sum(n_left * shards / {shape.lane_rows} + n_right * lanes / {shape.shard_rows})"
    n_cores = spark.sparkContext.defaultParallelism
    n_tiles = max(math.ceil(route_stats.selectExpr(load_expr).first()[0] or 0), n_cores)
    n_tasks = max(min(n_tiles, TASKS_PER_CORE * n_cores), n_tiles // MAX_TILES_PER_TASK)
    # Assign a route's patches to consecutive tiles so that hot routes are distributed evenly.
    tile_id = expr(
        f"pmod(shiftright(xxhash64(route), 1) + lane * shards + shard, {n_tiles}) AS tile"
    )

    def partition_into_tiles(
        df: DataFrame, bucket: str, other_bucket: str
    ) -> DataFrame:
        # Alias the columns to avoid ambiguous references when both sides derive from the same table.
        payload_columns = [
            col(name).alias(name)
            for name in df.columns
            if name not in ("route", "salt")
        ]
        return (
            df.join(route_stats, "route")
            .selectExpr(
                "*",
                f"pmod(salt, {bucket}s) AS {bucket}",
                f"explode(sequence(0, {other_bucket}s - 1)) AS {other_bucket}",
            )
            .select(
                *payload_columns,
                concat_ws("/", "lane", "shard", "route").alias("patch"),
                tile_id,
            )
            .withColumn("task", expr(f"int(tile % {n_tasks})"))
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("task", "tile", "patch")
        )

    left_tiles = partition_into_tiles(left, "lane", "shard")
    right_tiles = partition_into_tiles(right, "shard", "lane")
    tile_results = (
        left_tiles.groupBy("task", "tile")
        .cogroup(right_tiles.groupBy("task", "tile"))
        .applyInArrow(tile_fn, schema)
    )
    return reduce(
        lambda acc, row: acc.union(_sweep_route(left, right, stream_fn, schema, *row)),
        streamed_routes,
        tile_results,
    )


def _sweep_route(
    left: DataFrame,
    right: DataFrame,
    stream_fn: Sweep,
    schema: StructType | str,
    route: str,
    n_lanes: int,
    n_shards: int,
) -> DataFrame:
    """Apply ``stream_fn`` to each (lane, stripe) pair of one route, with one task per pair.

    Larger routes get larger stripes rather than more of them, which bounds the number of results per left row.
    """
    n_cores = left.sparkSession.sparkContext.defaultParallelism
    n_stripes = min(n_shards, max(MIN_STRIPES, math.ceil(2 * n_cores / n_lanes)))

    def assign_partitions(df: DataFrame, n_partitions: int) -> DataFrame:
        new_columns = {
            "patch": lit(""),
            "part": expr(f"int(pmod(salt, {n_partitions}))"),
        }
        return (
            df.filter(col("route") == route)
            .withColumns(new_columns)
            .drop("route", "salt")
        )

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _serialize_parts(pa.Table.from_batches([batch])).to_batches()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blobs = (
            blob
            for batch in batches
            for blob in chain(filter(None, batch["lane"].to_pylist()), batch["rows"])
        )
        if left_blob := next(blobs, None):
            right_batches = chain.from_iterable(
                pa.ipc.open_stream(blob.as_py()) for blob in blobs
            )
            yield from stream_fn(
                pa.ipc.open_stream(left_blob).read_all(), right_batches
            ).to_batches()

    def prepare_join_side(df: DataFrame, n_partitions: int, name: str) -> DataFrame:
        # The hint prevents a broadcast join, which would put multiple lanes in one task.
        return (
            df.repartitionById(n_partitions, "part")
            .select(col("rows").alias(name))
            .hint("shuffle_replicate_nl")
        )

    left_blobs = (
        assign_partitions(left, n_lanes)
        .groupBy("part")
        .applyInArrow(_serialize_parts, "part int, rows binary")
    )
    right_blobs = assign_partitions(right, n_stripes).mapInArrow(
        serialize_batches, "part int, rows binary"
    )
    joined = prepare_join_side(right_blobs, n_stripes, "rows").crossJoin(
        prepare_join_side(left_blobs, n_lanes, "lane")
    )
    is_first_in_task = monotonically_increasing_id() % 2**33 == 0
    return joined.select(
        when(is_first_in_task, col("lane")).alias("lane"), "rows"
    ).mapInArrow(process_partition, schema)


def _serialize_parts(table: pa.Table) -> pa.Table:
    """Serialize each ``part`` to one Arrow IPC blob, so Spark can send it to many tasks without reconverting it."""
    part_ids, blobs = table["part"].unique(), []
    for part_id in part_ids.to_pylist():
        rows = table.drop_columns("part").filter(table["part"].to_numpy() == part_id)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows)
        blobs.append(sink.getvalue().to_pybytes())
    return pa.table({"part": part_ids, "rows": pa.array(blobs, pa.binary())})


@dataclass(frozen=True)
class MatchGroups:
    """Left and right row indices from an in-memory equi-join on integer codes, grouped by code.

    ``runs`` has one row per group: its offset and length in ``left``, followed by those in ``right``.
    """

    left: np.ndarray
    right: np.ndarray
    runs: np.ndarray

    @classmethod
    def of(cls, left_codes: np.ndarray, right_codes: np.ndarray) -> MatchGroups:
        common_codes = np.intersect1d(left_codes, right_codes)
        sort_indices, runs = [], []
        for codes in (left_codes, right_codes):
            sort_indices.append(np.argsort(codes, kind="stable"))
            starts, ends = (
                np.searchsorted(codes, common_codes, side, sort_indices[-1])
                for side in ("left", "right")
            )
            runs += [starts, ends - starts]
        return cls(*sort_indices, np.column_stack(runs))

    def split(self, max_pairs: int) -> tuple[MatchGroups, MatchGroups]:
        """Split into groups with at most ``max_pairs`` pairs and groups with more."""
        is_small = self.runs[:, 1] * self.runs[:, 3] <= max_pairs
        return MatchGroups(self.left, self.right, self.runs[is_small]), MatchGroups(
            self.left, self.right, self.runs[~is_small]
        )

    def groups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each group's left and right indices in ascending order."""
        for left_start, n_left, right_start, n_right in self.runs:
            yield self.left[left_start : left_start + n_left], self.right[
                right_start : right_start + n_right
            ]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right indices of every pair. Use only when the groups are known to be small."""
        sizes = self.runs[:, 1] * self.runs[:, 3]
        left_start, _, right_start, n_right = np.repeat(self.runs, sizes, axis=0).T
        left_offset, right_offset = np.divmod(
            np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes), n_right
        )
        return (
            self.left[left_start + left_offset],
            self.right[right_start + right_offset],
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_rows: int,
    max_bytes: float = MAX_BLOCK_BYTES,
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables, flushing once the buffer reaches ``target_rows`` or ``max_bytes``."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= target_rows
            or sum(buffered.nbytes for buffered in buffer) >= max_bytes
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
