"""Change data capture (CDC) for the chunk table: feed generation, replay and time travel.

A feed row is a chunk row image with ``change_type``, ``commit_version`` and ``change_id``. The latest
change per key wins, so out-of-order and duplicate rows do not affect the result. A key's
*latest change* holds its row image, ``text_digest``, ``removed``, ``last_version`` and ``last_change``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    to_json,
    unix_micros,
)

from ringfence.functions.text import digest
from ringfence.functions.times import utc_hour
from ringfence.operators.joins import skew_aware_join
from ringfence.settings import CHUNK_COLUMNS

BEGINNING, END = -(2**63), 2**63 - 1


def diff_snapshots(old: DataFrame, new: DataFrame, key: str = "chunk_id") -> DataFrame:
    """Return the distinct rows, with ``change_type``, of every non-null key whose row set differs between snapshots.

    Rows are compared by digest, so text is shuffled only for changed keys.
    """
    columns = new.columns
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    combined = combined.filter(col(key).isNotNull())
    changed_keys = (
        combined.groupBy(key, digest(to_json(struct(*columns))))
        .agg(expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new"))
        .groupBy(key)
        .agg(
            expr("bool_or(in_old != in_new) AS differs"),
            expr("bool_or(in_old) AND bool_or(in_new) AS stays"),
        )
        .filter("differs")
    )
    change_type = expr(
        """CASE WHEN stays THEN if(is_new, 'update_postimage', 'update_preimage')
                ELSE if(is_new, 'insert', 'delete') END AS change_type"""
    )
    return (
        skew_aware_join(combined, changed_keys, key)
        .select(*columns, change_type)
        .distinct()
    )


def from_change_data_feed(df: DataFrame) -> DataFrame:
    """Adapt a batch or streaming feed with ``_change_type``, ``_commit_version`` and ``_commit_timestamp`` columns.

    Such a feed does not order changes within a commit, so a key's new row image is ordered after its delete.
    """
    renames = {
        "_change_type": "change_type",
        "_commit_version": "commit_version",
        "_commit_timestamp": "committed_at",
    }
    change_id = expr("2L * commit_version + int(change_type != 'delete')")
    return df.withColumnsRenamed(renames).withColumn("change_id", change_id)


def get_latest_changes(
    feed: DataFrame, columns: Sequence[str] = CHUNK_COLUMNS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each key and optional ``per`` group. A delete or null text sets ``removed``."""
    change = struct(
        *(name for name in columns if name not in ("chunk_id", "chunked_text")),
        digest("chunked_text").alias("text_digest"),
        expr("change_type = 'delete' OR chunked_text IS NULL").alias("removed"),
        col("commit_version").alias("last_version"),
        col("change_id").alias("last_change"),
    )
    sort_key = struct("commit_version", "change_id")
    return (
        feed.filter(
            "chunk_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')"
        )
        .select(
            "chunk_id",
            *per,
            "chunked_text",
            change.alias("decision"),
            sort_key.alias("order"),
        )
        .groupBy("chunk_id", *per)
        .agg(
            max_by("chunked_text", "order").alias("chunked_text"),
            max_by("decision", "order").alias("decision"),
        )
        .select("chunk_id", *per, "chunked_text", "decision.*")
    )


def get_latest_commit_changes(
    feed: DataFrame, columns: Sequence[str] = CHUNK_COLUMNS
) -> DataFrame:
    """Return the latest change per key from a ``diff_snapshots`` feed, where a commit holds all rows of a key.

    A key is marked ``removed`` unless its latest commit leaves exactly one distinct, valid row.
    """
    other_cols = [name for name in columns if name not in ("chunk_id", "chunked_text")]
    row = struct(
        *other_cols, digest("chunked_text").alias("text_digest"), "change_type"
    )
    return (
        feed.filter("change_type != 'update_preimage'")
        .select("chunk_id", "chunked_text", "commit_version", row.alias("row"))
        .groupBy("chunk_id")
        .agg(
            expr("max(struct(commit_version, row)) AS greatest"),
            expr("min(struct(-commit_version, row)) AS smallest"),
            max_by("chunked_text", "commit_version").alias("chunked_text"),
        )
        .selectExpr(
            "chunk_id",
            "chunked_text",
            "greatest.row.*",
            "greatest.commit_version AS last_version",
            "0L AS last_change",
            "greatest.row != smallest.row AS disputed",
        )
        .withColumn(
            "removed", expr("disputed OR change_type = 'delete' OR text_digest IS NULL")
        )
        .drop("disputed", "change_type")
    )


def current_chunks(valid_chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply all upserts and deletes in ``feed`` to ``valid_chunks``, keeping the same columns."""
    changes = get_latest_changes(
        feed, [name for name in valid_chunks.columns if name != "text_digest"]
    )
    unchanged = valid_chunks.join(changes, "chunk_id", "left_anti")
    return unchanged.unionByName(
        changes.filter("NOT removed").select(valid_chunks.columns)
    )


def get_chunks_at_version(
    valid_chunks: DataFrame, feed: DataFrame, version: int
) -> DataFrame:
    return current_chunks(valid_chunks, feed.filter(col("commit_version") <= version))


def get_net_changes(
    valid_chunks: DataFrame, feed: DataFrame, from_version: int, to_version: int
) -> DataFrame:
    """Return one row per key that differs between two versions. Changes that cancel out are omitted."""
    low, high = sorted((from_version, to_version))
    changed_keys = (
        feed.filter(f"commit_version > {low} AND commit_version <= {high}")
        .select("chunk_id")
        .distinct()
    )

    def get_snapshot(alias: str, version: int) -> DataFrame:
        snapshot = get_chunks_at_version(valid_chunks, feed, version).join(
            changed_keys, "chunk_id", "left_semi"
        )
        return snapshot.select(
            "chunk_id", struct("path", "text_digest", "departments").alias(alias)
        )

    return (
        get_snapshot("old", from_version)
        .join(get_snapshot("new", to_version), "chunk_id", "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            "chunk_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            "old.path AS old_path",
            "new.path AS new_path",
            "old.departments AS old_departments",
            "new.departments AS new_departments",
            "new IS NOT NULL AND NOT (old.text_digest <=> new.text_digest) AS needs_embedding",
        )
    )


def build_label_history(valid_chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each chunk's label. ``to_version`` is exclusive, and null for the current row.

    Changes are first deduplicated to one per key and commit, so the size of a window partition is
    bounded by the number of commits.
    """
    initial_states = valid_chunks.selectExpr(
        "chunk_id",
        "0L AS from_version",
        "0 AS step",
        "struct(true AS alive, departments) AS state",
    )
    changed_states = get_latest_changes(
        feed.withColumn("from_version", expr("greatest(commit_version, 0L)")),
        per=["from_version"],
    ).selectExpr(
        "chunk_id",
        "from_version",
        "1 AS step",
        "struct(NOT removed AS alive, departments) AS state",
    )
    version_window = Window.partitionBy("chunk_id").orderBy("from_version", "step")
    return (
        initial_states.unionByName(changed_states)
        .withColumn(
            "superseded",
            lead("from_version").over(version_window).eqNullSafe(col("from_version")),
        )
        .filter("NOT superseded")
        .withColumn("previous", lag("state").over(version_window))
        .filter("NOT (state <=> previous)")
        .withColumn("to_version", lead("from_version").over(version_window))
        .filter("state.alive")
        .select("chunk_id", "from_version", "to_version", "state.departments")
    )


def build_chunk_timeline(initial_chunks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of every chunk with its validity interval ``[valid_from, valid_to)`` in microseconds.

    ``changes`` must hold the latest change per key and ``committed_at``, with all columns of ``initial_chunks``.
    A window partition then has one row per commit of a key, regardless of how many changes the key has.
    """
    commit_window = Window.partitionBy("chunk_id").orderBy(
        "committed_at", "last_version", "last_change"
    )
    feed_position = struct("last_version", "last_change")
    later_versions = (
        changes.withColumn(
            "prevails", feed_position == F.max(feed_position).over(commit_window)
        )
        .filter("prevails")
        .withColumn("valid_from", unix_micros("committed_at"))
        .withColumn("valid_to", lead("valid_from", default=END).over(commit_window))
        .filter("NOT removed AND valid_from < valid_to")
    )
    first_changes = changes.groupBy("chunk_id").agg(
        F.min(unix_micros("committed_at")).alias("valid_to")
    )
    initial_versions = initial_chunks.join(
        first_changes, "chunk_id", "left"
    ).withColumns(
        {"valid_from": lit(BEGINNING), "valid_to": coalesce("valid_to", lit(END))}
    )
    return initial_versions.unionByName(later_versions.select(initial_versions.columns))


def with_version_at(df: DataFrame, time_col: str, commits: DataFrame) -> DataFrame:
    """Add ``index_version`` and ``as_of``: the highest version and commit time (microseconds) as of ``time_col``.

    They default to 0 and ``BEGINNING`` before the first commit. Rows are joined to an hourly lookup
    table that holds the state at the start of each hour and the commits within it. The only
    unpartitioned window processes just two values per hour.
    """
    versions = commits.groupBy("committed_at").agg(
        F.max("commit_version").alias("version")
    )
    commit_times = versions.select(
        utc_hour("committed_at").alias("_hour"), unix_micros("committed_at"), "version"
    )
    by_hour = commit_times.toDF("_hour", "micros", "version").groupBy("_hour")
    fields = ("micros", "version")
    hours = df.select(utc_hour(time_col).alias("_hour")).distinct()
    hourly_max = by_hour.agg(*(F.max(name).alias(name) for name in fields)).join(
        hours, "_hour", "full"
    )
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    start_state = struct(
        *(F.max(name).over(earlier_hours).alias(name) for name in fields)
    )
    hourly_commits = by_hour.agg(collect_list(struct(*fields)).alias("_within"))
    hourly_lookup = hourly_max.select("_hour", start_state.alias("_at_start")).join(
        hourly_commits, "_hour", "left"
    )

    def build_max_expr(name: str, default: int) -> str:
        prior_commits = (
            f"filter(_within, moment -> moment.micros <= unix_micros({time_col}))"
        )
        return f"coalesce(greatest(_at_start.{name}, array_max({prior_commits}.{name})), {default}L)"

    return skew_aware_join(
        df.select("*", utc_hour(time_col).alias("_hour")), hourly_lookup, "_hour"
    ).selectExpr(
        *df.columns,
        f"{build_max_expr('version', 0)} AS index_version",
        f"{build_max_expr('micros', BEGINNING)} AS as_of",
    )
