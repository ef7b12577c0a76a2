"""Jobs that build, inspect and maintain the index."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, md5

from ringfence.functions.access import build_pushdown_filter
from ringfence.models.embedders import Embedder, HashedWords
from ringfence.models.registry import create_embedder
from ringfence.operators import audits, changes, chunking
from ringfence.operators.joins import skew_aware_join
from ringfence.plans.inputs import (
    EXACT_SEARCH_SETTINGS,
    FAILED_EXTRACTIONS,
    VECTOR_DIMENSION,
    Inputs,
    open_indexed_table,
    create_or_sync_index,
)
from ringfence.session import materialize
from ringfence.settings import CHUNK_COLUMNS, Settings
from ringfence.sources.warehouse import Warehouse
from ringfence.stores.chunk_table import ChunkTable
from ringfence.stores.text_index import TextIndex
from ringfence.streaming.indexing import apply_change_stream

# Default labels for the filtering and relabelling jobs.
DEFAULT_LABEL = "HR"
DEFAULT_LABELS = ("Finance", "IT/Ops", "007", "*", "Finance")
LABEL_UPDATES = {"Facilities": None, "hr": "HR", "HR ": "HR"}
# Each collection has its own table and index names because an index syncs from a single source.
DOCUMENT_SETTINGS = replace(
    EXACT_SEARCH_SETTINGS, chunk_table="document_chunks", index="document_chunk_index"
)
FOLDER_SETTINGS = replace(
    EXACT_SEARCH_SETTINGS, chunk_table="folder_chunks", index="folder_index"
)


def embed_text(
    spark: SparkSession, data_dir: str, embedder: Embedder = HashedWords()
) -> DataFrame:
    """Return the embedding and token count for each distinct chunk text."""
    texts = (
        Inputs(spark, data_dir)
        .table("chunks")
        .select("chunked_text")
        .dropna()
        .distinct()
    )
    embedded = texts.withColumns(
        {
            "text_hash": md5("chunked_text"),
            "both": embedder.count_and_embed("chunked_text"),
        }
    )
    return embedded.select("text_hash", "both.*")


def create_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Create the index from the valid chunks if it does not exist, and return its rows."""
    index = Inputs(spark, data_dir).index(
        Warehouse(spark, warehouse), settings, embedder
    )
    return index.chunks().select(*CHUNK_COLUMNS, "embedding")


def folder_to_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = FOLDER_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Load and index a ``folder`` of CSV files, and return the joined SQL views of the chunk table and index.

    ``folder`` defaults to the newer archived export. The views reflect all subsequent commits. Without a
    warehouse, the tables are session-scoped and their names get a unique suffix to avoid collisions.
    """
    if not warehouse:
        suffix = uuid.uuid4().hex
        settings = replace(
            settings,
            chunk_table=f"{settings.chunk_table}_{suffix}",
            index=f"{settings.index}_{suffix}",
        )
    store = Warehouse(spark, warehouse)
    chunk_table = open_indexed_table(store, settings)
    chunk_table.load_csv(folder or Inputs(spark, data_dir).export(2))
    for table in (
        chunk_table.table,
        create_or_sync_index(store, settings, chunk_table).table,
    ):
        table.expose()
    row_counts = (
        spark.table(settings.chunk_table)
        .groupBy(settings.roles.columns)
        .agg(count("*").alias("n_copies"))
    )
    vectors = spark.table(settings.index).select(
        col("chunk_id").alias(settings.roles.primary_key), "embedding"
    )
    joined = skew_aware_join(row_counts, vectors, settings.roles.primary_key, "left")
    return joined.select(
        *row_counts.columns, col("embedding").isNotNull().alias("indexed"), "embedding"
    )


def sync_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Stream the change feed into the index, and return the resulting rows."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    index = inputs.index(store, settings, embedder)
    apply_change_stream(index, inputs.stream("chunk_changes", store)).awaitTermination()
    return index.chunks().select(*CHUNK_COLUMNS, "embedding", "last_version")


def describe_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
) -> DataFrame:
    """Describe a temporary index before and after applying the change feed. The serving index is not modified."""
    inputs = Inputs(spark, data_dir)
    index = inputs.trial_index(Warehouse(spark, warehouse), settings)
    initial_stats = index.describe().select(lit("created").alias("stage"), "*")
    index.apply_changes(inputs.table("chunk_changes"))
    return initial_stats.unionByName(
        index.describe().select(lit("synced").alias("stage"), "*")
    )


def open_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
    label: str = DEFAULT_LABEL,
    labels: Sequence[str] = DEFAULT_LABELS,
) -> DataFrame:
    """Return the rows visible to a single-label filter and to a multi-label filter, using the index's column roles."""
    index = Inputs(spark, data_dir).index(Warehouse(spark, warehouse), settings)
    equals_matches, in_matches = (
        index.scan({index.roles.access_label: allowed}).select(
            lit(name).alias("filter_name"), "*"
        )
        for name, allowed in (("equals", label), ("in", labels))
    )
    return equals_matches.unionByName(in_matches)


def filter_equals(
    spark: SparkSession, data_dir: str, label: str = DEFAULT_LABEL
) -> DataFrame:
    """Return the chunk table rows whose label exactly matches ``label``."""
    return (
        Inputs(spark, data_dir)
        .table("chunks")
        .filter(build_pushdown_filter({"departments": label}))
    )


def filter_in(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = DEFAULT_LABELS
) -> DataFrame:
    """Return the chunk table rows whose label is in ``labels``."""
    return (
        Inputs(spark, data_dir)
        .table("chunks")
        .filter(build_pushdown_filter({"departments": labels}))
    )


def index_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = DOCUMENT_SETTINGS,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Chunk and index raw documents. Documents without text are recorded in the ``failed_extractions`` table."""
    store = Warehouse(spark, warehouse)
    chunk_table = open_indexed_table(store, settings)
    latest_revisions = materialize(
        chunking.get_latest_revisions(Inputs(spark, data_dir).table("source_docs"))
    )
    store.table(FAILED_EXTRACTIONS).replace(
        chunking.failed_extractions(latest_revisions)
    )
    chunk_table.replace(chunking.document_chunks(latest_revisions).drop("revision_id"))
    index = create_or_sync_index(store, settings, chunk_table, embedder)
    return index.chunks().select(
        "chunk_id", "path", "chunk_no", "departments", "chunked_text", "embedding"
    )


def restore_chunk_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
    version: int = 28,
) -> DataFrame:
    """Roll back the current table and its index to ``version``, and return the action applied to each chunk."""
    inputs = Inputs(spark, data_dir)
    chunk_table, index = _open_table_and_index(
        inputs, Warehouse(spark, warehouse), settings, after_feed=True
    )
    previous_version = chunk_table.version
    chunk_table.restore(
        materialize(
            changes.get_chunks_at_version(
                inputs.sound_chunks(), inputs.table("chunk_changes"), version
            )
        )
    )
    index.sync(chunk_table)
    actions = (
        chunk_table.changes()
        .filter(
            f"commit_version > {previous_version} AND change_type IN ('insert', 'update_postimage')"
        )
        .selectExpr(
            "chunk_id", "if(change_type = 'insert', 'inserted', 'updated') AS action"
        )
    )
    return (
        index.chunks()
        .join(actions, "chunk_id", "left")
        .fillna("kept", "action")
        .select(*CHUNK_COLUMNS, "action")
    )


def revoke_and_relabel(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
    new_labels: Mapping[str, str | None] = LABEL_UPDATES,
) -> DataFrame:
    """Fix misspelt labels, revoke chunks whose label maps to None, and count index rows per label before and after."""
    chunk_table, index = _open_table_and_index(
        Inputs(spark, data_dir), Warehouse(spark, warehouse), settings
    )
    labels_before = index.chunks().selectExpr("departments", "false AS after")
    chunk_table.relabel(new_labels)
    index.sync(chunk_table)
    return (
        labels_before.unionByName(
            index.chunks().selectExpr("departments", "true AS after")
        )
        .groupBy("departments")
        .agg(
            expr("count_if(NOT after) AS n_before"), expr("count_if(after) AS n_after")
        )
    )


def reembed_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
    embedder: Embedder = HashedWords(128),
) -> DataFrame:
    """Migrate the index to another embedding model while the old vectors stay searchable."""
    store = Warehouse(spark, warehouse)
    table = store.table(settings.index)
    if not table.exists():
        Inputs(spark, data_dir).index(store, settings)
    return (
        TextIndex.reembed(table, embedder)
        .chunks()
        .select("chunk_id", "path", "departments", "embedding")
    )


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned, mislabelled and invalid entries in an index dump."""
    inputs = Inputs(spark, data_dir)
    return audits.detect_index_drift(
        inputs.table("chunk_vectors"), inputs.current_chunks(), VECTOR_DIMENSION
    )


def _open_table_and_index(
    inputs: Inputs, store: Warehouse, settings: Settings, after_feed: bool = False
) -> tuple[ChunkTable, TextIndex]:
    """Open the index and the table it syncs from, so that changes to the table are guaranteed to reach the index.

    An index synced from the external change feed is switched to a new source table built from its own
    rows. It then rejects the external feed, which could otherwise undo a revocation.
    """
    chunk_table = ChunkTable(store.table(settings.chunk_table), settings.roles)
    if not store.table(settings.index).exists():
        if not chunk_table.table.exists():
            chunk_table.replace(
                (
                    inputs.current_chunks() if after_feed else inputs.sound_chunks()
                ).select(*CHUNK_COLUMNS)
            )
        return chunk_table, create_or_sync_index(store, settings, chunk_table)
    index = TextIndex(store.table(settings.index), create_embedder(settings))
    if index.followed_table is None:
        if after_feed:
            index.apply_changes(inputs.table("chunk_changes"))
        index.hand_over(
            store.table(f"{settings.index}_source")
            if chunk_table.table.exists()
            else chunk_table.table
        )
    return ChunkTable(store.table(index.followed_table), index.roles), index
