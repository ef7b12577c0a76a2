"""Shared helpers for loading and preparing job input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringfence.functions.access import rules_from_lists
from ringfence.functions.vectors import is_valid_vector
from ringfence.models.embedders import Embedder
from ringfence.models.registry import create_embedder
from ringfence.operators.changes import current_chunks
from ringfence.operators.joins import with_pushdown_barrier
from ringfence.operators.keys import sound_chunks
from ringfence.operators.requests import deduplicate_log, parse_replies, parse_requests
from ringfence.session import scratch_path
from ringfence.settings import ColumnRoles, Settings
from ringfence.sources.archive import unpack_archive
from ringfence.sources.datasets import read_input
from ringfence.sources.warehouse import Warehouse
from ringfence.stores.chunk_table import ChunkTable
from ringfence.stores.text_index import TextIndex
from ringfence.stores.vector_index import require_same_source
from ringfence.streaming.sources import log_stream

EXACT_SEARCH_SETTINGS = Settings(query_type="exact")
FAILED_EXTRACTIONS = "failed_extractions"
VECTOR_DIMENSION = 64
VECTOR_RULE_COLUMNS = ("path", "departments")


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str, spread: bool = False) -> DataFrame:
        return read_input(self.spark, self.data_dir, name, spread)

    def stream(self, name: str, store: Warehouse) -> DataFrame:
        """Read a log table as a stream of micro-batches."""
        return log_stream(self.spark, self.data_dir, name, store.files(name))

    def export(self, export_no: int) -> str:
        """Extract one export of the archived CSV files, and return its directory."""
        files = self.table("chunk_files", spread=True).filter(
            col("export_no") == export_no
        )
        return unpack_archive(files, scratch_path(self.spark))

    def sound_chunks(self) -> DataFrame:
        return sound_chunks(self.table("chunks"))

    def current_chunks(self) -> DataFrame:
        return current_chunks(self.sound_chunks(), self.table("chunk_changes"))

    def index(
        self,
        store: Warehouse,
        settings: Settings = EXACT_SEARCH_SETTINGS,
        embedder: Embedder | None = None,
    ) -> TextIndex:
        """Open the ``chunks`` index by name, creating it if it does not exist in the warehouse."""
        if settings.roles != ColumnRoles():
            raise ValueError(
                "The input tables have the standard column names, so their roles cannot be changed"
            )
        embedder = embedder or create_embedder(settings)
        table = store.table(settings.index)
        index = TextIndex.create(
            table, self.table("chunks"), embedder, approximate=settings.approximate
        )
        if settings.approximate:
            index.add_cells()
        return index

    def trial_index(self, store: Warehouse, settings: Settings) -> TextIndex:
        """Build a temporary index of ``chunks`` that reports can modify, reusing the serving index's embeddings."""
        temp_table = Warehouse(self.spark).table(settings.index)
        serving_table = store.table(settings.index)
        options = {"approximate": settings.approximate, "donor": serving_table}
        return TextIndex.build(
            temp_table, self.table("chunks"), create_embedder(settings), **options
        )

    def raw_requests(self) -> DataFrame:
        return self.table("chat_requests").drop("arrived_at")

    def requests(self) -> DataFrame:
        """Return the deduplicated, parsed requests."""
        return parse_requests(deduplicate_log(self.raw_requests()))

    def replies(self) -> DataFrame:
        return deduplicate_log(self.table("endpoint_replies"))

    def logged_answers(self) -> DataFrame:
        return parse_replies(self.replies()).filter("answer IS NOT NULL").drop("error")

    def vectors(self, spread: bool = False) -> DataFrame:
        return self.table("chunk_vectors", spread).filter(
            is_valid_vector("embedding", VECTOR_DIMENSION)
        )

    def vector_queries(self) -> DataFrame:
        rules = rules_from_lists(
            path="allowed_paths", departments="allowed_departments"
        )
        valid_queries = self.table("vector_queries", spread=True).filter(
            is_valid_vector("embedding", VECTOR_DIMENSION)
        )
        return with_pushdown_barrier(
            valid_queries, ["query_id", "embedding"], rules=rules
        )


def open_indexed_table(store: Warehouse, settings: Settings) -> ChunkTable:
    """Open the chunk table for writing. Fail before any write if the index cannot sync from it."""
    require_same_source(store.table(settings.index), settings.chunk_table)
    return ChunkTable(store.table(settings.chunk_table), settings.roles)


def create_or_sync_index(
    store: Warehouse,
    settings: Settings,
    chunk_table: ChunkTable,
    embedder: Embedder | None = None,
) -> TextIndex:
    """Create the index for a chunk table, or sync it if it already exists."""
    embedder = embedder or create_embedder(settings)
    index = TextIndex.create(
        store.table(settings.index),
        chunk_table,
        embedder,
        approximate=settings.approximate,
    )
    index.sync(chunk_table)
    if settings.approximate:
        index.add_cells()
    return index
