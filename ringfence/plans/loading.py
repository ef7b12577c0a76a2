"""Jobs that load, validate and export the chunk table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, split_part, try_parse_url

from ringfence.operators import changes, chunking, keys, stitching
from ringfence.plans.inputs import FAILED_EXTRACTIONS, Inputs
from ringfence.session import materialize, scratch_path
from ringfence.settings import CHUNK_COLUMNS, Settings
from ringfence.sources import archive, catalog, chunk_csv, documents
from ringfence.sources.warehouse import Warehouse
from ringfence.stores.chunk_table import ChunkTable


def read_chunks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed records from all delivered CSV files, with their source file names."""
    files = Inputs(spark, data_dir).table("chunk_files", spread=True)
    records = chunk_csv.filter_well_formed(
        chunk_csv.read_records(
            spark, archive.unpack_archive(files, scratch_path(spark))
        )
    )
    return archive.restore_file_names(records, files).select(
        *CHUNK_COLUMNS, "file_name"
    )


def check_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed records and key/text mismatches for each delivered file, including empty files."""
    files = Inputs(spark, data_dir).table("chunk_files", spread=True)
    report = chunk_csv.build_file_report(
        chunk_csv.read_records(
            spark, archive.unpack_archive(files, scratch_path(spark))
        )
    )
    return archive.restore_file_names(report, files, "left").fillna(0)


def load_chunk_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = Settings(),
    export_no: int = 1,
) -> DataFrame:
    """Overwrite the chunk table with one CSV export and return the stored rows."""
    store = Warehouse(spark, warehouse)
    ChunkTable(store.table(settings.chunk_table), settings.roles).load_csv(
        Inputs(spark, data_dir).export(export_no)
    )
    return store.table(settings.chunk_table).read()


def reload_chunk_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the older export, overwrite it with the newer one, and return the changes to apply to an index."""
    inputs = Inputs(spark, data_dir)
    chunks = ChunkTable(
        Warehouse(spark, warehouse).table(settings.chunk_table), settings.roles
    )
    if not chunks.table.exists():
        chunks.load_csv(inputs.export(1))
    chunks.load_csv(inputs.export(2))
    return chunks.changes()


def write_chunk_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Publish the chunks as a session catalog table for SQL users and read it back by name.

    If ``name`` is omitted, a unique name is generated to avoid overwriting an existing table.
    """
    name = name or f"chunks_{uuid.uuid4().hex}"
    catalog.publish(
        Inputs(spark, data_dir).table("chunks"),
        name,
        Warehouse(spark, warehouse).files("catalog"),
    )
    return spark.table(name)


def export_chunks_csv(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Export the chunks in the loader's CSV format and read them back as another installation would."""
    export_dir = Warehouse(spark, warehouse).files("chunk_export")
    chunk_csv.export_chunks(Inputs(spark, data_dir).table("chunks"), export_dir)
    return chunk_csv.read_chunks(spark, export_dir)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chunk keys that are null, duplicated, conflicting or inconsistent with their text."""
    return keys.find_key_violations(Inputs(spark, data_dir).table("chunks"))


def table_changes(
    spark: SparkSession, data_dir: str, from_version: int = 14, to_version: int = 42
) -> DataFrame:
    """Return the net inserts, updates and deletes between two versions, flagging those that need embedding."""
    inputs = Inputs(spark, data_dir)
    return changes.get_net_changes(
        inputs.sound_chunks(), inputs.table("chunk_changes"), from_version, to_version
    )


def label_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store and return each chunk's access label history as ranges of table versions."""
    inputs = Inputs(spark, data_dir)
    history = changes.build_label_history(
        inputs.sound_chunks(), inputs.table("chunk_changes")
    )
    return Warehouse(spark, warehouse).table("label_history").replace(history)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document's latest revision into overlapping chunks that inherit its path and label."""
    latest_revisions = chunking.get_latest_revisions(
        Inputs(spark, data_dir).table("source_docs")
    )
    return chunking.document_chunks(latest_revisions).select(
        "path", "chunk_no", "departments", "chunked_text"
    )


def assign_chunk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign both key types to each new chunk and report content key collisions across labels."""
    return chunking.count_key_collisions(chunk_documents(spark, data_dir))


def extract_file_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted text or failure reason for each stored PDF, slide deck and wiki file."""
    return documents.extract_text(
        Inputs(spark, data_dir).table("source_files", spread=True)
    )


def ingest_source_formats(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = Settings(chunk_table="ingested_chunks"),
    files: str | None = None,
) -> DataFrame:
    """Ingest crawled pages, stored files, and slides, PDFs and pages in the ``files`` directory into a chunk table.

    Crawled pages are labelled with their URL host, and files on disk with their parent directory name. Revisions
    with no path or no extractable text are written to the ``failed_extractions`` table with a ``reason``.
    """
    store = Warehouse(spark, warehouse)
    inputs = Inputs(spark, data_dir)
    revisions = documents.page_revisions(
        inputs.table("pages", spread=True), try_parse_url("url", lit("HOST"))
    )
    revisions = revisions.unionByName(
        documents.stored_file_revisions(inputs.table("source_files", spread=True))
    )
    if files:
        parent_dir_name = split_part("path", lit("/"), lit(-2))
        revisions = revisions.unionByName(
            documents.read_file_revisions(spark, files, parent_dir_name)
        )
    revisions = materialize(
        revisions.withColumn("reason", expr("if(path IS NULL, 'no_path', problem)"))
    )
    failed = revisions.filter("reason IS NOT NULL").select(
        "path", "revision_id", "departments", "modified_at", "reason"
    )
    store.table(FAILED_EXTRACTIONS).replace(failed)
    latest_revisions = chunking.get_latest_revisions(
        revisions.filter("path IS NOT NULL")
    )
    chunks = ChunkTable(store.table(settings.chunk_table))
    chunks.replace(chunking.document_chunks(latest_revisions).select(*CHUNK_COLUMNS))
    return chunks.read()


def rebuild_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct document text by merging overlapping chunks."""
    return stitching.stitch_chunks(Inputs(spark, data_dir).table("chunks"))
