"""Streaming jobs that sync the chunk table and the index from files, change feeds and document revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from ringfence.functions.text import digest
from ringfence.operators.chunking import Chunking, get_latest_revisions, document_chunks
from ringfence.operators.joins import skew_aware_join
from ringfence.session import materialize, empty_dataframe
from ringfence.settings import CHUNK_COLUMNS
from ringfence.sources.chunk_csv import RAW_RECORD, filter_well_formed
from ringfence.sources.warehouse import REMOVED, Table
from ringfence.stores.chunk_table import QUARANTINE
from ringfence.stores.text_index import TextIndex
from ringfence.stores.vector_index import VectorIndex
from ringfence.streaming.runner import start

DOCUMENTS = "documents"


def apply_change_stream(
    index: VectorIndex, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply a stream of chunk changes to ``index``. Changes may arrive out of order."""
    return start(feed, index.table, "changes", index.apply_changes, trigger_interval)


def apply_revision_stream(
    index: TextIndex,
    revisions: DataFrame,
    chunking: Chunking = Chunking(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Replace a document's chunks in ``index`` whenever a newer revision of it arrives.

    The latest revision of each path is tracked, including deletes, so stale revisions are ignored.
    """
    table = index.table

    def process_batch(batch: DataFrame) -> None:
        latest_revisions = get_latest_revisions(batch).withColumn(
            "position", struct("modified_at", "revision_id")
        )
        if table.exists(DOCUMENTS):
            stored_revisions = table.read(DOCUMENTS).join(
                batch.select("path").distinct(), "path", "left_semi"
            )
            latest_revisions = latest_revisions.join(
                stored_revisions.withColumnRenamed("position", "seen"), "path", "left"
            )
            latest_revisions = latest_revisions.filter(
                "seen IS NULL OR position > seen"
            )
        latest_revisions = materialize(latest_revisions)
        table.upsert(latest_revisions.select("path", "position"), ["path"], DOCUMENTS)
        index.replace_documents(
            latest_revisions.select("path"), document_chunks(latest_revisions, chunking)
        )

    return start(revisions, table, "revisions", process_batch, trigger_interval)


def upsert_chunk_stream(
    table: Table, records: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a ``chunk_file_stream`` into ``table`` by key, and quarantine rejected records.

    Each key takes its row from the latest export that contains it. If that export has conflicting
    records for the key, the key is tombstoned until a newer export resolves the conflict.
    """
    if not table.exists():
        table.replace(
            empty_dataframe(
                table.spark, records.select(*CHUNK_COLUMNS, "export_no").schema
            )
        )

    def process_batch(batch: DataFrame) -> None:
        incoming = (
            filter_well_formed(batch)
            .filter("chunk_id IS NOT NULL")
            .withColumn(REMOVED, lit(False))
        )
        existing = table.read(with_removed=True).join(
            incoming.select("chunk_id").distinct(), "chunk_id", "left_semi"
        )
        candidates = incoming.unionByName(existing, allowMissingColumns=True)
        resolved = table.upsert(_resolve_latest_records(candidates), ["chunk_id"])
        conflicts = skew_aware_join(
            candidates.filter(~col(REMOVED)),
            resolved.filter(REMOVED),
            ["chunk_id", "export_no"],
            "left_semi",
        )
        reason = when(col(RAW_RECORD).isNotNull(), "malformed").when(
            col("chunk_id").isNull(), "null_key"
        )
        invalid_records = batch.withColumn("reason", reason).filter(
            "reason IS NOT NULL"
        )
        conflicts = conflicts.drop(REMOVED).withColumn("reason", lit("disputed_key"))
        table.append(
            invalid_records.unionByName(conflicts, allowMissingColumns=True), QUARANTINE
        )

    return start(records, table, "files", process_batch, trigger_interval)


def _resolve_latest_records(candidates: DataFrame) -> DataFrame:
    """Return one row per key from its latest export, tombstoned if that export's records conflict or did previously."""
    return (
        candidates.withColumn("row_digest", digest(to_json(struct(*CHUNK_COLUMNS))))
        .groupBy("chunk_id")
        .agg(
            expr(
                f"max(struct(export_no, {REMOVED}, row_digest, path, chunked_text, departments)) AS greatest"
            ),
            expr("min(struct(-export_no, row_digest)).row_digest AS smallest_digest"),
        )
        .select("chunk_id", "greatest.*", "smallest_digest")
        .selectExpr(
            *CHUNK_COLUMNS,
            "export_no",
            f"{REMOVED} OR row_digest != smallest_digest AS {REMOVED}",
        )
    )
