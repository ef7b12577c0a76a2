"""Schemas and a reader for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringfence.sources.filesystem import Folder

_BYTES_PER_TASK = 2**20

CHUNK_SCHEMA = "path string, chunked_text string, chunk_id string, departments string"

SCHEMAS = {
    "chunks": CHUNK_SCHEMA,
    "chunk_changes": (
        f"change_id bigint, {CHUNK_SCHEMA}, change_type string, commit_version bigint,"
        " committed_at timestamp, arrived_at timestamp"
    ),
    "chunk_files": "file_name string, export_no int, landed_at timestamp, csv_text string",
    "source_docs": (
        "revision_id bigint, path string, departments string, doc_text string, removed boolean,"
        " modified_at timestamp, arrived_at timestamp"
    ),
    "pages": "page_id bigint, url string, html string",
    "chunk_vectors": "chunk_id string, path string, departments string, embedding array<float>",
    "vector_queries": (
        "query_id bigint, allowed_departments array<string>, allowed_paths array<string>, embedding array<float>"
    ),
    "chat_requests": (
        "request_id bigint, received_at timestamp, caller_id bigint, request_json string, arrived_at timestamp"
    ),
    "endpoint_replies": (
        "request_id bigint, replied_at timestamp, status_code int, reply_text string, hit_ids array<string>,"
        " arrived_at timestamp"
    ),
    "relevance_votes": "vote_id bigint, request_id bigint, chunk_id string, relevant boolean, voted_at timestamp",
    "batch_questions": "question_id bigint, question string, department string",
    "probe_questions": "probe_id bigint, question string, own_department string, other_department string",
    "caller_entitlements": (
        "grant_id bigint, caller_id bigint, departments string, valid_from timestamp, valid_to timestamp"
    ),
    "source_files": "file_id bigint, path string, departments string, content binary",
    "pilot_answers": "request_id bigint, answer string, hit_ids array<string>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` to repartition it for jobs that do heavy work before their first shuffle.

    Only single-file tables are repartitioned, since they may have one row group and be read by one task.
    If the table has no declared schema, its stored schema is used.
    """
    folder = Folder(spark, data_dir)
    file_name = f"{name}.parquet"
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(folder.child(file_name))
    if spread and folder.is_file(file_name):
        num_partitions = min(
            folder.size(file_name) // _BYTES_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        return df.repartition(num_partitions) if num_partitions > 1 else df
    return df
