"""Streaming file sources with explicit schemas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ringfence.sources.chunk_csv import parse_files
from ringfence.sources.datasets import SCHEMAS, read_input
from ringfence.sources.filesystem import Folder

_BATCH_BYTES_PER_CORE = 2**27
# By default Spark would ignore files that are a week older than the newest one.
_MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from files as they land in ``source_dir``."""
    return (
        _build_stream_reader(spark, schema, files_per_batch)
        .format(file_format)
        .load(source_dir)
    )


def chunk_file_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from chunk CSV files in partition directories such as ``export_no=2``."""
    return parse_files(
        _build_stream_reader(
            spark, "value string, export_no int", files_per_batch
        ).text(source_dir, wholetext=True)
    )


def log_stream(
    spark: SparkSession, data_dir: str, name: str, staging_dir: str, n_batches: int = 3
) -> DataFrame:
    """Stream the input log ``name`` in size-limited micro-batches, splitting existing data into roughly ``n_batches``.

    A directory is streamed in place. A file source cannot split a single file across batches or detect
    appends to it, so new rows of a single-file log are first copied to files in ``staging_dir``.
    """
    input_folder = Folder(spark, data_dir)
    log_entry = f"{name}.parquet"
    landing = Folder(
        spark,
        (
            staging_dir
            if input_folder.is_file(log_entry)
            else input_folder.child(log_entry)
        ),
    )
    if input_folder.is_file(log_entry):
        _copy_new_rows(read_input(spark, data_dir, name), landing, n_batches)
    max_batch_bytes = min(
        landing.size() // n_batches,
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return (
        _build_stream_reader(spark, SCHEMAS[name], None)
        .option("maxBytesPerTrigger", max(max_batch_bytes, 1))
        .parquet(landing.path)
    )


def _copy_new_rows(log: DataFrame, landing: Folder, n_files: int) -> None:
    id_column = log.columns[0]
    has_staged_files = landing.count("part-*") > 0
    if has_staged_files:
        log = log.join(
            log.sparkSession.read.schema(log.schema).parquet(landing.path),
            id_column,
            "left_anti",
        )
    n_rows = log.count()
    if n_rows or not has_staged_files:
        log.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(n_rows / n_files)
        ).parquet(landing.path)


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
