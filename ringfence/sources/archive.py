"""Helpers for unpacking delivered CSV files from an archive table (one row per file) into a directory."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_string, lit, sha2, when

from ringfence.sources.filesystem import Folder


def safe_file_name() -> Column:
    """Return ``file_name``, or a hash of it if the name could allow path traversal or be ignored by Spark."""
    is_safe = col("file_name").rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,200}\.csv\z")
    return when(is_safe, col("file_name")).otherwise(
        concat(sha2("file_name", 256), lit(".txt"))
    )


def restore_file_names(
    df: DataFrame, archive: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows read from the unpacked files back to ``archive`` to restore their original ``file_name``."""
    name_mapping = archive.select(
        "file_name", "export_no", safe_file_name().alias("on_disk")
    )
    return name_mapping.join(
        df.withColumnRenamed("file_name", "on_disk"), "on_disk", how
    ).drop("on_disk")


def unpack_archive(archive: DataFrame, output_dir: str, by_export: bool = False) -> str:
    """Write each row's ``csv_text``, byte for byte, to a file in ``output_dir`` and return that directory.

    If ``by_export`` is set, the output is partitioned by ``export_no``. Executors write to a hidden
    temporary file and then rename it, so task retries do not expose partial files.
    """
    spark = archive.sparkSession
    target = Folder(spark, output_dir)
    target.ensure()
    uri = re.sub("^s3[an]:", "s3:", target.uri)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["csv_text"]):
                path = posixpath.join(root, name)
                temp_path = posixpath.join(
                    posixpath.dirname(path), f".{uuid.uuid4().hex}"
                )
                filesystem.create_dir(posixpath.dirname(path))
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, path)
            yield batch.select(["name"])

    name = (
        format_string("export_no=%d/%s", "export_no", safe_file_name())
        if by_export
        else safe_file_name()
    )
    written_files = archive.select(name.alias("name"), "csv_text").mapInArrow(
        write_files, "name string"
    )
    written_files.write.format("noop").mode("append").save()
    return output_dir
