"""Read and write chunk CSV files: a header row, ``;`` delimiters, LF line endings and quoted multi-line text.

Values are never trimmed or cast, and an empty field is null. A record without exactly four fields is
malformed. Only a leading quote starts a quoted field, and an unclosed quote extends to the end of the file.

Whole files are parsed with regexes because Spark's CSV parser fails the entire load on one oversized
record, and splits or misreads truncated records. Multi-line CSV files are not splittable with either
approach, so exports should consist of many files of at most a few hundred megabytes each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from ringfence.settings import ColumnRoles
from ringfence.sources.filesystem import Folder

RAW_RECORD = "raw_record"

_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+[^;\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:;{_FIELD})*+"
_WRITE_OPTIONS = {
    "header": True,
    "sep": ";",
    "lineSep": "\n",
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Marker file that identifies an export folder. Readers skip names that start with an underscore.
_EXPORT_MARKER = "_CHUNK_EXPORT"


def read_records(
    spark: SparkSession, folder: str, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Read all records in a folder with their ``file_name``. ``raw_record`` is set only for malformed records."""
    return parse_files(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True), roles
    )


def parse_files(files: DataFrame, roles: ColumnRoles = ColumnRoles()) -> DataFrame:
    """Parse a batch or streaming ``wholetext`` scan as in ``read_records``, preserving partition columns."""

    def unquote_field(field: Column) -> Column:
        value = when(
            field.startswith('"'), regexp_replace(field, r'\A"|"("?)', "$1")
        ).otherwise(field)
        return when(~field.isin("", '"', '""'), value)

    extra_cols = [name for name in files.columns if name != "value"]
    # Spark percent-encodes the file name. Escape plus signs so that they are not decoded as spaces.
    file_name = expr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    )
    exploded = posexplode(regexp_extract_all("value", lit(_RECORD), 0)).alias(
        "position", "record"
    )
    fields = transform(
        regexp_extract_all(concat(lit(";"), "record"), lit(f";({_FIELD})"), 1),
        unquote_field,
    )
    records = (
        files.select(*extra_cols, file_name, exploded)
        .filter("position > 0")
        .withColumn("fields", explode(array(fields)))
    )
    is_valid = size("fields") == len(roles.columns)
    return records.select(
        *(
            when(is_valid, col("fields")[position]).alias(name)
            for position, name in enumerate(roles.columns)
        ),
        when(~is_valid, col("record")).alias(RAW_RECORD),
        *extra_cols,
        "file_name",
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    return records.filter(col(RAW_RECORD).isNull()).drop(RAW_RECORD)


def filter_malformed(records: DataFrame) -> DataFrame:
    return records.filter(col(RAW_RECORD).isNotNull()).withColumn(
        "reason", lit("malformed")
    )


def read_chunks(
    spark: SparkSession, folder: str, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    return filter_well_formed(read_records(spark, folder, roles)).select(roles.columns)


def build_file_report(records: DataFrame) -> DataFrame:
    """Count total, malformed, incomplete and hash-matching records and text characters for each file with records."""
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in ColumnRoles().columns)
    return records.groupBy("file_name").agg(
        count("*").alias("n_records"),
        count(RAW_RECORD).alias("n_malformed"),
        expr(f"count_if({RAW_RECORD} IS NULL AND ({is_incomplete})) AS n_incomplete"),
        expr("count_if(chunk_id = md5(chunked_text)) AS n_hash_ok"),
        expr("sum(coalesce(length(chunked_text), 0)) AS text_chars"),
    )


def export_chunks(
    chunks: DataFrame, folder: str, roles: ColumnRoles = ColumnRoles()
) -> None:
    """Write ``chunks`` as CSV to a staging folder, then rename it to ``folder``.

    A previous export is moved to ``<folder>.superseded-<id>`` for a retention policy to clean up.
    Raises ``FileExistsError`` if ``folder`` exists and is not an export.
    """
    target = Folder(chunks.sparkSession, folder)
    if target.exists() and not target.count(_EXPORT_MARKER):
        raise FileExistsError(f"{folder} is not an earlier export")
    staging = Folder(chunks.sparkSession, f"{target.path}.draft-{uuid.uuid4().hex}")
    chunks.select(roles.columns).write.options(**_WRITE_OPTIONS).csv(staging.path)
    staging.publish_text(_EXPORT_MARKER, "")
    if target.exists():
        target.rename(f"{target.path}.superseded-{uuid.uuid4().hex}")
    staging.rename(target.path)
