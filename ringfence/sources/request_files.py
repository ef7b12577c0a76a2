"""Read and write request files in JSON Lines format, with one request ID and JSON payload per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REQUEST_FILE_SCHEMA = "request_id bigint, request_json string"


def write_requests(requests: DataFrame, folder: str) -> None:
    """Write ``request_id`` and ``request_json`` into a new folder."""
    requests.select("request_id", "request_json").write.json(
        folder, ignoreNullFields=False
    )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.json(folder, REQUEST_FILE_SCHEMA, mode="FAILFAST")
