"""Data quality checks for access labels: mixed-label documents, shared text, and labels with no requests or chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lower,
    trim,
    when,
)

from ringfence.functions.text import digest
from ringfence.operators.graphs import connected_components
from ringfence.operators.joins import skew_aware_join
from ringfence.session import materialize


def find_mixed_label_documents(chunks: DataFrame) -> DataFrame:
    """For each document with multiple labels, count the distinct chunks per label and flag the most common label."""
    label_counts = (
        chunks.filter("path IS NOT NULL")
        .select("path", "departments", "chunk_id", digest("chunked_text"))
        .distinct()
        .groupBy("path", "departments")
        .agg(count("*").alias("n_chunks"))
    )
    mixed_documents = (
        label_counts.groupBy("path")
        .agg(
            count("*").alias("n_labels"),
            F.sum("n_chunks").alias("n_document_chunks"),
            expr(
                "min(struct(-n_chunks, departments IS NULL, departments)).departments AS main"
            ),
        )
        .filter("n_labels > 1")
    )
    return skew_aware_join(label_counts, mixed_documents, "path").selectExpr(
        "path",
        "departments",
        "n_chunks",
        "n_document_chunks",
        "departments <=> main AS is_main",
    )


def compute_label_coverage(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count each label's usage in ``chunks`` and parsed ``requests``.

    ``likely_meant`` suggests a label that has more chunks and differs only in case or surrounding spaces.
    """
    chunk_counts = (
        chunks.filter("departments IS NOT NULL")
        .groupBy(col("departments").alias("label"))
        .agg(count("*").alias("n_chunks"), count_distinct("path").alias("n_documents"))
    )
    requested_labels = requests.selectExpr("explode(rules['departments']) AS label")
    request_counts = requested_labels.groupBy("label").agg(
        count("*").alias("n_requests")
    )
    labels = materialize(
        chunk_counts.join(request_counts, "label", "full")
        .fillna(0)
        .withColumn("spelling", trim(lower("label")))
    )
    top_labels = labels.groupBy("spelling").agg(
        expr("min(struct(-n_chunks, label)).label AS top"),
        F.max("n_chunks").alias("n_top"),
    )
    return skew_aware_join(labels, top_labels, "spelling").selectExpr(
        "label",
        "n_chunks",
        "n_documents",
        "n_requests",
        "CASE WHEN n_top > n_chunks THEN top END AS likely_meant",
    )


def group_by_shared_text(chunks: DataFrame) -> DataFrame:
    """Assign each document to its connected component, where documents are linked by identical chunk text.

    Documents that share a text are linked to the first of them rather than pairwise, so boilerplate
    that appears in every document adds only one edge per document.
    """
    text_hash = when(col("chunked_text") != "", digest("chunked_text")).alias("text")
    chunk_hashes = materialize(
        chunks.filter("path IS NOT NULL")
        .select("path", "departments", text_hash)
        .distinct()
    )
    path_aggs = F.min("path").alias("first"), F.max("path").alias("last")
    path_ranges = (
        chunk_hashes.filter("text IS NOT NULL").groupBy("text").agg(*path_aggs)
    )
    edges = skew_aware_join(
        chunk_hashes, path_ranges.filter("first != last"), "text"
    ).select("path", "first")
    components = connected_components(edges).withColumnRenamed("node", "path")
    members = skew_aware_join(
        chunk_hashes.select("path", "departments").distinct(),
        components,
        "path",
        "left",
    ).withColumn("component", coalesce("component", "path"))
    members = materialize(members)
    groups = members.groupBy("component").agg(
        F.min("path").alias("group_path"),
        count_distinct("path").alias("n_documents"),
        expr("count(DISTINCT struct(departments)) AS n_labels"),
    )
    return skew_aware_join(
        members.select("path", "component").distinct(), groups, "component"
    ).drop("component")
