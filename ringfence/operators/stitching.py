"""Reconstruct document text from overlapping chunks that have no recorded order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    length,
    md5,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from ringfence.functions.text import split_lines
from ringfence.operators.graphs import compute_chain_positions
from ringfence.operators.joins import skew_aware_join
from ringfence.session import materialize

_OVERLAP_KEY = ["seam_low", "seam_high"]


def stitch_chunks(
    chunks: DataFrame, min_overlap: int = 2, max_overlap: int = 20
) -> DataFrame:
    """Return ``path``, ``first_hash``, ``n_chunks`` and ``doc_text`` for each chain of a document's distinct chunks.

    A chunk follows another if it starts with the other's last ``min_overlap`` to ``max_overlap``
    lines. A link is kept only if it is unambiguous in both directions and is not part of a cycle.
    Only each chain's own text is collected, since that is the output value.
    """
    distinct_chunks = chunks.select("path", "chunked_text").dropna().distinct()
    nodes = materialize(
        distinct_chunks.withColumn("node", monotonically_increasing_id())
    )
    links = materialize(_find_mutual_links(nodes, min_overlap, max_overlap))
    positions = compute_chain_positions(
        nodes.select("path", "node").join(links, "node", "left"), near="path"
    )
    new_lines = F.slice(
        split_lines("chunked_text"), col("overlap") + 1, length("chunked_text")
    )
    return (
        nodes.join(positions.join(links, "node", "left"), "node")
        .withColumn(
            "text",
            when(col("position") == 0, col("chunked_text")).otherwise(
                array_join(new_lines, "\n")
            ),
        )
        .groupBy("path", "head")
        .agg(
            sort_array(collect_list(struct("position", "text")))["text"].alias("texts")
        )
        .select(
            "path",
            md5(col("texts")[0]).alias("first_hash"),
            size("texts").cast("bigint").alias("n_chunks"),
            array_join("texts", "\n").alias("doc_text"),
        )
    )


def _find_mutual_links(
    nodes: DataFrame, min_overlap: int, max_overlap: int
) -> DataFrame:
    """Return ``node``, ``previous`` and ``overlap`` for links where each chunk is the other's only match.

    To avoid pairwise comparison, each candidate prefix and suffix of lines is hashed to a join key.
    Each side of a key is aggregated to a count and the minimum and maximum node ID, which is
    enough to distinguish a unique match from an ambiguous one.
    """
    max_lines = f"least({max_overlap}, size(lines) - 1)"
    overlap_expr = "slice(lines, if(at_start, 1, -n), n)"
    boundary_hashes = (
        nodes.select("path", "node", split_lines("chunked_text").alias("lines"))
        .selectExpr(
            "*",
            f"explode(CASE WHEN {max_lines} >= {min_overlap} THEN sequence({min_overlap}, {max_lines}) END) AS n",
        )
        .selectExpr("*", "explode(array(true, false)) AS at_start")
        .selectExpr(
            "node",
            "n",
            "at_start",
            *(
                f"xxhash64({seed}, path, {overlap_expr}) AS {name}"
                for seed, name in enumerate(_OVERLAP_KEY)
            ),
        )
    )
    opposite_side_stats = boundary_hashes.groupBy(
        *_OVERLAP_KEY, expr("NOT at_start AS at_start")
    ).agg(
        count("*").alias("n_facing"),
        F.min("node").alias("low"),
        F.max("node").alias("high"),
    )
    unique_matches = (
        skew_aware_join(
            boundary_hashes, opposite_side_stats, [*_OVERLAP_KEY, "at_start"]
        )
        .filter("low != node OR high != node")
        .groupBy("node", "at_start")
        .agg(
            expr("min(if(low = node, high, low)) AS partner"),
            expr("max(if(high = node, low, high)) AS rival"),
            F.max("n_facing").alias("n_facing"),
            F.max("n").alias("overlap"),
        )
        .filter("partner = rival AND n_facing <= 2")
    )
    return (
        unique_matches.groupBy(
            expr("if(at_start, node, partner) AS node"),
            expr("if(at_start, partner, node) AS previous"),
            "overlap",
        )
        .count()
        .filter("count = 2")
        .drop("count")
    )
