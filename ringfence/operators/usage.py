"""Endpoint usage reports. ``replies`` must be unique by ``request_id``, and ``chunks`` by primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    row_number,
    size,
    try_divide,
    when,
)

from ringfence.functions.text import split_lines, tokenize
from ringfence.functions.times import utc_date
from ringfence.operators.joins import skew_aware_join
from ringfence.operators.prompts import collect_in_rank_order
from ringfence.operators.requests import HTTP_OK, explode_served_hits


def join_hits_to_chunks(replies: DataFrame, chunks: DataFrame) -> DataFrame:
    """Inner join the logged hits to ``chunks``.

    Returns ``request_id``, ``rank``, ``chunk_id``, ``chunked_text`` and ``path``.
    """
    hits = explode_served_hits(replies.select("request_id", "hit_ids"))
    return skew_aware_join(
        hits, chunks.select("chunk_id", "chunked_text", "path"), "chunk_id"
    )


def group_by_document(hits: DataFrame) -> DataFrame:
    """Group each request's hits by source document, and rank the documents by their best hit."""
    rank_window = Window.partitionBy("request_id").orderBy("best_rank")
    return (
        hits.groupBy("request_id", "path")
        .agg(
            count("*").alias("n_hits"),
            F.min("rank").alias("best_rank"),
            array_join(collect_in_rank_order("chunk_id"), ",").alias("chunk_ids"),
        )
        .withColumn("document_rank", row_number().over(rank_window).cast("bigint"))
        .select(
            "request_id", "document_rank", "path", "n_hits", "best_rank", "chunk_ids"
        )
    )


def usage_per_document(replies: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count how often each document was served in successful replies, including documents never served."""
    chunk_paths = chunks.filter("path IS NOT NULL").select("chunk_id", "path")
    hit_stats = (
        skew_aware_join(
            explode_served_hits(replies.filter(col("status_code") == HTTP_OK)),
            chunk_paths,
            "chunk_id",
        )
        .groupBy("path")
        .agg(
            count("*").alias("n_hits"),
            expr("count_if(rank = 1) AS n_first"),
            count_distinct("request_id").alias("n_requests"),
            count_distinct("chunk_id").alias("n_served_chunks"),
            F.max("replied_at").alias("last_served_at"),
        )
    )
    return (
        chunk_paths.groupBy("path")
        .agg(count("*").alias("n_chunks"))
        .join(hit_stats, "path", "left")
        .fillna(0)
    )


def daily_context_volume(replies: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count retrieved characters per UTC day, and how many of them come from duplicate lines within a reply."""
    context_sizes = (
        join_hits_to_chunks(replies, chunks)
        .groupBy("request_id")
        .agg(split_lines(array_join(collect_list("chunked_text"), "\n")).alias("lines"))
        .selectExpr(
            "request_id",
            "bigint(length(array_join(lines, ''))) AS chars",
            "bigint(length(array_join(array_distinct(lines), ''))) AS distinct_chars",
        )
    )
    return (
        replies.join(context_sizes, "request_id", "left")
        .fillna(0, ["chars", "distinct_chars"])
        .groupBy(utc_date("replied_at").alias("reply_date"))
        .agg(
            count("*").alias("n_replies"),
            F.sum("chars").alias("total_chars"),
            expr("sum(chars - distinct_chars) AS repeated_chars"),
            F.max("chars").alias("max_chars"),
        )
    )


def compute_grounding_scores(answers: DataFrame, chunks: DataFrame) -> DataFrame:
    """For each ``request_id``, compute the fraction of distinct ``answer`` tokens found in its ``hit_ids`` chunks."""
    answer_tokens = answers.select(
        "request_id", array_distinct(tokenize("answer")).alias("said")
    )
    source_texts = (
        join_hits_to_chunks(answers, chunks)
        .groupBy("request_id")
        .agg(array_join(collect_list("chunked_text"), "\n").alias("source_text"))
    )
    return (
        answer_tokens.join(source_texts, "request_id", "left")
        .fillna("", "source_text")
        .select(
            "request_id",
            size("said").cast("bigint").alias("n_tokens"),
            size(array_intersect("said", tokenize("source_text")))
            .cast("bigint")
            .alias("n_grounded"),
        )
        .withColumn("grounded_share", try_divide("n_grounded", "n_tokens"))
    )


def usage_per_label(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return exact request counts and approximate distinct callers and latency percentiles per requested label.

    The sketches have a fixed size and are merged before the shuffle, so high-traffic labels do not cause skew.
    """
    latency_us = expr("unix_micros(replied_at) - unix_micros(received_at)")
    successful_replies = replies.filter(col("status_code") == HTTP_OK).select(
        "request_id", "replied_at"
    )
    return (
        requests.join(successful_replies, "request_id", "left")
        .select(
            expr("explode(rules['departments']) AS label"),
            "caller_id",
            when(latency_us >= 0, latency_us).alias("latency"),
        )
        .groupBy("label")
        .agg(
            count("*").alias("n_requests"),
            hll_sketch_estimate(hll_sketch_agg("caller_id", 14)).alias("n_callers"),
            count("latency").alias("n_timed"),
            percentile_approx("latency", [0.5, 0.95], 1000).alias("percentiles"),
        )
        .selectExpr(
            "label",
            "n_requests",
            "n_callers",
            "n_timed",
            "percentiles[0] AS p50_us",
            "percentiles[1] AS p95_us",
        )
    )
