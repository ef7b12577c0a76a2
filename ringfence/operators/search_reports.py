"""Search quality reports: hits lost to access filters, topic coverage gaps, and result changes after a sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    avg,
    broadcast,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from ringfence.functions.access import empty_rules, satisfies_rules
from ringfence.operators.audits import check_hit_access
from ringfence.operators.kmeans import fit_kmeans, with_cells
from ringfence.operators.knn import find_nearest
from ringfence.operators.prompts import collect_in_rank_order
from ringfence.operators.scoring import Ranking
from ringfence.session import materialize


def measure_filter_losses(
    queries: DataFrame, chunks: DataFrame, k: int, rule_columns: Sequence[str]
) -> DataFrame:
    """Compare filtered and unfiltered search results for each query that has access rules.

    Returns the filtered hit count and best distance, the number of unfiltered hits that the rules
    allow, and the top hit that they exclude. Both searches share a single scan of the chunks.
    """
    restricted_queries = queries.filter("cardinality(rules) > 0")
    query_variants = restricted_queries.withColumn(
        "open", explode(lit([False, True]))
    ).select(
        struct("query_id", "open").alias("query_id"),
        "embedding",
        when(col("open"), empty_rules()).otherwise(col("rules")).alias("rules"),
    )
    passthrough_columns = tuple(name for name in rule_columns if name != "chunk_id")
    neighbors = find_nearest(
        query_variants, chunks, Ranking(k, carry=passthrough_columns), rule_columns
    )
    hits = neighbors.select(
        "query_id.*", "rank", "chunk_id", "distance", *passthrough_columns
    )
    top_hidden_hit = expr(
        "min(struct(rank, chunk_id, departments, distance)) FILTER (WHERE open AND NOT visible)"
    )
    return (
        restricted_queries.select("query_id", "rules")
        .join(hits, "query_id", "left")
        .withColumn("visible", satisfies_rules(rule_columns))
        .groupBy("query_id")
        .agg(
            expr("count_if(NOT open) AS n_hits"),
            expr("min(distance) FILTER (WHERE NOT open) AS best_distance"),
            expr("count_if(open AND visible) AS n_open_visible"),
            top_hidden_hit["chunk_id"].alias("hidden_id"),
            top_hidden_hit["departments"].alias("hidden_departments"),
            top_hidden_hit["distance"].alias("hidden_distance"),
        )
    )


def find_topic_gaps(
    queries: DataFrame, chunks: DataFrame, rule_columns: Sequence[str]
) -> DataFrame:
    """Return each query's ``topic``, its distance to the nearest visible chunk, and the topic's mean distance."""
    queries = materialize(queries.repartition("query_id"))
    topics = with_cells(queries, fit_kmeans(queries).centres[0]).selectExpr(
        "query_id", "cell AS topic"
    )
    top_hits = find_nearest(queries, chunks, Ranking(1), rule_columns).selectExpr(
        "query_id", "distance AS best_distance"
    )
    distances = materialize(topics.join(top_hits, "query_id", "left"))
    topic_gaps = distances.groupBy("topic").agg(avg("best_distance").alias("topic_gap"))
    # Safe to broadcast: there is one row per centroid, and the number of centroids is bounded.
    return distances.join(broadcast(topic_gaps), "topic").select(
        "query_id", "topic", "best_distance", "topic_gap"
    )


def find_changed_hits(
    requests: DataFrame, before: DataFrame, after: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return requests whose ranked hits changed. ``n_revoked`` counts previous hits that ``chunks`` no longer allow."""
    before_hits = check_hit_access(
        before.join(requests.select("request_id", "rules"), "request_id"), chunks
    )
    hits = before_hits.select("request_id", "rank", "chunk_id", "allowed").unionByName(
        after, allowMissingColumns=True
    )
    is_before = col("allowed").isNotNull()
    return (
        hits.groupBy("request_id")
        .agg(
            array_compact(
                collect_in_rank_order(when(is_before, col("chunk_id")))
            ).alias("earlier"),
            array_compact(
                collect_in_rank_order(when(~is_before, col("chunk_id")))
            ).alias("later"),
            expr("count_if(NOT allowed) AS n_revoked"),
        )
        .filter("earlier != later")
        .selectExpr(
            "request_id",
            "array_join(earlier, ',') AS before_ids",
            "array_join(later, ',') AS after_ids",
            "bigint(size(array_intersect(earlier, later))) AS n_kept",
            "n_revoked",
        )
    )
