"""Retrieval quality metrics, measured against human relevance votes or exact search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    max_by,
    row_number,
    struct,
)

from ringfence.functions.access import satisfies_rules
from ringfence.functions.vectors import matrix_to_list_array, squared_distance
from ringfence.operators.joins import skew_aware_join
from ringfence.operators.knn import find_nearest
from ringfence.operators.requests import explode_served_hits
from ringfence.operators.scoring import Ranking
from ringfence.operators.visibility import view_id, visible_counts
from ringfence.session import materialize


def get_latest_verdicts(votes: DataFrame) -> DataFrame:
    """Return the latest vote per request and chunk, ignoring unsure (null) votes."""
    latest = max_by("relevant", struct("voted_at", "vote_id")).alias("relevant")
    return (
        votes.filter("relevant IS NOT NULL")
        .groupBy("request_id", "chunk_id")
        .agg(latest)
    )


def find_accessible_targets(
    requests: DataFrame, votes: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return the relevant request-chunk pairs whose chunk exists in ``chunks`` and satisfies the request's rules."""
    return (
        _get_relevant_pairs(requests, votes, chunks)
        .filter(satisfies_rules())
        .select("request_id", "chunk_id")
    )


def count_withheld_by_label(
    requests: DataFrame, votes: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Count relevant chunks excluded by a request's label filter, per requested label and chunk label.

    ``n_unanswerable`` counts the affected requests that had no access to any relevant chunk.
    """
    pairs = _get_relevant_pairs(
        requests.filter("rules['departments'] IS NOT NULL"), votes, chunks
    )
    requested_labels = expr("rules['departments'] AS asked")
    pairs = materialize(
        pairs.select(
            "request_id",
            "chunk_id",
            "departments",
            requested_labels,
            satisfies_rules().alias("allowed"),
        )
    )
    answerability = pairs.groupBy("request_id").agg(
        bool_or("allowed").alias("answerable")
    )
    return (
        skew_aware_join(
            pairs.filter("array_contains(asked, departments) IS NOT TRUE"),
            answerability,
            "request_id",
        )
        .withColumn("asked_label", explode_outer("asked"))
        .groupBy("asked_label", col("departments").alias("owner_label"))
        .agg(
            count_distinct("request_id").alias("n_requests"),
            expr(
                "count(DISTINCT request_id) FILTER (WHERE NOT answerable) AS n_unanswerable"
            ),
            count_distinct("chunk_id").alias("n_chunks"),
        )
    )


def score_hits(
    hits: DataFrame, targets: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Compute recall, precision and reciprocal rank of ``hits`` for each request in ``targets`` and cutoff ``k``."""
    ranks = (
        hits.filter(col("rank") <= max(k_values))
        .groupBy("request_id", "chunk_id")
        .agg(F.min("rank").alias("rank"))
    )
    return (
        targets.join(ranks, ["request_id", "chunk_id"], "left")
        .groupBy("request_id")
        .agg(count("*").alias("n_relevant"), collect_list("rank").alias("ranks"))
        .withColumn("k", explode(lit(list(k_values)).cast("array<bigint>")))
        .selectExpr("*", "filter(ranks, position -> position <= k) AS found")
        .selectExpr(
            "request_id",
            "k",
            "n_relevant",
            "bigint(size(found)) AS n_found",
            "size(found) / n_relevant AS recall",
            "size(found) / k AS precision",
            "coalesce(1 / array_min(found), 0D) AS reciprocal_rank",
        )
    )


def score_served_hits(responses: DataFrame, votes: DataFrame, k: int) -> DataFrame:
    """Score the top ``k`` logged hits of each request that has a relevant chunk."""
    scores = score_hits(
        explode_served_hits(responses),
        get_latest_verdicts(votes).filter("relevant"),
        [k],
    )
    return scores.drop("k").withColumnsRenamed(
        {"recall": f"recall_at_{k}", "precision": f"precision_at_{k}"}
    )


def mean_scores(scores: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Return one row of mean scores for each of ``k_values``, even if no request was scored."""
    means = scores.groupBy("k").agg(
        count("*").alias("n_requests"),
        avg("recall").alias("mean_recall"),
        avg("precision").alias("mean_precision"),
        avg("reciprocal_rank").alias("mrr"),
    )
    cutoffs = scores.sparkSession.range(1).select(
        explode(lit(list(k_values)).cast("array<bigint>")).alias("k")
    )
    return cutoffs.join(means, "k", "left").fillna(0, "n_requests")


def compute_recall_curve(
    queries: DataFrame,
    chunks: DataFrame,
    centres: np.ndarray,
    k: int,
    probe_counts: Sequence[int],
    rule_columns: Sequence[str],
) -> DataFrame:
    """Compute recall and fraction scanned when each query probes only its nearest cells with visible chunks.

    An exact hit is found if and only if its ``cell`` is probed, so one exact search and the
    visible chunk counts per cell are enough to compute the whole curve.
    """
    queries = queries.withColumn("view_id", view_id())
    views = queries.select("view_id", "rules").dropDuplicates(["view_id"])
    visible_per_cell = (
        visible_counts(views, chunks, col("cell"), rule_columns)
        .groupBy("view_id", col("group").alias("cell"))
        .agg(F.sum("n_chunks").alias("n_visible"))
    )
    centre_rows = pa.table(
        {"cell": np.arange(len(centres)), "centre": matrix_to_list_array(centres)}
    )
    distance_window = Window.partitionBy("query_id").orderBy("gap", "cell")
    ranked_cells = (
        skew_aware_join(queries, visible_per_cell, "view_id")
        .join(
            queries.sparkSession.createDataFrame(
                centre_rows, "cell bigint, centre array<double>"
            ),
            "cell",
        )
        .select(
            "query_id",
            "cell",
            "n_visible",
            squared_distance("embedding", "centre").alias("gap"),
        )
        .withColumn("turn", row_number().over(distance_window))
    )
    exact_hits = find_nearest(
        queries, chunks, Ranking(k, carry=("cell",)), rule_columns
    )
    hits_per_cell = exact_hits.groupBy("query_id", "cell").agg(
        count("*").alias("n_hits")
    )
    points = ", ".join(
        f"""struct({n}L AS n_probes,
                   coalesce(sum(n_hits), 0) AS exact_hits,
                   coalesce(sum(n_visible), 0) AS visible_pairs,
                   coalesce(sum(n_hits) FILTER (WHERE turn <= {n}), 0) / sum(n_hits) AS recall,
                   sum(n_visible) FILTER (WHERE turn <= {n}) / sum(n_visible) AS scanned_share)"""
        for n in probe_counts
    )
    curve = ranked_cells.join(hits_per_cell, ["query_id", "cell"], "left").selectExpr(
        f"array({points}) AS points"
    )
    return curve.select(inline("points"))


def _get_relevant_pairs(
    requests: DataFrame, votes: DataFrame, chunks: DataFrame
) -> DataFrame:
    relevant = skew_aware_join(
        get_latest_verdicts(votes).filter("relevant"),
        requests.select("request_id", "rules"),
        "request_id",
    )
    return skew_aware_join(relevant, chunks, "chunk_id")
