"""Suggest a chunk's access label from the labels of its nearest neighbours in other documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, mode

from ringfence.functions.vectors import vector_key
from ringfence.models.folds import N_FOLDS, assign_fold
from ringfence.operators.joins import skew_aware_join
from ringfence.operators.kmeans import fit_kmeans, with_cells
from ringfence.operators.knn import find_nearest
from ringfence.operators.scoring import Ranking
from ringfence.session import materialize


def suggest_labels(vectors: DataFrame, n_neighbours: int = 7) -> DataFrame:
    """Return each valid vector's ``chunk_id``, ``departments``, ``fold``, ``suggested`` label and ``confidence``.

    Folds are assigned per document. Labels are predicted by a rank-weighted k-NN vote among labelled
    chunks in other folds, and the confidence is the winning label's share of the vote. Identical vectors
    in a fold are deduplicated into one *point*, which is queried once and votes once, with its most
    frequent label. Cells only narrow the search: a point with no neighbour in its own cell falls back
    to searching all cells.
    """
    keyed_vectors = vectors.withColumn("fold", assign_fold("path")).withColumn(
        "point", vector_key("embedding", "fold")
    )
    points = materialize(
        keyed_vectors.groupBy("point", "fold").agg(
            first("embedding").alias("embedding"),
            mode("departments", deterministic=True).alias("departments"),
        )
    )
    points = materialize(with_cells(points, fit_kmeans(points, passes=2).means[0]))
    candidates = points.filter("departments IS NOT NULL").selectExpr(
        "point AS chunk_id",
        "embedding",
        "departments",
        "string(cell) AS cell",
        "string(fold) AS fold",
    )
    other_folds_rule = f"'fold', cast(array_remove(sequence(0L, {N_FOLDS - 1}L), fold) AS array<string>)"
    ranking = Ranking(n_neighbours, carry=("departments",))

    def build_queries(df: DataFrame, rules_sql: str) -> DataFrame:
        return df.selectExpr(
            "point AS query_id", "embedding", f"map({rules_sql}) AS rules"
        )

    cell_queries = build_queries(
        points, f"'cell', array(string(cell)), {other_folds_rule}"
    )
    cell_hits = materialize(
        find_nearest(
            cell_queries, candidates, ranking, ["cell", "fold"], allow_broadcast=False
        )
    )
    unmatched = points.join(
        cell_hits.selectExpr("query_id AS point"), "point", "left_anti"
    )
    fallback_hits = find_nearest(
        materialize(build_queries(unmatched, other_folds_rule)),
        candidates,
        ranking,
        ["fold"],
    )
    suggestions = (
        cell_hits.unionByName(fallback_hits)
        .groupBy("query_id", "departments")
        .agg(F.sum(1 / col("rank")).alias("weight"))
        .groupBy(col("query_id").alias("point"))
        .agg(
            expr("max(struct(weight, departments)).departments AS suggested"),
            expr("max(weight) / sum(weight) AS confidence"),
        )
    )
    return skew_aware_join(
        keyed_vectors.select("chunk_id", "departments", "fold", "point"),
        suggestions,
        "point",
        "left",
    ).drop("point")
