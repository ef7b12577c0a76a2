"""Exact, approximate and quantized search jobs, plus search quality reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringfence.functions.access import empty_rules, rules_from_lists
from ringfence.operators import evaluation, search_reports
from ringfence.operators.kmeans import fit_kmeans, with_cells
from ringfence.operators.knn import find_nearest
from ringfence.operators.scoring import Ranking
from ringfence.plans.inputs import (
    EXACT_SEARCH_SETTINGS,
    VECTOR_DIMENSION,
    VECTOR_RULE_COLUMNS,
    Inputs,
)
from ringfence.session import materialize
from ringfence.settings import Settings
from ringfence.sources.warehouse import Warehouse
from ringfence.stores.code_index import QuantizedIndex
from ringfence.stores.vector_index import VectorIndex

VECTOR_INDEX = "vector_index"
# Embeddings from a trained model cluster by topic, so a probe depth below the default is enough.
VECTOR_PROBE_DEPTH = 2.5


def similarity_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
) -> DataFrame:
    """Return the nearest chunks for each probe question, without filtering by label."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index(Warehouse(spark, warehouse), settings)
    probes = inputs.table("probe_questions").selectExpr(
        "probe_id AS request_id", "question"
    )
    hits = index.retrieve(
        index.embed(probes.withColumn("rules", empty_rules())),
        settings.k,
        settings.approximate,
    )
    return hits.selectExpr(
        "request_id AS probe_id", "rank", "chunk_id", "chunked_text", "path", "distance"
    )


def project_hits(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
) -> DataFrame:
    """Return each batch question's hits within its department in retriever format: key, text and URI, but no label."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index(Warehouse(spark, warehouse), settings)
    rules = rules_from_lists(departments="array(department)").alias("rules")
    questions = inputs.table("batch_questions").select(
        col("question_id").alias("request_id"), "question", rules
    )
    return index.retrieve(
        index.embed(questions), settings.k, settings.approximate
    ).selectExpr(
        "request_id AS question_id",
        "rank",
        "chunk_id AS primary_key",
        "chunked_text AS chunk_text",
        "path AS document_uri",
    )


def filtered_knn_join(
    spark: SparkSession, data_dir: str, k: int = Settings.k
) -> DataFrame:
    """Return each query vector's exact nearest neighbours among the chunk vectors that match its filter."""
    inputs = Inputs(spark, data_dir)
    return find_nearest(
        inputs.vector_queries(),
        inputs.vectors(spread=True),
        Ranking(k),
        VECTOR_RULE_COLUMNS,
    )


def ann_knn_join(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    k: int = Settings.k,
) -> DataFrame:
    """Approximate ``filtered_knn_join`` using a single stored ANN index for all filters."""
    inputs = Inputs(spark, data_dir)
    return _build_vector_index(inputs, warehouse).search_vectors(
        inputs.vector_queries(), k, approximate=True
    )


def sync_ann_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    k: int = Settings.k,
) -> DataFrame:
    """Apply deletes and label updates to the stored ANN index without retraining, then search it."""
    inputs = Inputs(spark, data_dir)
    index = _build_vector_index(inputs, warehouse)
    index.apply_changes(inputs.table("chunk_changes"))
    return index.search_vectors(inputs.vector_queries(), k, approximate=True)


def compressed_knn_join(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    k: int = Settings.k,
    candidates: int = 100,
) -> DataFrame:
    """Approximate ``filtered_knn_join`` by selecting ``candidates`` from stored 16-byte quantized codes."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, warehouse).table("code_index")
    index = QuantizedIndex.create(
        table,
        inputs.table("chunk_vectors"),
        VECTOR_DIMENSION,
        probe_depth=VECTOR_PROBE_DEPTH,
    )
    return index.search(inputs.vector_queries(), k, candidates)


def train_index_cells(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run k-means to convergence, store the ANN index, and return each vector's cell and distance to its centroid."""
    vectors = materialize(Inputs(spark, data_dir).vectors(spread=True))
    kmeans = fit_kmeans(vectors)
    table = Warehouse(spark, warehouse).table(VECTOR_INDEX)
    index = VectorIndex.from_vectors(
        table, vectors, VECTOR_DIMENSION, kmeans.centres[0], VECTOR_PROBE_DEPTH
    )
    assignments = with_cells(index.chunks(), kmeans.centres[0], kmeans.means[0])
    return assignments.select("chunk_id", "departments", "cell", "distance")


def ann_recall_curve(
    spark: SparkSession,
    data_dir: str,
    probes: tuple[int, ...] = (1, 2, 4, 8, 16),
    k: int = Settings.k,
) -> DataFrame:
    """Measure recall and search cost by number of cells probed, up to a full scan."""
    inputs = Inputs(spark, data_dir)
    vectors = materialize(inputs.vectors(spread=True))
    centroids = fit_kmeans(vectors, max(probes), passes=3).means[0]
    chunks = materialize(with_cells(vectors, centroids))
    return evaluation.compute_recall_curve(
        inputs.vector_queries(), chunks, centroids, k, probes, VECTOR_RULE_COLUMNS
    )


def filter_cost(spark: SparkSession, data_dir: str, k: int = Settings.k) -> DataFrame:
    """Report each filtered query's retrieval loss from filtering and the owner of its best excluded match."""
    inputs = Inputs(spark, data_dir)
    return search_reports.measure_filter_losses(
        inputs.vector_queries(), inputs.vectors(spread=True), k, VECTOR_RULE_COLUMNS
    )


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the queries into topics and report which are poorly covered by the visible chunks."""
    inputs = Inputs(spark, data_dir)
    return search_reports.find_topic_gaps(
        inputs.vector_queries(), inputs.vectors(spread=True), VECTOR_RULE_COLUMNS
    )


def sync_impact(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = EXACT_SEARCH_SETTINGS,
) -> DataFrame:
    """Replay the valid requests before and after a trial sync and return those whose hits change."""
    inputs = Inputs(spark, data_dir)
    index = inputs.trial_index(Warehouse(spark, warehouse), settings)
    requests = materialize(inputs.requests().select("request_id", "question", "rules"))
    search = partial(
        index.search, index.embed(requests), settings.k, settings.approximate
    )
    hits_before = search()
    index.apply_changes(inputs.table("chunk_changes"))
    return search_reports.find_changed_hits(
        requests, hits_before, search(), index.chunks()
    )


def _build_vector_index(inputs: Inputs, warehouse: str | None) -> VectorIndex:
    table = Warehouse(inputs.spark, warehouse).table(VECTOR_INDEX)
    return VectorIndex.from_vectors(
        table, inputs.table("chunk_vectors"), VECTOR_DIMENSION, None, VECTOR_PROBE_DEPTH
    )
