"""Training jobs: an embedding model, a relevance model and label suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringfence.models import label_suggestions, relevance
from ringfence.models.term_weights import TfidfEmbedder
from ringfence.operators.evaluation import get_latest_verdicts
from ringfence.operators.joins import skew_aware_join
from ringfence.plans.inputs import Inputs
from ringfence.session import materialize
from ringfence.settings import Settings
from ringfence.sources.warehouse import Warehouse
from ringfence.stores.text_index import TextIndex


def train_embedder(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    k: int = Settings.k,
) -> DataFrame:
    """Train an embedding model on the chunk texts, build an index with it, and search it for each valid request.

    Relevance votes are joined only after the search, so they can be used to evaluate the model.
    """
    inputs = Inputs(spark, data_dir)
    index = _get_or_create_trained_index(inputs, Warehouse(spark, warehouse))
    hits = index.search(
        index.embed(
            materialize(inputs.requests().select("request_id", "question", "rules"))
        ),
        k,
    )
    judged_hits = hits.join(
        get_latest_verdicts(inputs.table("relevance_votes")),
        ["request_id", "chunk_id"],
        "left",
    )
    return judged_hits.select("request_id", "rank", "chunk_id", "distance", "relevant")


def train_relevance_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Train a relevance model on the votes and return an out-of-fold score for each voted question-chunk pair."""
    inputs = Inputs(spark, data_dir)
    questions = (
        inputs.requests().filter("error IS NULL").select("request_id", "question")
    )
    pairs = skew_aware_join(
        get_latest_verdicts(inputs.table("relevance_votes")), questions, "request_id"
    )
    pairs = skew_aware_join(
        pairs, inputs.sound_chunks().select("chunk_id", "chunked_text"), "chunk_id"
    )
    scored = relevance.train(
        Warehouse(spark, warehouse).table("relevance_model"), pairs
    )
    return scored.select("request_id", "chunk_id", "fold", "relevant", "score")


def suggest_labels(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store a suggested label per chunk vector for manual review. Existing labels are not modified."""
    suggestions = label_suggestions.suggest_labels(Inputs(spark, data_dir).vectors())
    return Warehouse(spark, warehouse).table("label_suggestions").replace(suggestions)


def _get_or_create_trained_index(inputs: Inputs, store: Warehouse) -> TextIndex:
    """Return the TF-IDF chunk index, training the model and building the index if they are not in the warehouse."""
    weights = store.table("term_weights")
    texts = inputs.sound_chunks().select("chunked_text")
    model = (
        TfidfEmbedder(weights)
        if weights.exists()
        else TfidfEmbedder.train(weights, texts)
    )
    return TextIndex.create(store.table("learned_index"), inputs.table("chunks"), model)
