"""The serving pipeline: request validation, retrieval and answer generation."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, md5, size, to_json

from ringfence.models.chat import ChatModel
from ringfence.models.registry import create_chat_model
from ringfence.operators.prompts import generate_answers, with_contexts
from ringfence.operators.requests import deny_unrestricted, parse_requests
from ringfence.session import materialize
from ringfence.settings import Settings
from ringfence.stores.text_index import TextIndex


class Responder:
    """Answers each request using the nearest chunks that match its filter.

    The filter is trusted input: it must be set by a system that has authenticated the caller.
    An unfiltered request can access every chunk unless ``settings.require_label_filter`` is enabled.
    """

    def __init__(
        self,
        index: TextIndex,
        settings: Settings = Settings(),
        model: ChatModel | None = None,
    ):
        self.index = index
        self.settings = settings
        self.model = model or create_chat_model(settings)

    @property
    def setup(self) -> dict:
        """The configuration that determines an answer, excluding the request and the index contents."""
        models = {
            "embedder": self.index.embedder.identity,
            "model": type(self.model).__name__,
        }
        return {**asdict(self.settings), **models, "index": self.index.table.name}

    def respond(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, valid or not. Each input row needs a unique ``request_id`` and ``request_json``.

        The result has the remaining input columns, the ``parse_requests`` columns, and ``hits``, ``answer``
        and ``truncated``. Every evaluation of the result calls the model again, so write it only once.
        """
        return self.answer(materialize(self.admit(requests)))

    def admit(self, requests: DataFrame) -> DataFrame:
        """Parse the requests and set ``error`` on those that are invalid or denied."""
        parsed = parse_requests(
            requests, self.index.roles, self.index.extra_filter_columns
        ).drop("request_json")
        return (
            deny_unrestricted(parsed) if self.settings.require_label_filter else parsed
        )

    def answer(self, parsed_requests: DataFrame) -> DataFrame:
        """Run retrieval and generation for materialized requests. Requests with an ``error`` skip both steps."""
        questions = self.index.embed(parsed_requests.filter("error IS NULL"))
        hits = self.index.retrieve(
            questions, self.settings.k, self.settings.approximate
        )
        contexts = with_contexts(
            parsed_requests.drop("rules"), hits, self.settings.passage_template
        )
        return generate_answers(contexts, self.model, self.settings)


def summarize_answers(answers: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, ``n_hits``, comma-separated ``hit_ids``, ``answer`` and ``error``."""
    return answers.select(
        *leading_columns,
        size("hits").cast("bigint").alias("n_hits"),
        expr(
            "CASE WHEN error IS NULL OR size(hits) > 0 THEN array_join(hits.chunk_id, ',') END AS hit_ids"
        ),
        "answer",
        "error",
    )


def build_retrieval_trace(answers: DataFrame) -> DataFrame:
    """Return one row per valid request and hit, with its question and filters. Requests with no hits get rank 0."""
    return (
        answers.filter("question IS NOT NULL")
        .select(
            "request_id",
            "question",
            to_json("filters").alias("filters_json"),
            md5("answer").alias("answer_hash"),
            "hits",
        )
        .withColumn("hit", explode_outer("hits"))
        .selectExpr(
            "request_id",
            "coalesce(hit.rank, 0L) AS rank",
            "question",
            "filters_json",
            "hit.chunk_id",
            "hit.path",
            "hit.distance",
            "answer_hash",
        )
    )
