"""Jobs for individual serving stages: requests, filters, passages, prompts, generation and replies."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import cardinality, col, from_json, posexplode, when

from ringfence.models.chat import ChatModel, ContextEcho
from ringfence.models.registry import create_chat_model
from ringfence.operators import prompts, requests
from ringfence.operators.joins import anti_join_stored
from ringfence.operators.usage import join_hits_to_chunks
from ringfence.operators.visibility import visibility_per_request
from ringfence.plans.inputs import Inputs
from ringfence.serving.client import questions_to_requests
from ringfence.settings import Settings
from ringfence.sources.request_files import read_requests, write_requests
from ringfence.sources.warehouse import Warehouse

CITATION_TEMPLATE = "[{document_uri}] {chunk_text}\n"


def parse_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate each request against the request schema and quarantine invalid ones with their raw JSON."""
    table = Warehouse(spark, warehouse).table("parsed_requests")
    invalid_json = when(col("error").isNotNull(), col("request_json")).alias(
        "request_json"
    )
    parsed = Inputs(spark, data_dir).requests()
    with table.transaction():
        stored = table.replace(
            parsed.select(
                "request_id", "error", "question", "n_messages", "filters", invalid_json
            )
        )
        invalid = stored.filter("error IS NOT NULL").selectExpr(
            "request_id", "request_json", "error AS reason"
        )
        table.replace(invalid, "quarantine")
    has_filters = when(col("error").isNull(), cardinality("filters") > 0).alias(
        "filtered"
    )
    return stored.select("request_id", "error", "question", "n_messages", has_filters)


def extract_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last message of each conversation, regardless of role."""
    return requests.extract_latest_questions(
        Inputs(spark, data_dir).table("conversations")
    )


def resolve_search_params(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Combine each valid request's filter with the configured search settings."""
    return requests.extract_search_parameters(
        Inputs(spark, data_dir).requests(), settings
    )


def filter_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks, documents and labels visible to each valid request."""
    inputs = Inputs(spark, data_dir)
    return visibility_per_request(inputs.requests(), inputs.sound_chunks())


def encode_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the batch questions as request files, then read them back and parse the question and department."""
    request_dir = Warehouse(spark, warehouse).files(f"requests/{uuid.uuid4().hex}")
    write_requests(
        questions_to_requests(Inputs(spark, data_dir).table("batch_questions")),
        request_dir,
    )
    schema = """messages array<struct<content: string>>,
                custom_inputs struct<filters: struct<departments: array<string>>>"""
    return (
        read_requests(spark, request_dir)
        .withColumn("sent", from_json("request_json", schema))
        .selectExpr(
            "request_id AS question_id",
            "request_json",
            "sent.messages[0].content AS question",
            "sent.custom_inputs.filters.departments[0] AS department",
        )
    )


def render_passage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each logged hit as a passage, with and without a document citation."""
    inputs = Inputs(spark, data_dir)
    return join_hits_to_chunks(inputs.replies(), inputs.sound_chunks()).select(
        "request_id",
        "rank",
        "chunk_id",
        prompts.format_passage().alias("passage"),
        prompts.format_passage(CITATION_TEMPLATE).alias("cited_passage"),
    )


def format_context(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Reconstruct the context passed to the model for each logged reply."""
    inputs = Inputs(spark, data_dir)
    contexts = _with_logged_contexts(
        inputs.replies().select("request_id"), inputs, settings
    )
    return contexts.selectExpr(
        "request_id", "bigint(size(hits)) AS n_passages", "context"
    )


def build_prompt(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build each valid request's two prompt messages from logged hits, to test templates without a new search."""
    inputs = Inputs(spark, data_dir)
    return (
        _with_logged_contexts(
            inputs.requests().filter("error IS NULL"), inputs, settings
        )
        .select(
            "request_id",
            posexplode(prompts.build_prompt_messages(settings.system_template)).alias(
                "position", "message"
            ),
        )
        .selectExpr("request_id", "position + 1L AS message_no", "message.*")
    )


def generate(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: Settings = Settings(),
    model: ChatModel | None = None,
) -> DataFrame:
    """Send the ``build_prompt`` prompts to a chat model and append the replies, skipping requests already stored."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, warehouse).table("model_replies")
    pending = inputs.requests().filter("error IS NULL")
    if table.exists():
        pending = anti_join_stored(pending, table.read(), "request_id")
    if model is None and isinstance(model := create_chat_model(settings), ContextEcho):
        model = replace(model, context_window=2000)
    replies = prompts.generate_answers(
        _with_logged_contexts(pending, inputs, settings), model, settings
    )
    table.append(replies.select("request_id", "answer", "truncated", "error"))
    return table.read()


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged reply into its answer text or error message."""
    parsed = requests.parse_replies(Inputs(spark, data_dir).replies())
    return parsed.select("request_id", "status_code", "answer", "error")


def _with_logged_contexts(
    rows: DataFrame, inputs: Inputs, settings: Settings
) -> DataFrame:
    return prompts.with_contexts(
        rows,
        join_hits_to_chunks(inputs.replies(), inputs.sound_chunks()),
        settings.passage_template,
    )
