"""Build passages, contexts and prompts from search hits, and generate answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from ringfence.functions.templates import render_template
from ringfence.models.chat import ChatModel
from ringfence.settings import Settings


def format_passage(template: str = Settings.passage_template) -> Column:
    """Format a hit as a passage. The template may use ``{chunk_text}`` and ``{document_uri}``."""
    return render_template(
        template, chunk_text=col("chunked_text"), document_uri=col("path")
    )


def collect_in_rank_order(column: Column | str) -> Column:
    """Aggregate ``column`` into an array sorted by ``rank``. Its size is bounded by the request's number of hits."""
    item = col(column) if isinstance(column, str) else column
    return sort_array(collect_list(struct("rank", item.alias("item"))))["item"]


def with_contexts(
    requests: DataFrame, hits: DataFrame, template: str = Settings.passage_template
) -> DataFrame:
    """Add each request's ``context`` (its passages in rank order) and ``hits`` (hit metadata without the text).

    Passages are not trimmed or merged. A request without hits gets an empty context and an empty array.
    """
    metadata = struct(
        *(name for name in hits.columns if name not in ("request_id", "chunked_text"))
    )
    contexts = hits.groupBy("request_id").agg(
        collect_in_rank_order(metadata).alias("hits"),
        array_join(collect_in_rank_order(format_passage(template)), "").alias(
            "context"
        ),
    )
    return requests.join(contexts, "request_id", "left").withColumns(
        {"hits": coalesce("hits", array()), "context": coalesce("context", lit(""))}
    )


def build_prompt_messages(system_template: str = Settings.system_template) -> Column:
    """Build a system message with the instructions and ``context``, followed by a user message with ``question``."""
    contents = {
        "system": render_template(system_template, context=col("context")),
        "user": col("question"),
    }
    return array(
        *(
            struct(lit(role).alias("role"), text.alias("content"))
            for role, text in contents.items()
        )
    )


def generate_answers(
    requests: DataFrame,
    model: ChatModel,
    settings: Settings = Settings(),
    condition: Column | bool = True,
) -> DataFrame:
    """Replace ``context`` with the model's ``answer`` and ``truncated``, or set ``error``.

    Rows that already have an ``error`` or do not satisfy ``condition`` are not sent to the model.
    Materialize the result before reusing it: each evaluation calls the model again.
    """
    messages = when(
        col("error").isNull() & condition,
        build_prompt_messages(settings.system_template),
    )
    replies = model.complete(
        requests.withColumn("messages", messages),
        settings.max_tokens,
        settings.temperature,
    )
    return replies.withColumns(
        {
            "answer": col("reply.answer"),
            "truncated": col("reply.truncated"),
            "error": coalesce("error", "reply.error"),
        }
    ).drop("context", "messages", "reply")
