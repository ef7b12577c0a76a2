"""Chat models that generate answers from prompts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    octet_length,
    struct,
    substring,
    substring_index,
    trim,
    when,
)

from ringfence.functions.templates import split_at_placeholder
from ringfence.functions.text import normalize_whitespace, word_count
from ringfence.settings import Settings


class ChatModel(ABC):
    """Base class for models that generate replies to a DataFrame of prompts."""

    @abstractmethod
    def complete(
        self, prompts: DataFrame, max_tokens: int, temperature: float
    ) -> DataFrame:
        """Add ``reply``, a ``struct<answer, truncated, error>``, for each row's ``messages``.

        A failure sets ``error`` on the affected row only. Null messages get a null reply without calling the model.
        """


@dataclass(frozen=True)
class ContextEcho(ChatModel):
    """Offline stub that returns the first ``max_tokens`` words of the prompt's context, or the last if ``from_end``.

    If ``context_window`` is set, prompts with more words than that are rejected, as they would be by a real model.
    """

    system_template: str = Settings.system_template
    context_window: int | None = None
    from_end: bool = False

    def complete(
        self, prompts: DataFrame, max_tokens: int, temperature: float
    ) -> DataFrame:
        prefix_len, suffix_len = (
            length(normalize_whitespace(lit(text)))
            for text in split_at_placeholder(self.system_template, "context")
        )
        context = trim(
            substring(
                "_system", prefix_len + 1, length("_system") - prefix_len - suffix_len
            )
        )
        n_words = -max_tokens if self.from_end else max_tokens
        is_too_long = lit(False)
        if self.context_window is not None:
            question = normalize_whitespace(expr("messages[1].content"))
            is_too_long = (
                word_count(col("_system")) + word_count(question) > self.context_window
            )
        reply = struct(
            when(~col("_refused"), col("_answer")).alias("answer"),
            when(
                ~col("_refused"), octet_length("_answer") < octet_length("_context")
            ).alias("truncated"),
            when(col("_refused"), "too_long").alias("error"),
        )
        return (
            prompts.withColumn(
                "_system", normalize_whitespace(expr("messages[0].content"))
            )
            .withColumn("_context", context)
            .withColumns(
                {
                    "_answer": substring_index("_context", " ", n_words),
                    "_refused": is_too_long,
                }
            )
            .withColumn("reply", when(col("_context").isNotNull(), reply))
            .drop("_system", "_context", "_answer", "_refused")
        )
