"""Stub models wrapped in the hosted adapters, for offline dry runs and as a template for real clients."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ringfence.functions.templates import split_at_placeholder
from ringfence.models.embedders import HashedWords
from ringfence.models.hosted import CallPolicy, HostedChatModel, HostedEmbedder


def offline_embedder(
    dimension: int = 64, policy: CallPolicy = CallPolicy()
) -> HostedEmbedder:
    def connect() -> Callable[[list[str]], np.ndarray]:
        model = HashedWords(dimension).load()
        return lambda texts: model(pa.array(texts, pa.string()))

    return HostedEmbedder(
        "offline", dimension, connect, batch_size=512, policy=policy, build_steps=2
    )


def offline_chat_model(
    system_template: str, policy: CallPolicy = CallPolicy()
) -> HostedChatModel:
    prefix, suffix = split_at_placeholder(system_template, "context")

    def chat(
        messages: list[dict[str, str]], max_tokens: int, temperature: float
    ) -> dict[str, str]:
        words = re.findall(
            r"[^ \t\r\n]+",
            messages[0]["content"].removeprefix(prefix).removesuffix(suffix),
        )
        finish_reason = "length" if len(words) > max_tokens else "stop"
        return {"content": " ".join(words[:max_tokens]), "finish_reason": finish_reason}

    return HostedChatModel(lambda: chat, policy)
