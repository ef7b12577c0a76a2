"""Adapters that run user-supplied embedding and chat models with rate limiting and retries.

Each adapter takes a ``connect`` function. It runs once per task on the executor, where it may read
credentials, open a client or load weights, and returns a function that makes a single model call.
"""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ringfence.functions.batches import slice_by_bytes
from ringfence.models.chat import ChatModel
from ringfence.models.embedders import Embedder

# Prompts and replies use several times more memory as Python objects than in an Arrow batch.
_PROMPT_BYTES_PER_THREAD = 2**19


@dataclass(frozen=True)
class CallPolicy:
    """Per-task rate limit, concurrency and retry settings for model calls.

    A service receives up to ``calls_per_second`` times the number of running tasks, so set it to the
    service's quota divided by the cluster's task slots. Errors of the ``transient`` types are
    retried with exponential backoff and jitter.
    """

    calls_per_second: float | None = None
    concurrent_calls: int = 1
    attempts: int = 4
    first_pause_seconds: float = 1.0
    transient: tuple[type[Exception], ...] = (OSError,)

    def __post_init__(self) -> None:
        if min(self.attempts, self.concurrent_calls) < 1:
            raise ValueError("attempts and concurrent_calls must be at least 1")

    def govern(self, call: Callable[..., Any]) -> Callable[..., Any]:
        """Wrap ``call`` with rate limiting and retries. The wrapper can be shared between threads."""
        lock, next_call_time = threading.Lock(), 0.0

        def call_with_rate_limit(*args: Any, **kwargs: Any) -> Any:
            nonlocal next_call_time
            if self.calls_per_second:
                with lock:
                    time.sleep(max(0.0, next_call_time - time.monotonic()))
                    next_call_time = time.monotonic() + 1 / self.calls_per_second
            return call(*args, **kwargs)

        def call_with_retries(*args: Any, **kwargs: Any) -> Any:
            for attempt in range(self.attempts - 1):
                try:
                    return call_with_rate_limit(*args, **kwargs)
                except self.transient:
                    time.sleep(
                        random.uniform(0.5, 1) * self.first_pause_seconds * 2**attempt
                    )
            return call_with_rate_limit(*args, **kwargs)

        return call_with_retries


@dataclass(frozen=True)
class HostedEmbedder(Embedder):
    """An embedding model called with lists of up to ``batch_size`` texts. A persistent error fails the job."""

    name: str
    dimension: int
    connect: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]]
    batch_size: int = 64
    policy: CallPolicy = CallPolicy()
    build_steps: int = 8

    @property
    def identity(self) -> str:
        return f"hosted/{self.name}/{self.dimension}"

    def load(self) -> Callable[[pa.Array], np.ndarray]:
        call = self.policy.govern(self.connect())

        def embed(texts: pa.Array) -> np.ndarray:
            batches = map(list, batched(texts.to_pylist(), self.batch_size))
            with ThreadPoolExecutor(self.policy.concurrent_calls) as pool:
                return np.concatenate(list(pool.map(call, batches)))

        return embed


@dataclass(frozen=True)
class HostedChatModel(ChatModel):
    """A chat model called as ``call(messages, max_tokens=..., temperature=...)``.

    The call returns the answer text, or a dict with ``content`` and optionally ``finish_reason``.
    """

    connect: Callable[[], Callable[..., str | dict[str, Any]]]
    policy: CallPolicy = CallPolicy()

    def complete(
        self, prompts: DataFrame, max_tokens: int, temperature: float
    ) -> DataFrame:
        reply_type = pa.struct(
            [("answer", pa.string()), ("truncated", pa.bool_()), ("error", pa.string())]
        )

        def complete_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            call = self.policy.govern(self.connect())

            def complete_prompt(
                messages: list[dict[str, str]] | None,
            ) -> dict[str, Any] | None:
                if messages is None:
                    return None
                try:
                    return _parse_reply(
                        call(messages, max_tokens=max_tokens, temperature=temperature)
                    )
                except Exception as error:
                    return {
                        "error": _replace_lone_surrogates(str(error))
                        or type(error).__name__
                    }

            with ThreadPoolExecutor(self.policy.concurrent_calls) as pool:
                for batch in batches:
                    for sub_batch in slice_by_bytes(
                        batch, _PROMPT_BYTES_PER_THREAD * self.policy.concurrent_calls
                    ):
                        yield pa.array(
                            pool.map(complete_prompt, sub_batch.to_pylist()), reply_type
                        )

        schema = "struct<answer: string, truncated: boolean, error: string>"
        completion_udf = arrow_udf(complete_batches, schema).asNondeterministic()
        return prompts.withColumn("reply", completion_udf("messages"))


def _parse_reply(response: Any) -> dict[str, Any]:
    fields = response if isinstance(response, dict) else {"content": response}
    if not isinstance(fields.get("content"), str):
        return {"error": "bad_reply"}
    return {
        "answer": _replace_lone_surrogates(fields["content"]),
        "truncated": fields.get("finish_reason") == "length",
    }


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which would fail the whole batch when it is serialized back to Spark."""
    return text.encode(errors="replace").decode()
