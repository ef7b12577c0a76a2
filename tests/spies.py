"""Fake models that log their inputs to a file so tests can inspect calls made on executors."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa

from ringfence.models.embedders import HashedWords
from ringfence.models.hosted import CallPolicy, HostedChatModel, HostedEmbedder


class ModelSpy:
    """Factory for fake models that record calls and raise on any input containing the text passed to ``fail_on``."""

    def __init__(self, log_dir: Path):
        self._log = log_dir / "calls.jsonl"
        self._poison = log_dir / "poison.txt"
        self._log.touch()
        self.fail_on("")

    def fail_on(self, text: str) -> None:
        self._poison.write_text(text)

    def take_calls(self) -> list:
        """Return the recorded inputs in sorted order and clear the log."""
        calls = sorted(map(json.loads, self._log.read_text().splitlines()))
        self._log.write_text("")
        return calls

    def embedder(self, dimension: int = 64) -> HostedEmbedder:
        record_call = self._noting()
        model = HashedWords(dimension)

        def embed(texts):
            for text in texts:
                record_call(text, text)
            return model.load()(pa.array(texts, pa.string()))

        return HostedEmbedder("spy", dimension, lambda: embed, build_steps=2)

    def chat_model(self) -> HostedChatModel:
        record_call = self._noting()

        def chat(messages, max_tokens, temperature):
            system_prompt, user_prompt = (message["content"] for message in messages)
            record_call(
                user_prompt, [user_prompt, system_prompt, max_tokens, temperature]
            )
            return f"About {user_prompt}"

        return HostedChatModel(lambda: chat, CallPolicy(concurrent_calls=2))

    def _noting(self):
        log_path, fail_on_path = self._log, self._poison

        def record_call(text, entry):
            if fail_on_path.read_text() and fail_on_path.read_text() in text:
                raise RuntimeError("model unavailable")
            with log_path.open("a") as file:
                file.write(json.dumps(entry) + "\n")

        return record_call
