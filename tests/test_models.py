"""Tests for the offline hashing embedder and the hosted model adapters."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ringfence.functions.text import tokenize
from ringfence.models.embedders import HashedWords
from ringfence.models.hosted import CallPolicy, HostedChatModel, HostedEmbedder
from tests import brute_force
from tests.compare import rows
from tests.tables import make_dataframe


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("aΣσ.'İß_1²\u0301 \n\u00a0"), min_size=1))
def test_hashing_embedder_matches_reference_implementation(texts):
    assert HashedWords().load()(pa.array(texts, pa.string())).tolist() == list(
        map(brute_force.embed, texts)
    )


def test_spark_tokenizer_matches_reference_implementation(spark):
    texts = sorted(
        ["", "ΟΔΟΣ, ΟΔΟΣ", "İstanbul STRAẞE", "x_y ½ Ⅷ e\u0301", "休暇😀ДОМ 𝐀𐐀"]
    )
    tokens_df = make_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select("text", tokenize("text"))
    assert rows(tokens_df) == [(text, brute_force.tokens(text)) for text in texts]


def make_flaky_call(n_failures: int, error: Exception):
    call_times = []

    def call():
        call_times.append(time.monotonic())
        if len(call_times) <= n_failures:
            raise error
        return "done"

    return call, call_times


def test_transient_errors_are_retried_up_to_max_attempts():
    policy = CallPolicy(attempts=3, first_pause_seconds=0.001)
    assert policy.govern(make_flaky_call(2, TimeoutError())[0])() == "done"
    with pytest.raises(TimeoutError):
        policy.govern(make_flaky_call(3, TimeoutError())[0])()


def test_non_transient_errors_are_not_retried():
    call, call_times = make_flaky_call(1, ValueError())
    with pytest.raises(ValueError):
        CallPolicy().govern(call)()
    assert len(call_times) == 1


def test_calls_respect_rate_limit():
    call, call_times = make_flaky_call(0, ValueError())
    rate_limited_call = CallPolicy(calls_per_second=50).govern(call)
    for _ in range(6):
        rate_limited_call()
    assert call_times[-1] - call_times[0] >= 0.09


@pytest.mark.parametrize("vector", [[1.0], [1.0, float("nan")]])
def test_invalid_embeddings_fail_the_job(spark, vector):
    embedder = HostedEmbedder("faulty", 2, lambda: lambda texts: [vector] * len(texts))
    with pytest.raises(PythonException, match="must return finite numbers"):
        make_dataframe(spark, [("a",)], "text string").select(
            embedder.embed("text")
        ).collect()


def test_malformed_chat_reply_affects_only_its_own_row(spark):
    # Stub replies, one of which contains an unpaired surrogate.
    replies = {
        "a": "fine",
        "b": {"content": "cut", "finish_reason": "length"},
        "c": {"content": 1},
        "d": "\ud800",
    }
    model = HostedChatModel(
        lambda: lambda messages, **_: replies[messages[0]["content"]]
    )
    prompts = [(name, [{"role": "user", "content": name}]) for name in "abcde"] + [
        ("f", None)
    ]
    schema = "name string, messages array<struct<role: string, content: string>>"
    assert rows(
        model.complete(make_dataframe(spark, prompts, schema), 10, 0.0).select(
            "name", "reply.*"
        )
    ) == [
        ("a", "fine", False, None),
        ("b", "cut", True, None),
        ("c", None, None, "bad_reply"),
        ("d", "?", False, None),
        ("e", None, None, "'e'"),
        ("f", None, None, None),
    ]
