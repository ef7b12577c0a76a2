"""Tests for token budget allocation and sampling, checked against a sequential scan of each leaf."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ringfence.llm.mixing import Level, allocate_leaf_budgets, mix_sources
from tests.compare import rows
from tests.llm.corpus import make_corpus
from tests.tables import make_dataframe

EXTRA_COLUMNS_DDL = ", lang string, source string"
LEVELS = [Level("lang", {"en": 3, "xx": 0}), Level("source", {"a": 2, ("de", "a"): 1})]
TOKEN_COUNTS = {
    ("en", "a"): 100,
    ("en", "b"): 1000,
    ("de", "a"): 5000,
    ("de", None): 5000,
    ("xx", "a"): 1000,
}


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        pytest.param(120, [60, 30, 15, 15], id="by weight"),
        pytest.param(1200, [200, 700, 150, 150], id="a sibling makes up"),
        pytest.param(4000, [200, 2000, 900, 900], id="then the parent's sibling"),
        pytest.param(10**6, [200, 2000, 10_000, 10_000], id="never beyond the epochs"),
        pytest.param(0, [], id="nothing"),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, budget, expected):
    leaves_df = make_dataframe(
        spark, list(TOKEN_COUNTS.items()), "path array<string>, tokens bigint"
    )
    budgets = rows(allocate_leaf_budgets(leaves_df, LEVELS, budget, max_epochs=2))
    assert {tuple(path): leaf_budget for path, _, leaf_budget in budgets} == dict(
        zip(TOKEN_COUNTS, expected)
    )


def test_samples_prefix_of_seeded_epoch_order_per_leaf(spark):
    rng = random.Random(2)
    leaves = (
        [("en", "a")] * 10
        + [("en", "b")] * 2000
        + [("de", None)] * 60
        + [("xx", "a")] * 5
    )
    docs = [
        (doc_id, " ".join(["w"] * rng.randrange(1, 40)), *leaf)
        for doc_id, leaf in enumerate(leaves)
    ]
    docs_df = make_corpus(spark, docs, EXTRA_COLUMNS_DDL)
    columns = ("lang", "source", "epoch", "draw", "doc_id", "tokens_used")
    all_rows = rows(mix_sources(docs_df, LEVELS, budget=10**9), *columns)
    assert Counter(row[4] for row in all_rows) == dict.fromkeys(range(2070), 4)

    small_leaf_tokens = sum(row[5] for row in all_rows if row[:2] == ("en", "a"))
    remaining_budget = {
        ("en", "a"): small_leaf_tokens,
        ("en", "b"): 9000 - small_leaf_tokens,
        ("de", None): 3000,
    }
    expected = []
    for *row, n_tokens in all_rows:
        if remaining_budget[tuple(row[:2])] > 0:
            expected.append((*row, min(n_tokens, remaining_budget[tuple(row[:2])])))
            remaining_budget[tuple(row[:2])] -= n_tokens
    assert (
        rows(mix_sources(docs_df.repartition(5), LEVELS, budget=12_000), *columns)
        == expected
    )
    assert sum(row[5] for row in expected) == 12_000
    reseeded_rows = rows(mix_sources(docs_df, LEVELS, budget=12_000, seed=1), "doc_id")
    assert reseeded_rows != sorted((row[4],) for row in expected)


def test_skips_rows_without_tokens_and_splits_remaining_budget_across_duplicates(spark):
    docs = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        *[(None, "word " * 50_000, None, None)] * 2,
    ]
    sampled_df = mix_sources(
        make_corpus(spark, docs, EXTRA_COLUMNS_DDL), LEVELS, budget=100_010
    )
    assert rows(sampled_df, "doc_id", "epoch", "tokens_used", "path") == [
        *[(None, 0, 50_000, "extra")] * 2,
        *[(None, 1, 5, "extra")] * 2,
    ]


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})
