"""Tests for near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ringfence.llm import jobs
from ringfence.llm.near_dedup import Banding, drop_near_duplicates, find_near_duplicates
from tests.compare import rows
from tests.llm.corpus import make_document_rows, make_corpus, random_text, write_corpus


def brute_force(texts, size):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


@pytest.mark.parametrize("max_strays", [0, 64])
@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force_for_chains_large_clusters_and_shared_passages(
    spark, size, max_strays
):
    rng = random.Random(size)
    words = random_text("chain", 600).split()

    def replace_random_words(text, n_edits):
        tokens = text.split()
        for pos in rng.sample(range(len(tokens)), n_edits):
            tokens[pos] = f"edit{pos}"
        return " ".join(tokens)

    texts = [" ".join(words[start : start + 100]) for start in range(0, 500, 10)]
    texts += [
        replace_random_words(random_text("crowd", 40 * size), rng.randrange(2, 6))
        for _ in range(250)
    ]
    texts += [
        f"{random_text('passage', 60)} {random_text(i, i % 25)}" for i in range(100)
    ]
    texts += [random_text("copy", 50)] * 60 + [
        replace_random_words(random_text("long", 9000), n_edits)
        for n_edits in (0, 100, 2500)
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicates(
        make_corpus(spark, list(enumerate(texts))),
        shingle_words=size,
        max_strays=max_strays,
    )
    assert rows(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(texts, size)


def test_finds_pair_at_exact_threshold_sharing_only_oversized_buckets(spark):
    passage = random_text("passage", 81)
    texts = [f"{passage} {random_text(i, 21)}" for i in range(400)]
    texts += [
        f"{passage} {random_text('larger', 14)}",
        f"{passage} {random_text('smaller', 6)}",
    ]
    groups_df = find_near_duplicates(
        make_corpus(spark, [*enumerate(texts), (401, texts[401])]),
        shingle_words=2,
        max_strays=8,
    )
    expected = brute_force(texts, 2)
    assert [row for row in expected if not row[3]] == [(401, 86, 400, False)]
    assert rows(groups_df, "doc_id", "n_shingles", "component_id", "kept") == [
        *expected,
        expected[401],
    ]


def test_job_groups_at_exact_threshold_and_never_groups_blank_texts(spark, tmp_path):
    texts = [
        "a b c d e f",
        "A\tb\nc\x0bd\x0ce\r",
        "a b c d",
        "one",
        "ONE",
        "é",
        "É",
        "a\xa0b",
        "",
        "",
        " ",
        None,
        None,
    ]
    actual = rows(
        jobs.near_duplicate_groups(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    )
    assert actual == brute_force(texts, 2)
    assert [row[2] for row in actual] == [0, 0, 2, 3, 3, *range(5, 13)]


def test_keeps_one_document_per_group_with_all_its_rows_and_columns(spark):
    text = random_text(1, 80)
    docs_df = make_corpus(
        spark, [(1, text), (1, text), (2, f"{text} more"), (None, text), (3, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (1,), (1,), (3,)]


def test_default_banding_has_high_recall_and_low_false_positive_rate():
    assert Banding().recall(0.8) > 0.999996 and Banding().recall(0.05) < 4e-6
