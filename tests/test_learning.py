"""Evaluate trained models on held-out rows, using synthetic texts, questions and votes."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ringfence.models import relevance
from ringfence.plans import learning
from tests.brute_force import filter_valid_vectors
from tests.compare import rows
from tests.tables import (
    at,
    make_clustered_vectors,
    make_dataframe,
    md5,
    request_json,
    write_tables,
)

N_REQUESTS = 120


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write chunks of common and rare words. For request ``n``, chunk ``n`` is relevant and chunk ``n + 2`` is not."""
    rng = random.Random(6)
    rare_words = [
        [f"subject{rng.randrange(3000)}" for _ in range(8)] for _ in range(400)
    ]

    def make_text(words, n_common):
        return " ".join(words + [f"w{rng.randrange(20)}" for _ in range(n_common)])

    chunks = [
        ("p", make_text(words, 40), str(n), "AB"[n % 2])
        for n, words in enumerate(rare_words)
    ]
    chunks += [
        ("p", "", "empty", "A"),
        ("p", None, "textless", "A"),
        (None, "?!", "wordless", None),
        chunks[0],
    ]
    payloads = [
        request_json(make_text(rare_words[n][:4], 5), departments="AB"[n % 2])
        for n in range(N_REQUESTS)
    ]
    payloads += [request_json("", departments="nobody"), "{"]
    pairs = [
        (n, str(n + offset), offset == 0)
        for n in range(len(payloads))
        for offset in (0, 2)
    ]
    pairs += [(0, "textless", True), (0, "7", None), (1, "empty", False)]
    return write_tables(
        tmp_path_factory.mktemp("votes"),
        chunks=chunks,
        chat_requests=[
            (n, at(0), None, payload, at(0)) for n, payload in enumerate(payloads)
        ],
        relevance_votes=[(n, *pair, at(0)) for n, pair in enumerate(pairs)],
    )


def test_held_out_relevant_pairs_outscore_irrelevant_ones(spark, data_dir, warehouse):
    scored = rows(
        learning.train_relevance_model(spark, data_dir, warehouse.root),
        "relevant",
        "score",
    )
    assert len(scored) == 2 * (N_REQUESTS + 1) + 1
    assert all(0 <= score <= 1 for _, score in scored)
    negative_scores, positive_scores = (
        np.array([score for relevant, score in scored if relevant == label])
        for label in (False, True)
    )
    assert np.mean(positive_scores[:, None] > negative_scores) > 0.95

    passage = "subject1 subject2 subject3 subject4 " + "w1 " * 44
    questions = (
        "subject1 subject2 subject3 subject4 w1",
        "subject6 subject7 subject8 subject9 w1",
    )
    unseen_rows = [(i, question, passage) for i, question in enumerate(questions)]
    pairs = make_dataframe(
        spark, unseen_rows, "id int, question string, chunked_text string"
    )
    (_, relevant_score), (_, irrelevant_score) = rows(
        relevance.score(warehouse.table("relevance_model"), pairs)
    )
    assert relevant_score > 0.5 > irrelevant_score


def test_suggested_labels_beat_majority_baseline_without_label_leakage(spark, tmp_path):
    vectors = make_clustered_vectors(seed=7, n_chunks=600, n_queries=0)["chunk_vectors"]
    folds = {key: int(md5(path or "")[0], 16) % 4 for key, path, _, _ in vectors}

    def get_suggestions(dir_name, chunk_rows):
        return rows(
            learning.suggest_labels(
                spark, write_tables(tmp_path / dir_name, chunk_vectors=chunk_rows)
            )
        )

    result = get_suggestions("honest", vectors)
    assert [row[:3] for row in result] == [
        (key, label, folds[key])
        for key, _, label, _ in sorted(filter_valid_vectors(vectors))
    ]
    assert all(
        suggested is not None and 0 < confidence <= 1
        for *_, suggested, confidence in result
    )
    [(_, majority_class_count)] = Counter(label for _, label, *_ in result).most_common(
        1
    )
    assert (
        sum(label == suggested for _, label, _, suggested, _ in result)
        > 2 * majority_class_count
    )

    mislabelled_result = get_suggestions(
        "misled",
        [
            (key, path, label if folds[key] else "wrong", v)
            for key, path, label, v in vectors
        ],
    )
    assert [row[2:] for row in mislabelled_result if row[2] == 0] == [
        row[2:] for row in result if row[2] == 0
    ]


def test_fold_without_training_data_gets_no_suggestion(spark, tmp_path):
    vectors = [("a", "one", "HR", [1.0] * 64), ("b", "four", None, [-1.0] * 64)]
    suggestions = learning.suggest_labels(
        spark, write_tables(tmp_path, chunk_vectors=vectors)
    )
    assert rows(suggestions, "chunk_id", "suggested", "confidence") == [
        ("a", None, None),
        ("b", "HR", 1.0),
    ]
