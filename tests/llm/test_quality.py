"""Tests for the quality classifier on held-out rows. The low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from ringfence.llm import jobs, quality
from tests.compare import rows
from tests.llm.corpus import make_document_rows, make_corpus, random_text, write_corpus
from tests.tables import make_dataframe

LABEL_SCHEMA = "doc_id bigint, label int"


def example(number):
    text = random_text(number, 20 + number % 60)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join([text[:30]] * 12),
    ]
    return (low_quality_texts[number % 9], 0) if number % 9 < 3 else (text, 1)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_texts_correctly_despite_flipped_labels(spark, tmp_path):
    texts, true_labels = zip(*map(example, range(500)))
    labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label, 0)
        for doc_id, label in enumerate(true_labels)
    ]
    data_dir = write_corpus(
        tmp_path, documents=make_document_rows([*texts, None, ""]), labels=labels
    )
    *scored_rows, null_text_row, empty_text_row = rows(
        jobs.quality_scores(spark, data_dir)
    )
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in scored_rows
    )
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, held_out, _, predicted in scored_rows
                if held_out
            ]
        )
        >= 0.97
    )
    assert 0 <= null_text_row[2] == empty_text_row[2] <= 1


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in rows(
                    scored_df.filter("held_out"), "predicted", "quality"
                )
            ]
        )
        >= 0.9
    )


def test_score_is_softmax_of_mean_embedding_over_full_text(spark):
    texts, true_labels = zip(*map(example, range(90)))
    model = quality.fit([text.encode() for text in texts], true_labels)
    docs = list(enumerate([*texts[:9], texts[4] + texts[0] * 3000]))
    for (_, text), (_, score) in zip(
        docs,
        rows(make_corpus(spark, docs).select("doc_id", model.score())),
        strict=True,
    ):
        mean_embedding = model.embeddings[model.subwords(text.encode())].mean(
            axis=0, dtype=float
        )
        exp_logits = np.exp(mean_embedding @ model.output + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
    assert rows(
        quality.filter_by_quality(make_corpus(spark, docs), model), "doc_id"
    ) == [(doc_id,) for doc_id in range(3, 9)]


def test_duplicate_rows_and_invalid_labels_do_not_affect_model(spark):
    docs = [(doc_id, example(doc_id)[0]) for doc_id in range(60)]
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(50)]
    invalid_labels = [(None, 1), (50, None), (51, 7), (52, 0), (52, 1), (999, 1)]
    baseline_model = quality.train(
        make_corpus(spark, docs),
        make_dataframe(spark, labels, LABEL_SCHEMA),
        max_rows=30,
    )
    noisy_model = quality.train(
        make_corpus(spark, [*docs * 2, (None, "x")]),
        make_dataframe(spark, labels * 2 + invalid_labels, LABEL_SCHEMA),
        max_rows=30,
    )
    assert baseline_model.embeddings.any() and np.array_equal(
        baseline_model.embeddings, noisy_model.embeddings
    )


def test_score_defaults_to_half_without_labels(spark):
    docs_df = make_corpus(spark, [(1, "text"), (None, None)])
    assert rows(
        docs_df.select(
            quality.train(docs_df, make_dataframe(spark, [], LABEL_SCHEMA)).score()
        )
    ) == [(0.5,), (0.5,)]
