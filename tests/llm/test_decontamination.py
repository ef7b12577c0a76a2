"""Tests for benchmark decontamination, checked against a brute-force comparison of all spans and windows."""

from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction

import pytest

from ringfence.llm import decontamination, jobs
from tests.compare import rows
from tests.llm.corpus import (
    make_document_rows,
    make_corpus,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import make_dataframe

ITEM_SCHEMA = "item_id bigint, text string"


def runs(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def random_text_rows(seed, alphabet, lengths):
    rng = random.Random(seed)
    return [
        (row_id, " ".join(rng.choices(alphabet, k=length)))
        for row_id, length in enumerate(lengths)
    ]


def test_finds_all_window_occurrences_with_small_vocabulary(spark):
    items = [
        *random_text_rows(1, "ab", [0, 4, 7, 9, 10, 11, 25]),
        (7, "c"),
        (8, "b d"),
        (9, "b d"),
        (9, "b d"),
        (10, None),
    ]
    docs = [
        *random_text_rows(2, "aaaaaabbbbbbcd", range(90)),
        (None, "b d"),
        (None, "c"),
        (None, "c"),
        (91, None),
    ]
    windows = [
        (item_id, ngram)
        for item_id, text in items
        if text
        for ngram in runs(text.split(), min(10, len(text.split())))
    ]

    def build_expected_row(doc_id, text):
        words = (text or "").split()
        matches = [
            (item_id, start, len(w))
            for item_id, w in windows
            for start, span in enumerate(runs(words, len(w)))
            if span == w
        ]
        matched_positions = {
            start + offset for _, start, size in matches for offset in range(size)
        }
        return (
            doc_id,
            len(words),
            len(matched_positions),
            sorted({item_id for item_id, _, _ in matches}),
        )

    result_df = decontamination.measure_contamination(
        make_corpus(spark, docs),
        with_conflicting_columns(make_dataframe(spark, items, ITEM_SCHEMA)),
    )
    assert sorted(rows(result_df), key=repr) == sorted(
        (build_expected_row(*doc) for doc in docs), key=repr
    )


@pytest.mark.parametrize("containment", ["0.6", "1"])
def test_candidate_filters_keep_spans_meeting_containment_threshold(spark, containment):
    items = random_text_rows(3, "abc", [6, 8, 12])
    docs = random_text_rows(4, "abc", [300] * 10)
    windows_df = decontamination.item_windows(
        make_dataframe(spark, items, ITEM_SCHEMA), window_words=8
    )
    shingles_by_window = {
        window: runs(window.split(), 2) for window, in rows(windows_df, "window")
    }
    benchmark_shingles = {
        shingle for shingles in shingles_by_window.values() for shingle in shingles
    }
    expected = [
        (doc_id, window, start)
        for doc_id, shingles in (
            (doc_id, runs(text.split(), 2)) for doc_id, text in docs
        )
        for window, window_shingles in shingles_by_window.items()
        for start, first_shingle in enumerate(shingles)
        if first_shingle in benchmark_shingles
        and len({*window_shingles} & {*shingles[start : start + len(window_shingles)]})
        >= math.ceil(Fraction(containment) * len({*window_shingles}))
    ]
    overlaps_df = decontamination.find_overlaps(
        make_corpus(spark, docs), windows_df, 2, float(containment)
    )
    assert expected and rows(overlaps_df, "key_id", "window", "start") == expected


def test_job_ignores_punctuation_and_ascii_case_and_sorts_ids_as_strings(
    spark, tmp_path
):
    item = random_text(1, 12).replace("é", "e")
    texts = [
        f"{random_text(2, 30_000)} ({item.upper().replace(' ', ',_')})",
        item.rsplit(" ", 3)[0],
        "CAFÉ noir",
        None,
    ]
    items = [(9, item), (10, item), (3, "café noir")]
    data_dir = write_corpus(
        tmp_path, documents=make_document_rows(texts), benchmark=items
    )
    matched_digest, empty_digest = (
        hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b"")
    )
    assert rows(jobs.benchmark_overlap(spark, data_dir)) == [
        (0, 30_012, 12, 2, matched_digest, True),
        (1, 9, 0, 0, empty_digest, False),
        (2, 2, 0, 0, empty_digest, False),
        (3, 0, 0, 0, empty_digest, False),
    ]


def test_drops_only_contaminated_rows(spark):
    docs_df = make_corpus(
        spark,
        [(1, "the red fox"), (1, "the blue fox"), (None, None), (None, "Red fox!")],
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_dataframe(spark, [(None, "red fox")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns and rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "the blue fox"),
    ]
