"""Tests for exact substring deduplication, checked against brute-force counts of all byte windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from ringfence.llm import jobs
from ringfence.llm.suffix_dedup import remove_repeated_spans
from tests.compare import rows
from tests.llm.corpus import make_document_rows, make_corpus, random_text, write_corpus


def brute_force(texts, size):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + size]
        for data in encoded
        for start in range(len(data) - size + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if counts[data[start : start + size]] > 1:
                duplicate_mask[start : start + size] = b"x" * size
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def make_overlapping_texts(size):
    """Build texts with shared substrings of about ``size`` bytes, internal repeats, or one widely shared passage."""
    rng = random.Random(size)
    source = random_text("source", 3 * size)

    def sample_substring():
        start = rng.randrange(len(source) - 3 * size)
        return source[
            start : start + rng.choice([size - 9, size - 1, size, size + 1, 3 * size])
        ]

    texts = [
        f"{sample_substring()}{random_text(i, rng.randrange(40))}{sample_substring()}"
        for i in range(60)
    ]
    texts += [
        f"{random_text(i, 30)}{source[:size + 20]}{random_text(-i, 30)}"
        for i in range(1, 40)
    ]
    texts += [
        "a" * (size + 1),
        "b" * size,
        "xyz" * size,
        "é😀" * size + "è",
        random_text("long", 12_000) + source,
    ]
    return [*texts, texts[-1][30_000:36_000], None, "", "short"]


@pytest.mark.parametrize(("size", "group_rows"), [(200, 1024), (33, 3), (9, 8)])
def test_removed_spans_match_brute_force(spark, size, group_rows):
    docs = list(enumerate(make_overlapping_texts(size)))
    docs += [(900, random_text("twice", 80))] * 2
    docs += [
        (doc_id, random_text(i, 80)) for i, doc_id in enumerate([None, None, 901, 901])
    ]
    result_df = remove_repeated_spans(make_corpus(spark, docs), size, group_rows)
    expected = [
        (*doc, *result)
        for doc, result in zip(docs, brute_force([text for _, text in docs], size))
    ]
    assert sorted(
        rows(result_df, "doc_id", "text", "spans", "kept"), key=repr
    ) == sorted(expected, key=repr)


def test_job_reports_sizes_and_digest_and_respects_document_boundaries(spark, tmp_path):
    passage = random_text(1, 100).replace("é", "e")[:200]
    texts = [f"<{passage}>", f"é{passage}", passage[:120], passage[120:], None]
    expected_texts = ["<>", "é", passage[:120], passage[120:], ""]
    expected_counts = [(202, 200, 1), (202, 200, 1), (120, 0, 0), (80, 0, 0), (0, 0, 0)]
    assert rows(
        jobs.suffix_dedup(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    ) == [
        (
            doc_id,
            *expected_counts[doc_id],
            hashlib.sha256(expected_texts[doc_id].encode()).hexdigest(),
        )
        for doc_id in range(5)
    ]


def test_rejects_one_byte_threshold(spark):
    with pytest.raises(ValueError):
        remove_repeated_spans(make_corpus(spark, []), 1)
