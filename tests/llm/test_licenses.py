"""Tests for license detection, checked against brute-force edit distance over all word spans. Typos are synthetic."""

from __future__ import annotations

import random

import pytest

from ringfence.llm import jobs
from ringfence.llm.licenses import Notice, scan_licenses
from tests.compare import rows
from tests.llm.corpus import make_document_rows, make_corpus, random_text, write_corpus


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_seed_search_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(1)
    notice = Notice("gpl", "general public license", 3)

    def misspell_phrase():
        chars = list(notice.phrase)
        for _ in range(rng.randrange(7)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", " ", "é"])
        return "".join(chars)

    docs = [
        (i, f"{random_text(i, i % 3)} {misspell_phrase()} {random_text(-i, i % 2)}")
        for i in range(400)
    ]
    for text, matches in rows(
        scan_licenses(make_corpus(spark, docs), [notice]), "text", "notices"
    ):
        words = text.split()
        spans = (
            " ".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        assert [match["edits"] for match in matches] == (
            [min_distance] if min_distance <= 3 else []
        ), text
        for match in matches:
            assert (
                edit_distance(
                    " ".join(text[match["start"] : match["stop"]].split()),
                    notice.phrase,
                )
                == min_distance
            )


def test_job_counts_exact_matches_and_includes_fuzzy_match_labels(spark, tmp_path):
    texts = [
        "MIT License, mit_license; the Apache\n\tLICENSE",
        "Ünder the GNU Generel Public Licence",
        "submit license; mit licensees; MİT LİCENSE",
        f"{random_text(0, 50_000)} (CC BY-NC) general public license",
        "",
        None,
    ]
    result_df = jobs.license_scan(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert rows(result_df.drop("notices_json")) == [
        (0, 7, 3, 0, 5, "apache,mit", "apache,mit", 1),
        (1, 6, 0, None, None, "", "gpl", 1 - 2 / 22),
        (2, 6, 0, None, None, "", "", 0),
        (3, 50_006, 1, 50_003, 50_003, "gpl", "cc-nc,gpl", 1),
        (4, 0, 0, None, None, "", "", 0),
        (5, 0, 0, None, None, "", "", 0),
    ]


def test_match_offsets_index_original_text_for_every_row(spark):
    docs = [(None, "😀 — (All  Rights-Reservd).")] * 2
    actual = rows(
        scan_licenses(make_corpus(spark, docs)), "text", "notices", "n_words", "label"
    )
    assert [
        (text[m["start"] : m["stop"]], m["word"], *rest) for text, (m,), *rest in actual
    ] == [("All  Rights-Reservd", 2, 5, "extra")] * 2


def test_rejects_notice_that_would_match_any_text(spark):
    with pytest.raises(ValueError):
        scan_licenses(make_corpus(spark, []), [Notice("mit", "mit", 3)])
