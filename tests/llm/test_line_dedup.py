"""Tests for boilerplate removal, checked against exact distinct site counts."""

from __future__ import annotations

import pytest

from ringfence.llm.line_dedup import remove_boilerplate, find_frequent_lines
from tests.compare import rows
from tests.llm.corpus import make_corpus, random_text


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    docs = [
        (1, "menu\nown\nown\n\ntwo sites", "a"),
        (1, "menu\nown\nown\n\ntwo sites", "a"),
        (2, "two sites\n\n menu\r\nmenu", "b"),
        (2, "same id\nmenu", "b"),
        (3, "menu", ""),
        (None, "\ntwo sites\nmenu", None),
        (5, None, "c"),
        (6, "", "c"),
        (7, f"menu\n{long_text}\nMenu", "a"),
    ]
    cleaned_df = remove_boilerplate(
        make_corpus(spark, docs, ", source string"), min_sites=3
    )
    assert rows(cleaned_df, "doc_id", "text", "n_lines", "n_removed", "line") == [
        (None, "\ntwo sites", 3, 1, "extra"),
        (1, "own\nown\n\ntwo sites", 5, 1, "extra"),
        (1, "own\nown\n\ntwo sites", 5, 1, "extra"),
        (2, "same id", 2, 1, "extra"),
        (2, "two sites\n", 4, 2, "extra"),
        (3, "", 1, 1, "extra"),
        (5, None, 0, 0, "extra"),
        (6, "", 1, 0, "extra"),
        (7, f"{long_text}\nMenu", 30_002, 1, "extra"),
    ]


def test_preserves_reprint_body_and_removes_lines_shared_with_other_pages(spark):
    article = "\n".join(random_text(i, 20) for i in range(5))
    bodies = [
        (body, site) for site in "abc" for body in (article, f"{article}\nby {site}")
    ]
    bodies += [(random_text((site, i), 20), site) for site in "abc" for i in range(3)]
    docs = [
        (doc_id, f"menu\n{body}", site) for doc_id, (body, site) in enumerate(bodies)
    ] * 30
    docs_df = make_corpus(
        spark,
        [*docs, (15, "menu", "a"), (16, None, None), (17, "", "a")],
        ", source string",
    )
    cleaned_rows = rows(
        remove_boilerplate(docs_df, min_sites=3, reprint_share=0.5), "doc_id", "text"
    )
    assert len(cleaned_rows) == len(docs) + 3
    assert dict(cleaned_rows) == dict(
        enumerate([*(body for body, _ in bodies), "", None, ""])
    )
    assert (
        dict(rows(remove_boilerplate(docs_df, min_sites=3), "doc_id", "text"))[0] == ""
    )


def test_removes_cross_site_quotations_but_preserves_original_article(spark):
    article = random_text("article", 20)
    comments = [random_text(site, 60) for site in "abc"]
    texts = [*[article] * 6, *(f"{article}\n{comment}" for comment in comments)]
    docs_df = make_corpus(
        spark,
        [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)],
        ", source string",
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, reprint_share=0.5)
    assert rows(cleaned_df, "doc_id", "text") == list(
        enumerate([article] * 6 + comments)
    )


@pytest.mark.parametrize(
    "options", [{"min_sites": 0}, {"reprint_share": 0}, {"reprint_share": 1.5}]
)
def test_rejects_invalid_thresholds(spark, options):
    with pytest.raises(ValueError, match="Needs"):
        remove_boilerplate(make_corpus(spark, [], ", source string"), **options)


def test_uses_approximate_counts_only_far_from_threshold(spark):
    site_counts_expr = (
        "explode(array(1, 200, 497, 498, 499, 500, 501, 502, 3000)) AS line"
    )
    lines_df = (
        spark.range(2)
        .selectExpr(site_counts_expr)
        .selectExpr("line", "explode(sequence(1, line)) AS site")
    )
    *exact_rows, approx_row = rows(
        find_frequent_lines(lines_df.repartition(4), min_sites=500, sketch_bits=8)
    )
    assert exact_rows == [(500, 500, True), (501, 501, True), (502, 502, True)]
    assert approx_row[0] == 3000 and 2400 < approx_row[1] < 3600 and not approx_row[2]
