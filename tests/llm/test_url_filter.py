"""Tests for URL filtering rules and gradient-boosted trees. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np

from ringfence.llm import boosting, jobs, url_filter
from tests.compare import rows
from tests.llm.corpus import random_text, with_conflicting_columns, write_corpus
from tests.tables import make_dataframe

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_applies_longest_rule_matching_host_or_parent_domain(spark, tmp_path):
    cases = [
        (
            "https://Example.COM/en/1?a=/b",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/#top",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://É.net/fr/x://y", "É.net", "/fr/x://y", "net/fr/", "block"),
        ("http://a.net/" + "x" * 50_000, "a.net", "/" + "x" * 50_000, None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(i, case[0], None) for i, case in enumerate(cases)]
    )
    assert rows(jobs.url_verdicts(spark, data_dir).drop("score")) == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def test_classifies_held_out_urls_by_lexical_features_and_suffix(spark):
    rng = random.Random(3)

    def make_example(seed):
        site, page = random_text(seed, 2).split()
        blocked_urls = [
            f"{rng.getrandbits(70):x}.test/{page}",
            f"{site}.test/{page}?a=1&b=2&c=3&d=4",
            f"{site}.zone/{page}",
        ]
        return (
            (f"http://{blocked_urls[seed % 7]}", True)
            if seed % 7 < 3
            else (f"http://{site}.test/{page}", False)
        )

    invalid_rows = [(None, True), ("http://a.test/", None)]
    model = url_filter.train(
        with_conflicting_columns(
            make_dataframe(
                spark,
                [*map(make_example, range(400)), *invalid_rows],
                LABELLED_URL_SCHEMA,
            )
        ),
        n_trees=4,
    )
    held_out_df = with_conflicting_columns(
        make_dataframe(
            spark, [make_example(i) for i in range(400, 600)] * 2, LABELLED_URL_SCHEMA
        )
    )
    predictions = rows(
        url_filter.classify_urls(held_out_df, model), "blocked", "verdict"
    )
    assert (
        len(predictions) == 400
        and np.mean(
            [blocked == (verdict == "block") for blocked, verdict in predictions]
        )
        >= 0.98
    )


def test_stump_uses_best_split_and_newton_step(spark):
    train_df = make_dataframe(
        spark, [(x, x % 2, int(x > 3)) for x in range(8)], "x int, noise int, label int"
    )
    (tree,) = boosting.fit(train_df, ["x", "noise"], n_trees=1, depth=1, rate=1).trees
    assert (tree.feature, tree.cut, tree.left.value, tree.right.value) == (
        "x",
        3,
        -1,
        1,
    )


def test_later_trees_correct_residuals_of_first_stump(spark):
    train_df = make_dataframe(
        spark, [(x, int(10 <= x < 20)) for x in range(30)] * 5, "x int, label int"
    )
    model = boosting.fit(train_df, ["x"], n_trees=5, depth=1)
    assert all(
        (probability > 0.5) == label
        for label, probability in rows(train_df.select("label", model.probability()))
    )


def test_label_by_terms_matches_only_whole_words_in_host(spark):
    urls = [("http://best-Casino.test/", True), ("http://roads.test/casino", False)]
    assert (
        rows(
            url_filter.label_by_terms(make_dataframe(spark, urls, LABELLED_URL_SCHEMA))
        )
        == urls
    )
