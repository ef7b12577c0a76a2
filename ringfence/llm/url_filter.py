"""Allow or block URLs using explicit rules, falling back to boosted trees on lexical features when no rule matches.

Everything runs as DataFrame functions. The host starts after the first ``://`` and ends at ``/``, ``?`` or ``#``, with
ASCII letters lowercased; the path follows up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_extract,
    split,
    struct,
    translate,
    when,
)

from ringfence.llm import boosting
from ringfence.llm.rows import unpack_doc
from ringfence.operators.joins import (
    broadcast_if_small,
    with_pushdown_barrier,
    skew_aware_join,
)
from ringfence.session import materialize

# Hostname tokens that indicate advertising, adult, gambling and pharmacy sites.
BLOCKED_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "n_parameters": "regexp_count(query, '[^&;]+')",
    "entropy": """aggregate(transform(array_remove(array_distinct(split(url, '')), ''),
                                      letter -> 1 - length(replace(url, letter)) / length(url)),
                            0D, (bits, share) -> bits - share * log2(share))""",
}
# The host's top-level domain and the path's file extension. Each is count- and target-encoded from the labelled URLs.
_SUFFIXES = {
    f"{part}_suffix": f"regexp_extract({part}, '[.]([^./]*)$')"
    for part in ("host", "path")
}
FEATURES = (
    *_LEXICAL_FEATURES,
    *(f"{suffix}_{stat}" for suffix in _SUFFIXES for stat in ("count", "rate")),
)
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlModel:
    trees: boosting.BoostedTrees
    suffix_statistics: Mapping[str, DataFrame]
    block_rate: float


def label_by_terms(urls: DataFrame, terms: Sequence[str] = BLOCKED_TERMS) -> DataFrame:
    """Generate weak labels for unlabelled data: a ``url`` is ``blocked`` if any token of its host is in ``terms``."""
    host_tokens = split(_extract_host(col("url")), "[^a-z]+")
    return urls.select(
        "url", arrays_overlap(host_tokens, array(*map(lit, terms))).alias("blocked")
    )


def train(labelled_urls: DataFrame, **options) -> UrlModel:
    """Train on rows with a non-null ``url`` and boolean ``blocked``. ``options`` are passed to ``boosting.fit``."""
    valid_urls = labelled_urls.select(
        "url", col("blocked").cast("int").alias("label")
    ).dropna()
    examples = materialize(
        _extract_lexical_features(valid_urls, ["label"]).drop("host", "path")
    )
    block_rate = examples.agg(avg("label")).first()[0] or 0.0
    smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
        count("*") + _PRIOR_URLS
    )
    suffix_stats = {}
    for suffix in _SUFFIXES:
        stats = examples.groupBy(suffix).agg(
            count("*").alias(f"{suffix}_count"), smoothed_rate.alias(f"{suffix}_rate")
        )
        # Drop rare suffixes to limit target leakage: their rate would mostly reflect the URL's own label.
        suffix_stats[suffix] = broadcast_if_small(
            materialize(stats.filter(col(f"{suffix}_count") >= _PRIOR_URLS))
        )
    trees = boosting.fit(
        _with_statistics(examples, suffix_stats, block_rate), FEATURES, **options
    )
    return UrlModel(trees, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule``, ``verdict`` and model ``score`` of each ``url`` to ``pages``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``.
    A rule also matches subdomains of its host. The longest matching rule takes precedence, and ``block``
    wins ties. If no rule matches, a URL is blocked when its score exceeds ``threshold``.
    """
    rules = rules or {}
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("A rule must allow or block")
    host = col("host")
    path = col("path")
    rule = col("rule")
    rule_matches = [lit(None).cast("string")]
    for pattern in sorted(
        rules, key=lambda pattern: (-len(pattern), rules[pattern] != "block", pattern)
    ):
        domain, slash, prefix = pattern.partition("/")
        rule_matches.append(
            when(
                concat(lit("."), host).endswith(f".{domain}")
                & path.startswith(slash + prefix),
                pattern,
            )
        )

    features = _extract_lexical_features(
        pages.select(struct("*").alias("doc"), "url"), ["doc"]
    )
    scored = _with_statistics(
        features, model.suffix_statistics, model.block_rate
    ).withColumns({"rule": coalesce(*rule_matches), "score": model.trees.probability()})
    block_rules = [pattern for pattern, verdict in rules.items() if verdict == "block"]
    is_blocked = when(rule.isNull(), col("score") > threshold).otherwise(
        rule.isin(block_rules)
    )
    verdict = when(is_blocked, "block").otherwise("allow")
    return unpack_doc(
        scored, host=host, path=path, rule=rule, verdict=verdict, score=col("score")
    )


def _extract_host(url: Column) -> Column:
    return translate(
        regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _extract_lexical_features(
    urls: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    url = coalesce("url", lit(""))
    path, query = (regexp_extract(url, _URL_PATTERN, group) for group in (2, 3))
    parsed = with_pushdown_barrier(
        urls, keep_columns, url=url, host=_extract_host(url), path=path, query=query
    )
    feature_exprs = (
        f"{sql} AS {name}" for name, sql in (_LEXICAL_FEATURES | _SUFFIXES).items()
    )
    return parsed.selectExpr(*keep_columns, "host", "path", *feature_exprs)


def _with_statistics(
    features: DataFrame, suffix_stats: Mapping[str, DataFrame], block_rate: float
) -> DataFrame:
    for suffix, stats in suffix_stats.items():
        features = skew_aware_join(features, stats, suffix, "left").fillna(
            {f"{suffix}_count": 0, f"{suffix}_rate": block_rate}
        )
    return features
