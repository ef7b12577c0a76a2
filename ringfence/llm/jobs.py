"""Built-in corpus jobs. Each applies one operator, with production settings, to a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from ringfence.llm import (
    decontamination,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    quality,
    url_filter,
)
from ringfence.llm.suffix_dedup import remove_repeated_spans
from ringfence.llm.surrogates import pseudonymize
from ringfence.sources.datasets import read_input

SURROGATE_KEY_OPTION = "spark.ringfence.surrogates.secret"
# License phrases whose exact matches are reported separately from other notices.
BASE_PHRASES = ("mit license", "apache license", "general public license")
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Training mix: sources per curated domain, plus domain and language weights. Unlisted sources default to web.
DOMAIN_SOURCES = {
    "books": ("src1", "src2"),
    "news": ("src3", "src4", "src5"),
    "science": ("src6",),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and report per-document statistics."""
    return remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 20% holdout set."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document. ``score`` is the highest notice similarity, or 0 if none match."""
    scanned = licenses.scan_licenses(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.similarity), 0D) AS score",
        "to_json(notices) AS notices_json",
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text", "source")
    return line_dedup.remove_boilerplate(docs).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled document and epoch."""
    sampled = mixing.mix_sources(_read_documents(spark, data_dir), build_mix_levels())
    return sampled.select(
        "doc_id",
        _domain().alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
        "tokens_used",
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key in ``SURROGATE_KEY_OPTION`` if set."""
    key = spark.conf.get(SURROGATE_KEY_OPTION, None)
    return pseudonymize(_read_documents(spark, data_dir).select("doc_id", "text"), key)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a tree model trained on keyword-labelled URLs."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.train(url_filter.label_by_terms(pages)), URL_RULES
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, with a count and hash of the matched items."""
    stats = decontamination.measure_contamination(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    return stats.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose ID is divisible by 20."""
    vectors = read_input(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors, k=20).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    groups = near_dedup.find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on labelled documents, excluding the 20% holdout set."""
    labels = (
        read_input(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return quality.train(read_input(spark, data_dir, "documents"), labels)


def build_mix_levels() -> list[mixing.Level]:
    """Build the training mix hierarchy. Sources are weighted equally within each domain and language."""
    language_level = mixing.Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
    return [
        mixing.Level(_domain(), DOMAIN_WEIGHTS),
        language_level,
        mixing.Level("source"),
    ]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents", spread=True)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _domain() -> Column:
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*domain_cases, lit("web"))
