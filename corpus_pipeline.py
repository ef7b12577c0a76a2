"""Build a training mix from raw documents: filter by quality, strip boilerplate, deduplicate, decontaminate and mix.

Each stage takes the session, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns. See the individual operators for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ringfence.llm import decontamination, jobs, line_dedup, mixing, near_dedup, quality
from ringfence.llm.rows import unpack_doc
from ringfence.session import materialize_step
from ringfence.sources.datasets import read_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return quality.filter_by_quality(docs, jobs.train_quality_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only boilerplate.

    Articles reprinted across many sources keep their body, so the deduplication stage can retain one copy.
    """
    packed = docs.select(struct("*").alias("doc"), "doc_id", "text", "source")
    cleaned = line_dedup.remove_boilerplate(packed, reprint_share=0.5)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("doc.n_chars"))
    return unpack_doc(
        cleaned.filter(r"n_removed = 0 OR text RLIKE '\\S'"),
        text=col("text"),
        n_chars=n_chars,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Documents with no words are always kept."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target weights, with the remaining token count as budget. Emit one row per document and epoch."""
    return mixing.mix_sources(docs, jobs.build_mix_levels())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_input(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
