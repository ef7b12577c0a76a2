"""Access audit jobs that check which content callers received and where labelling problems expose content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringfence.functions.vectors import is_zero
from ringfence.operators import (
    audits,
    entitlements,
    evaluation,
    labels,
    near_copies,
    quotes,
)
from ringfence.plans.inputs import Inputs


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request's served hits against its filter and the current chunks, and report violations by label."""
    inputs = Inputs(spark, data_dir)
    return audits.violations_by_label(
        inputs.requests(), inputs.replies(), inputs.current_chunks()
    )


def audit_access_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits that violated the labels as of request time, and attribute each to a stale index or the filter."""
    inputs = Inputs(spark, data_dir)
    initial_chunks = inputs.sound_chunks()
    change_feed = inputs.table("chunk_changes")
    return audits.violations_at_request_time(
        inputs.requests(), inputs.replies(), initial_chunks, change_feed
    )


def leak_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-department leaks by owning and requesting department."""
    inputs = Inputs(spark, data_dir)
    return audits.count_cross_label_leaks(
        inputs.requests(), inputs.replies(), inputs.current_chunks()
    )


def unfiltered_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fail-open exposure: which departments' documents each caller received without a department filter."""
    inputs = Inputs(spark, data_dir)
    return audits.summarize_unrestricted_exposure(
        inputs.requests(), inputs.replies(), inputs.sound_chunks()
    )


def review_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each caller's grants with their requests and hits to find unused grants and unauthorized access."""
    inputs = Inputs(spark, data_dir)
    grants = inputs.table("caller_entitlements")
    return entitlements.access_findings(
        grants, inputs.requests(), inputs.replies(), inputs.sound_chunks()
    )


def withheld_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chunks voted relevant but blocked by access rules, by requesting and owning department."""
    inputs = Inputs(spark, data_dir)
    return evaluation.count_withheld_by_label(
        inputs.requests(), inputs.table("relevance_votes"), inputs.sound_chunks()
    )


def filter_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who use several label filters in one day, a risk when caller-supplied filters are not verified."""
    return audits.detect_filter_switching(Inputs(spark, data_dir).requests())


def quoted_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged answers that quote eight consecutive tokens from text the request is not allowed to access."""
    inputs = Inputs(spark, data_dir)
    return quotes.quoted_leaks(
        inputs.requests().join(inputs.logged_answers(), "request_id"),
        inputs.sound_chunks(),
    )


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers to invalidate because a source chunk has since been deleted, edited or relabelled."""
    inputs = Inputs(spark, data_dir)
    return audits.find_stale_answers(
        inputs.replies(), inputs.sound_chunks(), inputs.table("chunk_changes")
    )


def mixed_label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose chunks have different labels."""
    return labels.find_mixed_label_documents(Inputs(spark, data_dir).table("chunks"))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested labels with indexed labels to find misspelt and unused ones."""
    inputs = Inputs(spark, data_dir)
    return labels.compute_label_coverage(inputs.requests(), inputs.sound_chunks())


def shared_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share chunk text so their labels can be reviewed together."""
    return labels.group_by_shared_text(Inputs(spark, data_dir).table("chunks"))


def near_copies_across_labels(
    spark: SparkSession, data_dir: str, max_distance: float = 0.05, reach: float = 1.0
) -> DataFrame:
    """Find pairs of near-duplicate chunks with different labels. A ``reach`` below 1 may reduce recall."""
    return near_copies.find_cross_label_near_duplicates(
        Inputs(spark, data_dir).vectors().filter(~is_zero("embedding")),
        max_distance,
        reach,
    )
