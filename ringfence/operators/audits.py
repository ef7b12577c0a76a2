"""Audits of logged hits against the access filters of their requests.

``requests`` holds parsed requests and ``responses`` holds response log rows, both unique by
``request_id``. ``chunks`` is unique by ``chunk_id`` and includes a ``text_digest`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    unix_micros,
)

from ringfence.functions.access import RULE_COLUMNS, satisfies_rules
from ringfence.functions.text import digest
from ringfence.functions.times import utc_date, utc_hour
from ringfence.functions.vectors import is_valid_vector
from ringfence.operators.changes import END, build_chunk_timeline, get_latest_changes
from ringfence.operators.joins import skew_aware_join
from ringfence.operators.requests import HTTP_OK, explode_served_hits
from ringfence.session import materialize


def join_request_hits(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per logged hit, joined with the columns of its request."""
    return explode_served_hits(
        requests.join(responses.select("request_id", "hit_ids"), "request_id")
    )


def check_hit_access(
    hits: DataFrame, chunks: DataFrame, columns: Sequence[str] = RULE_COLUMNS
) -> DataFrame:
    """Add each hit's chunk columns and the flags ``known`` (the chunk exists) and ``allowed`` (it passes ``rules``)."""
    joined = skew_aware_join(
        hits, chunks.select(*columns, lit(True).alias("known")), "chunk_id", "left"
    )
    return joined.withColumns(
        {
            "known": expr("known IS TRUE"),
            "allowed": expr("known IS TRUE") & satisfies_rules(columns),
        }
    )


def violations_by_label(
    requests: DataFrame, responses: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Count hits, hits on missing chunks and access violations per request and chunk label."""
    return (
        check_hit_access(join_request_hits(requests, responses), chunks)
        .groupBy("request_id", "departments")
        .agg(
            count("*").alias("n_hits"),
            expr("count_if(NOT known) AS n_gone"),
            expr("count_if(NOT allowed) AS n_violations"),
        )
    )


def build_access_alerts(
    hits: DataFrame, chunks: DataFrame, columns: Sequence[str] = RULE_COLUMNS
) -> DataFrame:
    """Return the hits from ``join_request_hits`` that should not have been served, with caller and ``reason``."""
    reason = """CASE WHEN error IS NOT NULL THEN 'invalid_request'
                     WHEN NOT known THEN 'unknown_chunk'
                     ELSE 'outside_filter' END AS reason"""
    violations = check_hit_access(hits, chunks, columns).filter("NOT allowed")
    return violations.selectExpr("request_id", "rank", "chunk_id", "caller_id", reason)


def violations_at_request_time(
    requests: DataFrame,
    responses: DataFrame,
    initial_chunks: DataFrame,
    feed: DataFrame,
) -> DataFrame:
    """Return hits of valid requests that were missing or not allowed at ``received_at``, with the likely ``cause``.

    A hit that is allowed according to ``initial_chunks`` suggests a stale index that was never synced.
    """
    hits = join_request_hits(requests.filter("error IS NULL"), responses)
    cause = """CASE WHEN NOT known THEN 'unknown_chunk'
                    WHEN allowed THEN 'stale_index'
                    ELSE 'filter_ignored' END AS cause"""
    hits_with_cause = check_hit_access(hits, initial_chunks).selectExpr(
        "request_id", "rank", "chunk_id", "rules", "received_at", cause
    )
    return (
        _join_as_of(
            materialize(hits_with_cause),
            "received_at",
            _build_timeline(initial_chunks, feed),
            "left",
        )
        .withColumn("existed", col("valid_from").isNotNull())
        .filter(~(col("existed") & satisfies_rules()))
        .select("request_id", "rank", "chunk_id", "existed", "departments", "cause")
    )


def find_stale_answers(
    responses: DataFrame, initial_chunks: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return successful responses with a source chunk that was deleted, edited or relabelled after ``replied_at``."""
    timeline = materialize(_build_timeline(initial_chunks, feed))
    current = timeline.filter(f"valid_to = {END}").selectExpr(
        "chunk_id", "struct(text_digest, departments) AS now"
    )
    sources = responses.filter(col("status_code") == HTTP_OK).select(
        "request_id", "replied_at", explode(array_distinct("hit_ids")).alias("chunk_id")
    )
    return (
        skew_aware_join(
            _join_as_of(sources, "replied_at", timeline, "inner"),
            current,
            "chunk_id",
            "left",
        )
        .groupBy("request_id")
        .agg(
            count("*").alias("n_sources"),
            expr("count_if(now IS NULL) AS n_deleted"),
            expr("count_if(now.text_digest != text_digest) AS n_edited"),
            expr(
                "count_if(now IS NOT NULL AND NOT (now.departments <=> departments)) AS n_relabelled"
            ),
        )
        .filter("n_deleted + n_edited + n_relabelled > 0")
    )


def count_cross_label_leaks(
    requests: DataFrame, responses: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Count hits outside the request's label filter, per requested label and served label."""
    requested_labels = requests.selectExpr(
        "request_id", "rules['departments'] AS asked"
    ).filter("asked IS NOT NULL")
    return (
        skew_aware_join(
            join_request_hits(requested_labels, responses), chunks, "chunk_id"
        )
        .filter("array_contains(asked, departments) IS NOT TRUE")
        .withColumn("asked_label", explode_outer("asked"))
        .groupBy("asked_label", col("departments").alias("served_label"))
        .agg(
            count("*").alias("n_hits"),
            count_distinct("request_id").alias("n_requests"),
            count_distinct("path").alias("n_documents"),
        )
    )


def summarize_unrestricted_exposure(
    requests: DataFrame, responses: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Summarize the hits served to requests that were invalid or had no label filter, per caller and label."""
    hits = join_request_hits(requests.filter("rules['departments'] IS NULL"), responses)
    return (
        skew_aware_join(hits, chunks, "chunk_id")
        .groupBy("caller_id", "departments")
        .agg(
            count_distinct("request_id").alias("n_requests"),
            count_distinct("chunk_id").alias("n_chunks"),
            count_distinct("path").alias("n_documents"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )


def detect_filter_switching(requests: DataFrame) -> DataFrame:
    """Return one row per known caller and UTC day with multiple distinct label filters, counting "no filter" as one.

    ``n_asked_again`` counts how often a question was repeated with a filter not yet used for it.
    """
    return (
        requests.filter("error IS NULL AND caller_id IS NOT NULL")
        .withColumns(
            {
                "question": digest("question"),
                "labels": expr("sort_array(rules['departments'])"),
            }
        )
        .groupBy("caller_id", utc_date("received_at").alias("request_date"))
        .agg(
            count("*").alias("n_requests"),
            expr("count(DISTINCT struct(labels)) AS n_filters"),
            expr("count_if(labels IS NULL) AS n_without_label"),
            expr(
                "count(DISTINCT struct(question, labels)) - count(DISTINCT question) AS n_asked_again"
            ),
        )
        .filter("n_filters > 1")
    )


def detect_index_drift(
    vectors: DataFrame, chunks: DataFrame, dimension: int
) -> DataFrame:
    """Compare an index dump with the chunk table and return one row per key and type of mismatch."""
    is_valid = is_valid_vector("embedding", dimension).alias("usable")
    indexed = vectors.select(
        "chunk_id", struct("path", "departments", is_valid).alias("dump")
    )
    expected = chunks.select("chunk_id", struct("path", "departments").alias("chunk"))
    problems = """CASE WHEN dump IS NULL THEN array('missing')
                       WHEN chunk IS NULL THEN array('orphan')
                       ELSE array(if(dump.departments <=> chunk.departments, NULL, 'stale_label'),
                                  if(dump.path <=> chunk.path, NULL, 'stale_path'),
                                  if(dump.usable, NULL, 'bad_vector')) END"""
    return (
        indexed.join(expected, "chunk_id", "full")
        .selectExpr(
            "chunk_id",
            f"explode({problems}) AS problem",
            "dump.departments AS index_departments",
            "chunk.departments AS table_departments",
        )
        .filter("problem IS NOT NULL")
    )


def _build_timeline(initial_chunks: DataFrame, feed: DataFrame) -> DataFrame:
    return build_chunk_timeline(
        initial_chunks.select(*RULE_COLUMNS),
        get_latest_changes(feed, per=["committed_at"]),
    )


def _join_as_of(
    df: DataFrame, time_col: str, timeline: DataFrame, how: str
) -> DataFrame:
    """Join each row to its chunk's version as of ``time_col``, comparing only versions valid during the same hour."""
    hourly = df.withColumn("_hour", unix_micros(utc_hour(time_col)))
    overlaps_hour = expr(f"valid_from < _hour + {3600 * 10**6} AND _hour < valid_to")
    versions = skew_aware_join(
        hourly.select("chunk_id", "_hour").distinct(),
        timeline,
        "chunk_id",
        where=overlaps_hour,
    )
    valid_at_time = expr(
        f"valid_from <= unix_micros({time_col}) AND unix_micros({time_col}) < valid_to"
    )
    return skew_aware_join(
        hourly, versions, ["chunk_id", "_hour"], how, valid_at_time
    ).drop("_hour")
