"""Streaming jobs that monitor an endpoint's request and reply logs.

Rows can be duplicated or arbitrarily late, so no watermark is used: Spark's state store keeps one
small entry per ``request_id``. On a cluster, a ``stateful_session`` keeps that state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, first
from pyspark.sql.streaming import StreamingQuery

from ringfence.functions.access import RULE_COLUMNS
from ringfence.functions.times import utc_hour
from ringfence.operators.audits import build_access_alerts
from ringfence.operators.joins import anti_join_stored
from ringfence.operators.requests import (
    HTTP_OK,
    deduplicate_log,
    parse_requests,
    explode_served_hits,
)
from ringfence.session import materialize
from ringfence.settings import ColumnRoles
from ringfence.sources.warehouse import REMOVED, Table
from ringfence.streaming.runner import interleave, start


def count_traffic(
    table: Table,
    requests: DataFrame,
    roles: ColumnRoles = ColumnRoles(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain request counts by UTC hour and label filter type."""
    filter_type_sql = """CASE WHEN error IS NOT NULL THEN 'invalid'
                   WHEN rules['departments'] IS NULL THEN 'open'
                   WHEN size(rules['departments']) = 0 THEN 'empty'
                   WHEN size(rules['departments']) = 1 THEN 'single'
                   ELSE 'multiple' END AS kind"""
    hour = utc_hour("received_at").alias("hour_start")
    classified_requests = parse_requests(requests, roles).select(
        "request_id", hour, expr(filter_type_sql)
    )
    counts = (
        deduplicate_log(classified_requests)
        .groupBy("hour_start", "kind")
        .agg(count("*").alias("n_requests"))
    )
    return start(
        counts,
        table,
        "requests",
        lambda batch: table.upsert(batch, ["hour_start", "kind"]),
        trigger_interval,
        "update",
    )


def raise_alerts(
    table: Table,
    chunks: DataFrame,
    requests: DataFrame,
    replies: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each unauthorised hit, checked against the valid ``chunks`` once both request and reply arrive."""
    chunks = materialize(chunks.select(*RULE_COLUMNS))
    parsed_requests = parse_requests(requests).select(
        "request_id", "caller_id", "error", "rules"
    )
    pairs = _pair(parsed_requests, replies.select("request_id", "hit_ids"))

    def process_batch(batch: DataFrame) -> None:
        complete_pairs = batch.filter(
            "request IS NOT NULL AND reply IS NOT NULL"
        ).select("request.*", "reply.hit_ids")
        if table.exists():
            complete_pairs = anti_join_stored(
                complete_pairs, table.read(), "request_id"
            )
        table.append(build_access_alerts(explode_served_hits(complete_pairs), chunks))

    return start(
        pairs, table, "requests_and_replies", process_batch, trigger_interval, "update"
    )


def track_request_failures(
    table: Table,
    requests: DataFrame,
    replies: DataFrame,
    slow_seconds: float = 10,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per unmatched, failed or slow ``request_id``. A late request or reply clears the unmatched status."""
    outcomes = replies.select("request_id", "replied_at", "status_code")
    pairs = _pair(requests.select("request_id", "received_at"), outcomes)
    problem_sql = f"""CASE WHEN reply IS NULL THEN 'no_reply'
                       WHEN request IS NULL THEN 'no_request'
                       WHEN NOT (reply.status_code <=> {HTTP_OK}) THEN 'failed'
                       WHEN latency_us > {slow_seconds * 1_000_000} THEN 'slow' END AS problem"""
    problems = (
        pairs.selectExpr(
            "*",
            "unix_micros(reply.replied_at) - unix_micros(request.received_at) AS latency_us",
        )
        .selectExpr("request_id", problem_sql, "reply.status_code", "latency_us")
        .withColumn(REMOVED, col("problem").isNull())
    )

    def process_batch(batch: DataFrame) -> None:
        updates = batch.filter(~col(REMOVED))
        if table.exists():
            tombstones = batch.filter(REMOVED).join(
                table.read().select("request_id"), "request_id", "left_semi"
            )
            updates = updates.unionByName(tombstones)
        table.upsert(updates, ["request_id"])

    return start(
        problems,
        table,
        "requests_and_replies",
        process_batch,
        trigger_interval,
        "update",
    )


def _pair(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Pair ``request`` and ``reply`` by ``request_id``, emitting when either arrives. Duplicates merge before the shuffle."""
    return (
        interleave(request=requests, reply=replies)
        .groupBy(coalesce("request.request_id", "reply.request_id").alias("request_id"))
        .agg(
            *(
                first(side, ignorenulls=True).alias(side)
                for side in ("request", "reply")
            )
        )
    )
