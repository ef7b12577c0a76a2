"""Client helpers for submitting batches of questions with a department filter and testing access control."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from ringfence.operators.joins import skew_aware_join
from ringfence.operators.requests import encode_replies, encode_request, parse_replies
from ringfence.serving.responder import Responder, summarize_answers
from ringfence.session import materialize
from ringfence.settings import ColumnRoles


def questions_to_requests(
    questions: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Convert ``question_id``, ``question`` and ``department`` rows into requests filtered to that department."""
    request = encode_request("question", **{roles.access_label: array("department")})
    return questions.select(
        col("question_id").alias("request_id"),
        "department",
        request.alias("request_json"),
    )


def answer_questions(responder: Responder, questions: DataFrame) -> DataFrame:
    """Encode the questions as regular requests, send them to the responder, and parse the replies."""
    answers = responder.respond(questions_to_requests(questions, responder.index.roles))
    replies = encode_replies(summarize_answers(answers, "request_id", "department"))
    return parse_replies(replies).selectExpr(
        "request_id AS question_id", "department", "hit_ids", "answer", "error"
    )


def invoke(responder: Responder, request: Mapping[str, Any]) -> str:
    """Answer a single request as a smoke test. Raise ``ValueError`` if it is invalid, is denied or fails."""
    request_df = responder.index.table.spark.range(1).toDF("request_id")
    reply = responder.respond(
        request_df.withColumn("request_json", lit(json.dumps(request)))
    ).first()
    if reply.error is not None:
        raise ValueError(reply.error)
    return reply.answer


def run_access_probes(responder: Responder, probes: DataFrame) -> DataFrame:
    """Run each probe with its own department, another department and no filter, and report whether it ``passed``.

    The ``own`` and ``open`` requests must return hits. ``other`` must return none from the probe's own department.
    """
    label = responder.index.roles.access_label
    scenarios = {
        "own": {label: col("own_department")},
        "other": {label: col("other_department")},
        "open": {},
    }
    variants = [
        struct(
            lit(name).alias("asked_as"),
            encode_request("question", **filters).alias("request_json"),
        )
        for name, filters in scenarios.items()
    ]
    requests = probes.select("probe_id", "own_department", inline(array(*variants)))
    answers = responder.respond(
        requests.withColumn("request_id", concat_ws("/", "probe_id", "asked_as"))
    )
    answers = materialize(
        answers.select(
            "probe_id", "asked_as", "own_department", col("hits.chunk_id").alias("ids")
        )
    )
    labels = responder.index.chunks().select("chunk_id", "departments")
    own_hit_counts = (
        skew_aware_join(
            answers.withColumn("chunk_id", explode("ids")), labels, "chunk_id"
        )
        .groupBy("probe_id", "asked_as")
        .agg(expr("count_if(departments = own_department) AS own_hits"))
    )
    return (
        answers.join(own_hit_counts, ["probe_id", "asked_as"], "left")
        .fillna(0, "own_hits")
        .selectExpr(
            "probe_id",
            "asked_as",
            "bigint(size(ids)) AS n_hits",
            "array_join(ids, ',') AS hit_ids",
            "own_hits",
            "if(asked_as = 'other', own_hits = 0, size(ids) > 0) AS passed",
        )
    )
