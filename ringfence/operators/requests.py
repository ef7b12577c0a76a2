"""Parse and serialize JSON chat requests and replies.

A request is ``{"messages": [{"role", "content"}, ...], "custom_inputs": {"filters": {...}}}``,
where ``custom_inputs`` is optional and a filter value is a string or a list of strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    map_keys,
    posexplode,
    struct,
    to_json,
    when,
)

from ringfence.functions.access import rules_from_filters
from ringfence.functions.strict_json import is_string_sql, parse_object
from ringfence.operators.joins import with_pushdown_barrier
from ringfence.settings import ColumnRoles, Settings

HTTP_OK = 200
HTTP_BAD_REQUEST = 400
_KEEP_NULLS = {"ignoreNullFields": "false"}


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Drop duplicate deliveries from a request or reply log by ``request_id``."""
    return log.dropDuplicates(["request_id"])


def parse_requests(
    requests: DataFrame,
    roles: ColumnRoles = ColumnRoles(),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse ``request_json`` and add ``error``, ``question``, ``n_messages``, ``filters``, ``has_list`` and ``rules``.

    ``error`` is ``bad_json``, ``bad_messages``, ``bad_filters``, ``unknown_column`` or null. The
    question is the last message, regardless of its role. ``filters`` maps the role columns and
    ``extra_columns`` to lists of distinct values, and is empty for a request without a filter.
    On error, all other added columns are null, so an invalid request is never treated as unfiltered.
    """
    message_fields = (
        f"try_variant_get(message, '$.{name}')" for name in ("role", "content")
    )
    decoded = (
        requests.withColumn("_body", parse_object("request_json"))
        .selectExpr(
            "*",
            "try_cast(_body['messages'] AS array<variant>) AS _messages",
            """try_variant_get(coalesce(_body['custom_inputs'], parse_json('{"filters": {}}')),
                               '$.filters', 'map<string, variant>') AS _given""",
        )
        .selectExpr(
            "*",
            "transform_values(_given, (_, v) -> coalesce(try_cast(v AS array<variant>), array(v))) AS _lists",
        )
        .withColumn(
            "_unknown",
            array_except(map_keys("_given"), lit([*roles.columns, *extra_columns])),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN _body IS NULL THEN 'bad_json'
                     WHEN (size(_messages) > 0
                           AND forall(_messages, message -> {" AND ".join(map(is_string_sql, message_fields))})
                          ) IS NOT TRUE THEN 'bad_messages'
                     WHEN forall(flatten(map_values(_lists)), v -> {is_string_sql("v")}) IS NOT TRUE THEN 'bad_filters'
                     WHEN size(_unknown) > 0 THEN 'unknown_column' END AS _error""",
        )
    )
    fields = {
        "question": "try_variant_get(try_element_at(_messages, -1), '$.content', 'string')",
        "n_messages": "bigint(size(_messages))",
        "filters": "transform_values(_lists, (_, items) -> array_distinct(transform(items, v -> string(v))))",
        "has_list": f"exists(map_values(_given), v -> NOT {is_string_sql('v')})",
    }
    guarded_fields = {
        name: expr(f"CASE WHEN _error IS NULL THEN {value} END")
        for name, value in fields.items()
    }
    parsed = with_pushdown_barrier(
        decoded, requests.columns, error=col("_error"), **guarded_fields
    )
    return parsed.withColumn("rules", rules_from_filters("filters", roles))


def deny_unrestricted(parsed: DataFrame) -> DataFrame:
    """Fail closed: set ``error`` to ``denied`` for valid requests that do not filter on the access label."""
    is_denied = expr("error IS NULL AND rules['departments'] IS NULL")
    return parsed.withColumns(
        {
            "error": when(is_denied, "denied").otherwise(col("error")),
            "rules": when(~is_denied, col("rules")),
        }
    )


def extract_search_parameters(
    parsed: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per valid request, filter column and allowed value, plus the settings requests cannot override."""
    return (
        parsed.filter("error IS NULL")
        .select(
            "request_id", explode_outer("filters").alias("filter_column", "allowed")
        )
        .select(
            "request_id",
            "filter_column",
            explode_outer("allowed").alias("allowed_value"),
            lit(settings.k).cast("bigint").alias("k"),
            lit(settings.query_type).alias("query_type"),
        )
    )


def extract_latest_questions(turns: DataFrame) -> DataFrame:
    """Return each conversation's latest turn as its question.

    ``turns`` has one row per turn. Ties are broken by the greatest text, then role.
    """
    latest_turn = F.max(when(col("turn").isNotNull(), struct("turn", "text", "role")))
    return (
        turns.groupBy("conv_id")
        .agg(latest_turn.alias("last"))
        .selectExpr(
            "conv_id",
            "last.turn AS last_turn",
            "last.role AS role",
            "last.text AS question",
        )
    )


def encode_request(question: Column | str, **filters: Column) -> Column:
    """Serialize a question as a JSON request. Null fields are kept so that a filter is never silently dropped."""
    content = col(question) if isinstance(question, str) else question
    fields = [
        array(struct(lit("user").alias("role"), content.alias("content"))).alias(
            "messages"
        )
    ]
    if filters:
        filter_struct = struct(
            *(values.alias(name) for name, values in filters.items())
        )
        fields.append(struct(filter_struct.alias("filters")).alias("custom_inputs"))
    return to_json(struct(*fields), _KEEP_NULLS)


def encode_replies(answers: DataFrame) -> DataFrame:
    """Replace ``answer`` and ``error`` with the ``status_code`` and ``reply_text`` returned to the client."""
    failed = col("error").isNotNull()
    body = to_json(struct(col("answer").alias("content")))
    return answers.withColumns(
        {
            "status_code": when(failed, HTTP_BAD_REQUEST).otherwise(HTTP_OK),
            "reply_text": when(failed, col("error")).otherwise(body),
        }
    ).drop("answer", "error")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``answer`` and ``error``, exactly one of which is null.

    A failed call's error is its ``reply_text``. A successful call without string content gets ``bad_reply``.
    """
    succeeded = col("status_code") == HTTP_OK
    decoded = replies.withColumn(
        "_content", when(succeeded, parse_object("reply_text")["content"])
    )
    is_answer = expr(is_string_sql("_content"))
    error_message = when(succeeded, "bad_reply").otherwise(
        coalesce("reply_text", lit(""))
    )
    return with_pushdown_barrier(
        decoded,
        replies.columns,
        answer=when(is_answer, col("_content").cast("string")),
        error=when(~is_answer, error_message),
    )


def explode_served_hits(replies: DataFrame) -> DataFrame:
    """Explode ``hit_ids`` into one row per non-null ``chunk_id``, with its 1-based position as ``rank``."""
    return (
        replies.select("*", posexplode("hit_ids").alias("rank", "chunk_id"))
        .filter("chunk_id IS NOT NULL")
        .withColumn("rank", expr("rank + 1L"))
        .drop("hit_ids")
    )
