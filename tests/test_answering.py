"""Tests for answering chat requests, using synthetic chunks, questions and departments."""

from __future__ import annotations

import json
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from ringfence.functions.templates import render_template
from ringfence.plans import requests as request_jobs
from ringfence.plans.inputs import EXACT_SEARCH_SETTINGS
from ringfence.serving.client import invoke
from ringfence.serving.responder import Responder, summarize_answers
from ringfence.settings import ColumnRoles, Settings
from ringfence.stores.text_index import TextIndex
from tests.brute_force import squared_distance, embed
from tests.compare import rows
from tests.tables import at, make_dataframe, md5, request_json, write_tables

REQUEST_ROW_SCHEMA = "request_id bigint, request_json string"
QUESTION = "What does the people team do about leave?"
CHUNKS = [
    ("people.pdf", "The people team approves leave", "hr1", "HR"),
    ("people.pdf", "Leave is booked online", "hr2", "HR"),
    ("money.pdf", "The budget is set in spring", "fin1", "Finance"),
    ("money.pdf", "Invoices need two signatures", "fin2", "Finance"),
]


def make_request_log(*payloads):
    return [
        (request_id, at(request_id), 7, payload, at(request_id))
        for request_id, payload in enumerate(payloads)
    ]


@pytest.mark.parametrize("query_type", ["exact", "ann"])
def test_same_question_returns_only_chunks_matching_each_filter(
    spark, warehouse, query_type
):
    index = TextIndex.create(
        warehouse.table("index"),
        make_dataframe(spark, CHUNKS, "chunks"),
        approximate=query_type == "ann",
    )
    payloads = [
        request_json(QUESTION, departments=allowed)
        for allowed in ("HR", "Finance", ["HR"], ["Finance"], "*")
    ]
    requests = make_dataframe(
        spark, list(enumerate([*payloads, request_json(QUESTION)])), REQUEST_ROW_SCHEMA
    )
    answers = summarize_answers(
        Responder(index, Settings(query_type=query_type)).respond(requests),
        "request_id",
    )
    hit_ids = [
        sorted(filter(None, ids.split(",")))
        for _, ids in rows(answers, "request_id", "hit_ids")
    ]
    assert hit_ids == [["hr1", "hr2"], ["fin1", "fin2"]] * 2 + [
        [],
        ["fin1", "fin2", "hr1", "hr2"],
    ]


def test_invoke_returns_answer_or_raises_request_error(spark, warehouse):
    responder = Responder(
        TextIndex.create(
            warehouse.table("index"), make_dataframe(spark, CHUNKS, "chunks")
        ),
        EXACT_SEARCH_SETTINGS,
    )
    assert (
        invoke(responder, json.loads(request_json(QUESTION, chunk_id="hr2")))
        == "Passage: Leave is booked online"
    )
    with pytest.raises(ValueError, match="bad_messages"):
        invoke(responder, {"messages": []})


def test_supports_custom_column_names_and_extra_filter_columns(spark, warehouse):
    roles = ColumnRoles(
        document_uri="url", chunk_text="body", primary_key="id", access_label="team"
    )
    source_rows = [
        (*chunk, language) for chunk, language in zip(CHUNKS, ["en", "de", "en", "de"])
    ]
    chunks = make_dataframe(
        spark,
        source_rows,
        "url string, body string, id string, team string, language string",
    )
    index = TextIndex.create(warehouse.table("main.search.index"), chunks, roles=roles)
    filters = [
        {"team": "HR", "language": "de"},
        {"body": CHUNKS[2][1]},
        {"departments": "HR"},
    ]
    requests = make_dataframe(
        spark,
        [(n, request_json("q", **conditions)) for n, conditions in enumerate(filters)],
        REQUEST_ROW_SCHEMA,
    )
    answers = summarize_answers(
        Responder(index, EXACT_SEARCH_SETTINGS).respond(requests), "request_id"
    )
    expected = [(0, "hr2", None), (1, "fin1", None), (2, None, "unknown_column")]
    assert rows(answers, "request_id", "hit_ids", "error") == expected


def test_stored_replies_are_not_regenerated(spark, tmp_path, warehouse, spy):
    data_dir = write_tables(
        tmp_path / "data",
        chat_requests=make_request_log(request_json("a"), request_json("b")),
    )
    for _ in range(2):
        replies = request_jobs.generate(
            spark, data_dir, warehouse.root, model=spy.chat_model()
        )
        assert rows(replies, "answer") == [("About a",), ("About b",)]
    assert len(spy.take_calls()) == 2


@pytest.mark.parametrize("template", ["{other}", "{text!r}", "{text:>9}", "{}"])
def test_templates_accept_only_known_unformatted_placeholders(spark, template):
    with pytest.raises(ValueError):
        render_template(template, text=lit("x"))


@pytest.mark.parametrize(
    "values", [{"k": 0}, {"query_type": "hybrid"}, {"roles": {"primary_key": "path"}}]
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings.from_dict(values)
