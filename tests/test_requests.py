"""Tests for request parsing and encoding. All requests are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json

import pytest

from ringfence.operators.requests import parse_requests
from ringfence.plans import requests as jobs
from tests.compare import rows
from tests.tables import at, make_dataframe, request_json, write_tables

MESSAGES = '"messages": [{"role": "user", "content": "q"}]'


def with_filters(filters: str) -> str:
    return f'{{{MESSAGES}, "custom_inputs": {{"filters": {filters}}}}}'


INVALID_REQUESTS = {
    "bad_json": [
        None,
        "",
        "null",
        f"[{{{MESSAGES}}}]",
        json.dumps(f"{{{MESSAGES}}}"),
        f"{{{MESSAGES}",
        f"{{{MESSAGES},}}",
        f"{{{MESSAGES}}} {{}}",
        f"{{{MESSAGES}}}, 1",
        f"{{{MESSAGES}}}]",
        f'{{{MESSAGES}, "x": NaN}}',
        f'{{{MESSAGES}, "x": 01}}',
        f'{{{MESSAGES}, "x": "raw\ttab"}}',
        f'{{{MESSAGES}, "x": [{{"a": 1, "\\u0061": 2}}]}}',
        f"{{{MESSAGES}, 'x': 1}}",
        f"\ufeff{{{MESSAGES}}}",
        with_filters('{"departments": "HR", "departments": "Finance"}'),
    ],
    "bad_messages": [
        "{}",
        '{"messages": null}',
        '{"messages": []}',
        '{"messages": "[]"}',
        '{"messages": {"role": "user", "content": "q"}}',
        '{"messages": [null, {"role": "user", "content": "q"}]}',
        '{"messages": [{"role": "user", "content": 7}]}',
        '{"messages": [{"Role": "user", "content": "q"}], "custom_inputs": null}',
    ],
    "bad_filters": [
        *(
            f'{{{MESSAGES}, "custom_inputs": {value}}}'
            for value in ("null", "{}", "[]", '"x"', '{"Filters": {}}')
        ),
        *map(with_filters, ("null", "[]", '"{}"', '{"unknown": 1}')),
        *(
            with_filters(f'{{"path": {value}}}')
            for value in ("null", "7", "true", "{}", "[7]", "[null]", '[["a"]]')
        ),
    ],
    "unknown_column": [
        with_filters(f'{{"{name}": "HR"}}')
        for name in ("Departments", "", "text_digest", "cell")
    ],
}
VALID_REQUESTS = {
    f" \r\n{{{MESSAGES}}}\n": {},
    f'{{{MESSAGES}, "filters": {{"departments": "HR"}}, "k": 1e999, "n": {"9" * 60}}}': {},
    with_filters("{}"): {},
    with_filters('{"departments": "*"}'): {"departments": ["*"]},
    with_filters('{"departments": "[\\"HR\\"]"}'): {"departments": ['["HR"]']},
    with_filters('{"departments": ["H\\u0052", "HR", ""], "path": []}'): {
        "departments": ["HR", ""],
        "path": [],
    },
}


@pytest.fixture(scope="module")
def parsed(spark):
    texts = [
        (text,)
        for group in (*INVALID_REQUESTS.values(), VALID_REQUESTS)
        for text in group
    ]
    return {
        row.request_json: row
        for row in parse_requests(
            make_dataframe(spark, texts, "request_json string")
        ).collect()
    }


@pytest.mark.parametrize(
    ("error", "text"),
    [(error, text) for error, texts in INVALID_REQUESTS.items() for text in texts],
)
def test_invalid_request_is_not_parsed_as_unfiltered(parsed, error, text):
    row = parsed[text]
    assert (row.error, row.question, row.filters, row.rules) == (
        error,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("text", VALID_REQUESTS)
def test_valid_request_preserves_filters(parsed, text):
    row = parsed[text]
    assert (row.error, row.question, row.filters) == (None, "q", VALID_REQUESTS[text])


def test_invalid_requests_are_quarantined_with_raw_text(spark, tmp_path, warehouse):
    request_log = [
        (request_id, at(0), None, text, at(0))
        for request_id, text in [(1, request_json("q")), (2, "{"), (2, "{")]
    ]
    jobs.parse_requests(
        spark,
        write_tables(tmp_path / "data", chat_requests=request_log),
        warehouse.root,
    )
    assert rows(warehouse.table("parsed_requests").read("quarantine")) == [
        (2, "{", "bad_json")
    ]


def test_questions_round_trip_through_request_files(spark, tmp_path):
    values = [
        None,
        "",
        "  outer  ",
        'HR", "Finance',
        "back\\slash\t\r\n\0",
        "Ünï 😀\u2028",
    ]
    questions = [
        (question_id, *pair)
        for question_id, pair in enumerate(
            (question, department) for question in values for department in values
        )
    ]
    encoded = jobs.encode_requests(
        spark, write_tables(tmp_path, batch_questions=questions)
    )
    assert rows(encoded, "question_id", "question", "department") == questions
    for _, text, question, department in rows(encoded):
        assert "\n" not in text
        assert json.loads(text) == json.loads(
            request_json(question, departments=[department])
        )
