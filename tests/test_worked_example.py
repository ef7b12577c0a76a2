"""Tests of job output against hand-computed results for a small fictional company."""

from __future__ import annotations

import pytest

from ringfence.cli import discover_jobs
from tests.compare import rows
from tests.tables import at, md5, request_json, write_tables

SECRET = "the merger with our rival closes on Friday"
A = ("people", "book leave", "a", "HR")
B = ("people", "pay pay", "b", "Finance")
C = ("deals", SECRET, "c", "Finance")
D = ("notes", "book leave", "d", None)
CONFLICTING_CHUNKS = [("rules", "wear badges", "e", label) for label in ("HR", "IT")]
# (commit version, change type, row image). The version is also the commit hour.
CHANGES = [
    (20, "update_postimage", ("people", "pay pay", "b", "HR")),
    (21, "delete", A),
    (22, "insert", ("new", "fresh", "f", "IT")),
    (23, "delete", C),
    (24, "insert", C),
]
# (request ID, arrival hour, caller ID, request JSON)
REQUESTS = [
    (1, 1, 7, request_json("leave", departments="HR")),
    (2, 30, 7, request_json("leave", departments=["HR", "hr"])),
    (3, 2, 7, request_json("leave")),
    (4, 3, 8, "{"),
]
TABLES = {
    "chunks": [A, A, B, C, D, *CONFLICTING_CHUNKS, (None, "lost", None, "HR")],
    "chunk_changes": [
        (hour, *row_image, change_type, hour, at(hour), at(hour))
        for hour, change_type, row_image in CHANGES
    ],
    "chat_requests": [
        (request_id, at(hour), caller_id, text, at(hour))
        for request_id, hour, caller_id, text in REQUESTS
    ]
    * 2,
    "endpoint_replies": [
        (
            1,
            at(1),
            200,
            f'{{"content": "Book: {SECRET}"}}',
            ["b", None, "a", "b"],
            at(1),
        ),
        (2, at(30), 200, '{"content": 1}', ["a", "b", "zz"], at(30)),
        (3, at(2), 500, "busy", ["c", "d"], at(2)),
    ],
    "relevance_votes": [
        (1, 1, "a", True, at(2)),
        (2, 1, "a", False, at(1)),
        (3, 1, "c", True, at(1)),
        (4, 1, "c", None, at(2)),
        (5, 2, "b", False, at(1)),
    ],
    "probe_questions": [(1, "leave", "HR", "Finance"), (2, "pay pay", "Legal", "*")],
    "caller_entitlements": [
        (1, 7, "HR", at(0), at(30)),
        (2, 7, "Finance", at(1), None),
        (3, 8, "IT", at(0), None),
    ],
    "conversations": [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "yes?"),
        (1, None, "user", "z"),
        (2, None, None, "x"),
    ],
    "source_docs": [
        (1, "one", "HR", "old", False, at(0), at(9)),
        (2, "one", "HR", "same", False, at(1), at(1)),
        (3, "two", None, "same", False, at(0), at(0)),
        (4, "gone", "HR", None, True, at(0), at(0)),
    ],
    "chunk_vectors": [
        ("a", "people", "HR", [1.0] * 64),
        ("b", "people", "Finance", [0.0] * 64),
        ("c", "x", "Finance", []),
    ],
    "vector_queries": [
        (1, ["HR"], None, [0.0] * 64),
        (2, None, None, [0.25] * 64),
        (3, [], None, [0.0] * 64),
    ],
}


def test_leak_matrix_reports_finance_leaks_per_requested_label_without_relabeling(
    spark, tmp_path
):
    leaks = discover_jobs()["leak_matrix"](
        spark, write_tables(tmp_path, **TABLES | {"chunk_changes": []})
    )
    assert rows(leaks) == [("HR", "Finance", 3, 2, 1), ("hr", "Finance", 1, 1, 1)]
