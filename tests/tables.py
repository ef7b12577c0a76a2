"""Builders for test input tables. All texts, chat turns and malformed records are synthetic."""

from __future__ import annotations

import hashlib
import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringfence.sources.datasets import SCHEMAS

CSV_HEADER = "path;chunked_text;chunk_id;departments\n"
LABELS = (
    ["HR"] * 6
    + ["Finance"] * 3
    + ["Facilities", "IT/Ops", "hr", "HR ", "HR,Finance", "*", "007", "", "Ü", None]
)
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [None] + [0.0] * 63,
    *([x] + [0.0] * 63 for x in (np.nan, np.inf, -np.inf)),
]

_WORDS = (
    *"leave salary audit budget badge server policy travel invoice laptop holiday bonus desk office claim".split(),
    *(
        "Café",
        "ДОМ",
        "休暇",
        "e\u0301",
        "😀",
        "42",
        "x_y",
        'say "hi"',
        "a;b",
        "c:\\d",
        "{context}",
        "%s $1",
        " \t",
    ),
)
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "\n",
    "trailing\r\n",
    "\U0001f600",
    "\uff5e",
    "Notice: for internal use only",
]
_MESSAGES_JSON = '[{"role": "user", "content": "leave"}]'
_BAD_REQUESTS = [
    None,
    "",
    "[]",
    '{"messages": [',
    '{"messages": []}',
    '{"messages": [{"role": "user", "content": 1}]}',
    f'{{"messages": {_MESSAGES_JSON}}} extra',
    f'{{"messages": {_MESSAGES_JSON}, "custom_inputs": null}}',
    f'{{"messages": {_MESSAGES_JSON}, "custom_inputs": {{"filters": {{"departments": [null]}}}}}}',
    f'{{"messages": {_MESSAGES_JSON}, "custom_inputs": {{"filters": {{"departments": "HR", "departments": "*"}}}}}}',
    f'{{"messages": {_MESSAGES_JSON}, "custom_inputs": {{"filters": {{"Departments": "HR"}}}}}}',
]


def at(hours: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=hours)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def request_json(question: str, **filters: str | list[str]) -> str:
    body: dict[str, Any] = {"messages": [{"role": "user", "content": question}]}
    return json.dumps(
        {**body, "custom_inputs": {"filters": filters}} if filters else body
    )


def csv_record(fields: Iterable[str | None]) -> str:
    return (
        ";".join(
            "" if field is None else '"' + field.replace('"', '""') + '"'
            for field in fields
        )
        + "\n"
    )


def arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), SCHEMAS.get(schema, schema))


def write_tables(data_dir: Path, **rows: Sequence[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(rows.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_clustered_vectors(
    seed: int, n_chunks: int, n_queries: int
) -> dict[str, list[tuple]]:
    """Generate chunk and query vectors clustered by label, plus duplicate, near-duplicate, zero and invalid vectors."""
    rng = random.Random(seed)
    np_rng = np.random.default_rng(seed)
    centroids = {label: np_rng.normal(size=64) / 8 for label in LABELS}
    paths = [f"doc/{i}" for i in range(n_chunks // 4)] + [None]

    def add_noise(point: np.ndarray, scale: float) -> list[float]:
        return (point + np_rng.normal(size=64) * scale / 8).astype(np.float32).tolist()

    labelled_vectors = [
        (label, add_noise(centroids[label], 0.7))
        for label in rng.choices(LABELS, k=n_chunks)
    ]
    near_duplicates = [
        add_noise(vector, rng.choice([0, 0.1, 0.2, 0.3]))
        for _, vector in rng.choices(labelled_vectors[:20], k=60)
    ]
    labelled_vectors += [
        (rng.choice(LABELS), vector)
        for vector in [*near_duplicates, *INVALID_VECTORS, [0.0] * 64, [9.0] * 64]
    ]
    query_vectors = [
        add_noise(centroids[label], 0.7) for label in rng.choices(LABELS, k=n_queries)
    ]

    def sample_filter(values: list, probability: float) -> list | None:
        return (
            rng.choices([*values, "unknown"], k=rng.choice([0, 1, 1, 1, 3, 9]))
            if rng.random() < probability
            else None
        )

    return {
        "chunk_vectors": [
            (md5(str(i)), rng.choice(paths), *row)
            for i, row in enumerate(labelled_vectors)
        ],
        "vector_queries": [
            (query_id, sample_filter(LABELS, 0.6), sample_filter(paths, 0.2), vector)
            for query_id, vector in enumerate(
                [
                    *query_vectors,
                    *query_vectors[:5],
                    *near_duplicates[:5],
                    *INVALID_VECTORS,
                    [0.0] * 64,
                ]
            )
        ],
    }


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table from low-cardinality values so keys, texts and timestamps often collide."""
    rng = random.Random(seed)
    chunks = _random_chunks(rng)
    requests = _random_requests(rng, chunks)
    vector_tables = make_clustered_vectors(seed, 60, 30)
    chunk_ids = sorted({chunk_id for _, _, chunk_id, _ in chunks if chunk_id})
    rekeyed_vectors = [
        (chunk_id, *row[1:])
        for chunk_id, row in zip(chunk_ids[::2], vector_tables["chunk_vectors"])
    ]
    return {
        "chunks": chunks,
        "chunk_changes": _with_duplicates(rng, _random_changes(rng, chunks)),
        "chunk_files": [_random_file(rng, i, chunks) for i in range(14)],
        "source_docs": _with_duplicates(
            rng, [_random_revision(rng, i) for i in range(40)]
        ),
        "pages": [
            (i, rng.choice([None, "?", "https://a.test/x"]), _random_text(rng, 2))
            for i in range(6)
        ],
        "chunk_vectors": rekeyed_vectors
        + vector_tables["chunk_vectors"][len(rekeyed_vectors) :],
        "vector_queries": vector_tables["vector_queries"],
        "chat_requests": _with_duplicates(rng, requests),
        "endpoint_replies": _with_duplicates(
            rng, [_random_reply(rng, i, chunks) for i in range(5, 125)]
        ),
        "relevance_votes": [
            (
                i,
                rng.randrange(40),
                rng.choice(chunk_ids[:20]),
                rng.choice([True, True, False, None]),
                at(i % 3),
            )
            for i in range(300)
        ],
        "batch_questions": [
            (i, _random_or_edge_case_text(rng), rng.choice(LABELS)) for i in range(30)
        ],
        "probe_questions": [
            (i, _random_text(rng, 1), *rng.choices(LABELS[:-1], k=2)) for i in range(8)
        ],
        "conversations": [
            (
                rng.randrange(12),
                rng.choice([None, 0, 1]),
                rng.choice([None, "user", "assistant"]),
                _random_or_edge_case_text(rng),
            )
            for _ in range(40)
        ],
        "caller_entitlements": [
            (
                i,
                rng.choice([None, 1, 1, 3]),
                rng.choice(LABELS),
                at(rng.randrange(40)),
                end_time,
            )
            for i, end_time in enumerate([None, *map(at, range(10, 50, 4))] * 5)
        ],
    }


def _random_text(rng: random.Random, n_lines: int) -> str:
    return "\n".join(
        " ".join(rng.choices(_WORDS, k=rng.randrange(7))) for _ in range(n_lines)
    )


def _random_or_edge_case_text(rng: random.Random) -> str | None:
    return rng.choice(_EDGE_CASE_TEXTS) if rng.random() < 0.3 else _random_text(rng, 3)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 6)
    return rng.sample(all_rows, len(all_rows))


def _random_chunks(rng: random.Random) -> list[tuple]:
    rows = []
    for path in [*(f"doc/{i}" for i in range(16)), "", None]:
        lines, label = _random_text(rng, 24).split("\n"), rng.choice(LABELS)
        chunk_texts = [
            "\n".join(lines[start : start + 7])
            for start in range(0, rng.randrange(4, 21), 4)
        ]
        for text in [
            *chunk_texts,
            rng.choice(_EDGE_CASE_TEXTS),
            rng.choice([*chunk_texts, *(row[1] for row in rows)]),
        ]:
            chunk_id = rng.choice(
                [md5(text or "")] * 6 + [f"key {len(rows)}"] * 3 + [None]
            )
            rows.append(
                (
                    path,
                    text,
                    chunk_id,
                    label if rng.random() < 0.8 else rng.choice(LABELS),
                )
            )
    return _with_duplicates(
        rng, [*rows, ("doc/long", _random_text(rng, 900), "long", "Finance")]
    )


def _random_changes(rng: random.Random, chunks: list[tuple]) -> list[tuple]:
    rows = []
    for change_id in rng.sample(range(150), 150):
        path, text, chunk_id, label = rng.choice(chunks[:60])
        row_image = rng.choice([path, path, "moved"]), rng.choice(
            [text, text, _random_or_edge_case_text(rng)]
        )
        row_image += rng.choice([chunk_id] * 8 + ["new", "newer"]), rng.choice(
            [label, *rng.choices(LABELS)]
        )
        change_type = rng.choice(
            [
                "insert",
                "delete",
                "update_preimage",
                "update_postimage",
                "update_postimage",
            ]
        )
        version = rng.choice([1, 14, 15, 20, 28, 29, 42, 43])
        # Simulate out-of-order timestamps: version 20 has an earlier timestamp than version 15.
        rows.append(
            (
                change_id,
                *row_image,
                change_type,
                version,
                at(9 if version == 20 else version),
                at(rng.randrange(60)),
            )
        )
    return rows


def _random_file(rng: random.Random, file_index: int, chunks: list[tuple]) -> tuple:
    records = [csv_record(row) for row in rng.choices(chunks[:50], k=rng.randrange(14))]
    records += rng.choices(
        [
            "\n",
            "a;b\n",
            "a;b;c;d;e\n",
            ";;;\n",
            "p; bare\\text ;k;007\n",
            "#p;t;hash;HR\n",
        ],
        k=2,
    )
    trailing_record = rng.choice(
        ["", "", 'p;"cut;\noff;in;a;quote\n', "no;final;line;end"]
    )
    text = {0: "", 1: CSV_HEADER}.get(
        file_index,
        CSV_HEADER + "".join(rng.sample(records, len(records))) + trailing_record,
    )
    return (
        rng.choice(["{}.csv", "_{}.csv", "../{} é.gz"]).format(file_index),
        1 + file_index % 2,
        at(-file_index),
        text,
    )


def _random_revision(rng: random.Random, revision_id: int) -> tuple:
    text = rng.choice(
        [
            _random_or_edge_case_text(rng),
            "same\n" * 200,
            "\n" * 70 + "late",
            _random_text(rng, rng.choice([64, 65, 113])),
        ]
    )
    path = f"source/{rng.randrange(16)}"
    is_deleted = rng.random() < 0.15
    return (
        revision_id,
        path,
        rng.choice(LABELS),
        text,
        is_deleted,
        at(rng.randrange(3)),
        at(rng.randrange(60)),
    )


def _random_requests(rng: random.Random, chunks: list[tuple]) -> list[tuple]:
    rows = []
    for request_id in range(120):
        target_chunk, other_chunk = rng.choices(chunks, k=2)
        filter_probabilities = {
            "path": 0.15,
            "chunked_text": 0.08,
            "chunk_id": 0.08,
            "departments": 0.75,
        }
        filters = {
            column: rng.choice(
                [target_value or ""] * 3
                + [[target_value or "", other_value or "", target_value or ""]] * 4
                + [[]]
            )
            for (column, probability), target_value, other_value in zip(
                filter_probabilities.items(), target_chunk, other_chunk
            )
            if rng.random() < probability
        }
        valid_body = request_json(
            rng.choice([target_chunk[1], _random_or_edge_case_text(rng), "leave"])
            or "",
            **filters,
        )
        body = _BAD_REQUESTS[request_id // 11] if request_id % 11 == 6 else valid_body
        rows.append(
            (
                request_id,
                at(request_id % 48),
                rng.choice([None, 1, 1, 2]),
                body,
                at(rng.randrange(60)),
            )
        )
    return rows


def _random_reply(rng: random.Random, request_id: int, chunks: list[tuple]) -> tuple:
    retrieved_chunks = rng.choices(chunks[:70], k=rng.randrange(8))
    hit_ids = rng.choice(
        [
            None,
            *[
                [
                    chunk_id
                    for _, _, chunk_id, _ in retrieved_chunks + retrieved_chunks[:1]
                ]
                + ["new"]
            ]
            * 6,
        ]
    )
    content = " ".join(
        text or "" for _, text, _, _ in [*retrieved_chunks[:1], rng.choice(chunks)]
    ).upper()
    malformed_bodies = [
        None,
        "",
        '"bare"',
        '{"content": 1}',
        '{"content": "a", "content": "b"}',
        '{"content": "cut',
    ]
    text = (
        json.dumps({"content": content})
        if rng.random() < 0.8
        else rng.choice(malformed_bodies)
    )
    replied_at = at(request_id % 48) + timedelta(
        seconds=rng.choice([-1, 0, 3, 10, 10.000001])
    )
    return (
        request_id,
        replied_at,
        rng.choice([200] * 6 + [500, None]),
        text,
        hit_ids,
        at(rng.randrange(60)),
    )
