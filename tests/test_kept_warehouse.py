"""Tests for jobs run sequentially against a shared warehouse, using synthetic chunks and requests."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from ringfence.plans import indexing, loading, search
from ringfence.plans.inputs import EXACT_SEARCH_SETTINGS
from ringfence.stores.text_index import TextIndex
from tests.compare import rows
from tests.tables import CSV_HEADER, at, request_json, write_tables

TABLES = {
    "chunks": [
        ("p", "leave", "a", "HR"),
        ("p", "boiler", "b", "Facilities"),
        ("p", "pay", "c", "hr"),
    ],
    "chunk_changes": [(1, "p", "leave", "a", "HR", "delete", 4, at(1), at(1))],
    "chat_requests": [
        (1, at(0), 7, request_json("leave", departments="HR"), at(0)),
        (2, at(0), 7, request_json("boiler"), at(0)),
    ],
    "endpoint_replies": [
        (1, at(0), 200, json.dumps({"content": "Logged"}), None, at(0))
    ],
    "chunk_files": [
        ("1.csv", 1, at(0), CSV_HEADER + "p;old;x;HR\n"),
        ("2.csv", 2, at(1), CSV_HEADER + "p;new;x;HR\np;hidden;y;IT\n"),
    ],
    "batch_questions": [(1, "what", "HR")],
}


@pytest.fixture
def run(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    return lambda job, **options: job(spark, data_dir, warehouse.root, **options)


@pytest.mark.parametrize(
    "earlier",
    [[indexing.create_index], [loading.load_chunk_table, indexing.sync_index]],
)
def test_revocation_propagates_to_index_created_by_other_jobs(run, warehouse, earlier):
    for job in earlier:
        run(job)
    counts = rows(run(indexing.revoke_and_relabel))
    assert ("Facilities", 1, 0) in counts and ("hr", 1, 0) in counts
    assert set(
        rows(
            TextIndex(warehouse.table(EXACT_SEARCH_SETTINGS.index)).chunks(),
            "departments",
        )
    ) == {("HR",)}


def test_table_is_not_written_when_index_syncs_from_another_source(run, warehouse):
    run(indexing.create_index)
    with pytest.raises(ValueError, match="follows an outside change feed"):
        run(indexing.folder_to_index, settings=EXACT_SEARCH_SETTINGS)
    assert not warehouse.table(EXACT_SEARCH_SETTINGS.chunk_table).exists()


def test_reports_are_isolated_from_serving_index(run, warehouse):
    def run_reports():
        stages = rows(run(indexing.describe_index), "stage", "synced_version")
        return stages, rows(run(search.sync_impact), "request_id")

    run(indexing.create_index)
    expected = [("created", 0), ("synced", 4)], [(1,), (2,)]
    assert (
        run_reports() == expected
        and TextIndex(warehouse.table(EXACT_SEARCH_SETTINGS.index)).synced_version == 0
    )
    run(indexing.sync_index)
    assert run_reports() == expected
