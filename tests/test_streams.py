"""Tests that streaming output is unaffected by arrival order, restarts and replayed micro-batches."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringfence.operators.chunking import document_chunks
from ringfence.plans import sql
from ringfence.plans.indexing import sync_index
from ringfence.plans.inputs import Inputs
from ringfence.session import stateful_session
from ringfence.sources.datasets import SCHEMAS
from ringfence.stores.chunk_table import QUARANTINE
from ringfence.stores.text_index import TextIndex
from ringfence.streaming import indexing
from ringfence.streaming.sources import chunk_file_stream, file_stream
from tests.compare import assert_tables_equal, rows, run_sql
from tests.tables import (
    CSV_HEADER,
    arrow_table,
    at,
    make_dataframe,
    request_json,
    write_tables,
)


class LandingZone:
    """Streaming source directories that tests write log records to, one file at a time."""

    def __init__(self, spark, root: Path):
        self._spark, self._root = spark, root

    def stream(self, dataset: str):
        return file_stream(self._spark, str(self._root / dataset), SCHEMAS[dataset])

    def deliver(self, dataset: str, table) -> None:
        dataset_dir = self._root / dataset
        dataset_dir.mkdir(exist_ok=True)
        pq.write_table(
            table, dataset_dir / f"{len(list(dataset_dir.iterdir()))}.parquet"
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def run_roughly(awkward_dir, landing):
    """Stream overlapping slices of the edge-case logs, newest first, stopping after each and forcing a batch replay."""

    def run(table, start_query, *datasets):
        for slice_no in range(2):
            for dataset in datasets:
                log = pq.read_table(f"{awkward_dir}/{dataset}.parquet").sort_by(
                    [("arrived_at", "descending")]
                )
                landing.deliver(
                    dataset,
                    (
                        log.slice(len(log) // 3)
                        if slice_no
                        else log.slice(0, len(log) // 2)
                    ),
                )
            start_query(*map(landing.stream, datasets)).awaitTermination()
            drop_last_checkpoint_commit(table)

    return run


def drop_last_checkpoint_commit(table) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the table commits but before Spark does."""
    last_commit = max(
        Path(table.folder.path).glob("streams/*/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def assert_matches_sql(actual, data_dir: str, job: str) -> None:
    expected = run_sql(data_dir, sql.build_statement(job))
    assert len(expected) > 0
    assert_tables_equal(actual.select(expected.column_names), expected)


def test_change_stream_matches_batch_sql(spark, awkward_dir, warehouse, run_roughly):
    index = Inputs(spark, awkward_dir).index(warehouse)
    run_roughly(
        index.table,
        lambda feed: indexing.apply_change_stream(index, feed),
        "chunk_changes",
    )
    assert_matches_sql(index.chunks(), awkward_dir, "sync_index")


def test_rerun_processes_new_changes_incrementally(spark, tmp_path, warehouse):
    chunks = [("p", "text", key, "HR") for key in "abc"]
    deletions = [(i, *chunks[i], "delete", i + 1, at(i), at(0)) for i in range(2)]
    for n_changes, expected_keys in [(1, "bc"), (2, "c"), (2, "c")]:
        data_dir = write_tables(
            tmp_path / "data", chunks=chunks, chunk_changes=deletions[:n_changes]
        )
        assert rows(sync_index(spark, data_dir, warehouse.root), "chunk_id") == [
            (key,) for key in expected_keys
        ]
    assert spark.read.parquet(warehouse.files("chunk_changes")).count() == 2


def test_stateful_session_preserves_user_config(spark, configure):
    configure("spark.sql.shuffle.partitions", 3)
    assert stateful_session(spark).conf.get("spark.sql.shuffle.partitions") == "3"


def test_revision_embeds_only_chunks_with_changed_text(spark, warehouse, landing, spy):
    index = TextIndex.create(
        warehouse.table("index"),
        document_chunks(make_dataframe(spark, [], "source_docs")),
        spy.embedder(),
    )
    lines = [f"line {i}" for i in range(100)]
    for i, (label, last_line) in enumerate([("HR", "draft"), ("Legal", "final")]):
        spy.take_calls()
        revision = i, "doc", label, "\n".join([*lines, last_line]), False, at(i), at(i)
        landing.deliver("source_docs", arrow_table([revision], "source_docs"))
        indexing.apply_revision_stream(
            index, landing.stream("source_docs")
        ).awaitTermination()
    assert spy.take_calls() == ["\n".join([*lines[48:], "final"])]
    assert rows(index.chunks(), "chunk_no", "departments") == [
        (0, "Legal"),
        (1, "Legal"),
    ]


def test_late_files_do_not_overwrite_newer_export_or_resolve_key_conflicts(
    spark, tmp_path, warehouse
):
    table = warehouse.table("chunks")
    files = [
        (2, "p;new;a;HR\np;x;b;HR\n"),
        (2, "p;x;b;IT\nshort\np;t;;HR\n"),
        (1, "p;old;a;HR\np;x;b;HR\np;t;c;HR\n"),
    ]
    for file_no, (export_no, records) in enumerate(files):
        partition_dir = tmp_path / "landed" / f"export_no={export_no}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{file_no}.csv").write_text(CSV_HEADER + records)
        indexing.upsert_chunk_stream(
            table, chunk_file_stream(spark, str(partition_dir.parent))
        ).awaitTermination()
    assert rows(table.read()) == [("p", "new", "a", "HR", 2), ("p", "t", "c", "HR", 1)]
    assert rows(table.read(QUARANTINE), "reason") == [("disputed_key",)] * 2 + [
        ("malformed",),
        ("null_key",),
    ]
