"""Tests for warehouse tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from ringfence.session import materialize, scratch_scope, shared_folder
from ringfence.sources import catalog
from ringfence.sources import warehouse as warehouse_module
from ringfence.sources.filesystem import Folder
from ringfence.sources.warehouse import REMOVED
from tests.compare import rows
from tests.tables import make_dataframe

CHANGE_SCHEMA = f"key string, value int, {REMOVED} boolean"


def test_transaction_is_atomic_and_isolated_from_readers(spark, warehouse):
    table = warehouse.table("numbers")
    reader = warehouse.table("numbers")
    table.replace(spark.range(1))
    snapshot = reader.read()
    with table.transaction():
        table.append(spark.range(5, 6))
        table.set_properties(note="second")
        assert rows(table.read()) == [(0,), (5,)]
        assert (rows(reader.read()), reader.properties) == ([(0,)], {})
    assert (rows(reader.read()), reader.properties) == (
        [(0,), (5,)],
        {"note": "second"},
    )
    assert rows(snapshot) == [(0,)]


def test_failed_transaction_rolls_back(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(SparkRuntimeException), table.transaction():
        table.replace(spark.range(9))
        table.append(spark.range(1).selectExpr("bigint(raise_error('stop')) AS id"))
    assert rows(table.read()) == [(0,)]


def test_concurrent_write_conflict_fails_later_commit(warehouse):
    writer = warehouse.table("numbers")
    concurrent_writer = warehouse.table("numbers")
    with pytest.raises(FileExistsError), writer.transaction():
        writer.set_properties(winner="one")
        concurrent_writer.set_properties(winner="other")
    assert writer.properties == {"winner": "other"}


@pytest.mark.parametrize("untouched", [0, 20_000])
def test_compaction_preserves_upserts_and_tombstones(
    spark, warehouse, monkeypatch, untouched
):
    monkeypatch.setattr(warehouse_module, "MAX_INCREMENTS", 2)
    table = warehouse.table("values")
    unchanged_rows = [(f"other {i}", i, None) for i in range(untouched)]
    table.replace(
        make_dataframe(
            spark,
            [
                ("a", 0, None),
                ("b", 0, None),
                ("b", 1, None),
                (None, 0, None),
                *unchanged_rows,
            ],
            CHANGE_SCHEMA,
        )
    )
    for change in [
        ("a", 1, True),
        ("b", 2, False),
        ("c", 3, False),
        ("c", 4, True),
        ("a", 5, False),
    ]:
        table.upsert(make_dataframe(spark, [change], CHANGE_SCHEMA), ["key"])
    assert rows(table.read()) == [
        (None, 0),
        ("a", 5),
        ("b", 2),
        *sorted(row[:2] for row in unchanged_rows),
    ]
    assert rows(table.read(with_removed=True).filter(REMOVED)) == [("c", 4, True)]
    assert len(table.live_folders()) <= 3


def test_compacting_small_appends_does_not_rewrite_earlier_large_append(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_INCREMENTS", 2)
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    table.append(spark.range(20_000))
    large_append_folder = table.live_folders()[-1]
    for _ in range(3):
        table.append(spark.range(1))
    assert table.live_folders()[-2] == large_append_folder
    assert table.read().count() == 20_004


def test_new_reader_finds_latest_commit(warehouse):
    table = warehouse.table("numbers")
    for commit_no in range(20):
        table.set_properties(number=commit_no)
        assert warehouse.table("numbers").properties == {"number": commit_no}


def test_rejects_schema_mismatch_and_unsafe_table_names(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    with pytest.raises(ValueError, match="Not a table name"):
        warehouse.table("../numbers")


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    catalog.publish(spark.range(3), "published_numbers", str(tmp_path))
    catalog.publish(
        spark.table("published_numbers").filter("id > 1"),
        "published_numbers",
        str(tmp_path),
    )
    assert rows(spark.table("published_numbers")) == [(2,)]


def test_scratch_data_is_stored_in_shared_folder_and_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert (
            scratch_file.is_relative_to(urlparse(shared_folder(spark)).path)
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_preexisting_folder_cannot_be_removed(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.create()
    with pytest.raises(PermissionError):
        folder.remove()
