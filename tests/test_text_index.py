"""Tests for building an index and syncing it with its source table. All chunks are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.errors import PythonException

from ringfence.functions.access import empty_rules
from ringfence.models.embedders import HashedWords
from ringfence.operators.changes import from_change_data_feed
from ringfence.plans import indexing
from ringfence.settings import CHUNK_COLUMNS, ColumnRoles, Settings
from ringfence.stores.chunk_table import ChunkTable
from ringfence.stores.text_index import TextIndex
from tests.brute_force import embed
from tests.compare import assert_tables_equal, rows
from tests.tables import at, make_dataframe

CHUNKS = [
    ("p", "alpha", "a", "HR"),
    ("p", "beta", "b", "HR"),
    ("q", "gamma", "c", "Legal"),
]


def make_change(version, change_type, *row_image):
    return version, *row_image, change_type, version, at(version), at(version)


def test_invalid_rows_are_rejected_with_reason(spark, warehouse):
    invalid_rows = [
        ("p", "alpha", "a", "Finance"),
        ("p", None, "d", "HR"),
        ("p", "delta", None, "HR"),
    ]
    index = TextIndex.create(
        warehouse.table("index"),
        make_dataframe(spark, CHUNKS + CHUNKS[1:] + invalid_rows, "chunks"),
    )
    assert rows(index.chunks(), *CHUNK_COLUMNS) == CHUNKS[1:]
    expected_reasons = [
        (None, "null_key"),
        ("a", "disputed_key"),
        ("a", "disputed_key"),
        ("d", "null_text"),
    ]
    assert rows(index.refused(), "chunk_id", "reason") == expected_reasons


def test_index_build_is_atomic_resumable_and_idempotent(spark, warehouse, spy):
    # Based on their digests, "delta" is embedded in the first of two batches and "gamma" in the second.
    table = warehouse.table("index")
    chunks = make_dataframe(spark, [*CHUNKS[1:], ("p", "delta", "d", "HR")], "chunks")
    spy.fail_on("gamma")
    with pytest.raises(PythonException, match="model unavailable"):
        TextIndex.create(table, chunks, spy.embedder())
    with pytest.raises(LookupError):
        TextIndex(table, spy.embedder())
    spy.fail_on("")
    assert "delta" in spy.take_calls()
    TextIndex.create(table, chunks, spy.embedder())
    assert "delta" not in spy.take_calls()
    assert (
        TextIndex.create(table, chunks.limit(0), spy.embedder()).chunks().count() == 3
    )


def test_rejects_invalid_schemas_filters_and_models(spark, warehouse):
    table = warehouse.table("index")
    chunks = make_dataframe(spark, CHUNKS, "chunks")
    with pytest.raises(ValueError, match="must be strings"):
        TextIndex.create(table, chunks.drop("departments"))
    with pytest.raises(ValueError, match="may not be called"):
        TextIndex.create(table, chunks.selectExpr("*", "path AS embedding"))
    index = TextIndex.create(table, chunks)
    with pytest.raises(ValueError, match="cannot be filtered"):
        index.scan({"department": "HR"})
    with pytest.raises(TypeError):
        index.scan({"departments": [7]})
    with pytest.raises(ValueError, match="holds vectors of"):
        TextIndex(table, HashedWords(32))


@pytest.mark.parametrize("approximate", [False, True])
def test_sync_matches_rebuild_and_embeds_only_new_text(
    spark, warehouse, spy, approximate
):
    source = ChunkTable(warehouse.table("chunks"))
    conflicting_rows = [("p", "x", "d", "HR"), ("p", "x", "d", "IT")]
    source.replace(
        make_dataframe(
            spark, [*CHUNKS, *conflicting_rows, ("p", "y", "e", "HR")], "chunks"
        )
    )
    index = TextIndex.create(
        warehouse.table("index"), source, spy.embedder(), approximate=approximate
    )
    assert spy.take_calls() == ["alpha", "beta", "gamma", "y"]

    updated_rows = [
        ("p", "alpha", "a", None),
        ("p", "edited", "b", "HR"),
        ("p", "x", "d", "IT"),
        ("p", "y", "e", "HR"),
    ]
    source.replace(
        make_dataframe(spark, [*updated_rows, ("p", "passing", "f", "HR")], "chunks")
    )
    source.replace(
        make_dataframe(spark, [*updated_rows, ("p", "y", "e", "IT")], "chunks")
    )
    index.sync(source)
    index.sync(source)
    assert spy.take_calls() == ["edited", "x"]
    assert rows(index.chunks(), *CHUNK_COLUMNS, "embedding") == [
        (*row, embed(row[1])) for row in updated_rows[:3]
    ]
    assert index.scan({"departments": "Legal"}).isEmpty()
    assert index.synced_version == 2


@pytest.mark.parametrize(
    ("new_labels", "expected"),
    [({"HR": None}, ["Legal"]), ({"Legal": "HR"}, ["HR"] * 3)],
)
def test_relabel_revokes_or_renames_only_given_labels(
    spark, warehouse, new_labels, expected
):
    source = ChunkTable(warehouse.table("chunks"))
    source.replace(make_dataframe(spark, CHUNKS, "chunks"))
    source.relabel(new_labels)
    assert rows(source.read(), "departments") == [(label,) for label in expected]


def test_out_of_order_changes_do_not_restore_deleted_chunks_or_old_labels(
    spark, warehouse
):
    index = TextIndex.create(
        warehouse.table("index"), make_dataframe(spark, CHUNKS, "chunks")
    )
    newer_changes = [
        make_change(5, "delete", *CHUNKS[0]),
        make_change(6, "update_postimage", "p", "beta", "b", "Legal"),
    ]
    older_changes = [
        make_change(1, "insert", *CHUNKS[0]),
        make_change(2, "update_postimage", *CHUNKS[1]),
    ]
    for batch in (newer_changes, older_changes, newer_changes):
        index.apply_changes(make_dataframe(spark, batch, "chunk_changes"))
        assert rows(index.chunks(), "chunk_id", "departments") == [
            ("b", "Legal"),
            ("c", "Legal"),
        ]
        assert index.synced_version == 6


def test_index_rejects_changes_from_other_sources(spark, warehouse):
    source = ChunkTable(warehouse.table("chunks"))
    source.replace(make_dataframe(spark, CHUNKS, "chunks"))
    with pytest.raises(ValueError, match="follows an outside change feed"):
        TextIndex.create(warehouse.table("of_rows"), source.read()).sync(source)
    with pytest.raises(ValueError, match="follows chunks"):
        TextIndex.create(warehouse.table("of_table"), source).apply_changes(
            make_dataframe(spark, [], "chunk_changes")
        )


def test_external_change_feed_and_similarity_search_use_source_column_names(
    spark, warehouse
):
    source_schema = "url string, body string, id string, team string"
    roles = ColumnRoles(
        document_uri="url", chunk_text="body", primary_key="id", access_label="team"
    )
    index = TextIndex.create(
        warehouse.table("index"),
        make_dataframe(spark, CHUNKS, source_schema),
        roles=roles,
    )
    overwrite_changes = [
        ("r", "alpha beta", "a", "Legal", "insert", 1, at(1)),
        (*CHUNKS[0], "delete", 1, at(1)),
    ]
    feed_schema = f"{source_schema}, _change_type string, _commit_version bigint, _commit_timestamp timestamp"
    index.apply_changes(
        from_change_data_feed(make_dataframe(spark, overwrite_changes, feed_schema))
    )
    assert rows(index.similarity_search("beta", k=2), "rank", "id") == [
        (1, "b"),
        (2, "a"),
    ]
    filtered_hits = index.similarity_search("beta", {"team": "Legal"})
    assert rows(filtered_hits, "rank", "id", "body", "url") == [
        (1, "a", "alpha beta", "r"),
        (2, "c", "gamma", "q"),
    ]


def test_empty_exact_index_supports_ann_search_after_adding_cells_and_rows(
    spark, warehouse
):
    index = TextIndex.create(
        warehouse.table("index"), make_dataframe(spark, [], "chunks")
    )
    requests = make_dataframe(
        spark, [(1, "beta")], "request_id bigint, question string"
    ).withColumn("rules", empty_rules())
    queries = index.embed(requests)
    with pytest.raises(ValueError, match="has no cells"):
        index.search(queries, 2, approximate=True)
    index.add_cells()
    index.apply_changes(
        make_dataframe(
            spark,
            [
                make_change(version, "insert", *row)
                for version, row in enumerate(CHUNKS, 1)
            ],
            "chunk_changes",
        )
    )
    index.set_probe_depth(0)
    assert rows(index.search(queries, 2, approximate=True), "rank", "chunk_id") == [
        (1, "b"),
        (2, "a"),
    ]


def test_reembed_resumes_after_failure_without_mixing_models(spark, warehouse, spy):
    texts = sorted(
        (f"text {letter}" for letter in "abcdefgh"),
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    table = warehouse.table("index")
    old_index = TextIndex.create(
        table,
        make_dataframe(spark, [("p", text, text, "HR") for text in texts], "chunks"),
    )
    requests = make_dataframe(
        spark, [(1, "text")], "request_id bigint, question string"
    ).withColumn("rules", empty_rules())
    queries = old_index.embed(requests)

    spy.fail_on(texts[-1])
    with pytest.raises(PythonException):
        TextIndex.reembed(table, spy.embedder(128))
    assert old_index.search(queries, 5).count() == 5
    assert texts[0] in spy.take_calls()

    spy.fail_on("")
    new_index = TextIndex.reembed(table, spy.embedder(128))
    assert texts[0] not in spy.take_calls()
    assert rows(new_index.chunks(), "chunk_id", "embedding") == [
        (text, embed(text, 128)) for text in sorted(texts)
    ]
    with pytest.raises(ValueError, match="holds vectors of"):
        new_index.search(queries, 5)


@pytest.mark.parametrize(
    "job",
    [
        indexing.restore_chunk_table,
        indexing.revoke_and_relabel,
        indexing.index_documents,
    ],
)
def test_indexing_job_is_idempotent(spark, awkward_dir, warehouse, job):
    def run_job():
        job(spark, awkward_dir, warehouse.root, Settings(query_type="exact"))
        index = TextIndex(warehouse.table(Settings.index))
        return ChunkTable(warehouse.table(Settings.chunk_table)).version, index.chunks()

    (version, indexed), (version_after, indexed_after) = run_job(), run_job()
    assert version_after == version
    assert_tables_equal(indexed_after, indexed)
    assert_tables_equal(
        indexed.select(*CHUNK_COLUMNS),
        warehouse.table(Settings.chunk_table).read().select(*CHUNK_COLUMNS),
    )
