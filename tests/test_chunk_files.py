"""Tests for reading and writing chunk CSV files. The files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random

import pytest

from ringfence.plans import loading
from ringfence.sources import chunk_csv
from ringfence.stores.chunk_table import ChunkTable
from tests.compare import assert_tables_equal, rows
from tests.tables import (
    CSV_HEADER,
    arrow_table,
    at,
    csv_record,
    make_dataframe,
    write_tables,
)

CSV_FRAGMENTS = [
    *'";\n\r\\ \t\0#a\ufeff',
    '""',
    '";"',
    "\r\n",
    '\\"',
    "007",
    "null",
    "é😀",
]


def make_edge_case_rows(seed: int, n_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        tuple(
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) or None
            for _ in range(4)
        )
        for _ in range(n_rows)
    ]


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    chunks = [
        *make_edge_case_rows(1, 3000),
        (None,) * 4,
        tuple(CSV_HEADER.strip().split(";")),
        ("p", "x" * 300_000, "k", "HR"),
    ]
    export_dir = str(tmp_path / "export")
    chunk_csv.export_chunks(
        make_dataframe(spark, [("older", "", "", None)], "chunks"), export_dir
    )
    assert rows(chunk_csv.read_chunks(spark, export_dir)) == [
        ("older", None, None, None)
    ]
    chunk_csv.export_chunks(
        make_dataframe(spark, chunks, "chunks").repartition(3), export_dir
    )
    assert_tables_equal(
        chunk_csv.read_chunks(spark, export_dir), arrow_table(chunks, "chunks")
    )
    reader = spark.read.options(
        sep=";", escape='"', header=True, multiLine=True, lineSep="\n"
    )
    spark_csv_df = reader.csv(export_dir, recursiveFileLookup=True)
    assert (
        len(spark_csv_df.collect())
        == chunk_csv.read_chunks(spark, export_dir).count()
        == len(chunks)
    )


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        chunk_csv.export_chunks(make_dataframe(spark, [], "chunks"), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_handles_oversized_records_stray_quotes_and_open_quote_at_eof(spark, tmp_path):
    texts = [
        ";" * 21_000 + "\np;t;k;HR",
        'p;t;k1;"',
        '5" disk;x\nshort\np;t;k2;HR\nalso;short\n',
        'p;t;k3;""""',
    ]
    data_dir = write_tables(
        tmp_path,
        chunk_files=[
            (f"{n}.csv", 1, at(0), CSV_HEADER + t) for n, t in enumerate(texts)
        ],
    )
    counts = rows(
        loading.check_chunk_files(spark, data_dir),
        "file_name",
        "n_records",
        "n_malformed",
    )
    assert counts == [
        ("0.csv", 2, 1),
        ("1.csv", 1, 0),
        ("2.csv", 4, 3),
        ("3.csv", 1, 0),
    ]
    loaded = rows(loading.load_chunk_table(spark, data_dir), "chunk_id", "departments")
    assert loaded == [("k", "HR"), ("k1", None), ("k2", "HR"), ("k3", '"')]


def test_file_truncated_in_text_field_loses_only_that_record(spark, tmp_path):
    valid_prefix = CSV_HEADER + csv_record(["p", "first", "k", "HR"])
    quoted_fields = [
        csv_record([text or "x"])[:-2] for _, text, _, _ in make_edge_case_rows(2, 60)
    ]
    truncated_fields = sorted(
        {text[:end] for text in quoted_fields for end in range(1, len(text) + 1)}
    )
    files = [
        (f"{i}.csv", 1, at(0), f"{valid_prefix}p;{field}")
        for i, field in enumerate(truncated_fields)
    ]
    report = loading.check_chunk_files(spark, write_tables(tmp_path, chunk_files=files))
    assert rows(report, "n_records", "n_malformed", "text_chars") == [(2, 1, 5)] * len(
        files
    )


def test_malformed_records_are_quarantined_with_file_name(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "first day.csv").write_text(
        CSV_HEADER + "p;t;k;007\n\nshort;record\n"
    )
    (landing_dir / "second.csv").write_text(CSV_HEADER + "one;field;too;many;here")
    chunk_table = ChunkTable(warehouse.table("chunks"))
    chunk_table.load_csv(str(landing_dir))
    assert rows(chunk_table.read()) == [("p", "t", "k", "007")]
    assert [name for name, in rows(chunk_table.quarantine(), "file_name")] == [
        "first day.csv",
        "second.csv",
    ]


def test_reload_is_idempotent(spark, awkward_dir, warehouse):
    first_result = loading.reload_chunk_table(spark, awkward_dir, warehouse.root)
    assert_tables_equal(
        loading.reload_chunk_table(spark, awkward_dir, warehouse.root), first_result
    )
    assert ChunkTable(warehouse.table("chunks")).version == 1
