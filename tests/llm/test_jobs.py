"""End-to-end tests for the corpus jobs and pipeline. Low-quality texts and injected duplicates are synthetic."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from ringfence.llm import jobs, sql
from ringfence.session import materialize
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import (
    make_document_rows,
    random_text,
    with_conflicting_columns,
    write_corpus,
)

NATIVE_JOBS = [
    jobs.source_mix,
    jobs.pii_surrogates,
    jobs.url_verdicts,
    jobs.benchmark_overlap,
]
OTHER_JOBS = [
    jobs.suffix_dedup,
    jobs.quality_scores,
    jobs.license_scan,
    jobs.boilerplate_removal,
]
OTHER_JOBS += [jobs.nearest_neighbours, jobs.near_duplicate_groups, corpus_pipeline.run]


@pytest.mark.parametrize(
    "name", ["boilerplate_removal", "benchmark_overlap", "near_duplicate_groups"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{sample_dir}/{table}.parquet')"
            )
        assert_tables_equal(
            getattr(jobs, name)(spark, sample_dir),
            connection.sql(sql.load_statement(name)).to_arrow_table(),
        )


@pytest.mark.parametrize("job", NATIVE_JOBS + OTHER_JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_query_plans_have_no_python_execution_or_cross_joins(
    spark, tmp_path, monkeypatch, capsys, job
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (self._df.explain(), write_parquet(self, path)),
    )
    texts = ["mail made@up.test now"]
    pages = [(1, "http://casino.test/", None), (2, "http://a.test/", None)]
    materialize(
        job(
            spark,
            write_corpus(
                tmp_path,
                documents=make_document_rows(texts),
                benchmark=[(1, "now")],
                pages=pages,
            ),
        )
    )
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plans
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [random_text(i, 60) for i in range(60)]
    footer = random_text("footer", 6)
    item = random_text("item", 15)
    low_quality_texts = [
        random_text(-i, 60).upper().replace(" ", "!! ") for i in range(1, 21)
    ]
    injected_texts = [
        footer,
        f"{clean_texts[0]} also",
        f"{random_text('leak', 40)} {item}",
    ]
    documents = make_document_rows(
        [
            *(f"{text}\n{footer}" for text in clean_texts),
            *low_quality_texts,
            *injected_texts,
        ]
    )
    documents += [
        (83, None, None, None, None),
        (84, random_text("long", 30_000), None, None, None),
        documents[1],
    ]
    labels = [(doc_id, int(doc_id < 60), None) for doc_id in range(80)]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, item)]
    )

    docs_df, dropped_ids_by_stage = (
        with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            {
                doc_id
                for doc_id, in set(rows(docs_df, "doc_id"))
                - set(rows(output_df, "doc_id"))
            }
            - {83}
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [set(range(60, 80)), {80}, {81}, {82}]

    mixed_rows = rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "epoch", "text", "n_chars"
    )
    assert mixed_rows == rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir),
        "doc_id",
        "epoch",
        "text",
        "n_chars",
    )
    assert {doc_id for doc_id, *_ in mixed_rows} == {*range(60), 84}
    assert all(
        (text, n_chars) == (clean_texts[i], len(clean_texts[i]))
        for i, _, text, n_chars in mixed_rows
        if i < 60
    )


def test_keeps_one_copy_of_article_duplicated_across_all_sources(spark, tmp_path):
    article = "\n".join(random_text(i, 30) for i in range(4))
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(
            [article] * 12 + [f"{article}\n{i}" for i in range(12)]
        ),
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert rows(docs_df, "doc_id", "text") == [(0, article)]
