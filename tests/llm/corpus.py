"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import arrow_table, make_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc key_id key_hash found data start stop rank spans kept line number removed lines site path epoch draw cut"
    " n_tokens kind value written words shingle window n_words bucket other group label score host rule part a.b"
).split()


def random_text(seed: object, n_words: int) -> str:
    """Generate random words that are unlikely to overlap with those from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randrange(3, 8)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_corpus(
    spark: SparkSession, docs: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_dataframe(
            spark, docs, f"doc_id bigint, text string{extra_schema}"
        ).repartition(3)
    )


def write_corpus(output_dir: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write the input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", f"src{doc_id % 20}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
