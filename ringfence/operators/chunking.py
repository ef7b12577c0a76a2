"""Split document revisions into chunks and generate chunk keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    expr,
    max_by,
    md5,
    posexplode,
    split,
    struct,
    transform,
)

from ringfence.functions.text import is_blank, split_lines, normalize_whitespace
from ringfence.operators.joins import skew_aware_join


@dataclass(frozen=True)
class Chunking:
    """Chunking settings: ``size`` lines or words per chunk, ``overlap`` of them shared with the previous chunk."""

    size: int = 64
    overlap: int = 16
    unit: str = "line"

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"Need 0 <= overlap < size, got {self.overlap} and {self.size}"
            )
        if self.unit not in ("line", "word"):
            raise ValueError(f"unit must be 'line' or 'word', got {self.unit!r}")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per ``path`` by ``modified_at``, breaking ties by the highest ``revision_id``."""
    revision = struct(*(name for name in revisions.columns if name != "path"))
    latest = max_by(revision, struct("modified_at", "revision_id"))
    return (
        revisions.groupBy("path").agg(latest.alias("latest")).select("path", "latest.*")
    )


def failed_extractions(latest_revisions: DataFrame) -> DataFrame:
    """Return the current documents that are not removed but have null text."""
    return latest_revisions.filter("NOT removed AND doc_text IS NULL").select(
        "path", "revision_id", "departments", "modified_at"
    )


def chunk_texts(documents: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Explode ``doc_text`` into rows of ``chunk_no`` and ``chunked_text``, keeping all other columns.

    Blank chunks are dropped without renumbering, and null text produces no chunks.
    """
    by_line = chunking.unit == "line"
    units = (
        split_lines("doc_text")
        if by_line
        else split(normalize_whitespace("doc_text"), " ")
    )
    starts = expr(
        f"sequence(1, greatest(size(units) - {chunking.overlap}, 1), {chunking.size - chunking.overlap})"
    )
    separator = "\n" if by_line else " "
    chunks = transform(
        starts,
        lambda start: array_join(F.slice("units", start, chunking.size), separator),
    )
    passthrough_cols = [name for name in documents.columns if name != "doc_text"]
    return (
        documents.filter("doc_text IS NOT NULL")
        .select(*passthrough_cols, units.alias("units"))
        .select(*passthrough_cols, posexplode(chunks).alias("chunk_no", "chunked_text"))
        .filter(~is_blank("chunked_text"))
        .withColumn("chunk_no", col("chunk_no").cast("bigint"))
    )


def document_chunks(
    latest_revisions: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Chunk the non-removed documents from ``get_latest_revisions`` and key each chunk by ``scoped_id``."""
    documents = latest_revisions.filter("NOT removed").select(
        "path", "departments", "revision_id", "doc_text"
    )
    return chunk_texts(documents, chunking).withColumn("chunk_id", scoped_id())


def content_id() -> Column:
    """Return a key hashed from the text alone. Identical texts collide, even under different labels."""
    return md5("chunked_text")


def scoped_id() -> Column:
    """Return a key hashed from path, position and text. It is unique and stable across label changes."""
    return md5(concat_ws("\n", "path", col("chunk_no").cast("string"), "chunked_text"))


def count_key_collisions(chunks: DataFrame) -> DataFrame:
    """Return both keys of each chunk, with the number of chunks and labels that share its content key."""
    keys = content_id().alias("content_id"), scoped_id().alias("scoped_id")
    keyed = chunks.select("path", "chunk_no", "departments", *keys)
    collision_counts = (
        keyed.groupBy("content_id", "departments")
        .count()
        .groupBy("content_id")
        .agg(F.sum("count").alias("n_same"), count("*").alias("n_labels"))
    )
    return skew_aware_join(keyed.drop("departments"), collision_counts, "content_id")
