"""Shared settings for loading, indexing and serving."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

QUERY_TYPES = ("ann", "exact")


@dataclass(frozen=True)
class ColumnRoles:
    """Source column names for a chunk's document URI, text, primary key and access label.

    The defaults are the standard names used by all operators. Stores map the names on read and write.
    """

    document_uri: str = "path"
    chunk_text: str = "chunked_text"
    primary_key: str = "chunk_id"
    access_label: str = "departments"

    def __post_init__(self) -> None:
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"Each role needs a column of its own, got {self.columns}")

    @property
    def columns(self) -> list[str]:
        return [self.document_uri, self.chunk_text, self.primary_key, self.access_label]

    @property
    def to_standard(self) -> dict[str, str]:
        """Mapping from source name to standard name for the columns whose names differ."""
        return {
            source: standard
            for source, standard in zip(self.columns, ColumnRoles().columns)
            if source != standard
        }

    @property
    def from_standard(self) -> dict[str, str]:
        return {standard: source for source, standard in self.to_standard.items()}


CHUNK_COLUMNS = tuple(ColumnRoles().columns)


@dataclass(frozen=True)
class Settings:
    """Table names, column roles, search parameters, templates, and model names from ``models.registry``."""

    chunk_table: str = "chunks"
    index: str = "chunk_index"
    answer_table: str = "answers"
    roles: ColumnRoles = field(default_factory=ColumnRoles)

    k: int = 5
    query_type: str = "ann"
    require_label_filter: bool = False

    embedder: str | None = None
    chat_model: str = "first-words"
    passage_template: str = "Passage: {chunk_text}\n"
    system_template: str = (
        "Answer the question from the relevant passages only.\n\nContext: {context}"
    )
    max_tokens: int = 1500
    temperature: float = 0.01

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")
        if self.query_type not in QUERY_TYPES:
            raise ValueError(
                f"query_type must be one of {QUERY_TYPES}, got {self.query_type!r}"
            )

    @property
    def approximate(self) -> bool:
        return self.query_type == "ann"

    def answer_table_for(self, *suffixes: str) -> str:
        """Return an answer table name. Each mode and use case gets a separate table because their answers differ."""
        modes = ["ann"] * self.approximate + ["restricted"] * self.require_label_filter
        return "_".join([self.answer_table, *modes, *suffixes])

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON or YAML. Unknown keys raise an error."""
        return cls(**{**values, "roles": ColumnRoles(**values.get("roles", {}))})
