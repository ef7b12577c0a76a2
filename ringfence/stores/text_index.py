"""A vector index that embeds chunks and queries with the same model and syncs from a chunk table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from ringfence.functions.access import (
    RULE_COLUMNS,
    Filters,
    filter_literal,
    build_pushdown_filter,
    rules_from_filters,
)
from ringfence.functions.text import digest
from ringfence.functions.vectors import is_zero
from ringfence.models.embedders import Embedder, HashedWords
from ringfence.operators.changes import get_latest_commit_changes
from ringfence.operators.joins import skew_aware_join, prune_scan, filter_by_batch_keys
from ringfence.operators.keys import (
    get_rejected_chunks,
    find_duplicate_keys,
    require_string_columns,
    sound_chunks,
)
from ringfence.operators.questions import DistinctQueries
from ringfence.session import materialize
from ringfence.settings import CHUNK_COLUMNS, ColumnRoles, Settings
from ringfence.sources.warehouse import Table
from ringfence.stores.chunk_table import ChunkTable
from ringfence.stores.vector_index import (
    CENTRES,
    VectorIndex,
    repartition_by_bucket,
    with_initial_version,
    require_same_source,
    store_in_cells,
    store_rows,
)

REJECTED = "refused"
_RESERVED_COLUMNS = {
    "text_digest",
    "embedding",
    "cell",
    "last_version",
    "last_change",
    "removed",
    "stored",
    "kept",
}


class TextIndex(VectorIndex):
    """An index of a source table's valid chunks and their embeddings.

    Column roles and the model identity are stored as table properties. Opening the index requires
    the ``embedder`` that built it, unless that was the default ``HashedWords``.
    """

    distance_decimals = 9
    _KEEPS_VECTOR = "stored.text_digest = text_digest"

    def __init__(self, table: Table, embedder: Embedder | None = None):
        super().__init__(table)
        properties = table.properties
        self.roles = ColumnRoles(**properties["roles"])
        self.extra_filter_columns = properties["extra_filter_columns"]
        self.embedder = embedder or HashedWords(properties["dimension"])
        self._require_model(self.embedder.identity)

    @classmethod
    def create(
        cls,
        table: Table,
        source: DataFrame | ChunkTable,
        embedder: Embedder | None = None,
        roles: ColumnRoles = ColumnRoles(),
        approximate: bool = False,
        donor: Table | None = None,
    ) -> TextIndex:
        """Open the index if it exists, otherwise ``build`` it."""
        return (
            cls(table, embedder)
            if table.exists()
            else cls.build(table, source, embedder, roles, approximate, donor)
        )

    @classmethod
    def build(
        cls,
        table: Table,
        source: DataFrame | ChunkTable,
        embedder: Embedder | None = None,
        roles: ColumnRoles = ColumnRoles(),
        approximate: bool = False,
        donor: Table | None = None,
    ) -> TextIndex:
        """Build an index of ``source`` in ``table``, with IVF cells if ``approximate`` is set.

        Rows that violate the primary key are quarantined with a reason. Extra source columns are also
        stored, and are filterable if they are strings. A failure leaves any existing index unchanged, and
        a retry reuses embeddings staged by the model's completed ``build_steps``. Embeddings in the
        ``donor`` index are also reused if it was built with the same model.
        """
        embedder = embedder or HashedWords()
        sync_properties = {"chunk_table": None, "synced_version": 0}
        if isinstance(source, ChunkTable):
            with source.table.transaction():
                sync_properties = {
                    "chunk_table": source.table.name,
                    "synced_version": source.version,
                }
                source, roles = source.read(), source.roles
        require_string_columns(source, roles.columns)
        chunks = _rename_columns(source, roles.to_standard)
        if _RESERVED_COLUMNS & set(chunks.columns) or len(set(chunks.columns)) < len(
            chunks.columns
        ):
            raise ValueError(
                f"Further source columns may not be called {sorted(_RESERVED_COLUMNS | set(CHUNK_COLUMNS))}"
            )

        cached_embeddings = (
            donor.read()
            if donor and donor.properties.get("model") == embedder.identity
            else None
        )
        duplicate_keys = find_duplicate_keys(chunks)
        rows = _embed_and_bucket(
            table,
            with_initial_version(sound_chunks(chunks, duplicate_keys)),
            embedder,
            embedder.build_steps,
            cached_embeddings,
        )
        with table.transaction():
            _write_index(table, rows, embedder, approximate)
            table.replace(
                get_rejected_chunks(chunks, duplicate_keys, table.read()), REJECTED
            )
            table.set_properties(
                roles=asdict(roles),
                source_columns=chunks.columns,
                extra_filter_columns=[
                    name
                    for name, dtype in chunks.dtypes
                    if dtype == "string" and name not in CHUNK_COLUMNS
                ],
                **sync_properties,
            )
        return cls(table, embedder)

    @classmethod
    def reembed(cls, table: Table, embedder: Embedder, steps: int = 2) -> TextIndex:
        """Migrate an index to another model. Readers see the old vectors until the migration commits.

        Distinct texts are embedded in ``steps`` commits, and a retry skips texts that are already staged.
        """
        if table.properties.get("model") == embedder.identity:
            return cls(table, embedder)
        rows = _embed_and_bucket(
            table, table.read(with_removed=True).drop("embedding"), embedder, steps
        )
        with table.transaction():
            _write_index(table, rows, embedder)
        return cls(table, embedder)

    @property
    def rule_columns(self) -> Sequence[str]:
        return (*RULE_COLUMNS, *self.extra_filter_columns)

    @property
    def source_columns(self) -> Sequence[str]:
        return self.table.properties["source_columns"]

    @property
    def followed_table(self) -> str | None:
        """The name of the source chunk table, or None if the index syncs from an external change feed."""
        return self.table.properties["chunk_table"]

    def refused(self) -> DataFrame:
        """Return the source rows rejected when the index was built, with their ``reason``."""
        return _rename_columns(self.table.read(REJECTED), self.roles.from_standard)

    def scan(self, filters: Filters) -> DataFrame:
        """Return ``primary_key``, ``chunk_text`` and ``document_uri`` for the chunks matching ``filters``."""
        rows = _rename_columns(self.chunks(), self.roles.from_standard).filter(
            build_pushdown_filter(self._checked(filters))
        )
        output_roles = ("primary_key", "chunk_text", "document_uri")
        return rows.select(
            *(col(getattr(self.roles, role)).alias(role) for role in output_roles)
        )

    def describe(self) -> DataFrame:
        """Return a single row of index statistics: counts, embedding dimension and synced version."""
        with self.table.transaction():
            return self.chunks().agg(
                count("*").alias("n_chunks"),
                count_distinct("path").alias("n_documents"),
                count_distinct("departments").alias("n_labels"),
                count_if(col("departments").isNull()).alias("n_unlabelled"),
                count_if(is_zero("embedding")).alias("n_zero_vectors"),
                lit(self.table.properties["dimension"])
                .cast("bigint")
                .alias("dimension"),
                lit(self.synced_version).cast("bigint").alias("synced_version"),
            )

    def embed(self, requests: DataFrame) -> DistinctQueries:
        """Embed requests (``request_id``, ``question``, ``rules``) for one or more searches of this index."""
        return DistinctQueries.embed(requests, self.embedder)

    def search(
        self,
        questions: DistinctQueries,
        k: int,
        approximate: bool = False,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return each request's hits as ``request_id``, ``rank``, ``chunk_id``, ``distance`` and the ``carry`` columns."""
        with self.table.transaction():
            self._require_model(questions.model)
            return questions.per_request(
                self.search_vectors(questions.queries, k, approximate, carry)
            )

    def retrieve(
        self, questions: DistinctQueries, k: int, approximate: bool = False
    ) -> DataFrame:
        """Run ``search``, then join ``chunked_text`` and ``path`` to the top-k hits. The access label is omitted."""
        with self.table.transaction():
            hits = materialize(
                self.search(questions, k, approximate, carry=["departments"])
            )
            texts = filter_by_batch_keys(
                prune_scan(self.chunks(), hits, "departments"), hits, "chunk_id"
            )
            return skew_aware_join(
                hits.drop("departments"),
                texts.select("chunk_id", "chunked_text", "path"),
                "chunk_id",
            )

    def similarity_search(
        self,
        text: str,
        filters: Filters | None = None,
        k: int = Settings.k,
        approximate: bool = False,
    ) -> DataFrame:
        """Return the hits for one query, nearest first, using the source column names for key, text and URI."""
        rules = rules_from_filters(
            filter_literal(self._checked(filters or {})), self.roles
        )
        request = (
            self.table.spark.range(1)
            .toDF("request_id")
            .withColumns({"question": lit(text), "rules": rules})
        )
        hits = self.retrieve(self.embed(request), k, approximate).drop("request_id")
        return _rename_columns(hits.orderBy("rank"), self.roles.from_standard)

    def apply_changes(self, feed: DataFrame) -> None:
        """Apply any subset of a change feed whose row images use the source column names."""
        super().apply_changes(_rename_columns(feed, self.roles.to_standard))

    def sync(self, source: ChunkTable) -> None:
        """Apply pending changes from the index's source table. The resulting rows match a full rebuild."""
        require_same_source(self.table, source.table.name)
        with source.table.transaction():
            version = source.version
            feed = _rename_columns(source.changes(), self.roles.to_standard)
        if version > self.synced_version:
            pending = feed.filter(col("commit_version") > self.synced_version)
            self._apply(
                get_latest_commit_changes(pending, self.source_columns), version
            )

    def hand_over(self, table: Table) -> None:
        """Export the indexed chunks to a chunk table and make it the sync source, without re-embedding."""
        source = ChunkTable(table, self.roles)
        source.replace(
            _rename_columns(
                self.chunks().select(*self.source_columns), self.roles.from_standard
            )
        )
        with self.table.transaction():
            store_rows(
                self.table,
                repartition_by_bucket(
                    with_initial_version(
                        self.chunks().drop("last_version", "last_change")
                    )
                ),
            )
            self.table.set_properties(
                chunk_table=table.name, synced_version=source.version
            )

    def replace_documents(self, paths: DataFrame, chunks: DataFrame) -> None:
        """Replace all chunks of the given ``paths`` with the already validated ``chunks``.

        Text already present in any of these documents reuses its embedding, even if it has moved.
        """
        with self.table.transaction():
            old_chunks = materialize(
                filter_by_batch_keys(self.chunks(), paths, "path").drop("chunked_text")
            )
            cached_embeddings = old_chunks.dropDuplicates(["text_digest"]).selectExpr(
                "text_digest", "embedding AS kept"
            )
            new_chunks = chunks.withColumns(
                {"text_digest": digest("chunked_text"), "removed": lit(False)}
            )
            tombstones = old_chunks.join(chunks, "chunk_id", "left_anti").select(
                "chunk_id", lit(True).alias("removed")
            )
            embedded = self._with_embeddings(
                skew_aware_join(new_chunks, cached_embeddings, "text_digest", "left")
            )
            self._upsert(
                with_initial_version(
                    embedded.unionByName(tombstones, allowMissingColumns=True)
                ),
                old_chunks,
            )

    def _with_embeddings(self, changes: DataFrame) -> DataFrame:
        self._require_model(self.embedder.identity)
        return embed_missing(changes, self.embedder)

    def _checked(self, filters: Filters) -> Filters:
        unknown_columns = set(filters) - {
            *self.roles.columns,
            *self.extra_filter_columns,
        }
        if unknown_columns:
            raise ValueError(
                f"Index {self.table.name!r} cannot be filtered on {sorted(unknown_columns)}"
            )
        return filters

    def _require_model(self, identity: str) -> None:
        index_model = self.table.properties["model"]
        if identity != index_model:
            raise ValueError(
                f"Index {self.table.name!r} holds vectors of {index_model}, not of {identity}"
            )


def embed_missing(changes: DataFrame, embedder: Embedder) -> DataFrame:
    """Add ``embedding``, calling the model only for rows that are not ``removed`` and have no ``kept`` vector."""
    new_embedding = embedder.embed(
        expr("CASE WHEN kept IS NULL AND NOT removed THEN chunked_text END")
    )
    return changes.withColumn("embedding", coalesce("kept", new_embedding)).drop("kept")


def _embed_and_bucket(
    table: Table,
    rows: DataFrame,
    embedder: Embedder,
    steps: int,
    cached_embeddings: DataFrame | None = None,
) -> DataFrame:
    """Add ``embedding`` and repartition by bucket. Uses staging if given multiple ``steps`` or ``cached_embeddings``."""
    if steps == 1 and cached_embeddings is None:
        return repartition_by_bucket(rows).withColumn(
            "embedding", embedder.embed("chunked_text")
        )
    staging = _staging_name(embedder)
    if cached_embeddings is not None and not table.exists(staging):
        table.append(
            cached_embeddings.select("text_digest", "embedding").dropDuplicates(
                ["text_digest"]
            ),
            staging,
        )
    for step in range(1, steps + 1):
        # Digests are uniformly distributed, so raising the upper bound in equal steps gives similar batch sizes.
        texts = rows.filter(col("text_digest") <= f"{16**64 * step // steps - 1:064x}")
        if table.exists(staging):
            texts = skew_aware_join(
                texts,
                table.read(staging).select("text_digest"),
                "text_digest",
                "left_anti",
            )
        texts = texts.dropDuplicates(["text_digest"])
        table.append(
            texts.select(
                "text_digest", embedder.embed("chunked_text").alias("embedding")
            ),
            staging,
        )
    return repartition_by_bucket(
        skew_aware_join(rows, table.read(staging), "text_digest", "left")
    )


def _staging_name(embedder: Embedder) -> str:
    return f"vectors of {embedder.identity}"


def _write_index(
    table: Table,
    bucketed_rows: DataFrame,
    embedder: Embedder,
    approximate: bool = False,
) -> None:
    """Write the index and drop its staged embeddings. IVF cells are rebuilt if the index already had them."""
    if approximate or table.exists(CENTRES):
        store_in_cells(table, bucketed_rows)
    else:
        store_rows(table, bucketed_rows)
    table.drop(_staging_name(embedder))
    table.set_properties(model=embedder.identity, dimension=embedder.dimension)


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that two columns can swap names."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))
