"""A product-quantized index for vector collections too large to scan at full precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ringfence.functions.vectors import is_valid_vector, squared_distance
from ringfence.operators.ann import (
    PROBE_DEPTH,
    IvfCells,
    find_approximate_nearest,
    count_chunks_per_cell,
)
from ringfence.operators.codes import ProductQuantizer, train_quantizer
from ringfence.operators.joins import skew_aware_join, filter_by_batch_keys
from ringfence.operators.knn import keep_top_k
from ringfence.operators.scoring import Ranking
from ringfence.session import materialize, scratch_scope
from ringfence.sources.warehouse import Table
from ringfence.stores.vector_index import (
    CELL_SIZES,
    CENTRES,
    ENTRY_COLUMNS,
    repartition_by_bucket,
    read_matrix,
    store_matrix,
    store_rows,
)

CODEBOOKS = "codebooks"


class QuantizedIndex:
    """An index of vectors and their PQ codes. Searches scan codes and read full vectors only to rerank candidates."""

    def __init__(self, table: Table):
        self.table = table
        self._centres = read_matrix(table, CENTRES)
        codebooks = read_matrix(table, CODEBOOKS).reshape(
            table.properties["codebook_shape"]
        )
        self._coder = table.spark.sparkContext.broadcast((self._centres, codebooks))

    @classmethod
    def create(
        cls,
        table: Table,
        vectors: DataFrame,
        dimension: int,
        code_bytes: int = 16,
        probe_depth: float = PROBE_DEPTH,
    ) -> QuantizedIndex:
        """Train a ``ProductQuantizer`` on the valid ``vectors`` and store it with the vectors and their codes.

        If the table already exists, return the existing index.
        """
        if table.exists():
            return cls(table)
        with scratch_scope(table.spark), table.transaction():
            valid_df = vectors.select(*ENTRY_COLUMNS, "embedding").filter(
                is_valid_vector("embedding", dimension)
            )
            valid_df = materialize(repartition_by_bucket(valid_df))
            quantizer = train_quantizer(valid_df, code_bytes)
            store_matrix(table, CENTRES, quantizer.centres)
            store_matrix(table, CODEBOOKS, np.concatenate(quantizer.codebooks))
            table.set_properties(
                codebook_shape=quantizer.codebooks.shape, probe_depth=probe_depth
            )
            index = cls(table)
            table.replace(
                count_chunks_per_cell(store_rows(table, index.with_codes(valid_df))),
                CELL_SIZES,
            )
        return index

    def with_codes(self, vectors: DataFrame) -> DataFrame:
        """Add the IVF ``cell`` and PQ ``code`` for each valid ``embedding``."""
        quantizer_bc = self._coder

        def encode(embeddings: pa.Array) -> pa.Array:
            return ProductQuantizer(*quantizer_bc.value).encode(embeddings)

        encoded = arrow_udf(encode, "struct<cell: bigint, code: binary>")("embedding")
        return vectors.withColumn("coded", encoded).select(*vectors.columns, "coded.*")

    def search(
        self, queries: DataFrame, k: int, num_candidates: int = 100
    ) -> DataFrame:
        """Return the approximate ``k`` nearest chunks that each query is allowed to access.

        Shortlists ``max(k, num_candidates)`` chunks by PQ distance, then reranks them by exact distance.
        """
        rows = self.table.read()
        quantizer_bc = self._coder
        cells = IvfCells(
            self._centres,
            self.table.read(CELL_SIZES),
            self.table.properties["probe_depth"],
        )
        ranking = Ranking(
            max(k, num_candidates),
            decode=lambda codes: ProductQuantizer(*quantizer_bc.value).decode(codes),
        )
        encoded_df = rows.withColumn("embedding", col("code"))
        candidates = find_approximate_nearest(
            queries, encoded_df, ranking, ENTRY_COLUMNS, cells
        )
        candidates = materialize(candidates.select("query_id", "chunk_id"))

        full_vectors = filter_by_batch_keys(rows, candidates, "chunk_id").selectExpr(
            "chunk_id", "embedding AS stored"
        )
        pairs = skew_aware_join(candidates, full_vectors, "chunk_id").join(
            queries, "query_id"
        )
        return keep_top_k(
            pairs.withColumn("distance", squared_distance("embedding", "stored")), k
        )
