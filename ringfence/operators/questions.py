"""Deduplicate questions so that each distinct query is embedded once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from ringfence.functions.text import digest
from ringfence.models.embedders import Embedder
from ringfence.operators.joins import skew_aware_join
from ringfence.session import materialize


@dataclass(frozen=True)
class DistinctQueries:
    """The deduplicated ``queries`` for a set of requests, and the identifier of the ``model`` that embedded them.

    A question that is repeated with the same rules is embedded and searched only once.
    """

    queries: DataFrame
    askers: DataFrame
    model: str

    @classmethod
    def embed(cls, requests: DataFrame, embedder: Embedder) -> DistinctQueries:
        """Deduplicate and embed the questions, skipping invalid requests.

        ``requests`` has ``request_id``, ``question``, ``rules`` and an optional ``as_of``.
        """
        scope_columns = [
            name for name in ("rules", "as_of") if name in requests.columns
        ]
        keyed_requests = requests.filter(
            "question IS NOT NULL AND rules IS NOT NULL"
        ).withColumn("query_id", digest(to_json(struct("question", *scope_columns))))
        deduplicated = keyed_requests.select(
            "query_id", "question", *scope_columns
        ).dropDuplicates(["query_id"])
        queries = deduplicated.select(
            "query_id", embedder.embed("question").alias("embedding"), *scope_columns
        )
        return cls(
            materialize(queries),
            keyed_requests.select("request_id", "query_id"),
            embedder.identity,
        )

    def per_request(self, hits: DataFrame) -> DataFrame:
        """Join each query's hits back to all requests that share the query."""
        return skew_aware_join(self.askers, hits, "query_id").drop("query_id")
