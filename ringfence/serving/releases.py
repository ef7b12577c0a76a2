"""Versioned releases of the serving job, pre-deployment dry runs, and rollouts."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when
from pyspark.sql.types import ArrayType, DataType

from ringfence.models.chat import ChatModel
from ringfence.models.embedders import Embedder
from ringfence.models.registry import create_embedder
from ringfence.operators.requests import deduplicate_log
from ringfence.serving.responder import Responder
from ringfence.settings import Settings
from ringfence.sources.warehouse import Warehouse
from ringfence.stores.text_index import TextIndex

RELEASE_TABLE = "releases"


@dataclass(frozen=True)
class Release:
    """Serving settings, which identify the index and both models, plus the declared request and response schemas."""

    settings: Settings
    request_schema: str = (
        "messages array<struct<role: string, content: string>>, custom_inputs struct<filters: map<string, string>>"
    )
    response_schema: str = "content string"

    def store(self, warehouse: Warehouse, registry: str = RELEASE_TABLE) -> int:
        """Add the release to the ``registry`` table if it is not already registered, and return its version number."""
        table = warehouse.table(registry)
        with table.transaction():
            if table.exists() and (
                existing := table.read()
                .filter(col("release") == json.dumps(asdict(self)))
                .first()
            ):
                return existing.number
            version = table.properties.get("latest", 0) + 1
            version_df = warehouse.spark.range(version, version + 1, numPartitions=1)
            table.append(
                version_df.select(
                    col("id").alias("number"),
                    lit(json.dumps(asdict(self))).alias("release"),
                )
            )
            table.set_properties(latest=version)
        return version

    @classmethod
    def load(
        cls, warehouse: Warehouse, version: int, registry: str = RELEASE_TABLE
    ) -> Release:
        row = warehouse.table(registry).read().filter(col("number") == version).first()
        if row is None:
            raise LookupError(f"There is no release {version}")
        fields = json.loads(row.release)
        return cls(**{**fields, "settings": Settings.from_dict(fields["settings"])})

    def responder(
        self,
        warehouse: Warehouse,
        embedder: Embedder | None = None,
        model: ChatModel | None = None,
    ) -> Responder:
        """Create a responder from the release's index and models. An index built by another embedder is rejected."""
        index = TextIndex(
            warehouse.table(self.settings.index),
            embedder or create_embedder(self.settings),
        )
        return Responder(index, self.settings, model)

    def trial(self, responder: Responder, requests: DataFrame) -> DataFrame:
        """Answer ``requests`` as a dry run and count them by outcome and conformance to the declared request schema.

        Raises ``TypeError`` if the answer type does not match the declared response schema.
        """
        answers = responder.respond(deduplicate_log(requests))
        declared_type = DataType.fromDDL(self.response_schema)["content"].dataType
        if answers.schema["answer"].dataType != declared_type:
            raise TypeError(
                f"Answers are {answers.schema['answer'].dataType}, but the release declares {declared_type}"
            )
        filter_value_type = (
            DataType.fromDDL(self.request_schema)["custom_inputs"]
            .dataType["filters"]
            .dataType.valueType
        )
        matches_schema = (
            "error IS NULL"
            if isinstance(filter_value_type, ArrayType)
            else "has_list IS FALSE"
        )
        outcome = """CASE WHEN error IS NOT NULL THEN error
                          WHEN answer IS NULL THEN raise_error(concat('No answer text for request ', request_id))
                          WHEN size(hits) = 0 THEN 'no_hits'
                          ELSE 'answered' END"""
        return answers.groupBy(
            expr(outcome).alias("outcome"), expr(matches_schema).alias("fits_signature")
        ).agg(
            count("*").alias("n_requests"),
            F.min("request_id").alias("example_id"),
            count_if("truncated").alias("n_truncated"),
        )


@dataclass(frozen=True)
class Rollout:
    """Routes requests received in ``[start, end)`` to the ``candidate`` release and all others to ``stable``."""

    stable: int
    candidate: int
    start: datetime
    end: datetime

    def release_no(self) -> Column:
        in_rollout_window = (col("received_at") >= self.start) & (
            col("received_at") < self.end
        )
        return (
            when(in_rollout_window, self.candidate)
            .otherwise(self.stable)
            .cast("bigint")
        )
