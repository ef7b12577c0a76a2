"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ringfence.operators.joins import skew_aware_join, prune_scan
from ringfence.operators.keys import sound_chunks
from ringfence.operators.knn import BROADCAST_SETTING
from ringfence.plans import audits, indexing, search
from ringfence.plans.inputs import Inputs
from tests.compare import rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


def test_index_scan_pushes_down_label_filter_and_prunes_embeddings(
    spark, awkward_dir, plan_of
):
    plan = plan_of(indexing.open_index(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(departments,HR\)", plan)
    assert re.search(r"PushedFilters: .*In\(departments", plan)
    assert "embedding" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("broadcast_bytes", "step"),
    [(2**20, "MapInArrow"), (1000, "FlatMapCoGroupsInArrow")],
)
def test_knn_join_strategy_depends_on_query_size(
    spark, awkward_dir, plan_of, configure, broadcast_bytes, step
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    plan = plan_of(search.filtered_knn_join(spark, awkward_dir))
    assert step in plan and re.search(r"row_number\(\), 5, Partial", plan)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


def test_audit_does_not_shuffle_chunk_text(spark, awkward_dir, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(audits.audit_access(spark, awkward_dir))
    assert "chunk_id" in shuffled_columns(
        plan
    ) and "chunked_text" not in shuffled_columns(plan)
    assert not re.search(r"partial_\w+\(chunked_text", plan)


def test_aqe_splits_skewed_join_key_between_aggregations(spark, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    result = (
        skew_aware_join(facts, facts.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    assert len(result.collect()) == 10_000
    assert "skew=true" in plan_of(result)


def test_read_after_upserts_does_not_shuffle_base_table(
    spark, awkward_dir, warehouse, plan_of, configure
):
    inputs = Inputs(spark, awkward_dir)
    index = inputs.index(warehouse)
    index.apply_changes(inputs.table("chunk_changes"))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert shuffled_columns(plan_of(index.chunks())) == {"chunk_id"}


def test_rows_with_unique_keys_skip_aggregation(spark, awkward_dir, plan_of):
    plan = plan_of(sound_chunks(Inputs(spark, awkward_dir).table("chunks")))
    unique_key_branch = re.search(r"(?s)Union.*?\n   \+- ", plan)[0]
    assert "BroadcastHashJoin LeftAnti" in unique_key_branch and not re.search(
        r"Aggregate|Sort|- Exchange", unique_key_branch
    )


def test_prune_scan_skips_other_labels_and_keeps_nulls(spark, awkward_dir, plan_of):
    chunks = Inputs(spark, awkward_dir).table("chunks")
    expected = chunks.filter("departments IS NULL OR departments = 'Finance'")
    assert rows(prune_scan(chunks, expected, "departments")) == rows(expected)
    assert re.search(
        r"PushedFilters: .*departments,Finance",
        plan_of(prune_scan(chunks, expected, "departments")),
    )
    assert prune_scan(chunks, expected, "departments", max_values=1) is chunks
