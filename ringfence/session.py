"""Session defaults and scratch space on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ringfence.sources.filesystem import Folder

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Keep streaming state on disk instead of the heap, and checkpoint only the changes from each batch.
STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Shuffle files are not reused once a table is written, so they can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], Folder] = {}
_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def session_builder(app_name: str = "ringfence") -> SparkSession.Builder:
    """Return a session builder with the recommended configuration. The jobs also run in any other session."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)


def stateful_session(spark: SparkSession) -> SparkSession:
    """Create a new session from ``spark`` for stateful streaming, preserving options set by the user.

    Cluster sessions default to ``STATE_CONFIG``. Local sessions default to one shuffle partition per
    core, because adaptive query execution (AQE) cannot coalesce state store partitions.
    """
    stream_session = spark.newSession()
    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = local_config if _is_local(spark) else STATE_CONFIG
    for name, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - stream_session.conf.getAll.items():
        stream_session.conf.set(name, value)
    return stream_session


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose partitions AQE cannot size."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringfence-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's directory on shared storage, which is deleted when Spark exits."""
    return (_scratch_scope.get() or _run_folder(spark)).child(uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit, so it does not accumulate in long-running sessions."""
    scratch_dir = Folder(spark, scratch_path(spark))
    scratch_dir.create()
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once into a scratch table and read it back, using ``spark`` if provided.

    The result survives executor loss, and the planner can use its actual size to choose
    between a broadcast join and a shuffle join.
    """
    spark = spark or df.sparkSession
    return _write_and_read_back(df, scratch_path(spark), spark)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and clean up its intermediate shuffle files and scratch tables."""
    path = scratch_path(spark)
    with scratch_scope(spark), session_option(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        return _write_and_read_back(step(), path, spark)


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session option, restoring its previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


def _write_and_read_back(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _run_folder(spark: SparkSession) -> Folder:
    root = shared_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _run_folders:
        run_dir = Folder(spark, f"{root.rstrip('/')}/ringfence-{uuid.uuid4().hex}")
        run_dir.create()
        run_dir.remove_on_exit()
        _run_folders[key] = run_dir
    return _run_folders[key]
