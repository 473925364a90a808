"""Intermediate tables stored in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# IDs and amounts use few of their bits. Snappy cannot exploit that, but Zstandard can even at level 1.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_run_folders_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, cleaned up when the enclosing scope or the application ends."""
    return f"{(_scope.get() or _get_run_folder(spark)).path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a job's scratch tables when the context exits, so long-running streams do not accumulate them."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. Unlike an RDD checkpoint, it is
    columnar, so reads benefit from column pruning, and Spark has size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**COMPRESSION_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_derived(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is a plain table scan, where a copy would be no cheaper to read."""
    is_table_scan = (
        rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    return rows if is_table_scan else materialize(rows)


def materialize_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize rows already partitioned by ``keys``, so windows, aggregations and joins on them avoid a shuffle.

    Spark learns the distribution from a bucketed table, which stays in the catalog only until it has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"tallyhouse_{uuid4().hex}"
    num_buckets = min(
        rows.rdd.getNumPartitions() or 1,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows.write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, "table")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_and_collect_distinct(
    rows: DataFrame, column: Column
) -> tuple[DataFrame, set]:
    """Materialize the DataFrame and collect the distinct values of a low-cardinality column in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.collect_set(column).alias("values"))
    )
    return materialized_df, set(observation.get["values"])


def _get_run_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = TemporaryFolder(spark, shared_folder)
        return _run_folders[run_key]
