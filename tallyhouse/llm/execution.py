"""Helpers for running Arrow UDFs, materializing intermediate results, and filtering rows before a shuffle."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallyhouse
from tallyhouse.sources.files import TemporaryFolder
from tallyhouse.sources.scratch import new_scratch_path, get_shared_folder

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOOM_WORDS_PER_KEY = 4
_MAX_BLOOM_WORDS = 1 << 24

_shipped_apps: set[str] = set()
_ship_lock = Lock()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a generator function to the Arrow batches of each partition."""
    _configure_batch_size(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[..., Column]:
    """Create a UDF over Arrow arrays or an iterator of arrays, depending on the function's type hints."""
    _configure_batch_size(spark)
    return F.arrow_udf(function, result_type)


def store(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Materialize the rows as a new Parquet table, by default in the shared checkpoint folder, and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately instead of waiting for
    garbage collection. This is a session-level setting, so it also affects queries on other threads during the write.
    The table is kept until the enclosing ``scratch_scope`` exits or, without one, until the application ends.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def might_contain(table: DataFrame, key: str) -> Column:
    """Build a Bloom filter from a materialized table and return a predicate on another DataFrame's ``key`` column.

    Apply it before a join to keep unmatched rows out of the shuffle. It has no false negatives and few false positives.
    The bitmap uses 32 bytes per table row, capped at 128 MB, which still rejects 90% of non-matching values at 100
    million keys and a third at one billion. Beyond that the filter is not worth its cost and the predicate is always true.
    """
    spark = table.sparkSession
    num_keys = table.count()
    if num_keys > 64 * _MAX_BLOOM_WORDS:
        return F.lit(True)
    bitmap = np.zeros(
        min(_BLOOM_WORDS_PER_KEY * num_keys + 1, _MAX_BLOOM_WORDS), np.int64
    )
    slot = F.pmod(
        F.xxhash64(F.col(key).cast(table.schema[key].dataType)), 64 * len(bitmap)
    )
    slots_by_word = table.select(slot.alias("slot")).groupBy(
        F.expr("slot DIV 64").alias("word")
    )
    nonzero_words = slots_by_word.agg(
        F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT))) AS bits")
    ).toArrow()
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = spark.sparkContext.broadcast(bitmap)

    def is_set(slots: pa.Array) -> pa.Array:
        word, bit = np.divmod(slots.to_numpy(), 64)
        return pa.array((broadcast_bitmap.value[word] >> bit) & 1 == 1)

    return make_arrow_udf(spark, is_set, "boolean")(slot)


def _configure_batch_size(spark: SparkSession) -> None:
    """Default to small Arrow batches unless already configured, since each batch has several off-heap copies."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 << 20)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already distributed as an archive."""
    package_dir = Path(tallyhouse.__file__).parent
    with _ship_lock:
        if (
            spark.sparkContext.applicationId in _shipped_apps
            or not package_dir.is_dir()
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        folder.create("tallyhouse-tasks.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/tallyhouse-tasks.zip")
        _shipped_apps.add(spark.sparkContext.applicationId)
