"""Write a stream to a layer with exactly-once micro-batch processing."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.inputs import (
    SCHEMAS,
    input_path,
    read_input,
    read_with_input_schema,
)
from tallyhouse.sources.layer import LayerTransaction, Layer
from tallyhouse.sources.schema import Model
from tallyhouse.sources.scratch import new_scratch_path, scratch_scope

BatchJob = Callable[[LayerTransaction, DataFrame], None]


class StreamingPipeline(NamedTuple):
    """A streaming load, defined by its input table, its target model and the job to run on each micro-batch."""

    input_table: str
    model: Model
    job: BatchJob


def start_pipeline(
    stream: DataFrame, layer: Layer, job: BatchJob, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that applies ``job`` to every micro-batch.

    The query runs at ``trigger_interval``, such as ``"5 minutes"``. Without one, it stops after processing all
    available input. The checkpoint is stored inside the layer, so a restarted pipeline resumes from its last offsets.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: apply_batch_once(layer, job, batch_df, batch_id)
        )
        .option("checkpointLocation", f"{layer.path}/_stream")
        .trigger(**trigger)
        .start()
    )


def apply_batch_once(
    layer: Layer, job: BatchJob, batch_df: DataFrame, batch_id: int
) -> None:
    """Commit a batch's changes atomically with its batch ID, skipping a batch that Spark replays after a restart."""
    last_batch_id = layer.marks.get("batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{layer.path} holds batch {last_batch_id}, but its stream has started over at {batch_id}."
        )
    if batch_id > last_batch_id:
        transaction = layer.draft()
        with scratch_scope(layer.spark):
            job(transaction, batch_df)
        transaction.publish(batch=batch_id)


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the given input table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay an input table as a stream of micro-batches, copying it only if it has fewer files than batches."""
    df = read_input(spark, data_dir, table)
    path = input_path(data_dir, table)
    if len(df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = read_with_input_schema(spark, path, table)
    return read_file_stream(
        spark, path, table, math.ceil(len(df.inputFiles()) / num_batches)
    )
