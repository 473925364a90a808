"""Test helpers for overriding Spark configuration, recording DataFrames and running checks concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

# Simulate large data: disable broadcast joins, keep multiple shuffle partitions and read files in many splits.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "1k",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_frames() -> Iterator[list[DataFrame]]:
    """Record every DataFrame that is written or collected within the context."""
    recorded_dfs = []
    original_write = DataFrame.write.fget
    original_collect = DataFrame.collect

    def record(df: DataFrame) -> DataFrame:
        recorded_dfs.append(df)
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(lambda df: original_write(record(df)))
        )
        patch.setattr(DataFrame, "collect", lambda df: original_collect(record(df)))
        yield recorded_dfs


def run_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` concurrently for each ``name`` parameter of a class's selected tests and return futures by name.

    Query planning dominates runtime on small tables, so several concurrent queries take little longer than one.
    """
    selected = [
        item
        for item in request.session.items
        if item.cls is request.cls and "name" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, name)
            for name in (item.callspec.params["name"] for item in selected)
        }
