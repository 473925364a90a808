"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.layer import Layer
from tests import made_up
from tests.running import LARGE_DATA_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tables are tiny, so the optimizing JIT compiler would only compete with the tests for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Force small tables through the code paths used for large data."""
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def stop_before_publish(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Make the n-th subsequent ``Layer.publish`` call fail once, simulating a crash just before the commit."""
    original_publish = Layer.publish

    def inject_failure(nth: int) -> None:
        call_counter = count(1)

        def failing_publish(layer: Layer, *args, **kwargs) -> None:
            if next(call_counter) == nth:
                raise InterruptedError
            original_publish(layer, *args, **kwargs)

        monkeypatch.setattr(Layer, "publish", failing_publish)

    return inject_failure


@pytest.fixture(scope="session")
def data_root() -> str:
    """Root directory of the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """Input tables with a typical rate of data quality issues."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small adversarial input tables dominated by edge-case values, duplicates and hot keys."""
    return made_up.write_inputs(
        tmp_path_factory.mktemp("hostile"), made_up.generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty input tables."""
    return made_up.write_inputs(tmp_path_factory.mktemp("empty"), {})
