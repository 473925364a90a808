"""Helpers for inspecting Spark results and comparing them with each other or with DuckDB."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tallyhouse.session import map_concurrently
from tallyhouse.sources.inputs import SCHEMAS, input_path
from tallyhouse.sources.layer import Snapshot


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(frame.select(*columns or frame.columns).collect())


def collect_layer_rows(layer: Snapshot) -> dict[str, list[tuple]]:
    """Collect the rows of every table and log in a layer, keyed by table name."""
    table_names = [table.name for table in layer.model.tables + layer.model.logs]
    return map_concurrently(layer.spark, lambda name: rows_of(layer[name]), table_names)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(frame: DataFrame) -> list[list[str]]:
    """Return the input columns of each shuffle in the DataFrame's plan."""
    plan = frame._sc._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\s+Input \S+ (.*)", plan)
    ]


def count_scanned_rows(frame: DataFrame) -> int:
    """Execute a query that filters a single table and return the number of rows output by its file scan."""
    frame.collect()
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash(*df.columns)))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(data_dir, sql)
    assert frame.columns == columns
    assert_same_rows(frame.collect(), expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
