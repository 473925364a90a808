"""Compare each query that has a SQL equivalent with DuckDB's result, on typical and edge-case input."""

from __future__ import annotations

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from tallyhouse.catalogue import all_queries
from tests.comparing import get_physical_plan

# Matches joins without a join key, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\((spec|\S+ (ASC|DESC))"
)


def _get_reference_sql(query) -> str | None:
    """Return the SQL constant named after the query from the sibling ``sql`` module, or None if there is none."""
    module_name = query.__module__.replace(".queries", ".sql")
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES = {
    name: (query, _get_reference_sql(query))
    for name, query in all_queries().items()
    if _get_reference_sql(query)
}


def test_unscalable_plan_pattern_matches_cross_join_and_unpartitioned_window(spark):
    numbers_df = spark.range(5)

    for df in (
        numbers_df.join(numbers_df.toDF("other")),
        numbers_df.selectExpr("row_number() OVER (ORDER BY id)"),
    ):
        assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
