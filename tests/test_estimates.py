"""Tests comparing estimates with exact results, and functional dependency discovery with brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tallyhouse.operators.frames import constant_table
from tallyhouse.plans.analytics.queries import (
    approx_active_customers,
    approx_margin_quantiles,
)
from tallyhouse.plans.intake.sql import MARGIN
from tallyhouse.plans.profiling.dependencies import (
    FunctionalDependency,
    discover_dependencies,
    violating_rows,
    compute_violation_lower_bounds,
)
from tallyhouse.plans.profiling.queries import (
    approx_column_cardinality,
    dependency_discovery,
)
from tests.comparing import get_shuffle_columns
from tests.running import recorded_frames


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def brute_force_minimal_dependencies(columns, rows, tolerance):
    """Return the violation count of each minimal dependency, trying every determinant of up to three columns."""
    dependencies = {}
    for size in (1, 2, 3):
        for indices in combinations(range(len(columns)), size):
            determinant = tuple(columns[index] for index in indices)
            keys = [tuple(row[index] for index in indices) for row in rows]
            for index, dependent in enumerate(columns):
                if dependent in determinant or any(
                    rhs == dependent and set(lhs) < set(determinant)
                    for lhs, rhs in dependencies
                ):
                    continue
                mode_counts = defaultdict(int)
                for (key, _), count in Counter(
                    zip(keys, (row[index] for row in rows))
                ).items():
                    mode_counts[key] = max(mode_counts[key], count)
                if rows and (
                    violations := len(rows) - sum(mode_counts.values())
                ) <= tolerance * len(rows):
                    dependencies[determinant, dependent] = violations
    return dependencies


def test_discovers_composite_dependencies_and_those_at_tolerance_boundary(spark):
    rng, rows = Random(8), []
    for i in range(1000):
        a, b, c = rng.choices(range(4), k=3)
        rows.append(
            (
                a,
                b,
                c,
                (a + b) % 4 or None,
                (a + b + 3 * c) % 5,
                a + (i < 20),
                b + (i < 21),
            )
        )
    columns = ("a", "b", "c", "of_two", "of_three", "just", "not_quite")

    dependencies = discover_dependencies(
        constant_table(spark, rows, ", ".join(f"{name} int" for name in columns)),
        columns,
    )

    assert dependencies == brute_force_minimal_dependencies(
        columns, rows, Fraction(2, 100)
    )
    assert (
        dependencies[("a",), "just"] == 20 and (("b",), "not_quite") not in dependencies
    )
    assert (
        dependencies[("a", "b"), "of_two"]
        == dependencies[("a", "b", "c"), "of_three"]
        == 0
    )


def test_violation_lower_bounds_avoid_row_shuffle_and_never_exceed_exact_counts(spark):
    input_df = spark.range(0, 120_000, 1, 2).selectExpr(
        "id DIV 7 AS a", "nullif(id % 3, 0) AS b", "string(id DIV 14) AS c"
    )
    candidates = [
        FunctionalDependency(("a",), "b"),
        FunctionalDependency(("a",), "c"),
        FunctionalDependency(("b", "c"), "a"),
    ]

    with recorded_frames() as dfs:
        lower_bounds = compute_violation_lower_bounds(input_df, candidates)

    assert not [
        shuffle
        for df in dfs
        for shuffle in get_shuffle_columns(df)
        if set(shuffle) & set(input_df.columns)
    ]
    assert all(
        0.99 * exact <= lower_bounds[dependency] <= exact
        for dependency, exact in violating_rows(input_df, candidates).items()
    )
