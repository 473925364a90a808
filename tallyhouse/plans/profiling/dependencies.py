"""Validate expected functional dependencies and discover approximate ones."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import constant_table
from tallyhouse.operators.skew import HotKeys, num_partitions_for_tables
from tallyhouse.operators.winners import first_per_key

# Approximate number of consecutive rows that a task compares at a time.
_ROWS_PER_BLOCK = 50_000


class FunctionalDependency(NamedTuple):
    """A constraint that rows with equal determinant values also have equal values in the dependent column."""

    determinant: tuple[str, ...]
    dependent: str

    def implies(self, other: FunctionalDependency) -> bool:
        """Return whether this dependency implies ``other``. Adding determinant columns never adds violations."""
        return self.dependent == other.dependent and set(self.determinant) <= set(
            other.determinant
        )


def find_ambiguous_keys(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """For each (key column, attribute) rule, find the keys that map to multiple values.

    The result includes each key's most frequent value and the number of rows with a different value.
    """
    stack_args = ", ".join(
        f"{key!r}, {attribute!r}, CAST(`{key}` AS string), CAST(`{attribute}` AS string)"
        for key, attribute in rules
    )
    pairs_df = df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (key_column, attribute, key_value, usual_value)"
    )
    keys = ["key_column", "attribute", "key_value"]
    summary_df = first_per_key(
        pairs_df.dropna().groupBy(*keys, "usual_value").count(),
        keys,
        [-F.col("count"), "usual_value"],
        ["usual_value"],
        value_count=F.count("*"),
        other_rows=F.sum("count") - F.max("count"),
    )
    return summary_df.filter("value_count > 1").select(
        *keys, "value_count", "usual_value", "other_rows"
    )


def violating_rows(
    df: DataFrame, candidates: Sequence[FunctionalDependency]
) -> dict[FunctionalDependency, int]:
    """Count the minimum number of rows that must be removed for each dependency to hold.

    All candidates share one scan. Null is treated as a regular value.
    """
    if not candidates:
        return {}
    column_sets = [
        frozenset((*determinant, dependent)) for determinant, dependent in candidates
    ]
    columns = sorted(frozenset.union(*column_sets))
    group_counts_df = df.groupingSets(
        sorted(map(sorted, set(column_sets))), *columns
    ).agg(F.grouping_id().alias("_set"), F.count("*").alias("_rows"))
    candidates_df = constant_table(
        df.sparkSession,
        [
            (index, _grouping_id(columns, column_set), candidates[index].dependent)
            for index, column_set in enumerate(column_sets)
        ],
        "_candidate int, _set bigint, _dependent string",
    )
    determinant = [
        F.when(F.col("_dependent") != column, F.col(column)) for column in columns
    ]
    violations_df = (
        group_counts_df.join(F.broadcast(candidates_df), "_set")
        .groupBy("_candidate", *determinant)
        .agg((F.sum("_rows") - F.max("_rows")).alias("_beside_usual"))
        .groupBy("_candidate")
        .sum("_beside_usual")
    )
    return {
        candidates[index]: violations for index, violations in violations_df.collect()
    }


def _count_violations_by_column(
    df: DataFrame, column: str, candidates: Sequence[FunctionalDependency]
) -> dict[FunctionalDependency, int]:
    """Compute :func:`violating_rows` with one shared shuffle for candidates whose determinants all include ``column``.

    No group spans two values of that column, so its hot keys are counted separately and the two counts are summed.
    """
    other_columns = sorted(
        {
            name
            for determinant, dependent in candidates
            for name in (*determinant, dependent)
        }
        - {column}
    )
    hot_keys = HotKeys.of(df, [column])
    non_hot_df = (df.filter(~hot_keys.holds_row()) if hot_keys else df).select(
        column, *other_columns
    )

    def null_if_unused(name: str, column_sets: Sequence[Collection[str]]) -> Column:
        indices = [
            index for index, column_set in enumerate(column_sets) if name in column_set
        ]
        return F.when(F.col("_candidate").isin(indices), F.col(name)).alias(name)

    candidate_columns = [
        (*determinant, dependent) for determinant, dependent in candidates
    ]
    violations_df = (
        non_hot_df.repartition(
            num_partitions_for_tables(df, copies=len(candidates)), column
        )
        .withColumn("_candidate", F.explode(F.lit(list(range(len(candidates))))))
        .groupBy(
            "_candidate",
            column,
            *(null_if_unused(name, candidate_columns) for name in other_columns),
        )
        .agg(F.count("*").alias("_rows"))
        .groupBy(
            "_candidate",
            column,
            *(
                null_if_unused(name, [names[:-1] for names in candidate_columns])
                for name in other_columns
            ),
        )
        .agg((F.sum("_rows") - F.max("_rows")).alias("_beside_usual"))
        .groupBy("_candidate")
        .sum("_beside_usual")
    )
    non_hot_counts = dict(violations_df.collect())
    hot_counts = (
        violating_rows(df.filter(hot_keys.holds_row()), candidates) if hot_keys else {}
    )
    return {
        fd: non_hot_counts.get(index, 0) + hot_counts.get(fd, 0)
        for index, fd in enumerate(candidates)
    }


def compute_violation_lower_bounds(
    df: DataFrame, candidates: Sequence[FunctionalDependency]
) -> dict[FunctionalDependency, int]:
    """Compute a lower bound on :func:`violating_rows` for each dependency without shuffling the input rows.

    Violations are counted independently in each block of consecutive rows. Choosing the most frequent values per
    block can only undercount, and the bound is close when rows with the same determinant are co-located.
    """
    if not candidates:
        return {}
    columns = sorted(
        {
            column
            for determinant, dependent in candidates
            for column in (*determinant, dependent)
        }
    )
    column_sets = [
        (tuple(sorted(determinant)), tuple(sorted({*determinant, dependent})))
        for determinant, dependent in candidates
    ]

    def factorize(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode(null_encoding="encode").indices.to_numpy()

    def count_block_violations(block: pa.Table) -> list[int]:
        group_ids = {
            (column,): factorize(block[column].combine_chunks()) for column in columns
        }
        group_ids[()] = np.zeros(len(block), np.int32)
        for prefix in sorted(
            {
                names[:size]
                for pair in column_sets
                for names in pair
                for size in range(2, len(names) + 1)
            }
        ):
            group_ids[prefix] = factorize(
                pa.array(
                    group_ids[prefix[:-1]].astype(np.int64) * len(block)
                    + group_ids[prefix[-1:]]
                )
            )
        violations = []
        for determinant, with_dependent in column_sets:
            mode_counts = np.zeros(len(block), np.int64)
            subgroup_ids = group_ids[with_dependent]
            np.maximum.at(
                mode_counts,
                group_ids[determinant],
                np.bincount(subgroup_ids)[subgroup_ids],
            )
            violations.append(len(block) - mode_counts.sum())
        return violations

    def count_partition_violations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lower_bounds = np.zeros(len(column_sets), np.int64)
        block = []
        for batch in batches:
            if sum(map(len, block)) >= _ROWS_PER_BLOCK:
                lower_bounds = lower_bounds + count_block_violations(
                    pa.Table.from_batches(block)
                )
                block = []
            block.append(batch)
        if block:
            lower_bounds += count_block_violations(pa.Table.from_batches(block))
            yield pa.record_batch(
                {"number": np.arange(len(lower_bounds)), "floor": lower_bounds}
            )

    nested_columns = {name for name, sql_type in df.dtypes if "<" in sql_type}
    flat_df = df.select(
        *(
            F.to_json(column).alias(column) if column in nested_columns else column
            for column in columns
        )
    )
    totals = dict(
        flat_df.mapInArrow(count_partition_violations, "number bigint, floor bigint")
        .groupBy("number")
        .sum("floor")
        .collect()
    )
    return {fd: totals.get(index, 0) for index, fd in enumerate(candidates)}


def discover_dependencies(
    df: DataFrame,
    columns: Sequence[str],
    max_size: int = 3,
    tolerance: Fraction = Fraction(2, 100),
) -> dict[FunctionalDependency, int]:
    """Return the minimal dependencies violated by at most a ``tolerance`` fraction of rows, with violation counts.

    The search proceeds by determinant size and computes exact counts only for candidates not pruned by a lower bound.
    Initial bounds use the existing row order. If counting the remaining candidates could shuffle more rows than the
    table has, the table is sorted by their highest-cardinality determinant column to tighten the bounds, at most once
    per column, and the rest are counted in one shuffle on that column. The result is exact: cardinality estimates
    only affect the shuffle strategy.
    """
    row_count, *estimates = df.agg(
        F.count("*"), *map(F.approx_count_distinct, columns)
    ).first()
    max_violations = row_count * tolerance
    cardinalities = {
        column: estimate + 1 for column, estimate in zip(columns, estimates)
    }
    columns_by_cardinality = sorted(columns, key=cardinalities.get, reverse=True)

    def find_prunable(
        input_df: DataFrame, candidates: Sequence[FunctionalDependency]
    ) -> set[FunctionalDependency]:
        return {
            fd
            for fd, lower_bound in compute_violation_lower_bounds(
                input_df, candidates
            ).items()
            if lower_bound > max_violations
        }

    def needs_large_shuffle(candidates: Sequence[FunctionalDependency]) -> bool:
        group_counts = (
            math.prod(cardinalities[name] for name in (*determinant, dependent))
            for determinant, dependent in candidates
        )
        return sum(min(count, row_count) for count in group_counts) > row_count

    pending = [
        FunctionalDependency(determinant, dependent)
        for size in range(1, max_size + 1)
        for determinant in combinations(columns, size)
        for dependent in columns
        if row_count and dependent not in determinant
    ]
    minimal_fds, pruned, sorted_by = {}, find_prunable(df, pending), set()

    def get_unpruned(
        candidates: Sequence[FunctionalDependency], size: int
    ) -> list[FunctionalDependency]:
        return [
            fd for fd in candidates if len(fd.determinant) == size and fd not in pruned
        ]

    for size in range(1, max_size + 1):
        pending, violation_counts = [fd for fd in pending if fd not in pruned], {}
        for index, column in enumerate(columns_by_cardinality):
            column_candidates = [
                fd
                for fd in pending
                if min(fd.determinant, key=columns_by_cardinality.index) == column
            ]
            if column not in sorted_by and needs_large_shuffle(
                get_unpruned(column_candidates, size)
            ):
                used_columns = {
                    name
                    for determinant, dependent in column_candidates
                    for name in (*determinant, dependent)
                }
                # The secondary sort columns split a hot key in the leading column across several range partitions.
                sort_columns = [
                    name
                    for name in columns_by_cardinality[index:]
                    + columns_by_cardinality[:index]
                    if name in used_columns
                ]
                pruned |= find_prunable(
                    df.select(*sort_columns)
                    .repartitionByRange(*sort_columns)
                    .sortWithinPartitions(*sort_columns),
                    column_candidates,
                )
                sorted_by.add(column)
            if needs_large_shuffle(get_unpruned(column_candidates, size)):
                violation_counts |= _count_violations_by_column(
                    df, column, get_unpruned(column_candidates, size)
                )
        violation_counts |= violating_rows(
            df, [fd for fd in get_unpruned(pending, size) if fd not in violation_counts]
        )
        minimal_fds |= {
            fd: violations
            for fd, violations in violation_counts.items()
            if violations <= max_violations
        }
        pending = [
            candidate
            for candidate in pending
            if len(candidate.determinant) > size
            and not any(fd.implies(candidate) for fd in minimal_fds)
        ]
    return minimal_fds


def _grouping_id(columns: Sequence[str], grouping_set: Collection[str]) -> int:
    """Compute Spark's grouping ID: a bitmask of excluded columns, with the first column as the highest bit."""
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(columns))
        if column not in grouping_set
    )
