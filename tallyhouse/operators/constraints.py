"""Validation of primary keys, unique keys, foreign keys and column limits, none of which Parquet enforces.

:func:`audit` counts the violations of every constraint in a model. :func:`find_duplicate_keys`,
:func:`find_orphan_keys` and :func:`find_limit_violations` return the offending keys or rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.frames import constant_table, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.schema import Model, Table

KEY_KINDS = ("primary_key", "unique", "foreign_key")


class Constraint(NamedTuple):
    """A constraint declared on one or more columns of a table."""

    table_name: str
    kind: str
    columns: tuple[str, ...]


class ConstraintError(Exception):
    """Raised when tables violate a primary key, unique or foreign key constraint and must not be published."""


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts. Nulls compare as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return ``missing_key`` and ``child_rows`` for each non-null foreign key value with no matching parent row."""
    child_keys = child.groupBy(F.col(column).alias("missing_key")).agg(
        F.count("*").alias("child_rows")
    )
    parent_keys = parent.select(F.col(parent_column).alias("missing_key")).distinct()
    return child_keys.filter(F.isnotnull("missing_key")).join(
        parent_keys, "missing_key", "left_anti"
    )


def with_child_counts(parent: DataFrame, **children: DataFrame) -> DataFrame:
    """Add a count of referencing rows per child table, and a ``deletable`` flag that is true if all are zero.

    Each child must contain only its foreign key columns, named as in the parent. Null keys never match.
    """
    result = parent
    for name, child in children.items():
        child_counts = child.groupBy(*child.columns).agg(F.count("*").alias(name))
        result = lookup(result, child_counts, child.columns, skew_from=parent)
    deletable = sum(F.col(name) for name in children) == 0
    return result.fillna(0, list(children)).select(
        *parent.columns, *children, deletable.alias("deletable")
    )


def find_limit_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that violate a not-null, length or range limit of the table's schema."""
    return df.filter(first_violated_limit(table).isNotNull())


def first_violated_limit(table: Table) -> Column:
    """Return a description of the first column limit that a row violates, or null if there is none."""
    messages = (
        F.when(F.expr(sql), f"{limit.kind} on {limit.columns[0]}")
        for limit, sql in _limit_conditions(table).items()
    )
    return F.coalesce(*messages, F.lit(None).cast("string"))


def summarize_limit_violations(table: Table) -> Column:
    """Build an aggregate expression that lists ``kind``, ``columns`` and ``violations`` for each violated limit."""
    count_exprs = (
        f"struct('{limit.kind}' AS kind, '{limit.columns[0]}' AS columns, count_if({sql}) AS violations)"
        for limit, sql in _limit_conditions(table).items()
    )
    return F.expr(
        f"filter(array({', '.join(count_exprs)}), counted -> counted.violations > 0)"
    )


def audit(
    model: Model, tables: Mapping[str, DataFrame], *, limits: bool = True
) -> DataFrame:
    """Return one row per declared constraint: ``table_name``, ``kind``, ``columns`` and the ``violations`` count."""
    metadata, violation_counts = _collect_violations(
        model, tables, list(tables) if limits else ()
    )
    constraints_df = constant_table(
        violation_counts.sparkSession,
        [(constraint_id, *fields) for constraint_id, fields in metadata.items()],
        "id int, table_name string, kind string, columns string",
    )
    return (
        constraints_df.join(violation_counts, "id", "left")
        .fillna({"violations": 0})
        .drop("id")
    )


def enforce_keys(
    model: Model, tables: Mapping[str, DataFrame], *, limits: Container[str] = ()
) -> list[Row]:
    """Raise on any key constraint violation; otherwise return the column limit violations of the tables in ``limits``.

    At most one row per declared constraint is collected to the driver, and the order is deterministic.
    """
    metadata, violation_counts = _collect_violations(model, tables, limits)
    make_violation = Row("table_name", "kind", "columns", "violations")
    violations = [
        make_violation(*metadata[constraint_id], count)
        for constraint_id, count in sorted(violation_counts.collect())
        if count
    ]
    key_violations = [
        violation for violation in violations if violation.kind in KEY_KINDS
    ]
    if key_violations:
        raise ConstraintError(
            "; ".join(format_violation(violation) for violation in key_violations)
        )
    return violations


def format_violation(violation: Row) -> str:
    """Format a row of :func:`audit` as a human-readable message."""
    return f"{violation.violations} rows of {violation.table_name} break {violation.kind} on {violation.columns}"


def _collect_violations(
    model: Model, tables: Mapping[str, DataFrame], limits: Container[str]
) -> tuple[dict[int, tuple[str, str, str]], DataFrame]:
    """Return (table, kind, columns) by constraint id, and ``id`` and ``violations`` for those that may be violated."""
    tables = {table.name: tables[table.name] for table in model.tables}
    groups_by_type = defaultdict(list)
    for group in _key_constraint_groups(model):
        key_constraint = group[0]
        groups_by_type[
            tuple(
                model[key_constraint.table_name][name].type
                for name in key_constraint.columns
            )
        ].append(group)
    conditions_by_table = {
        table.name: _limit_conditions(table)
        for table in model.tables
        if table.name in limits
    }

    constraints = [
        constraint
        for groups in groups_by_type.values()
        for group in groups
        for constraint in group
    ]
    constraints += [
        constraint
        for conditions in conditions_by_table.values()
        for constraint in conditions
    ]
    ids = {
        constraint: constraint_id
        for constraint_id, constraint in enumerate(constraints)
    }

    violated_df = union_all(
        _find_violated_groups(groups, tables, ids) for groups in groups_by_type.values()
    )
    violated_ids = {key_id for (key_id,) in violated_df.distinct().collect()}
    violated_groups = (
        [group for group in groups if ids[group[0]] in violated_ids]
        for groups in groups_by_type.values()
    )
    violation_dfs = [
        violated_df.sparkSession.sql("SELECT 0 AS id, 0L AS violations WHERE false")
    ]
    violation_dfs += [
        _key_violations(groups, tables, ids) for groups in violated_groups if groups
    ]
    violation_dfs += [
        _limit_violations(tables[name], conditions, ids)
        for name, conditions in conditions_by_table.items()
        if conditions
    ]
    metadata = {
        constraint_id: (
            constraint.table_name,
            constraint.kind,
            ",".join(constraint.columns),
        )
        for constraint, constraint_id in ids.items()
    }
    return metadata, union_all(violation_dfs).groupBy("id").agg(
        F.sum("violations").alias("violations")
    )


def _limit_conditions(table: Table) -> dict[Constraint, str]:
    """Map each column limit of a table to the SQL predicate that matches violating rows."""
    conditions = {}
    for field in table.fields:
        column = f"`{field.name}`"
        field_conditions = {
            "not_null": (field.required or field.name in table.key)
            and f"{column} IS NULL",
            "length": field.max_length and f"length({column}) > {field.max_length}",
            "range": field.fits
            and f"({column} IS NOT NULL AND try_cast({column} AS {field.fits}) IS NULL)",
        }
        conditions |= {
            Constraint(table.name, kind, (field.name,)): sql
            for kind, sql in field_conditions.items()
            if sql
        }
    return conditions


def _limit_violations(
    df: DataFrame, conditions: Mapping[Constraint, str], ids: Mapping[Constraint, int]
) -> DataFrame:
    cases = ", ".join(
        f"IF({sql}, {ids[constraint]}, NULL)" for constraint, sql in conditions.items()
    )
    invalid_df = df.filter(" OR ".join(conditions.values()))
    return invalid_df.selectExpr(
        f"explode(array({cases})) AS id", "1L AS violations"
    ).filter("id IS NOT NULL")


def _key_constraint_groups(model: Model) -> Iterator[list[Constraint]]:
    """Yield one group per primary or unique key: the key, followed by the foreign keys that reference it."""
    for table in model.tables:
        foreign_keys = [
            Constraint(child.name, "foreign_key", (column,))
            for child in model.tables
            for column, parent in child.references.items()
            if parent == table.name
        ]
        if table.key:
            yield [Constraint(table.name, "primary_key", table.key), *foreign_keys]
        yield from (
            [Constraint(table.name, "unique", (column,))] for column in table.unique
        )


def _key_occurrences(
    groups: Sequence[list[Constraint]],
    tables: Mapping[str, DataFrame],
    ids: Mapping[Constraint, int],
) -> tuple[DataFrame, list[str]]:
    """Unpivot keys of one data type into one row per non-null occurrence, and also return the value column names.

    ``owner`` is the id of the group's key constraint, and ``member`` is the constraint's index within the group.
    """
    value_cols = [f"value_{i}" for i in range(len(groups[0][0].columns))]
    stack_rows_by_table = defaultdict(list)
    for group in groups:
        for member, constraint in enumerate(group):
            exprs = [
                str(ids[group[0]]),
                str(member),
                *(f"`{column}`" for column in constraint.columns),
            ]
            stack_rows_by_table[constraint.table_name].append(", ".join(exprs))
    occurrences = union_all(
        tables[name]
        .selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
        .toDF("owner", "member", *value_cols)
        for name, stack_rows in stack_rows_by_table.items()
    )
    return occurrences.dropna(), value_cols


def _find_violated_groups(
    groups: Sequence[list[Constraint]],
    tables: Mapping[str, DataFrame],
    ids: Mapping[Constraint, int],
) -> DataFrame:
    """Return the ``owner`` of exactly those groups of one data type that have a duplicate or orphan key.

    The result is not deduplicated. Consecutive integer keys are packed into 64-bit bitmaps, so dense ids need
    only 1/64 as many aggregation keys.
    """
    occurrences, value_cols = _key_occurrences(groups, tables, ids)
    bucket = F.col(value_cols[0])
    bit = F.lit(1)
    is_parent = F.col("member") == 0
    if dict(occurrences.dtypes)[value_cols[0]] in ("int", "bigint"):
        bucket = F.shiftright(bucket, 6)
        bit = F.expr(f"shiftleft(1L, int({value_cols[0]} & 63))")
    bitmaps = occurrences.groupBy("owner", bucket, *value_cols[1:]).agg(
        F.count_if(is_parent).alias("rows"),
        F.bit_or(F.when(is_parent, bit)).alias("held"),
        F.bit_or(bit).alias("used"),
    )
    return bitmaps.filter("rows != bit_count(held) OR NOT used <=> held").select(
        "owner"
    )


def _key_violations(
    groups: Sequence[list[Constraint]],
    tables: Mapping[str, DataFrame],
    ids: Mapping[Constraint, int],
) -> DataFrame:
    """Count violations of all keys of one data type, and of their foreign keys, in one aggregation with no join.

    Each key value is counted per member of its constraint group. Member 0 is the primary or unique key: a count
    above one means duplicates, and a count of zero means the other members' rows are orphans.
    """
    occurrences, value_cols = _key_occurrences(groups, tables, ids)
    members = range(max(map(len, groups)))
    counts = occurrences.groupBy("owner", *value_cols).agg(
        *(
            F.count_if(F.col("member") == member).alias(f"rows_{member}")
            for member in members
        )
    )
    violation_exprs = [
        "greatest(rows_0 - 1, 0)",
        *(f"IF(rows_0 = 0, rows_{member}, 0)" for member in members[1:]),
    ]
    # The constraints in a group have consecutive ids.
    return (
        counts.filter("rows_0 != 1")
        .selectExpr(
            "owner",
            f"posexplode(array({', '.join(violation_exprs)})) AS (member, violations)",
        )
        .selectExpr("owner + member AS id", "violations")
    )
