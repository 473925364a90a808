"""DataFrame helpers for unions, row counts, default values and small constant tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(
    tables: Mapping[str, DataFrame],
    name_col: str = "name",
    count_col: str = "row_count",
) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    tagged_df = union_all(
        df.select(F.lit(name).alias("name"), F.lit(1).alias("one"))
        for name, df in tables.items()
    )
    return sum_by_name(tagged_df, tables).toDF(name_col, count_col)


def sum_by_name(amounts: DataFrame, names: Iterable[str]) -> DataFrame:
    """Sum (name, amount) rows for a small list of names, in the given order. Names with no rows get 0."""
    names = list(names)
    zeros = constant_table(
        amounts.sparkSession,
        [(name, 0) for name in names],
        "name string, amount bigint",
    )
    totals = zeros.union(amounts).groupBy("name").agg(F.sum("amount").alias("amount"))
    return totals.orderBy(F.array_position(F.lit(names), F.col("name"))).limit(
        len(names)
    )


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a per-column default, either a literal or another column."""
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def constant_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small, fixed number of rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pyarrow.table(columns), struct_type)
