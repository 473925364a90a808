"""Control totals of tables that are known only by their names in the catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField

from tallyhouse.operators.frames import union_all


def compute_column_totals(
    session: SparkSession, namespace: str, tables: Iterable[str]
) -> DataFrame:
    """One row per column of the tables: its name, position and type, the table's rows, and its non-null values.

    ``value_sum`` is the exact total of an integer or decimal column; null for any other, and for one without values.
    Each table is scanned once, and one row per task is shuffled.
    """

    def of_table(name: str) -> DataFrame:
        rows = session.table(f"`{namespace}`.`{name}`")
        columns = F.array(
            *(
                _column_stats_struct(field, position)
                for position, field in enumerate(rows.schema, start=1)
            )
        )
        return rows.agg(columns.alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )

    return union_all(map(of_table, tables))


def _column_stats_struct(field: StructField, position: int) -> Column:
    is_exact = isinstance(field.dataType, (IntegralType, DecimalType))
    total = F.sum(F.col(field.name).cast("decimal(28,6)")) if is_exact else F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(position).alias("position"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count(field.name).alias("non_null"),
        total.cast("decimal(38,6)").alias("value_sum"),
    )
