"""Column profiling: type inference and cardinality estimation."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_loose_date
from tallyhouse.functions.numbers import is_amount, to_amount, to_integer
from tallyhouse.functions.text import all_not_null, marker_to_null
from tallyhouse.operators.frames import constant_table
from tallyhouse.operators.sketches import distinct_sketch, estimate_distinct_count
from tallyhouse.sources.delimited import Layout, read_records
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Field, Model, Table

_TYPE_PARSERS = {
    "integer": to_integer,
    "decimal": to_amount,
    "date": to_loose_date,
    "text": marker_to_null,
}
_SKETCH_MERGE_PARTITIONS = 256


class Profile(NamedTuple):
    """Raw string records from a set of files, plus one row of statistics per column."""

    records: DataFrame
    columns: DataFrame

    def preview(self, count: int = 5) -> DataFrame:
        """Return the first ``count`` records in file order."""
        return self.records.orderBy("file_name", "row_num").limit(count)

    def store(self, root: str) -> Layer:
        """Publish the ``columns`` and ``preview`` tables as the ``profile`` layer under ``root``."""
        tables = {"columns": self.columns, "preview": self.preview()}
        table_schemas = (
            Table(name, tuple(Field(*column) for column in df.dtypes))
            for name, df in tables.items()
        )
        layer = Layer(
            self.records.sparkSession, root, Model("profile", tuple(table_schemas))
        )
        layer.draft().replace(tables).publish()
        return layer

    def typed_records(self) -> DataFrame:
        """Return the records with each column parsed as its inferred type."""
        inferred_types = self.columns.select("column_name", "inferred_type").collect()
        return self.records.withColumns(
            {name: _TYPE_PARSERS[type_name](name) for name, type_name in inferred_types}
        )


def profile_files(
    spark: SparkSession, path: str, layout: Layout, date_fields: Collection[str] = ()
) -> Profile:
    """Profile delimited files without assuming any types. Records with too many fields are skipped."""
    records_df = read_records(spark, path, layout).filter(
        F.col("field_count") <= len(layout.fields)
    )
    records_df = records_df.select("file_name", "row_num", *layout.fields)
    return Profile(records_df, infer_types(records_df, layout.fields, date_fields))


def infer_types(
    records_df: DataFrame, fields: Sequence[str], date_fields: Collection[str] = ()
) -> DataFrame:
    """Infer the narrowest type that fits each string column, and count its non-null and parseable values.

    Columns in ``date_fields`` are treated as dates and parsed leniently. Missing-value markers count as null.
    """
    is_date = F.col("column_name").isin(*date_fields)
    counts_df = (
        records_df.unpivot([], list(fields), "column_name", "value")
        .withColumns(
            {
                "is_integer": F.isnotnull(to_integer("value")),
                "is_amount": is_amount("value"),
            }
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("records"),
            F.count(marker_to_null("value")).alias("non_null"),
            F.count_if("is_integer").alias("integers"),
            F.count_if("is_amount").alias("amounts"),
            F.count_if(F.col("is_integer") | F.col("is_amount")).alias("numbers"),
            F.count(F.when(is_date, to_loose_date("value"))).alias("dates"),
        )
    )
    non_null_count = F.col("non_null")
    inferred_type = (
        F.when(is_date, "date")
        .when(non_null_count == 0, "text")
        .when(F.col("integers") == non_null_count, "integer")
        .when(F.col("amounts") == non_null_count, "decimal")
        .otherwise("text")
    )
    return (
        constant_table(
            records_df.sparkSession,
            list(enumerate(fields, start=1)),
            "position int, column_name string",
        )
        .join(counts_df, "column_name", "left")
        .fillna(0)
        .select(
            "position",
            "column_name",
            inferred_type.alias("inferred_type"),
            "non_null",
            F.when(is_date, F.col("dates"))
            .otherwise(F.col("numbers"))
            .alias("readable"),
            "records",
        )
    )


def estimate_cardinalities(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """For each column set, count the rows with no nulls in it and estimate their distinct combinations.

    All sets share one scan. Sketches are merged in two stages because, on a very large table, a single task could
    not handle every partial sketch. How the sketches are grouped for merging does not affect the estimate.
    """
    partial_aggs, final_aggs = [], []
    for index, columns in enumerate(column_sets):
        is_complete = all_not_null(*columns)
        partial_aggs.append(F.count_if(is_complete).alias(f"rows_{index}"))
        partial_aggs.append(
            distinct_sketch(F.when(is_complete, F.xxhash64(*columns))).alias(
                f"sketch_{index}"
            )
        )
        final_aggs.append(
            F.struct(
                F.lit(",".join(columns)).alias("column_set"),
                F.coalesce(F.sum(f"rows_{index}"), F.lit(0)).alias("non_null"),
                estimate_distinct_count(f"sketch_{index}").alias("approx_distinct"),
            )
        )
    return (
        df.groupBy(F.pmod(F.spark_partition_id(), _SKETCH_MERGE_PARTITIONS))
        .agg(*partial_aggs)
        .agg(F.array(*final_aggs).alias("sets"))
        .select(F.inline("sets"))
    )
