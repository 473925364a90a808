"""Table schema definitions: columns, constraints, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition. Values are stored as ``type`` without truncation.

    ``required``, ``max_length`` and ``fits`` (a narrower SQL type) are constraints whose violations an audit reports.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    fits: str | None = None
    comment: str | None = None

    @property
    def ddl(self) -> str:
        """The column definition in Spark's ``CREATE TABLE`` syntax."""
        return f"`{self.name}` {self.type}" + (
            f" COMMENT {self.comment!r}" if self.comment else ""
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``references`` maps each foreign key column to its parent table. ``rising_key`` indicates that keys mostly
    increase from load to load. ``partition`` is a SQL expression over the stored columns that yields a non-null integer
    in a bounded range, which enables partition pruning for reads and upserts. ``internal`` columns are stored
    for the jobs that maintain the table and are hidden from readers. Each file is sorted by the ``sorted_by`` columns,
    so filters on them can skip most Parquet pages.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    rising_key: bool = False
    partition: str | None = None
    internal: tuple[Field, ...] = ()
    sorted_by: tuple[str, ...] = ()
    comment: str = ""

    def __getitem__(self, column: str) -> Field:
        return {f.name: f for f in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [f.name for f in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, for Spark's readers."""
        return ", ".join(f.ddl for f in self.fields)

    @property
    def empty_query(self) -> str:
        """A SQL query that returns no rows with the table's schema."""
        null_exprs = [f"CAST(NULL AS {f.type}) AS `{f.name}`" for f in self.fields]
        return f"SELECT {', '.join(null_exprs)} WHERE false"

    @property
    def as_stored(self) -> Table:
        """The physical table definition, with internal columns appended as regular fields."""
        return replace(self, fields=self.fields + self.internal, internal=())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast to this table's schema, including comments. Values that do not fit raise an error."""
        schema = StructType.fromDDL(self.ddl)
        typed_df = df.to(
            StructType([StructField(column.name, column.dataType) for column in schema])
        )
        if not any(f.comment for f in self.fields):
            return typed_df
        # Column comments only survive the optimizer and reach the output files when set on an alias.
        return typed_df.select(
            *(
                F.col(column.name).alias(column.name, metadata=column.metadata)
                for column in schema
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema. Spark optimizes away joins against it."""
        return self.conform(spark.sql(self.empty_query))


@dataclass(frozen=True, eq=False)
class Model:
    """A layer's tables, ordered parents before children, plus its quarantine tables, logs and text reports."""

    name: str
    tables: tuple[Table, ...]
    logs: tuple[Table, ...] = ()
    reports: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> Table:
        return {table.name: table for table in self.tables + self.logs}[name]

    def with_partitions(self, partitions: Mapping[str, str | None]) -> Model:
        """Return a copy of the model with the partition expressions of the given tables overridden."""

        def apply_overrides(tables: tuple[Table, ...]) -> tuple[Table, ...]:
            return tuple(
                replace(table, partition=partitions.get(table.name, table.partition))
                for table in tables
            )

        return replace(
            self, tables=apply_overrides(self.tables), logs=apply_overrides(self.logs)
        )


def make_fields(sql_type: str, *names: str, **constraints) -> tuple[Field, ...]:
    """Create multiple fields with the same type and constraints."""
    return tuple(Field(name, sql_type, **constraints) for name in names)
