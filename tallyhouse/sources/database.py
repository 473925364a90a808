"""Export a layer over JDBC to a relational database that enforces its key constraints."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from decimal import Decimal
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join
from tallyhouse.sources.files import TemporaryFolder
from tallyhouse.sources.schema import Field, Model, Table
from tallyhouse.sources.scratch import materialize, get_shared_folder

log = logging.getLogger(__name__)

JDBC_BATCH_SIZE = 5000
_MAX_ATTEMPTS_PER_TABLE = 3
_LENGTH_SUFFIX = " length"

ColumnNamer = Callable[[str, str], str]

# Overrides for columns whose compact name cannot be derived from the stored name.
_COMPACT_NAMES = {
    ("FactSales", "line_key"): "orderitem",
    ("hubdate", "date_id"): "date",
    ("hubproductcategory", "prod_cat"): "productcatid",
    ("satproduct", "division"): "divisioncode",
    ("DimDate", "calendar_date"): "date",
}

# Disable the log file in the working directory, disk syncs and lock timeouts; enlarge the page cache for indexes.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "10000",
    "derby.locks.waitTimeout": "-1",
}


def _quote_identifiers(*names: str) -> str:
    return ", ".join(f'"{name.lower()}"' for name in names)


def stored_name(table: str, column: str) -> str:
    """Return the column name unchanged, as stored in the layers."""
    return column


def compact_name(table: str, column: str) -> str:
    """Return the column name used in users' existing databases, usually the stored name without underscores."""
    return _COMPACT_NAMES.get((table, column), column.replace("_", ""))


@dataclass(frozen=True)
class Database:
    """A database whose JDBC driver is on Spark's classpath.

    ``properties`` holds connection properties such as user and password. ``connections`` limits the parallel
    readers and writers per table. ``column_name`` maps a table name and column name to the database column name.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    column_name: ColumnNamer = stored_name

    def export(self, model: Model, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Drop and recreate the model's tables, load parent tables first, and return the database's row counts."""
        self.execute(
            *(
                f"DROP TABLE {_quote_identifiers(table.name)}"
                for table in reversed(model.tables)
                if self._has(table)
            )
        )
        self.create_absent(model)
        for table in model.tables:
            self.insert(table, tables[table.name])
        return {table.name: self.count(table) for table in model.tables}

    def create_absent(self, model: Model) -> None:
        """Create any of the model's tables that do not exist, with their primary, unique and foreign keys."""
        self.execute(
            *(
                self.create_statement(table)
                for table in model.tables
                if not self._has(table)
            )
        )

    def create_statement(self, table: Table) -> str:
        """Build the ``CREATE TABLE`` statement. Only keys are constrained, so null or long attributes load unchanged."""
        db_names = self._names(table)
        length_tracked_columns = self._measured(table)

        def key_columns_sql(*columns: str) -> str:
            length_columns = (
                db_names[column] + _LENGTH_SUFFIX
                for column in columns
                if column in length_tracked_columns
            )
            return _quote_identifiers(
                *(db_names[column] for column in columns), *length_columns
            )

        def column_ddl(column: str, sql_type: str, suffix: str = "") -> str:
            return f"{_quote_identifiers(db_names[column] + suffix)} {sql_type}" + (
                " NOT NULL" if column in table.key else ""
            )

        definitions = [
            column_ddl(column.name, self._column_type(table, column))
            for column in table.fields
        ]
        definitions += [
            column_ddl(
                column,
                f"INT GENERATED ALWAYS AS (LENGTH({_quote_identifiers(db_names[column])}))",
                _LENGTH_SUFFIX,
            )
            for column in length_tracked_columns
        ]
        definitions.append(f"PRIMARY KEY ({key_columns_sql(*table.key)})")
        definitions += [
            f"UNIQUE ({key_columns_sql(column)})" for column in table.unique
        ]
        definitions += [
            f"FOREIGN KEY ({key_columns_sql(column)}) REFERENCES {_quote_identifiers(parent)} ON DELETE RESTRICT ON UPDATE RESTRICT"
            for column, parent in table.references.items()
        ]
        return (
            f"CREATE TABLE {_quote_identifiers(table.name)} ({', '.join(definitions)})"
        )

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert rows in batches. Their keys must be unique and not already in the table.

        If a task commits and is then lost, its retry fails with a duplicate key error. The write is then retried
        with only the rows that are still missing.
        """
        pending_df = df = table.conform(df)
        for attempt in range(1, _MAX_ATTEMPTS_PER_TABLE + 1):
            try:
                for split_df in self._insertable(table, pending_df):
                    writer = split_df.withColumnsRenamed(self._names(table)).write
                    writer = writer.options(
                        batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections
                    )
                    writer.jdbc(
                        self.url,
                        _quote_identifiers(table.name),
                        "append",
                        dict(self.properties),
                    )
                return
            except Py4JJavaError:
                if attempt == _MAX_ATTEMPTS_PER_TABLE:
                    raise
                log.warning(
                    "Writing %s failed; sending the rows that have not arrived again",
                    table.name,
                )
                pending_df = materialize(anti_join(df, self.read(table), table.key))

    def execute(self, *statements: str) -> None:
        """Execute SQL statements that return no rows."""
        with self._connect() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def count(self, table: Table) -> int:
        """Return a table's row count, computed in the database."""
        return self._value(f"SELECT COUNT(*) FROM {_quote_identifiers(table.name)}")

    def total(self, table: Table, column: str) -> Decimal | None:
        """Return the sum of a column, computed in the database, or ``None`` if it has no non-null values."""
        return self._value(
            f"SELECT SUM({_quote_identifiers(self._names(table)[column])}) FROM {_quote_identifiers(table.name)}"
        )

    def columns(self, table: Table) -> list[str]:
        """Return a table's column names from the database metadata, excluding generated columns."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getColumns(
                None, connection.getSchema(), table.name.lower(), None
            )
            db_names = []
            while result_set.next():
                if result_set.getString("IS_GENERATEDCOLUMN") != "YES":
                    db_names.append(result_set.getString("COLUMN_NAME"))
            return db_names

    def read(self, table: Table) -> DataFrame:
        """Read a table using the model's column names. The read is range-partitioned on a numeric key, if any."""
        db_names = self._names(table)
        reader = self.spark.read.option("fetchsize", JDBC_BATCH_SIZE)
        numeric_keys = [
            column
            for column in (*table.key, *table.references)
            if table[column].type in ("int", "bigint")
        ]
        if numeric_keys:
            partition_column = _quote_identifiers(db_names[numeric_keys[0]])
            quoted_table = _quote_identifiers(table.name)
            lower_bound, upper_bound = (
                self._value(f"SELECT {agg}({partition_column}) FROM {quoted_table}")
                or 0
                for agg in ("MIN", "MAX")
            )
            reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        df = reader.jdbc(
            self.url, _quote_identifiers(table.name), properties=dict(self.properties)
        )
        return df.select(
            *(F.col(db_names[column]).alias(column) for column in table.columns)
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _names(self, table: Table) -> dict[str, str]:
        return {
            column: self.column_name(table.name, column) for column in table.columns
        }

    def _measured(self, table: Table) -> list[str]:
        """Return the string keys that need a length column on Derby, which ignores trailing spaces in comparisons."""
        indexed_columns = dict.fromkeys((*table.key, *table.unique, *table.references))
        return [
            column
            for column in indexed_columns
            if self._is_derby and table[column].type == "string"
        ]

    def _column_type(self, table: Table, column: Field) -> str:
        if column.type != "string":
            return column.type.upper()
        return (
            ("VARCHAR(32672)" if column.name in self._measured(table) else "CLOB")
            if self._is_derby
            else "TEXT"
        )

    def _insertable(self, table: Table, df: DataFrame) -> list[DataFrame]:
        """On Derby, split off the rows with a null string foreign key and drop that column from them.

        Spark binds null strings as CLOBs on Derby, which a key column rejects.
        """
        splits = [df]
        for column in table.references:
            if self._is_derby and table[column].type == "string":
                is_null = F.isnull(column)
                splits = [
                    subset
                    for split_df in splits
                    for subset in (
                        split_df.filter(~is_null),
                        split_df.filter(is_null).drop(column),
                    )
                ]
        return splits

    def _value(self, query: str) -> object:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getObject(1)

    def _has(self, table: Table) -> bool:
        with self._connect() as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), table.name.lower(), None)
                .next()
            )

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


@contextmanager
def embedded_database(
    spark: SparkSession, column_name: ColumnNamer = stored_name
) -> Iterator[Database]:
    """Yield a temporary in-process Derby database for testing an export. No network port is opened.

    Other processes cannot access it, so it requires a local session. On a cluster, export to an external database.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "An embedded database needs a local session; give Database the URL of a real one."
        )
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    folder_uri = urlparse(folder.path)
    url = f"jdbc:derby:{'directory' if folder_uri.scheme in ('', 'file') else 'memory'}:{folder_uri.path}/database"
    with _temporary_system_properties(spark, _DERBY_SETTINGS):
        Database(spark, f"{url};create=true").execute()
        try:
            yield Database(spark, url, column_name=column_name)
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                Database(spark, f"{url};shutdown=true").execute()
            folder.remove()


@contextmanager
def _temporary_system_properties(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set the given JVM system properties for the duration of the context, skipping any that are already set."""
    system = spark._jvm.java.lang.System
    unset_properties = [name for name in settings if system.getProperty(name) is None]
    for name in unset_properties:
        system.setProperty(name, settings[name])
    try:
        yield
    finally:
        for name in unset_properties:
            system.clearProperty(name)
