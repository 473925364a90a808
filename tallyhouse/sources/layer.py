"""Versioned Parquet tables updated with the write-audit-publish pattern.

A job writes to new folders that are invisible to readers, audits them, and then publishes a small versioned
manifest listing the folders of every table. A job that fails midway therefore has no visible effect, and
published data is never overwritten or deleted. Each layer supports a single writer at a time.

    <root>/<layer>/<table>/<write>/[part=<n>/]*.parquet
    <root>/<layer>/_published/<version>.json
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterator, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import map_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schema import Model, Table
from tallyhouse.sources.scratch import COMPRESSION_OPTIONS, new_scratch_path
from tallyhouse.sources.sql_tables import follow_layer

_PARTITION_COLUMN = "part"


def _matches_partitions(folder: str, partitions: Container[int] | None) -> bool:
    return (
        partitions is None
        or "=" not in folder
        or int(folder.rpartition("=")[2]) in partitions
    )


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


class Snapshot(Mapping[str, DataFrame]):
    """A point-in-time view of a layer's tables, keyed by table name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model,
        folders: Mapping[str, list[str]],
    ):
        self.spark = spark
        self.path = path
        self.model = model
        self.folders = dict(folders)
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __iter__(self) -> Iterator[str]:
        return (table.name for table in self.model.tables)

    def __len__(self) -> int:
        return len(self.model.tables)

    def read(
        self,
        name: str,
        partitions: Container[int] | None = None,
        *,
        internal: bool = False,
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions. A table that was never written is empty."""
        table = self.model[name].as_stored if internal else self.model[name]
        return self._scan(
            table,
            [
                f
                for f in self.folders.get(name, [])
                if _matches_partitions(f, partitions)
            ],
        )

    def report_paths(self, name: str) -> list[str]:
        """Return the folder paths of a text report, oldest first."""
        return [f"{self.path}/{folder}" for folder in self.folders.get(name, [])]

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later changes."""
        return Snapshot(self.spark, self.path, self.model, self.folders)

    def added_since(self, baseline: Snapshot, name: str) -> DataFrame:
        """Return the rows written to a table since ``baseline``."""
        baseline_folders = set(baseline.folders.get(name, []))
        return self._scan(
            self.model[name],
            [f for f in self.folders.get(name, []) if f not in baseline_folders],
        )

    def split_against(self, other: Snapshot, name: str) -> tuple[DataFrame, DataFrame]:
        """Split a table, including internal columns, into rows from files shared with ``other`` and the rest."""
        table = self.model[name].as_stored
        folders = self.folders.get(name, [])
        other_folders = set(other.folders.get(name, []))
        shared = [f for f in folders if f in other_folders]
        unshared = [f for f in folders if f not in other_folders]
        return self._scan(table, shared), self._scan(table, unshared)

    def grew_from(self, baseline: Snapshot) -> bool:
        """Return whether all table changes since ``baseline`` were append-only."""
        return all(
            set(baseline.folders.get(name, [])) <= set(self.folders.get(name, []))
            for name in self
        )

    def with_inserted_flag(self, baseline: Snapshot, name: str) -> DataFrame:
        """Return a table with ``inserted`` true for rows added since ``baseline``. Assumes append-only changes."""
        inserted_df = self.added_since(baseline, name).withColumn(
            "inserted", F.lit(True)
        )
        return (
            baseline[name].withColumn("inserted", F.lit(False)).unionByName(inserted_df)
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        # Written folders are immutable, so cache the scan to list their files only once.
        if (cache_key := (table.ddl, *folders)) not in self._scans:
            self._scans[cache_key] = self.spark.read.schema(table.ddl).parquet(
                *(f"{self.path}/{f}" for f in folders)
            )
        return self._scans[cache_key]


class Layer(Snapshot):
    """The published tables of a model under ``root``, at the latest or a specified version.

    ``marks`` holds metadata that jobs publish with their data. A layer keeps the partitioning it was created with.
    """

    def __init__(
        self, spark: SparkSession, root: str, model: Model, version: int | None = None
    ):
        self.root = root
        path = f"{root.rstrip('/')}/{model.name}"
        self._manifests = Folder(spark, f"{path}/_published")
        if version is None:
            versions = (
                name.removesuffix(".json")
                for name in self._manifests.names()
                if name.endswith(".json")
            )
            version = max(map(int, versions), default=0)
        manifest = (
            json.loads(self._manifests.read_text(_manifest_name(version)))
            if version
            else {}
        )
        effective_model = model.with_partitions(manifest.get("partitions", {}))
        super().__init__(spark, path, effective_model, manifest.get("folders", {}))
        self.version = version
        self.marks: dict = manifest.get("marks", {})

    @classmethod
    def scratch(cls, spark: SparkSession, model: Model, **tables: DataFrame) -> Layer:
        """Create a temporary layer with copies of the given tables, kept until the scratch scope or application ends."""
        layer = cls(spark, new_scratch_path(spark, "layer"), model)
        if tables:
            layer.draft().append(tables).publish()
        return layer

    def draft(self) -> LayerTransaction:
        """Begin a transaction."""
        return LayerTransaction(self)

    def reset(self) -> None:
        """Drop all tables, logs and marks, and recreate the tables empty with their declared schemas."""
        txn = self.draft().replace(
            {
                table.name: table.as_stored.empty(self.spark)
                for table in self.model.tables
            }
        )
        self.publish({name: txn.folders[name] for name in self}, marks={})

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and unpublished transactions, for a retention job to delete."""
        referenced = {folder for folders in self.folders.values() for folder in folders}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        unused = []
        queue = [
            *(table.name for table in self.model.tables + self.model.logs),
            *self.model.reports,
        ]
        for parent in queue:
            for name in Folder(self.spark, f"{self.path}/{parent}").names():
                if (folder := f"{parent}/{name}") in referenced_parents:
                    queue.append(folder)
                elif folder not in referenced and not name.startswith("_"):
                    unused.append(f"{self.path}/{folder}")
        return unused

    def publish(self, folders: Mapping[str, list[str]], marks: Mapping) -> None:
        """Publish the given folders as the next version, and update any SQL tables registered for the layer.

        Fails if another writer has published a version concurrently.
        """
        manifest = {
            "version": self.version + 1,
            "folders": folders,
            "marks": marks,
            "partitions": {
                table.name: table.partition
                for table in self.model.tables
                if table.partition
            },
            "comments": {
                table.name: table.comment
                for table in self.model.tables
                if table.comment
            },
        }
        self._manifests.create(
            _manifest_name(self.version + 1), json.dumps(manifest, indent=1).encode()
        )
        self.version, self.folders, self.marks = (
            self.version + 1,
            dict(folders),
            dict(marks),
        )
        follow_layer(self)


class LayerTransaction(Snapshot):
    """Staged changes to a layer, visible only to the writer until they are published."""

    def __init__(self, layer: Layer):
        super().__init__(layer.spark, layer.path, layer.model, layer.folders)
        self._layer = layer
        self._based_on = layer.version

    def append(self, tables: Mapping[str, DataFrame]) -> LayerTransaction:
        """Append rows to the given tables."""
        for name, new_folders in self._write_all(tables).items():
            self.folders[name] = self.folders.get(name, []) + new_folders
        return self

    def replace(
        self, tables: Mapping[str, DataFrame], partitions: Container[int] | None = None
    ) -> LayerTransaction:
        """Overwrite entire tables, or only the given partitions."""
        for name, new_folders in self._write_all(tables).items():
            retained_folders = [
                f
                for f in self.folders.get(name, [])
                if not _matches_partitions(f, partitions)
            ]
            self.folders[name] = retained_folders + new_folders
        return self

    def add_report(self, name: str) -> str:
        """Register a new folder for a text report and return its path for the caller to write to."""
        self.folders[name] = [*self.folders.get(name, []), f"{name}/{uuid4().hex}"]
        return self.report_paths(name)[-1]

    def publish(self, **marks) -> None:
        """Atomically commit all staged changes and set the given marks."""
        if self._layer.version != self._based_on:
            raise RuntimeError(f"{self.path} has changed since this draft was started.")
        self._layer.publish(self.folders, {**self._layer.marks, **marks})
        self._based_on = self._layer.version

    def _write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
        return map_concurrently(
            self.spark, lambda name: self._write(name, tables[name]), tables
        )

    def _write(self, name: str, df: DataFrame) -> list[str]:
        table = self.model[name].as_stored
        folder = f"{name}/{uuid4().hex}"
        path = f"{self.path}/{folder}"
        df = table.conform(df)
        if table.partition is None:
            df = df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
            df.write.options(**COMPRESSION_OPTIONS).parquet(path)
            return [folder]
        df = df.withColumn(
            _PARTITION_COLUMN, F.expr(table.partition)
        ).sortWithinPartitions(_PARTITION_COLUMN, *table.sorted_by)
        df.write.options(**COMPRESSION_OPTIONS).partitionBy(_PARTITION_COLUMN).parquet(
            path
        )
        return [
            f"{folder}/{part}"
            for part in Folder(self.spark, path).names()
            if "=" in part
        ]
