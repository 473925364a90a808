"""Expose a stored layer's tables as permanent SQL views.

Each table is registered in the Spark catalog as a commented view over its published folders. Any session that uses the
catalog can query it without this library. No data is copied, filters are pushed down to the files, and dropping a view
does not delete data.

A layer's namespace is located at ``<layer>/_namespaces/<name>``. Loads list that directory to find the views to
refresh, and the location identifies which layer owns the namespace.
"""

from __future__ import annotations

import re
from typing import TYPE_CHECKING
from urllib.parse import unquote

from tallyhouse.sources.database import compact_name
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schema import Table

if TYPE_CHECKING:
    from tallyhouse.sources.layer import Snapshot

_NAMESPACES_DIR = "_namespaces"


def publish_tables(layer: Snapshot, namespace: str | None = None) -> None:
    """Register the layer's tables, including empty ones, as views in a dedicated namespace (default: the layer name).

    Columns use their compact names, such as ``netrevenueusd``. Every later load, refresh and reset on this catalog
    updates the views. The call is idempotent, and also repairs views left stale by a load that was interrupted just
    after publishing its data or that ran on another catalog. Raises ``ValueError`` if the namespace exists but is not
    owned by this layer.
    """
    namespace = (namespace or layer.model.name).lower()
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError(
            f"A namespace may have only letters, digits and underscores: {namespace!r}"
        )
    layer.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_namespace_folder(layer, namespace).uri()!r}"
    )
    if not _owns_namespace(layer, namespace):
        raise ValueError(
            f"The namespace {namespace} exists, but is not that of {layer.path}."
        )
    _define_views(layer, namespace)


def follow_layer(layer: Snapshot) -> None:
    """Refresh the views in every namespace the layer owns in this session's catalog to read its current folders."""
    for namespace in Folder(layer.spark, f"{layer.path}/{_NAMESPACES_DIR}").names():
        if _owns_namespace(layer, namespace):
            _define_views(layer, namespace)


def _namespace_folder(layer: Snapshot, namespace: str) -> Folder:
    return Folder(layer.spark, f"{layer.path}/{_NAMESPACES_DIR}/{namespace}")


def _owns_namespace(layer: Snapshot, namespace: str) -> bool:
    catalog = layer.spark.catalog
    if not catalog.databaseExists(f"`{namespace}`"):
        return False
    location = unquote(catalog.getDatabase(f"`{namespace}`").locationUri)
    return (
        Folder(layer.spark, location).uri() == _namespace_folder(layer, namespace).uri()
    )


def _define_views(layer: Snapshot, namespace: str) -> None:
    """Replace each view atomically, parent tables first, so that an append never exposes orphaned child rows."""
    for table in layer.model.tables:
        column_defs = (
            f"`{compact_name(table.name, field.name)}`{_comment_clause(field.comment)}"
            for field in table.fields
        )
        view_def = f"`{namespace}`.`{table.name}` ({', '.join(column_defs)}){_comment_clause(table.comment)}"
        layer.spark.sql(f"CREATE OR REPLACE VIEW {view_def} AS {_rows(layer, table)}")


def _rows(layer: Snapshot, table: Table) -> str:
    folders = layer.folders.get(table.name)
    if not folders:
        return table.empty_query
    path_glob = (
        f"{Folder(layer.spark, layer.path).uri()}/{{{','.join(folders)}}}".replace(
            "`", "``"
        )
    )
    return f"SELECT {', '.join(f'`{name}`' for name in table.columns)} FROM parquet.`{path_glob}`"


def _comment_clause(text: str | None) -> str:
    return f" COMMENT {text!r}" if text else ""
