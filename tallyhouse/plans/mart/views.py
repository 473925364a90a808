"""Temporary views for querying the stored mart with Spark SQL."""

from __future__ import annotations

from tallyhouse.sources.layer import Snapshot
from tallyhouse.sources.schema import Field

_ACRONYMS = ("id", "usd")
_COLUMN_NAME_OVERRIDES = {"calendar_date": "Date"}


def create_views(mart: Snapshot) -> None:
    """Create a commented temporary view per table, with column names such as ``DateKey`` and ``NetRevenueUSD``.

    ``mart_<table>`` exposes the same rows with the stored column names. Recreate the views after a refresh.
    """
    for table in mart.model.tables:
        base_view = f"mart_{table.name}"
        view_spec = (
            f"{table.name} ({', '.join(map(_format_view_column, table.fields))})"
        )
        mart[table.name].createOrReplaceTempView(base_view)
        mart.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {view_spec} COMMENT {table.comment!r} AS TABLE {base_view}"
        )


def _format_view_column(field: Field) -> str:
    words = [
        word.upper() if word in _ACRONYMS else word.title()
        for word in field.name.split("_")
    ]
    name = _COLUMN_NAME_OVERRIDES.get(field.name, "".join(words))
    return f"`{name}`" + (f" COMMENT {field.comment!r}" if field.comment else "")
