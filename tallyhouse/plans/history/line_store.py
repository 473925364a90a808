"""A persisted table of current order lines, maintained by incremental batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merge import insert_if_absent, range_partition_expr, upsert
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.intake.lines import LINE_KEY, has_line_key, latest_first_order
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import SALES_FIELDS
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Field, Model, Table
from tallyhouse.sources.scratch import scratch_scope

_LOAD_METADATA_FIELDS = (Field("row_num", "bigint"), Field("load_date", "date"))
_VALUE_COLUMNS = (
    "order_date",
    "customer_id",
    "product_id",
    "sales_quantity",
    "revenue_usd",
    "discount_usd",
    "costs_usd",
)


def _sales_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, SALES_FIELDS[name]) for name in names)


CURRENT_LINES = Table(
    "current_lines",
    (
        *_sales_fields(*LINE_KEY),
        *_LOAD_METADATA_FIELDS,
        Field("first_load_date", "date"),
        *_sales_fields(*_VALUE_COLUMNS),
    ),
    key=LINE_KEY,
    partition=range_partition_expr("order_number"),
)
KEYLESS_RECORDS = Table(
    "keyless_records",
    (*_LOAD_METADATA_FIELDS, *_sales_fields(*SALES_FIELDS)),
    key=("load_date", "row_num"),
)
LINE_STORE = Model("line_store", (CURRENT_LINES,), logs=(KEYLESS_RECORDS,))


def upsert_batch(store: Layer, records: DataFrame) -> None:
    """Atomically upsert a batch of order lines and quarantine records without a line key.

    The latest version of a line is kept regardless of arrival order, so the load is idempotent and order-independent.
    """
    draft = store.draft()
    versions = records.filter(has_line_key()).withColumn(
        "first_load_date", F.col("load_date")
    )
    with scratch_scope(store.spark):
        run_concurrently(
            store.spark,
            lambda: upsert(draft, CURRENT_LINES.name, versions, _get_latest_versions),
            lambda: insert_if_absent(
                draft, {KEYLESS_RECORDS.name: records.filter(~has_line_key())}
            ),
        )
    draft.publish()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    columns = ["row_num", "load_date", *_VALUE_COLUMNS]
    return first_per_key(
        versions,
        LINE_KEY,
        latest_first_order(),
        columns,
        first_load_date=F.min("first_load_date"),
    )
