"""Stream raw text records into the warehouse's fact and order tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.merge import range_partition_expr, upsert
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.intake.exports import DELIVERY_ORDER
from tallyhouse.plans.warehouse import model, tables
from tallyhouse.plans.warehouse.load import stage_cleaned_records
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layer import LayerTransaction
from tallyhouse.sources.schema import Field, Model, Table
from tallyhouse.streaming.feed import StreamingPipeline


def _with_arrival_fields(table: Table, **overrides) -> Table:
    """Add the delivery order columns to a table, so that a late-arriving earlier record can replace a stored row."""
    arrival_fields = (Field("load_date", "date"), Field("row_num", "bigint"))
    return replace(
        table,
        fields=table.fields + arrival_fields,
        partition=range_partition_expr("order_number"),
        **overrides,
    )


ORDER = _with_arrival_fields(model.ORDER, references={})
FACT_SALES = _with_arrival_fields(
    model.FACT_SALES, references={"order_number": ORDER.name}
)
LIVE_WAREHOUSE = Model(
    "live_warehouse", (ORDER, FACT_SALES), logs=(model.REFUSED_FACTS,)
)


def load_batch(draft: LayerTransaction, records: DataFrame) -> None:
    """Upsert the earliest record for each order and order line, and quarantine invalid facts."""
    cleaned_df = stage_cleaned_records(records)
    renamed_df = tables.rename_to_warehouse_columns(cleaned_df)
    run_concurrently(
        draft.spark,
        lambda: upsert(
            draft,
            ORDER.name,
            renamed_df.dropna(subset=ORDER.key),
            partial(_get_earliest_records, ORDER),
        ),
        lambda: upsert(
            draft,
            FACT_SALES.name,
            tables.filter_valid_facts(renamed_df),
            partial(_get_earliest_records, FACT_SALES),
        ),
        lambda: draft.append(
            {
                model.REFUSED_FACTS.name: tables.build_refused_facts(
                    cleaned_df, DELIVERY_ORDER
                )
            }
        ),
    )


def _get_earliest_records(table: Table, rows: DataFrame) -> DataFrame:
    return first_per_key(rows, table.key, DELIVERY_ORDER, table.attributes)


FEED = StreamingPipeline("export_records", LIVE_WAREHOUSE, load_batch)
