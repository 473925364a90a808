"""Import an externally loaded, unvalidated mart and lay it out for queries by date and by order.

Each row has a ``row_id`` that records its insertion order. Keys may be duplicated, null or orphaned.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.mart.dimensions import Tables
from tallyhouse.plans.mart.model import (
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    MONTHLY_SUMMARY,
)
from tallyhouse.plans.mart.summaries import summarize_months
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Field, Model

IMPORTED_MART = Model(
    "mart",
    (
        *DIMENSIONS,
        replace(FACT_SALES, fields=(Field("row_id", "bigint"), *FACT_SALES.fields)),
    ),
    logs=(MONTHLY_SUMMARY,),
)


def import_mart(mart: Layer, tables: Tables) -> None:
    """Store all fact rows unchanged, along with the date dimension and any other dimensions provided.

    Dimensions are deduplicated by key, keeping the first row and dropping null keys. Facts with an unmatched date key
    are stored with a null order date. Within each month, files hold consecutive ranges of orders.
    """
    deduplicated_dims = {
        table.name: first_per_key(
            tables[table.name].dropna(subset=table.key),
            table.key,
            ["row_id"],
            table.attributes,
        )
        for table in DIMENSIONS
        if table.name in tables
    }
    draft = mart.draft().replace(deduplicated_dims)
    date_lookup = draft[DIM_DATE.name].select(
        "date_key", F.col("calendar_date").alias("order_date")
    )
    facts_with_dates = lookup(
        tables[FACT_SALES.name], date_lookup, ["date_key"], salt_by=["row_id"]
    )
    partitioned_facts = facts_with_dates.repartitionByRange(
        F.expr(FACT_SALES.partition), *FACT_SALES.sorted_by, "row_id"
    )
    summarize_months(draft.replace({FACT_SALES.name: partitioned_facts})).publish()
