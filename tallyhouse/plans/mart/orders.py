"""Point lookups of an order's facts, without a full table scan or an index.

Data is skipped at three levels. The min/max order numbers in the monthly summary prune month partitions.
Within a partition, Parquet statistics prune files and row groups. Finally, because every file is sorted by order
number, page statistics limit the read to one or two pages per remaining file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.plans.mart.model import DIMENSIONS, FACT_SALES, MONTHLY_SUMMARY
from tallyhouse.sources.layer import Snapshot
from tallyhouse.sources.scratch import materialize


def get_order_facts(
    mart: Snapshot, order_number: int | None, order_item: int | None = None
) -> DataFrame:
    """Return all facts for an order or one of its items, across all dates. A null order number matches nothing."""
    order_number_lit = F.lit(order_number).cast("bigint")
    months = None
    if MONTHLY_SUMMARY.name in mart.folders:
        matching_summaries = mart[MONTHLY_SUMMARY.name].filter(
            order_number_lit.between(F.col("lowest_order"), F.col("highest_order"))
        )
        months = {month for (month,) in matching_summaries.select("month").collect()}
    facts = mart.read(FACT_SALES.name, months).filter(
        F.col("order_number") == order_number_lit
    )
    return (
        facts if order_item is None else facts.filter(F.col("order_item") == order_item)
    )


def get_order_details(
    mart: Snapshot, order_number: int | None, order_item: int | None = None
) -> DataFrame:
    """Return one row per fact from :func:`get_order_facts`, with the attributes of all five dimensions.

    Null or orphaned foreign keys produce null attributes.
    """
    # Materializing reveals that the facts are small, so large dimensions are pruned before they are shuffled.
    details = facts = materialize(get_order_facts(mart, order_number, order_item))
    for dimension in DIMENSIONS:
        details = lookup(details, mart[dimension.name], dimension.key, skew_from=facts)
    return details.select(
        *facts.columns,
        *(name for dimension in DIMENSIONS for name in dimension.attributes),
    )
