"""Query sales by date range, reading only the overlapping month partitions.

Surrogate date keys are not chronological, so each fact is stored with its order date and partitioned by month.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.frames import fill_defaults, union_all
from tallyhouse.plans.mart.model import FACT_SALES, get_month_partition
from tallyhouse.sources.layer import Snapshot

_DIMENSION_KEYS = {
    "product": "product_key",
    "customer": "customer_key",
    "country": "country_key",
}


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date


def read_period_facts(mart: Snapshot, period: Period | None) -> DataFrame:
    """Read the facts in a period. If ``period`` is None, read all facts, including those with a null date."""
    if period is None:
        return mart[FACT_SALES.name]
    months = range(
        get_month_partition(period.first), get_month_partition(period.last) + 1
    )
    facts = mart.read(FACT_SALES.name, months, internal=True)
    return facts.filter(F.col("order_date").between(*period)).select(
        *FACT_SALES.columns
    )


def aggregate_period_sales(
    mart: Snapshot, periods: Mapping[str, Period | None]
) -> DataFrame:
    """Aggregate transactions, quantity, net revenue and profit per period, separately by product, customer and country."""
    measure_columns = ["sales_quantity", "net_revenue_usd", "gross_profit"]
    dimension_columns = [
        F.col(key).alias(dimension) for dimension, key in _DIMENSION_KEYS.items()
    ]
    facts = union_all(
        read_period_facts(mart, period).select(
            F.lit(name).alias("period"), *dimension_columns, *measure_columns
        )
        for name, period in periods.items()
    )
    return (
        fill_defaults(facts, dict.fromkeys(measure_columns, 0))
        .unpivot(
            ["period", *measure_columns],
            list(_DIMENSION_KEYS),
            "dimension",
            "member_key",
        )
        .groupBy("period", "dimension", "member_key")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("sales_quantity").alias("sales_quantity"),
            money_sum("net_revenue_usd").alias("net_revenue_usd"),
            money_sum("gross_profit").alias("gross_profit"),
        )
    )
