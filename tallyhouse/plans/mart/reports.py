"""Standard sales reports.

Each report aggregates ``sales``: facts joined with the dimension attributes to group by. This input comes from a
stored mart via :func:`star_join`, or directly from the records via :mod:`tallyhouse.plans.mart.direct`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_name
from tallyhouse.functions.measures import MARGIN_TYPE
from tallyhouse.functions.numbers import money_sum, divide_and_round
from tallyhouse.operators.frames import row_counts
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.mart.model import MART


def star_join(
    mart: Mapping[str, DataFrame], *dimensions: str, facts: DataFrame | None = None
) -> DataFrame:
    """Inner join ``facts`` (by default, the mart's fact table) to the named dimensions."""
    sales = facts = mart["FactSales"] if facts is None else facts
    for name in dimensions:
        sales = lookup(
            sales,
            mart[name],
            MART[name].key,
            "inner",
            skew_from=facts,
            salt_by=["sales_key"],
        )
    return sales


def count_table_rows(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each of the mart's six tables."""
    return row_counts(
        {table.name: mart[table.name] for table in MART.tables},
        "dimension",
        "record_count",
    )


def totals(sales: DataFrame) -> DataFrame:
    """Return a single row of grand totals. The average margin is unweighted and ignores null margins.

    Source files may contain extreme quantities. If their sum overflows a bigint, the total quantity is null.
    """
    return compute_grand_totals(sales.agg(*subtotal_aggregates()))


def subtotal_aggregates() -> list[Column]:
    """Return additive aggregate expressions whose results can be summed across groups of facts."""
    return [
        F.count("*").alias("transactions"),
        F.sum(F.col("sales_quantity").cast("decimal(28,0)")).alias("quantity"),
        money_sum("net_revenue_usd").alias("net_revenue_usd"),
        money_sum("gross_profit").alias("gross_profit"),
        _margin_sum().alias("margin_sum"),
        F.count("gross_profit_margin").alias("margins"),
    ]


def compute_grand_totals(subtotals: DataFrame) -> DataFrame:
    """Roll up rows of :func:`subtotal_aggregates` into the same result as :func:`totals`."""
    margin_count = F.sum("margins")
    avg_margin = F.when(
        margin_count > 0, divide_and_round(F.sum("margin_sum"), margin_count)
    )
    return subtotals.agg(
        F.zeroifnull(F.sum("transactions")).alias("total_transactions"),
        F.sum("quantity").try_cast("bigint").alias("total_quantity"),
        money_sum("net_revenue_usd").alias("total_net_revenue_usd"),
        money_sum("gross_profit").alias("total_gross_profit"),
        avg_margin.cast(MARGIN_TYPE).alias("avg_gross_profit_margin"),
    )


def by_year(sales: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate transactions, net revenue and profit by year and ``attributes``, sorted by year, then revenue descending."""
    return (
        sales.groupBy("year", *attributes)
        .agg(
            F.count("*").alias("transactions"),
            money_sum("net_revenue_usd").alias("net_revenue_usd"),
            money_sum("gross_profit").alias("gross_profit"),
        )
        .orderBy("year", F.desc("net_revenue_usd"), *attributes)
    )


def by_year_and_country(sales: DataFrame) -> DataFrame:
    """Aggregate transactions, net revenue and profit by year and sales organisation country."""
    return by_year(sales, "country_name").withColumnsRenamed(
        {"net_revenue_usd": "total_revenue", "gross_profit": "total_profit"}
    )


def by_month(sales: DataFrame) -> DataFrame:
    """Aggregate transactions, net revenue and unweighted average margin by month, in chronological order."""
    return (
        sales.groupBy("year", "month")
        .agg(
            month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
            F.count("*").alias("transactions"),
            money_sum("net_revenue_usd").alias("revenue"),
            F.try_divide(
                _margin_sum().cast("double"), F.count("gross_profit_margin")
            ).alias("avg_margin"),
        )
        .orderBy("year", "month")
    )


def best_sellers(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by net revenue, grouped by name. ``units_sold`` counts fact rows, not quantities."""
    name_columns = ("product_name", "product_category_name")
    return (
        sales.groupBy(*name_columns)
        .agg(
            F.count("*").alias("units_sold"),
            money_sum("net_revenue_usd").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), *name_columns)
        .limit(count)
    )


def _margin_sum() -> Column:
    # Spark adds 10 digits of precision to a decimal sum, so a 5-digit margin could overflow after ten billion rows.
    return F.sum(F.col("gross_profit_margin").cast("decimal(12,2)"))
