"""Revenue reconciliation that explains and quantifies the differences between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import normalized_country
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from tallyhouse.operators.frames import fill_defaults, union_all
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.intake.exports import DELIVERY_ORDER
from tallyhouse.plans.intake.lines import (
    LINE_KEY,
    current_lines,
    latest_first_order,
    with_reporting_columns,
)
from tallyhouse.plans.mart import direct
from tallyhouse.plans.vault.builders import with_business_keys


def compute_yearly_totals_by_layer(records: DataFrame) -> DataFrame:
    """Return the line count and net revenue per year that each layer would have after loading these records.

    The source keeps every record, the warehouse keeps each line's earliest record, and the vault keeps its latest.
    The mart drops incomplete sales and duplicates the sales of organisations with multiple countries.
    """
    source_df = with_reporting_columns(records)
    report_columns = ["year", "net_revenue_usd"]
    layer_dfs = {
        "source": source_df,
        "warehouse": first_per_key(
            source_df.dropna(subset="order_item"),
            LINE_KEY,
            DELIVERY_ORDER,
            report_columns,
        ),
        "vault": first_per_key(
            with_business_keys(source_df),
            LINE_KEY,
            latest_first_order(),
            report_columns,
        ),
        "mart": direct.sales(records),
    }
    return (
        union_all(
            df.select(F.lit(name).alias("layer"), *report_columns)
            for name, df in layer_dfs.items()
        )
        .groupBy("layer", "year")
        .agg(
            F.count("*").alias("line_count"),
            money_sum("net_revenue_usd").alias("net_revenue_usd"),
        )
    )


def compute_country_fanout(records: DataFrame) -> DataFrame:
    """Return each sales organisation's countries and the revenue that the mart would overstate through join fan-out.

    The mart drops the sales of an organisation with no country, so its overstatement is the negated net revenue.
    """
    countries_df = (
        records.select("sales_org", "country")
        .dropna(subset="sales_org")
        .distinct()
        .groupBy("sales_org")
        .agg(
            F.sort_array(F.collect_set(normalized_country("country"))).alias(
                "countries"
            )
        )
    )
    sales_totals_df = (
        current_lines(records, "sales_org", "net_revenue_usd")
        .groupBy("sales_org")
        .agg(
            F.count("*").alias("line_count"),
            money_sum("net_revenue_usd").alias("net_revenue_usd"),
        )
    )
    sales_orgs_df = fill_defaults(
        countries_df.join(sales_totals_df, "sales_org", "left"),
        {"line_count": 0, "net_revenue_usd": 0},
    )
    overstated_revenue = F.col("net_revenue_usd") * (F.size("countries") - 1)
    return sales_orgs_df.withColumn(
        "overstated_usd", overstated_revenue.cast(MONEY_TOTAL_TYPE)
    )
