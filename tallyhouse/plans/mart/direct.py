"""Build the mart's facts directly from typed records, using business keys.

Reports never expose surrogate keys, so the facts can be computed with one shuffle instead of a vault load and a
mart refresh. The business rules match the refresh, and tests verify that both paths produce the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import measures
from tallyhouse.functions.codes import country_name, normalized_country
from tallyhouse.functions.text import all_not_null
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.winners import first_per_key, propagate_first_values
from tallyhouse.plans.intake.exports import DELIVERY_ORDER
from tallyhouse.plans.intake.lines import (
    LINE_KEY,
    has_line_key,
    latest_first_order,
    with_reporting_columns,
)
from tallyhouse.plans.mart.dimensions import UNKNOWN
from tallyhouse.plans.mart.facts import get_rejection_reason
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# If a correction changes one of these columns, each variant of the order line counts as a separate sale.
SALE_KEY = (
    *LINE_KEY,
    "order_date",
    "customer_id",
    "product_id",
    "prod_cat",
    "sales_org",
)
_AMOUNT_COLUMNS = ("net_revenue_usd", "gross_profit")


def sales(records: DataFrame) -> DataFrame:
    """Return sales facts with business keys, ``year``, ``month``, country, net revenue, profit and margin."""
    profit = F.col("gross_profit")
    net_revenue = F.col("net_revenue_usd")
    sales_with_amounts, countries = run_concurrently(
        records.sparkSession,
        lambda: _get_sales_with_latest_amounts(records),
        lambda: _build_org_country_lookup(records),
    )
    valid_sales = sales_with_amounts.filter(
        all_not_null(*SALE_KEY) & ~measures.margin_overflows(profit, net_revenue)
    )
    return lookup(
        valid_sales, countries, ["sales_org"], "inner", skew_from=records
    ).withColumns(
        {
            "year": F.year("order_date"),
            "month": F.month("order_date"),
            "gross_profit_margin": measures.margin(profit, net_revenue).try_cast(
                measures.MARGIN_TYPE
            ),
        }
    )


def build_sales_with_products(records: DataFrame) -> DataFrame:
    """Return sales facts with product and category names that match the product dimension."""
    facts, product_names = run_concurrently(
        records.sparkSession,
        lambda: sales(records),
        lambda: _build_product_name_lookup(records),
    )
    return lookup(facts, product_names, ["product_id"], "inner", skew_from=records)


def find_rejected_sales(records: DataFrame) -> DataFrame:
    """Return the sales excluded from the facts, with their rejection reason and net revenue."""
    missing_key_sales = records.filter(~has_line_key()).select(*SALE_KEY).distinct()
    country_counts = materialize(
        records.groupBy("sales_org").agg(F.count("country").alias("named_countries"))
    )
    candidates = lookup(
        union_all([_get_sales_with_latest_amounts(records), missing_key_sales]),
        country_counts,
        ["sales_org"],
        skew_from=records,
    )
    reason = get_rejection_reason(
        missing_key=~all_not_null(*SALE_KEY),
        no_country=F.col("named_countries") == 0,
        profit=F.col("gross_profit"),
        net=F.col("net_revenue_usd"),
    )
    return candidates.select(
        *SALE_KEY, reason.alias("reason"), "net_revenue_usd"
    ).dropna(subset="reason")


def _build_product_name_lookup(records: DataFrame) -> DataFrame:
    """Return the latest names of each product and its lowest category ID, materialized so the size is known."""
    # Names repeat on every order line, and deduplicating by hash aggregation is cheaper than sorting.
    descriptions = materialize(
        records.groupBy(
            "product_id", "prod_descr", "prod_cat", "cat_descr", "load_date"
        ).agg(F.min("row_num").alias("row_num"))
    )
    products = first_per_key(
        descriptions,
        ["product_id"],
        latest_first_order(),
        ["prod_descr"],
        prod_cat=F.min("prod_cat"),
    )
    categories = first_per_key(
        descriptions, ["prod_cat"], latest_first_order(), ["cat_descr"]
    )
    product_names = lookup(products, categories, ["prod_cat"]).fillna(
        UNKNOWN, ["prod_descr", "cat_descr"]
    )
    product_names = product_names.selectExpr(
        "product_id", "prod_descr AS product_name", "cat_descr AS product_category_name"
    )
    return materialize(product_names)


def _build_org_country_lookup(records: DataFrame) -> DataFrame:
    """Return the distinct sales organisation and country pairs, materialized so the size is known."""
    raw_countries = (
        records.filter(all_not_null("sales_org", "country"))
        .select("sales_org", "country")
        .distinct()
    )
    countries = raw_countries.select(
        "sales_org", normalized_country("country").alias("country_code")
    ).distinct()
    return materialize(
        countries.withColumn("country_name", country_name("country_code"))
    )


def _get_sales_with_latest_amounts(records: DataFrame) -> DataFrame:
    """Return the distinct sales that have a line key, with amounts from the latest record of each order line."""
    keyed_records = with_reporting_columns(records.filter(has_line_key())).select(
        *SALE_KEY, *DELIVERY_ORDER, *_AMOUNT_COLUMNS
    )
    return (
        propagate_first_values(
            keyed_records, LINE_KEY, latest_first_order(), _AMOUNT_COLUMNS
        )
        .select(*SALE_KEY, *_AMOUNT_COLUMNS)
        .distinct()
    )
