"""Build the mart's dimensions from a mapping of vault table names to DataFrames.

Each dimension uses its hub's ID as the surrogate key, takes its attributes from the latest satellite version and
excludes the placeholder row for missing keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.operators.frames import fill_defaults
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.winners import first_per_key, latest_first
from tallyhouse.plans.mart import model
from tallyhouse.plans.vault.model import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    DATE,
    PRODUCT,
    PRODUCT_CATEGORY,
    SALES_ORG,
    Hub,
)
from tallyhouse.sources.scratch import materialize

UNKNOWN = "Unknown"

Tables = Mapping[str, DataFrame]


def get_hub_members(vault: Tables, hub: Hub) -> DataFrame:
    """Return the ID and business key of each hub row with a non-null key."""
    return vault[hub.table.name].select(hub.id, *hub.key).dropna()


def get_members_with_latest_attributes(vault: Tables, hub: Hub) -> DataFrame:
    """Return the hub members with their latest satellite attributes, or nulls if they have no satellite row."""
    latest_versions = first_per_key(
        vault[hub.satellite.name], [hub.id], [latest_first("load_date")], hub.attributes
    )
    return get_hub_members(vault, hub).join(latest_versions, hub.id, "left")


def build_dim_date(vault: Tables) -> DataFrame:
    """Build the date dimension from the dates in the vault. Days without an order are not filled in."""
    days = get_members_with_latest_attributes(vault, DATE).withColumn(
        "calendar_date", dates.date_from_key("date_id")
    )
    weekday = dates.day_of_week("calendar_date")
    calendar_columns = {
        "date_key": F.col(DATE.id),
        "quarter": F.ceil(F.col("month") / 3).cast("int"),
        "month_name": dates.month_name("calendar_date"),
        "day_of_week": weekday,
        "day_name": dates.day_name("calendar_date"),
        "is_weekend": weekday.isin(0, 6),
    }
    return (
        fill_defaults(days, dates.date_parts("calendar_date"))
        .withColumns(calendar_columns)
        .select(*model.DIM_DATE.columns)
    )


def build_dim_country(vault: Tables) -> DataFrame:
    """Build the country dimension, falling back to the country code when the name is null."""
    countries = fill_defaults(
        get_members_with_latest_attributes(vault, COUNTRY),
        {"country_name": F.col("country_code")},
    )
    return countries.withColumnRenamed(COUNTRY.id, "country_key")


def build_dim_sales_org(vault: Tables) -> DataFrame:
    """Build the sales organisation dimension."""
    return get_hub_members(vault, SALES_ORG).toDF(*model.DIM_SALES_ORG.columns)


def build_dim_customer(vault: Tables) -> DataFrame:
    """Build the customer dimension. Nulls in the latest version become ``UNKNOWN``, never an older version's value."""
    customers = get_members_with_latest_attributes(vault, CUSTOMER).fillna(
        UNKNOWN, CUSTOMER.attributes
    )
    return customers.select(
        CUSTOMER.id, F.col("customer_id").cast("string"), "cust_descr", "city"
    ).toDF(*model.DIM_CUSTOMER.columns)


def join_product_categories(vault: Tables) -> DataFrame:
    """Return the product dimension's columns plus ``categories``, the number of categories linked to each product.

    Products without a category are dropped. Those with several keep the lowest, so the product key stays unique.
    """
    category_links = lookup(
        vault[PRODUCT_CATEGORY.table.name],
        get_members_with_latest_attributes(vault, CATEGORY),
        [CATEGORY.id],
        "inner",
    )
    lowest_category = first_per_key(
        category_links,
        [PRODUCT.id],
        ["prod_cat"],
        ["prod_cat", "cat_descr"],
        categories=F.count("*"),
    )
    return (
        get_members_with_latest_attributes(vault, PRODUCT)
        .join(lowest_category, PRODUCT.id)
        .fillna(UNKNOWN, ["prod_descr", "cat_descr", "division"])
        .select(
            PRODUCT.id,
            "product_id",
            "prod_descr",
            "prod_cat",
            "cat_descr",
            "division",
            "categories",
        )
        .toDF(*model.DIM_PRODUCT.columns, "categories")
    )


def build_product_tables(vault: Tables) -> dict[str, DataFrame]:
    """Build the product dimension and the report of products with more than one category."""
    products = materialize(join_product_categories(vault))
    return {
        model.DIM_PRODUCT.name: products,
        model.AMBIGUOUS_PRODUCTS.name: products.filter("categories > 1"),
    }


def build_dimension_tables(vault: Tables) -> dict[str, DataFrame]:
    """Build all five dimensions and the ambiguous products report, keyed by table name."""
    return {
        model.DIM_DATE.name: build_dim_date(vault),
        model.DIM_COUNTRY.name: build_dim_country(vault),
        model.DIM_SALES_ORG.name: build_dim_sales_org(vault),
        model.DIM_CUSTOMER.name: build_dim_customer(vault),
        **build_product_tables(vault),
    }
