"""Schemas of another site's warehouse, vault and mart, used to import those layers unchanged.

Its warehouse schema matches ours. Its mart uses the narrow types that ours only checks in audits. Its vault has a
different column order, a few different names, and customer ids stored as strings.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.mart.model import MART
from tallyhouse.plans.warehouse.model import WAREHOUSE
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.schema import Field, Model, Table

_VAULT_COLUMNS = {
    "hubcountry": "hub_country_id load_date source_system country_code",
    "hubcustomer": "hub_customer_id load_date source_system customer_id",
    "hubdate": "hub_date_id load_date source_system date_id",
    "hubfactsales": "hub_fact_sales_id load_date source_system order_item order_number",
    "hubproduct": "hub_product_id load_date source_system product_id",
    "hubproductcategory": "hub_product_category_id load_date source_system product_cat_id",
    "hubsalesorg": "hub_sales_org_id load_date source_system sales_org",
    "linkcustomercountry": "hub_country_id hub_customer_id load_date source_system",
    "linkfactsales": (
        "hub_product_id hub_customer_id hub_date_id hub_fact_sales_id hub_product_category_id hub_sales_org_id "
        "load_date source_system"
    ),
    "linkproductproductcategory": "hub_product_id hub_product_category_id load_date source_system",
    "linksalesorgcountry": "hub_country_id hub_sales_org_id load_date source_system",
    "satcountry": "load_date hub_country_id country_name",
    "satcustomer": "load_date hub_customer_id cust_descr city",
    "satdate": "load_date hub_date_id year month day",
    "satfactsales": (
        "load_date hub_fact_sales_id sales_quantity unit_of_measure revenue_usd discount_usd costs_usd revenue "
        "discount currency"
    ),
    "satproduct": "load_date hub_product_id prod_descr division_code",
    "satproductcategory": "cat_descr load_date hub_product_category_id",
    "satsalesorg": "load_date hub_sales_org_id",
}
_VAULT_TYPES = dict(column.split() for column in SCHEMAS["stored_vault"].split(", "))


def _define_vault_table(name: str) -> Table:
    return Table(
        name,
        tuple(
            Field(column, _VAULT_TYPES[column])
            for column in _VAULT_COLUMNS[name].split()
        ),
    )


def _define_mart_table(ours: Table) -> Table:
    narrowed_fields = tuple(
        replace(field, type=field.fits or field.type) for field in ours.fields
    )
    return replace(ours, fields=narrowed_fields, partition=None, internal=())


MODELS = (
    Model("warehouse", WAREHOUSE.tables),
    Model("vault", tuple(map(_define_vault_table, _VAULT_COLUMNS))),
    Model("mart", tuple(map(_define_mart_table, MART.tables))),
)


def split_tables(df: DataFrame, model: Model) -> dict[str, DataFrame]:
    """Split a layer's combined input into one DataFrame per table, dropping rows with an unknown ``table_name``."""
    return {
        table.name: df.filter(F.col("table_name") == table.name)
        for table in model.tables
    }
