"""Table definitions for the warehouse star schema."""

from __future__ import annotations

from tallyhouse.functions.numbers import AMOUNT_TYPE
from tallyhouse.sources.inputs import SALES_FIELDS
from tallyhouse.sources.schema import Field, Model, Table, make_fields

MAX_TEXT_LENGTH = 254


def _text_fields(*names: str) -> tuple[Field, ...]:
    return make_fields("string", *names, max_length=MAX_TEXT_LENGTH)


COUNTRY = Table(
    "Country", _text_fields("country_code", "country_name"), key=("country_code",)
)
SALES_ORG = Table(
    "SalesOrg", _text_fields("sales_org_id", "sales_org_code"), key=("sales_org_id",)
)
CUSTOMER = Table(
    "Customer",
    (
        Field("customer_id", "bigint"),
        *_text_fields("country_code", "cust_descr", "city"),
    ),
    key=("customer_id",),
    references={"country_code": "Country"},
)
DATE = Table(
    "Date",
    (
        Field("date_id", "int"),
        Field("date", "date"),
        *make_fields("int", "year", "month", "day"),
    ),
    key=("date_id",),
)
ORDER = Table(
    "Order",
    (
        Field("order_number", "bigint"),
        *_text_fields("sales_org_id", "currency"),
        *make_fields(AMOUNT_TYPE, "revenue", "discount"),
    ),
    key=("order_number",),
    references={"sales_org_id": "SalesOrg"},
    rising_key=True,
    comment="Revenue and discount are those of the order's first record, not sums over its lines",
)
PRODUCT_CATEGORY = Table(
    "ProductCategory", _text_fields("cat_descr", "prod_cat_id"), key=("prod_cat_id",)
)
PRODUCT = Table(
    "Product",
    _text_fields("product_id", "prod_cat_id", "prod_descr", "division_code"),
    key=("product_id",),
    references={"prod_cat_id": "ProductCategory"},
)
FACT_SALES = Table(
    "FactSales",
    (
        *_text_fields("line_key", "product_id"),
        *make_fields("bigint", "customer_id", "order_number"),
        *make_fields("int", "date_id", "sales_quantity"),
        *_text_fields("unit_of_measure"),
        *make_fields(AMOUNT_TYPE, "revenue_usd", "discount_usd", "costs_usd"),
    ),
    key=("line_key",),
    references={
        "product_id": "Product",
        "customer_id": "Customer",
        "order_number": "Order",
        "date_id": "Date",
    },
    rising_key=True,
)

REFUSED_FACTS = Table(
    "RefusedFacts",
    (
        Field("delivery", "string"),
        Field("row_num", "bigint"),
        *make_fields("string", "reason", *SALES_FIELDS),
    ),
    comment="Records whose fact does not fit the fact table, with their fields as they came",
)
LOAD_COUNTS = Table(
    "LoadCounts",
    (Field("name", "string"), Field("row_count", "bigint")),
    comment="Rows per table after the latest load, and the records that it flagged and refused",
)
MERGE_COUNTS = Table(
    "MergeCounts",
    make_fields("bigint", "inserted", "skipped", "refused"),
    comment="What became of the facts that the latest merge was offered",
)
ERROR_REPORTS = "error_reports"

DIMENSIONS = (COUNTRY, SALES_ORG, CUSTOMER, DATE, ORDER, PRODUCT_CATEGORY, PRODUCT)
WAREHOUSE = Model(
    "warehouse",
    (*DIMENSIONS, FACT_SALES),
    logs=(REFUSED_FACTS, LOAD_COUNTS, MERGE_COUNTS),
    reports=(ERROR_REPORTS,),
)
