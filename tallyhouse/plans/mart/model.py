"""Table schemas for the mart."""

from __future__ import annotations

from datetime import date

from tallyhouse.functions.measures import MONEY_TYPE, MARGIN_TYPE
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.sources.schema import Field, Model, Table, make_fields


def _required_fields(sql_type: str, *names: str) -> tuple[Field, ...]:
    return make_fields(sql_type, *names, required=True)


def _text_fields(**max_lengths: int) -> tuple[Field, ...]:
    return tuple(
        Field(name, "string", required=True, max_length=length)
        for name, length in max_lengths.items()
    )


def _money_fields(**comments: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, MONEY_TYPE, required=True, fits="decimal(15,2)", comment=comment)
        for name, comment in comments.items()
    )


DIM_DATE = Table(
    "DimDate",
    (
        *_required_fields("bigint", "date_key"),
        *_required_fields("date", "calendar_date"),
        *_required_fields("int", "year", "month", "day", "quarter"),
        *_text_fields(month_name=20),
        Field(
            "day_of_week",
            "int",
            required=True,
            comment="0 for Sunday to 6 for Saturday",
        ),
        *_text_fields(day_name=20),
        *_required_fields("boolean", "is_weekend"),
    ),
    key=("date_key",),
    comment="The days on which something was ordered",
)
DIM_COUNTRY = Table(
    "DimCountry",
    (
        *_required_fields("bigint", "country_key"),
        *_text_fields(country_code=10, country_name=100),
    ),
    key=("country_key",),
    unique=("country_code",),
    comment="Countries by their normalized code",
)
DIM_SALES_ORG = Table(
    "DimSalesOrg",
    (*_required_fields("bigint", "sales_org_key"), *_text_fields(sales_org_id=50)),
    key=("sales_org_key",),
    unique=("sales_org_id",),
    comment="The organisations that sell",
)
DIM_CUSTOMER = Table(
    "DimCustomer",
    (
        *_required_fields("bigint", "customer_key"),
        *_text_fields(customer_id=50, customer_name=254, city=100),
    ),
    key=("customer_key",),
    unique=("customer_id",),
    comment="Customers as last described",
)
DIM_PRODUCT = Table(
    "DimProduct",
    (
        *_required_fields("bigint", "product_key"),
        *_text_fields(
            product_id=50,
            product_name=254,
            product_category_id=50,
            product_category_name=100,
            division=50,
        ),
    ),
    key=("product_key",),
    unique=("product_id",),
    comment="Products as last described, each with one category",
)
DIMENSIONS = (DIM_DATE, DIM_COUNTRY, DIM_SALES_ORG, DIM_CUSTOMER, DIM_PRODUCT)

FACT_SALES = Table(
    "FactSales",
    (
        *_required_fields(
            "bigint",
            "sales_key",
            "date_key",
            "customer_key",
            "product_key",
            "sales_org_key",
        ),
        Field(
            "country_key",
            "bigint",
            required=True,
            comment="The country of the seller, not of the customer",
        ),
        *_required_fields("bigint", "order_number"),
        *make_fields(
            "bigint", "order_item", "sales_quantity", required=True, fits="int"
        ),
        *_text_fields(unit_of_measure=10),
        *_money_fields(
            revenue="Before discount, in the currency of the line",
            discount="An amount, in the currency of the line",
            revenue_usd="Before discount, converted at the source",
            discount_usd="An amount, converted at the source",
            costs_usd="0 where the source gives none",
        ),
        *_text_fields(currency=10),
        *_money_fields(
            net_revenue="revenue less discount",
            net_revenue_usd="revenue_usd less discount_usd",
            gross_profit="net_revenue_usd less costs_usd",
        ),
        Field(
            "gross_profit_margin",
            MARGIN_TYPE,
            comment="gross_profit in percent of a positive net_revenue_usd",
        ),
    ),
    key=("sales_key",),
    references={dimension.key[0]: dimension.name for dimension in DIMENSIONS},
    partition="coalesce(year(order_date) * 100 + month(order_date), 0)",
    internal=(Field("order_date", "date"), Field("category_key", "bigint")),
    sorted_by=("order_number", "order_item"),
    comment="One row per sale and country of its organisation, with the newest amounts of its order line",
)

REJECTED_FACTS = Table(
    "RejectedFacts",
    (
        *make_fields("bigint", "order_number", "order_item"),
        *make_fields(
            "bigint",
            "date_key",
            "customer_key",
            "product_key",
            "sales_org_key",
            "country_key",
        ),
        Field("reason", "string"),
        Field("net_revenue_usd", MONEY_TYPE),
    ),
    comment="Sales in the vault that cannot enter the fact table",
)
AMBIGUOUS_PRODUCTS = Table(
    "AmbiguousProducts",
    (
        *make_fields("string", "product_id", "product_category_id"),
        Field("categories", "bigint"),
    ),
    comment="Products linked to several categories, with the one that the dimension shows",
)
EXCEEDED_LIMITS = Table(
    "ExceededLimits",
    (
        *make_fields("string", "table_name", "kind", "columns"),
        Field("violations", "bigint"),
    ),
    comment="Columns with values beyond their declared length or range, which are stored whole all the same",
)

# Summary tables used to reconcile and sign off a refresh.
MONTHLY_SUMMARY = Table(
    "MonthlySummary",
    (
        Field("month", "int", comment="The partition of the fact table"),
        *make_fields(
            "bigint", "transactions", "margins", "lowest_order", "highest_order"
        ),
        Field("quantity", "decimal(38,0)"),
        *make_fields(MONEY_TOTAL_TYPE, "net_revenue_usd", "gross_profit"),
        Field("margin_sum", "decimal(22,2)"),
        Field(
            "exceeded",
            "array<struct<kind: string, columns: string, violations: bigint>>",
        ),
    ),
    key=("month",),
)
ROW_COUNTS = Table(
    "RowCounts", (Field("dimension", "string"), Field("record_count", "bigint"))
)
TOTALS = Table(
    "Totals",
    (
        *make_fields("bigint", "total_transactions", "total_quantity"),
        *make_fields(MONEY_TOTAL_TYPE, "total_net_revenue_usd", "total_gross_profit"),
        Field("avg_gross_profit_margin", MARGIN_TYPE),
    ),
)
YEARLY_SUMMARY = Table(
    "YearlySummary",
    (
        Field("year", "int"),
        Field("transactions", "bigint"),
        *make_fields(MONEY_TOTAL_TYPE, "net_revenue_usd", "gross_profit"),
    ),
)
SUMMARIES = (MONTHLY_SUMMARY, ROW_COUNTS, TOTALS, YEARLY_SUMMARY)

MART = Model(
    "mart",
    (*DIMENSIONS, FACT_SALES),
    logs=(REJECTED_FACTS, AMBIGUOUS_PRODUCTS, EXCEEDED_LIMITS, *SUMMARIES),
)


def get_month_partition(order_date: date) -> int:
    """Return the fact table partition (``yyyyMM``) for a date. Facts with a null date are stored in partition 0."""
    return order_date.year * 100 + order_date.month
