"""Data Vault model with 7 hubs, 4 links and 7 satellites. All 18 table schemas derive from the declarations below."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from tallyhouse.functions.numbers import AMOUNT_TYPE
from tallyhouse.sources.schema import Field, Model, Table, make_fields

# Surrogate id of the ghost record, the single hub row that represents a missing business key.
UNKNOWN_ID = 0
LOAD_DAY = "unix_date(load_date)"


def _text_fields(*names: str, required: bool = False) -> tuple[Field, ...]:
    return make_fields("string", *names, required=required, max_length=254)


_LOAD_DATE_FIELD = Field("load_date", "date")
_LOAD_METADATA_FIELDS = (_LOAD_DATE_FIELD, *_text_fields("source_system"))


@dataclass(frozen=True, eq=False)
class Hub:
    """A business entity, defined by its business key, surrogate id and satellite attributes.

    ``derived`` attributes depend only on the key, so records cannot have conflicting values. Ids are assigned in
    lexicographic key order, so 10000 sorts before 2000; ``key_format`` is the format string for padded keys.
    A ``dated`` satellite is partitioned by load date; the others are too small to justify one file per day.
    """

    name: str
    id: str
    key_fields: tuple[Field, ...]
    attribute_fields: tuple[Field, ...] = ()
    derived: bool = False
    key_format: str | None = None
    dated: bool = False

    @property
    def key(self) -> list[str]:
        """The business key column names."""
        return [field.name for field in self.key_fields]

    @property
    def attributes(self) -> list[str]:
        """The satellite's attribute column names."""
        return [field.name for field in self.attribute_fields]

    @cached_property
    def table(self) -> Table:
        """The hub table, with one row per business key."""
        return Table(
            f"hub{self.name}",
            (Field(self.id, "bigint"), *_LOAD_METADATA_FIELDS, *self.key_fields),
            key=(self.id,),
        )

    @cached_property
    def satellite(self) -> Table:
        """The satellite table, with one row per hub id and load date."""
        return Table(
            f"sat{self.name}",
            (Field(self.id, "bigint"), _LOAD_DATE_FIELD, *self.attribute_fields),
            key=(self.id, "load_date"),
            references={self.id: self.table.name},
            partition=LOAD_DAY if self.dated else None,
        )


@dataclass(frozen=True, eq=False)
class Link:
    """A relationship between hubs whose business keys appear in the same record."""

    name: str
    hubs: tuple[Hub, ...]

    @property
    def ids(self) -> tuple[str, ...]:
        """The id columns of the linked hubs."""
        return tuple(hub.id for hub in self.hubs)

    @cached_property
    def table(self) -> Table:
        """The link table, with one row per combination of hub ids and the metadata of its first load."""
        return Table(
            f"link{self.name}",
            (*make_fields("bigint", *self.ids), *_LOAD_METADATA_FIELDS),
            key=self.ids,
            references={hub.id: hub.table.name for hub in self.hubs},
            sorted_by=tuple(hub.id for hub in self.hubs if hub.dated),
        )


COUNTRY = Hub(
    "country",
    "hub_country_id",
    _text_fields("country_code"),
    _text_fields("country_name"),
    derived=True,
)
CUSTOMER = Hub(
    "customer",
    "hub_customer_id",
    make_fields("bigint", "customer_id"),
    _text_fields("cust_descr", "city"),
)
DATE = Hub(
    "date",
    "hub_date_id",
    make_fields("int", "date_id"),
    make_fields("int", "year", "month", "day"),
    derived=True,
    key_format="%08d",
)
ORDER_LINE = Hub(
    "factsales",
    "hub_fact_sales_id",
    (Field("order_number", "bigint"), Field("order_item", "bigint", fits="int")),
    (
        Field("sales_quantity", "bigint", fits="int"),
        *_text_fields("unit_of_measure"),
        *make_fields(
            AMOUNT_TYPE,
            "revenue_usd",
            "discount_usd",
            "costs_usd",
            "revenue",
            "discount",
        ),
        *_text_fields("currency"),
    ),
    dated=True,
)
PRODUCT = Hub(
    "product",
    "hub_product_id",
    _text_fields("product_id"),
    _text_fields("prod_descr", "division"),
)
CATEGORY = Hub(
    "productcategory",
    "hub_product_category_id",
    _text_fields("prod_cat"),
    _text_fields("cat_descr", required=True),
)
SALES_ORG = Hub("salesorg", "hub_sales_org_id", _text_fields("sales_org"), derived=True)

CUSTOMER_COUNTRY = Link("customercountry", (CUSTOMER, COUNTRY))
PRODUCT_CATEGORY = Link("productproductcategory", (PRODUCT, CATEGORY))
SALES_ORG_COUNTRY = Link("salesorgcountry", (SALES_ORG, COUNTRY))
SALES = Link("factsales", (PRODUCT, CUSTOMER, DATE, ORDER_LINE, CATEGORY, SALES_ORG))

HUBS = (COUNTRY, CUSTOMER, DATE, ORDER_LINE, PRODUCT, CATEGORY, SALES_ORG)
# Hubs that grow with sales volume and become too large to broadcast.
INCREMENTAL_HUBS = (CUSTOMER, ORDER_LINE)
LINKS = (CUSTOMER_COUNTRY, PRODUCT_CATEGORY, SALES_ORG_COUNTRY, SALES)

# Tables in load order.
TABLES_BY_TIER = {
    "Hubs": tuple(hub.table for hub in HUBS),
    "Links": tuple(link.table for link in LINKS),
    "Sats": tuple(hub.satellite for hub in HUBS),
}

SATELLITE_VARIANTS = Table(
    "satellite_variants",
    (
        Field("satellite", "string"),
        _LOAD_DATE_FIELD,
        Field("hub_id", "bigint"),
        Field("attributes", "string"),
        Field("records", "bigint"),
    ),
    key=("satellite", "load_date", "hub_id", "attributes"),
    comment="Descriptions, as JSON, that lost to another one of the same key and load",
)
SKIPPED_RECORDS = Table(
    "skipped_records",
    (
        _LOAD_DATE_FIELD,
        Field("file_name", "string"),
        Field("row_num", "bigint"),
        Field("field_count", "int"),
        Field("line_text", "string"),
    ),
    comment="Lines of export files with too many fields",
)
UNKNOWN_CUSTOMERS = Table(
    "unknown_customers",
    (
        _LOAD_DATE_FIELD,
        Field("row_num", "bigint"),
        *CUSTOMER.key_fields,
        *CUSTOMER.attribute_fields,
    ),
    key=("load_date", "row_num"),
    comment="Records that describe a customer whom the hub did not have",
)
LOADED_FILES = Table(
    "loaded_files",
    (
        *make_fields("string", "digest", "file_name"),
        _LOAD_DATE_FIELD,
        *make_fields("bigint", "records", "stamp"),
    ),
    key=("digest",),
    comment="The export files whose records the vault holds, by the digest of these records",
)

VAULT = Model(
    "vault",
    tuple(table for tier in TABLES_BY_TIER.values() for table in tier),
    logs=(SATELLITE_VARIANTS, SKIPPED_RECORDS, UNKNOWN_CUSTOMERS, LOADED_FILES),
)
