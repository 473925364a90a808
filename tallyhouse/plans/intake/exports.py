"""Read sales export files: semicolon-delimited, with decimal commas, ``d.m.yy`` dates and a header row."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_short_year_date
from tallyhouse.functions.numbers import to_amount, to_integer
from tallyhouse.functions.text import marker_to_null
from tallyhouse.sources.delimited import (
    Layout,
    read_by_header,
    read_records,
    split_fields,
)
from tallyhouse.sources.inputs import SALES_FIELDS, read_input
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Field, Model, Table, make_fields
from tallyhouse.sources.scratch import new_scratch_path, scratch_scope
from tallyhouse.sources.text_files import write_lines

# The standard header of an export file.
HEADER = (
    "OrderNumber;OrderItem;Date;Customer;CustDescr;City;SalesOrg;Country;Product;ProdDescr;ProdCat;CatDescr;"
    "Division;SalesQuantity;UnitOfMeasure;Revenue;Currency;Discount;RevenueUSD;DiscountUSD;CostsUSD"
)
HEADER_NAMES = dict(zip(SALES_FIELDS, HEADER.split(";"), strict=True))

SALES_LAYOUT = Layout(tuple(SALES_FIELDS), headings=tuple(HEADER_NAMES.values()))
SALES_LAYOUT_BY_NAME = replace(SALES_LAYOUT, by_name=True)
FIELD_COUNT = len(SALES_FIELDS)
INTEGER_FIELDS = ("order_number", "order_item", "customer_id", "sales_quantity")
AMOUNT_FIELDS = ("revenue", "discount", "revenue_usd", "discount_usd", "costs_usd")

# Sort keys for records: first by delivery, then by row number within the delivery.
FILE_ORDER = ("file_name", "row_num")
DELIVERY_ORDER = ("load_date", "row_num")

MALFORMED_RECORDS = Table(
    "malformed_records",
    (
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("field_count", "int"),
        *make_fields("string", "kind", "first_missing", "line_text"),
    ),
    key=("file_name", "line_no"),
)
RECORDS = Table(
    "records",
    (
        Field("file_name", "string"),
        Field("row_num", "bigint"),
        *make_fields("string", "header_status", *SALES_FIELDS),
    ),
    key=FILE_ORDER,
)
UNUSUAL_HEADERS = Table(
    "unusual_headers",
    (
        *make_fields("string", "file_name", "header_status"),
        *make_fields("array<string>", "missing", "unknown", "moved"),
    ),
    key=("file_name",),
)
INTAKE = Model("intake", (RECORDS, UNUSUAL_HEADERS, MALFORMED_RECORDS))


def parse_field(field: str) -> Column:
    """Parse a string field to its target type, returning null for unparseable values and missing-value markers."""
    if field in INTEGER_FIELDS:
        return to_integer(field)
    if field in AMOUNT_FIELDS:
        return to_amount(field)
    return to_short_year_date(field) if field == "order_date" else marker_to_null(field)


def with_types(records: DataFrame) -> DataFrame:
    """Parse every field to its target type. A parse failure never drops the record or affects other fields."""
    return records.withColumns({field: parse_field(field) for field in SALES_FIELDS})


def has_extra_fields() -> Column:
    """Check whether a record has more fields than the layout, in which case its values may be misaligned."""
    return F.col("field_count") > FIELD_COUNT


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all export records as strings, with their file name and row number."""
    return read_records(spark, path, SALES_LAYOUT)


def read_typed_records(
    spark: SparkSession, path: str, layout: Layout = SALES_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Return the typed records, with short ones null-padded, and separately the lines rejected for extra fields."""
    return split_by_field_count(read_records(spark, path, layout, with_types))


def split_by_field_count(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into records that fit the layout and the raw text of those with extra fields."""
    return (
        records.filter(~has_extra_fields()).select(*FILE_ORDER, *SALES_FIELDS),
        records.filter(has_extra_fields()).select(
            *FILE_ORDER, "field_count", "line_text"
        ),
    )


def load_by_header(intake: Layer, path: str) -> None:
    """Load export files with schema drift, storing their records and a report of non-standard headers.

    Columns are mapped by name using each file's own header. Both tables are overwritten in one atomic commit.
    """
    with scratch_scope(intake.spark):
        records, headers = read_by_header(intake.spark, path, SALES_LAYOUT_BY_NAME)
        unusual_headers = headers.filter("header_status != 'usual'")
        intake.draft().replace(
            {RECORDS.name: records, UNUSUAL_HEADERS.name: unusual_headers}
        ).publish()


def malformed_records(lines: DataFrame) -> DataFrame:
    """Return the archived lines with too few or too many fields, excluding headers and empty lines."""
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    malformed = (
        lines.filter(F.col("line_text") != "")
        .withColumn("field_count", F.size(split_fields(F.col("line_text"))))
        .filter(F.col("field_count") != FIELD_COUNT)
    )
    return malformed.join(headers, ["file_name", "line_no"], "left_anti").select(
        "file_name",
        "line_no",
        "field_count",
        F.when(has_extra_fields(), "long").otherwise("short").alias("kind"),
        F.get(F.lit(list(SALES_FIELDS)), "field_count").alias("first_missing"),
        "line_text",
    )


def unpack_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the export files archived in the ``export_lines`` table and return their directory."""
    path = new_scratch_path(spark, "exports")
    write_lines(read_input(spark, data_dir, "export_lines"), path)
    return path
