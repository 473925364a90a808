"""Queries that load the warehouse, build its individual tables and report rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import constant_table
from tallyhouse.plans.intake.exports import (
    DELIVERY_ORDER,
    FILE_ORDER,
    read_text_records,
    unpack_exports,
)
from tallyhouse.plans.warehouse import load, model, tables
from tallyhouse.plans.warehouse.error_report import write_error_report
from tallyhouse.plans.warehouse.validation import clean, error_log, validate
from tallyhouse.sources.database import compact_name, embedded_database
from tallyhouse.sources.inputs import (
    SALES_FIELDS,
    read_input,
    read_inputs,
    read_layer_table,
)
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.scratch import materialize, new_scratch_path


def _read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_input(spark, data_dir, "export_records"))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into a new warehouse and return the facts joined with their dimensions."""
    warehouse = Layer.scratch(spark, model.WAREHOUSE)
    load.load_exports(warehouse, unpack_exports(spark, data_dir))
    fact_columns = (
        "line_key",
        "product_id",
        "customer_id",
        "date_id",
        "sales_quantity",
        "revenue_usd",
    )
    dimension_columns = (
        "country_code",
        "city",
        "sales_org_id",
        "currency",
        "prod_cat_id",
        "cat_descr",
    )
    return tables.join_facts_with_dimensions(warehouse).select(
        *fact_columns, *dimension_columns
    )


def warehouse_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the error report for the input records and return the error messages for each flagged record."""
    errors = materialize(
        error_log(
            validate(read_input(spark, data_dir, "export_records")), DELIVERY_ORDER
        )
    )
    write_error_report(
        errors, "load_date", ["row_num"], new_scratch_path(spark, "error-report")
    )
    return errors.select("row_num", "errors")


def validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all input records trimmed, corrected and cast, with their line key and validation flag."""
    validated = validate(read_input(spark, data_dir, "export_records"))
    return validated.select("row_num", "line_key", *SALES_FIELDS, "flagged")


def export_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export files' error messages by file name and row number, including records with too few fields."""
    records = read_text_records(spark, unpack_exports(spark, data_dir))
    return error_log(validate(records), FILE_ORDER).drop("fields")


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the input records into a copy of the stored facts and return it with the inserted rows flagged."""
    warehouse = Layer.scratch(
        spark, model.WAREHOUSE, FactSales=read_input(spark, data_dir, "stored_facts")
    )
    pre_merge_snapshot = warehouse.snapshot()
    load.merge_facts(warehouse, read_input(spark, data_dir, "export_records"))
    return warehouse.with_inserted_flag(pre_merge_snapshot, "FactSales")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that violate fact table constraints and return all rejected records with their reasons."""
    records, stored_facts = read_inputs(
        spark, data_dir, "export_records", "stored_facts"
    )
    return load.quarantine_and_list_rejects(
        Layer.scratch(spark, model.WAREHOUSE), records, stored_facts
    )


def warehouse_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-table row counts and flagged record count that loading the input records would produce."""
    return load.summarize_load(read_input(spark, data_dir, "export_records"))


def wh_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from the distinct corrected country codes."""
    return tables.countries(_read_cleaned_records(spark, data_dir))


def wh_sales_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales organisation dimension."""
    return tables.sales_orgs(_read_cleaned_records(spark, data_dir))


def wh_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: each valid order date with its date key and date parts."""
    return tables.dates(_read_cleaned_records(spark, data_dir))


def wh_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, taking country, name and city from each customer's first record."""
    return tables.build_from_first_records(
        _read_cleaned_records(spark, data_dir), model.CUSTOMER, DELIVERY_ORDER
    )


def wh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order dimension. Revenue and discount come from each order's first record and are not summed."""
    return tables.build_from_first_records(
        _read_cleaned_records(spark, data_dir), model.ORDER, DELIVERY_ORDER
    )


def wh_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product category dimension, taking the description from each category's first record."""
    return tables.build_from_first_records(
        _read_cleaned_records(spark, data_dir), model.PRODUCT_CATEGORY, DELIVERY_ORDER
    )


def wh_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's first record and join the category description."""
    products = tables.build_from_first_records(
        _read_cleaned_records(spark, data_dir), model.PRODUCT, DELIVERY_ORDER
    )
    categories = materialize(wh_product_category(spark, data_dir))
    return tables.join_products_with_category(
        {"Product": products, "ProductCategory": categories}
    )


def wh_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the input records alone, keeping the first valid record per line key."""
    return tables.build_facts(_read_cleaned_records(spark, data_dir), DELIVERY_ORDER)
