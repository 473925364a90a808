"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sales record fields in export order, mapped to their target types.
SALES_FIELDS = {
    "order_number": "bigint",
    "order_item": "int",
    "order_date": "date",
    "customer_id": "bigint",
    "cust_descr": "string",
    "city": "string",
    "sales_org": "string",
    "country": "string",
    "product_id": "string",
    "prod_descr": "string",
    "prod_cat": "string",
    "cat_descr": "string",
    "division": "string",
    "sales_quantity": "int",
    "unit_of_measure": "string",
    "revenue": "decimal(13,2)",
    "currency": "string",
    "discount": "decimal(13,2)",
    "revenue_usd": "decimal(13,2)",
    "discount_usd": "decimal(13,2)",
    "costs_usd": "decimal(13,2)",
}

_INGEST_COLUMNS_DDL = "row_num bigint, load_date date, "

SCHEMAS = {
    "order_lines": _INGEST_COLUMNS_DDL
    + ", ".join(f"{name} {sql_type}" for name, sql_type in SALES_FIELDS.items()),
    "export_records": _INGEST_COLUMNS_DDL
    + ", ".join(f"{name} string" for name in SALES_FIELDS),
    "export_lines": "file_name string, line_no bigint, line_text string",
    "stored_facts": (
        "line_key string, product_id string, customer_id bigint, order_number bigint, date_id int, "
        "sales_quantity int, unit_of_measure string, "
        "revenue_usd decimal(19,6), discount_usd decimal(19,6), costs_usd decimal(19,6)"
    ),
    "stored_customer_hub": "hub_customer_id bigint, load_date date, source_system string, customer_id bigint",
    "stored_customer_sat": "hub_customer_id bigint, load_date date, cust_descr string, city string",
    "patient_histories": "source_file string, patient_id bigint, anamnese1 string, anamnese2 string",
    "eye_exams": (
        "source_file string, patient_id bigint, diagnose string, "
        "tensio double, refraktion double, visus double, untersuchungsdatum string"
    ),
    "diagnosis_groups": "code_from string, code_to string, chapter bigint, title string",
    "diagnosis_chapters": "chapter bigint, title string",
    # Entire layers loaded by another site: the union of all their tables, with table_name as the discriminator.
    "stored_warehouse": (
        "row_id bigint, table_name string, country_code string, country_name string, sales_org_id string, "
        "sales_org_code string, customer_id bigint, cust_descr string, city string, date_id int, date date, "
        "year int, month int, day int, order_number bigint, currency string, revenue decimal(19,6), "
        "discount decimal(19,6), cat_descr string, prod_cat_id string, product_id string, prod_descr string, "
        "division_code string, line_key string, sales_quantity int, unit_of_measure string, "
        "revenue_usd decimal(19,6), discount_usd decimal(19,6), costs_usd decimal(19,6)"
    ),
    "stored_vault": (
        "row_id bigint, table_name string, hub_country_id bigint, load_date date, source_system string, "
        "country_code string, hub_customer_id bigint, customer_id string, hub_date_id bigint, date_id int, "
        "hub_fact_sales_id bigint, order_item int, order_number bigint, hub_product_id bigint, product_id string, "
        "hub_product_category_id bigint, product_cat_id string, hub_sales_org_id bigint, sales_org string, "
        "country_name string, cust_descr string, city string, year int, month int, day int, sales_quantity int, "
        "unit_of_measure string, revenue_usd decimal(19,6), discount_usd decimal(19,6), costs_usd decimal(19,6), "
        "revenue decimal(19,6), discount decimal(19,6), currency string, prod_descr string, division_code string, "
        "cat_descr string"
    ),
    "stored_mart": (
        "row_id bigint, table_name string, date_key bigint, calendar_date date, sales_key bigint, "
        "customer_key bigint, product_key bigint, sales_org_key bigint, country_key bigint, order_number bigint, "
        "order_item int, sales_quantity int, unit_of_measure string, revenue decimal(15,2), discount decimal(15,2), "
        "revenue_usd decimal(15,2), discount_usd decimal(15,2), costs_usd decimal(15,2), currency string, "
        "net_revenue decimal(15,2), net_revenue_usd decimal(15,2), gross_profit decimal(15,2), "
        "gross_profit_margin decimal(5,2), year int, month int, day int, quarter int, month_name string, "
        "day_of_week int, day_name string, is_weekend boolean, country_code string, country_name string, "
        "sales_org_id string, customer_id string, customer_name string, city string, product_id string, "
        "product_name string, product_category_id string, product_category_name string, division string"
    ),
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_with_input_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with an input table's declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return read_with_input_schema(spark, input_path(data_dir, name), name)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def read_layer_table(
    spark: SparkSession, data_dir: str, layer: str, table: str
) -> DataFrame:
    """Read one table's rows from an input that contains an entire layer."""
    return read_input(spark, data_dir, layer).filter(F.col("table_name") == table)
