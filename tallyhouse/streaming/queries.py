"""Queries that run each streaming pipeline to completion on a replay of its input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import lookup
from tallyhouse.plans.vault.model import CUSTOMER
from tallyhouse.sources.layer import Layer
from tallyhouse.streaming import customers, revenue, validation, warehouse
from tallyhouse.streaming.feed import StreamingPipeline, replay, start_pipeline


def _run_pipeline(
    spark: SparkSession, data_dir: str, pipeline: StreamingPipeline
) -> Layer:
    layer = Layer.scratch(spark, pipeline.model)
    start_pipeline(
        replay(spark, data_dir, pipeline.input_table), layer, pipeline.job
    ).awaitTermination()
    return layer


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the records as a stream, log the flagged ones, and return the counts per delivery and rule."""
    layer = _run_pipeline(spark, data_dir, validation.FEED)
    return layer[validation.RULE_COUNTS.name]


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into the warehouse and return the facts joined to their order's sales organisation."""
    layer = _run_pipeline(spark, data_dir, warehouse.FEED)
    fact_columns = (
        "line_key",
        "row_num",
        "product_id",
        "customer_id",
        "date_id",
        "sales_quantity",
        "revenue_usd",
    )
    facts = layer[warehouse.FACT_SALES.name].select("order_number", *fact_columns)
    orders = layer[warehouse.ORDER.name].select("order_number", "sales_org_id")
    return lookup(facts, orders, ["order_number"]).drop("order_number")


def stream_vault_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer hub and satellite from a stream and return every version with its business key."""
    layer = _run_pipeline(spark, data_dir, customers.PIPELINE)
    hub_keys = layer[customers.HUB.name].select(CUSTOMER.id, *CUSTOMER.key)
    versions = layer[customers.SATELLITE.name].join(hub_keys, CUSTOMER.id)
    return versions.select(
        *CUSTOMER.key, "load_date", CUSTOMER.id, *CUSTOMER.attributes
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order lines as a stream and return monthly revenue and profit per sales organisation."""
    layer = _run_pipeline(spark, data_dir, revenue.FEED)
    return layer[revenue.MONTHLY_REVENUE.name]
