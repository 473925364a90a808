"""Queries on the change history of delivered order lines and stored customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.versions import build_validity_periods
from tallyhouse.plans.history import changes
from tallyhouse.plans.history.line_store import CURRENT_LINES, LINE_STORE, upsert_batch
from tallyhouse.plans.vault.model import CUSTOMER
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.layer import Layer

# Deliveries in this range (start inclusive, end exclusive) are loaded last, as a backfill.
BACKFILL_DATE_RANGE = (date(2020, 1, 1), date(2022, 1, 1))


def current_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current lines table by upserting the early deliveries, the recent ones and then a backfill."""
    records = read_input(spark, data_dir, "order_lines")
    is_early = F.col("load_date") < F.lit(BACKFILL_DATE_RANGE[0])
    is_recent = F.col("load_date") >= F.lit(BACKFILL_DATE_RANGE[1])
    store = Layer.scratch(spark, LINE_STORE)
    for batch_filter in (is_early, is_recent, ~is_early & ~is_recent):
        upsert_batch(store, records.filter(batch_filter))
    return store[CURRENT_LINES.name]


def customer_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored customer versions to SCD Type 2 validity periods, merging consecutive unchanged versions."""
    satellite = read_input(spark, data_dir, "stored_customer_sat")
    return build_validity_periods(
        satellite, [CUSTOMER.id], "load_date", CUSTOMER.attributes
    )


def sales_as_of_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current line with the customer's name and city from the vault as of the order date."""
    tables = read_inputs(
        spark, data_dir, "order_lines", "stored_customer_hub", "stored_customer_sat"
    )
    return changes.join_customer_as_of_order_date(*tables)


def line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of each delivery's changes to previously delivered lines."""
    return changes.corrections(read_input(spark, data_dir, "order_lines"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and corrected lines changed each month's revenue across deliveries."""
    return changes.compute_restatements(read_input(spark, data_dir, "order_lines"))
