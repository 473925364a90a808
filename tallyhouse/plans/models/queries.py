"""Queries that train the models on the input order lines. The last full year, 2023, is held out for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.models.costs import impute_costs
from tallyhouse.plans.models.forecast import forecast_year
from tallyhouse.plans.models.segments import segment_customers
from tallyhouse.sources.inputs import read_input

FIRST_YEAR = 2016
LAST_YEAR = 2023


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, actual and prior-year baseline revenue per category and month of ``LAST_YEAR``."""
    return forecast_year(
        read_input(spark, data_dir, "order_lines"), FIRST_YEAR, LAST_YEAR
    )


def cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict costs for lines with missing costs and for the holdout lines used to measure accuracy."""
    return impute_costs(
        read_input(spark, data_dir, "order_lines"), date(LAST_YEAR, 1, 1)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by their RFM features as of the end of ``LAST_YEAR``."""
    return segment_customers(
        read_input(spark, data_dir, "order_lines"), date(LAST_YEAR + 1, 1, 1)
    )
