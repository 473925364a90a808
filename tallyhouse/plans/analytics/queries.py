"""Analytics queries over the ``order_lines`` input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.analytics import baskets, customers, revenue
from tallyhouse.sources.inputs import read_input


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, profit and customer counts by year, organisation and category, with all subtotals."""
    return revenue.build_sales_cube(read_input(spark, data_dir, "order_lines"))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with year-to-date totals and year-over-year growth."""
    return revenue.compute_monthly_growth(read_input(spark, data_dir, "order_lines"))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin quantiles per category, showing the spread that the mean margin hides."""
    return revenue.estimate_margin_quantiles(read_input(spark, data_dir, "order_lines"))


def top_customers_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers per organisation and year, with their revenue share."""
    return customers.top_customers_per_organisation(
        read_input(spark, data_dir, "order_lines")
    )


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by net revenue and classify them as A, B or C."""
    return customers.abc_classes(read_input(spark, data_dir, "order_lines"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention and revenue for each annual cohort of new customers."""
    return customers.cohort_retention(read_input(spark, data_dir, "order_lines"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each organisation's active customers per month and over the trailing twelve months."""
    return customers.active_customers(read_input(spark, data_dir, "order_lines"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that belong to the same company, across changes of name and city."""
    return customers.identity_clusters(read_input(spark, data_dir, "order_lines"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two or more products that appear in at least 0.2% of orders and in at least three orders."""
    return baskets.frequent_sets(read_input(spark, data_dir, "order_lines"))
