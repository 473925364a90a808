"""Deduplicate order line records.

A line can be delivered many times, either unchanged or corrected. Within a delivery the first record is kept, and a
later delivery supersedes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import gross_profit, net_revenue_usd
from tallyhouse.functions.text import all_not_null
from tallyhouse.operators.skew import repartition_unless_skewed
from tallyhouse.operators.winners import first_per_key, latest_first

LINE_KEY = ("order_number", "order_item")


def latest_first_order() -> list[Column]:
    """Return the sort order for deduplication: latest load date first, then lowest row number."""
    return [latest_first("load_date"), F.col("row_num")]


def has_line_key() -> Column:
    """Check that all order line key columns are non-null."""
    return all_not_null(*LINE_KEY)


def with_reporting_columns(records: DataFrame) -> DataFrame:
    """Add the derived columns used in reports: ``year``, ``month``, ``net_revenue_usd`` and ``gross_profit``."""
    return records.withColumns(
        {
            "year": F.year("order_date"),
            "month": F.month("order_date"),
            "net_revenue_usd": net_revenue_usd(),
            "gross_profit": gross_profit(),
        }
    )


def current_lines(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each order line, with the requested source or reporting columns."""
    return first_per_key(
        with_reporting_columns(records.filter(has_line_key())),
        LINE_KEY,
        latest_first_order(),
        columns,
    )


def get_line_versions(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order line and delivery, with the requested source or reporting columns."""
    keyed_records = with_reporting_columns(
        repartition_unless_skewed(records.filter(has_line_key()), LINE_KEY)
    )
    return first_per_key(keyed_records, [*LINE_KEY, "load_date"], ["row_num"], columns)
