"""Order line corrections, monthly revenue restatements and point-in-time customer lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from tallyhouse.operators.joins import as_of_lookup, lookup
from tallyhouse.operators.versions import with_previous
from tallyhouse.plans.intake.lines import LINE_KEY, current_lines, get_line_versions
from tallyhouse.plans.vault.customers import get_customer_hub_ids
from tallyhouse.plans.vault.model import CUSTOMER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import SALES_FIELDS
from tallyhouse.sources.scratch import materialize


def corrections(records: DataFrame) -> DataFrame:
    """Return each line version that differs from the previous one, with its changed fields and revenue delta."""
    fields = [field for field in SALES_FIELDS if field not in LINE_KEY]
    versions = get_line_versions(records, *fields, "net_revenue_usd")
    change_conditions = {field: f"NOT {field} <=> previous.{field}" for field in fields}
    changed_fields_sql = ", ".join(
        f"IF({condition}, '{field}', NULL)"
        for field, condition in change_conditions.items()
    )
    return (
        with_previous(
            versions, LINE_KEY, "load_date", ["load_date", *fields, "net_revenue_usd"]
        )
        .filter(f"previous IS NOT NULL AND ({' OR '.join(change_conditions.values())})")
        .selectExpr(
            *LINE_KEY,
            "load_date",
            "previous.load_date AS previous_load_date",
            f"array_compact(array({changed_fields_sql})) AS changed_fields",
            "CAST(net_revenue_usd - previous.net_revenue_usd AS decimal(15,2)) AS net_change_usd",
        )
    )


def compute_restatements(records: DataFrame) -> DataFrame:
    """Compute each month's line count and revenue as of every delivery that changed them.

    To avoid recomputing months per delivery, each version emits a delta for itself and a reversal for the previous
    version, in that version's own order month. The totals are running sums of these deltas.
    """
    tracked_columns = ["order_date", "net_revenue_usd"]
    deltas = with_previous(
        get_line_versions(records, *tracked_columns),
        LINE_KEY,
        "load_date",
        tracked_columns,
    ).selectExpr(
        "load_date",
        """stack(2, order_date,           1,  net_revenue_usd,
                    previous.order_date, -1, -previous.net_revenue_usd) AS (order_date, lines, net)""",
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("load_date")
    return (
        deltas.dropna(subset="order_date")
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "load_date")
        .agg(
            F.sum("lines").alias("line_change"),
            money_sum("net").alias("net_change_usd"),
        )
        .filter("line_change != 0 OR net_change_usd != 0")
        .select(
            "order_month",
            "load_date",
            F.sum("line_change").over(cumulative_window).alias("line_count"),
            "line_change",
            F.sum("net_change_usd")
            .over(cumulative_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("net_revenue_usd"),
            "net_change_usd",
        )
    )


def join_customer_as_of_order_date(
    records: DataFrame, hub: DataFrame, satellite: DataFrame
) -> DataFrame:
    """Join each current line to the vault's customer version as of the order date."""
    projected_lines = current_lines(records, "order_date", *CUSTOMER.key)
    lines, hub_ids = run_concurrently(
        records.sparkSession,
        lambda: materialize(projected_lines),
        lambda: materialize(get_customer_hub_ids(hub)),
    )
    versions = satellite.join(hub_ids, CUSTOMER.id).select(
        *CUSTOMER.key, F.col("load_date").alias("version_date"), *CUSTOMER.attributes
    )
    with_attributes = as_of_lookup(
        lines, versions, CUSTOMER.key, "order_date", "version_date"
    )
    with_hub_ids = lookup(
        with_attributes, hub_ids, CUSTOMER.key, skew_from=lines, salt_by=LINE_KEY
    )
    return with_hub_ids.select(
        *LINE_KEY, "order_date", CUSTOMER.id, "version_date", *CUSTOMER.attributes
    )
