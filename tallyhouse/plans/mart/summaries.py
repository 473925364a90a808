"""Summary tables used to validate a mart.

Facts are aggregated by month in a single scan. Row counts, totals, the yearly summary and limit violations are all
derived from that small aggregate, so an incremental update never has to read the unchanged months.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.constraints import (
    format_violation,
    enforce_keys,
    summarize_limit_violations,
)
from tallyhouse.operators.frames import constant_table, sum_by_name, union_all
from tallyhouse.plans.mart import model, reports
from tallyhouse.plans.mart.model import FACT_SALES, MONTHLY_SUMMARY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layer import LayerTransaction

log = logging.getLogger(__name__)


def summarize_months(
    txn: LayerTransaction, months: Collection[int] | None = None
) -> LayerTransaction:
    """Recompute the monthly summary from the staged facts for ``months``, or for all months by default."""
    month = F.expr(FACT_SALES.partition).alias("month")
    summary_df = (
        txn.read(FACT_SALES.name, months, internal=True)
        .groupBy(month)
        .agg(
            *reports.subtotal_aggregates(),
            F.min("order_number").alias("lowest_order"),
            F.max("order_number").alias("highest_order"),
            summarize_limit_violations(FACT_SALES).alias("exceeded"),
        )
    )
    if months is not None:
        summary_df = union_all(
            [
                summary_df,
                txn[MONTHLY_SUMMARY.name].filter(~F.col("month").isin(list(months))),
            ]
        )
    return txn.replace({MONTHLY_SUMMARY.name: summary_df.coalesce(1)})


def validate_and_summarize(
    txn: LayerTransaction,
    months: Collection[int] | None = None,
    new_facts_df: DataFrame | None = None,
) -> list[Row]:
    """Enforce the staged mart's key constraints, add its summary tables and return any limit violations.

    For an incremental update, ``months`` lists the rewritten partitions, and key checks on the fact table cover
    only ``new_facts_df``.
    """
    tables_to_check = (
        dict(txn)
        if new_facts_df is None
        else {**_get_dimension_tables(txn), FACT_SALES.name: new_facts_df}
    )
    dimension_violations, fact_violations = run_concurrently(
        txn.spark,
        lambda: enforce_keys(
            model.MART, tables_to_check, limits=_get_dimension_tables(txn)
        ),
        lambda: _build_summary_tables(summarize_months(txn, months)),
    )
    violations = dimension_violations + fact_violations
    for violation in violations:
        log.warning(format_violation(violation))
    txn.replace(
        {
            model.EXCEEDED_LIMITS.name: constant_table(
                txn.spark, violations, model.EXCEEDED_LIMITS.ddl
            )
        }
    )
    return violations


def _get_dimension_tables(txn: LayerTransaction) -> dict[str, DataFrame]:
    return {table.name: txn[table.name] for table in model.DIMENSIONS}


def _build_summary_tables(txn: LayerTransaction) -> list[Row]:
    """Stage the tables derived from the monthly summary and return the fact table's limit violations."""
    # There is only one row per month, so coalesce to a single partition and aggregate without a shuffle.
    monthly_df = txn[MONTHLY_SUMMARY.name].coalesce(1)
    count_dfs = [
        df.select(F.lit(name), F.lit(1))
        for name, df in _get_dimension_tables(txn).items()
    ]
    count_dfs.append(monthly_df.select(F.lit(FACT_SALES.name), "transactions"))
    yearly_df = monthly_df.groupBy(
        F.expr("CAST(nullif(month, 0) DIV 100 AS INT) AS year")
    ).agg(
        F.sum("transactions").alias("transactions"),
        *(
            money_sum(column).alias(column)
            for column in ("net_revenue_usd", "gross_profit")
        ),
    )
    row_counts_df = sum_by_name(
        union_all(df.toDF("name", "amount") for df in count_dfs), txn
    )
    tables = {
        model.ROW_COUNTS.name: row_counts_df.toDF(*model.ROW_COUNTS.columns),
        model.TOTALS.name: reports.compute_grand_totals(monthly_df),
        model.YEARLY_SUMMARY.name: yearly_df.sortWithinPartitions("year"),
    }
    monthly_violations_df = monthly_df.select(
        F.lit(FACT_SALES.name).alias("table_name"), F.inline("exceeded")
    )
    violations_df = monthly_violations_df.groupBy("table_name", "kind", "columns").agg(
        F.sum("violations").alias("violations")
    )
    return sorted(
        run_concurrently(txn.spark, violations_df.collect, lambda: txn.replace(tables))[
            0
        ]
    )
