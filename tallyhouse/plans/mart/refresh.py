"""Full refresh of the mart from the vault, and the end-to-end pipeline from export files to a report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.plans.intake.exports import SALES_LAYOUT
from tallyhouse.plans.mart import reports
from tallyhouse.plans.mart.dimensions import Tables, build_dimension_tables
from tallyhouse.plans.mart.facts import build_fact_tables
from tallyhouse.plans.mart.model import MART
from tallyhouse.plans.mart.summaries import validate_and_summarize
from tallyhouse.plans.vault.inbox import load_new_exports
from tallyhouse.plans.vault.model import VAULT
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import Layout
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.scratch import scratch_scope


def refresh_mart(mart: Layer, vault: Tables, **commit_metadata) -> list[Row]:
    """Fully rebuild the mart, and return the audit findings for exceeded column limits.

    Readers see the previous version until the new one passes key validation. All tables are then committed
    atomically, since old facts would be inconsistent with new dimensions.
    """
    transaction = mart.draft()
    with scratch_scope(mart.spark):
        _, fact_tables = run_concurrently(
            mart.spark,
            lambda: transaction.replace(build_dimension_tables(vault)),
            lambda: build_fact_tables(vault),
        )
        transaction.replace(fact_tables)
    findings = validate_and_summarize(transaction)
    transaction.publish(
        **{"vault_version": None, "highest_sales_key": None, **commit_metadata}
    )
    return findings


def refresh_from_layer(mart: Layer, vault: Layer) -> list[Row]:
    """Refresh the mart from a stored vault, and record the vault version it was built from."""
    return refresh_mart(mart, vault, vault_version=vault.version)


def run_pipeline(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    load_date: date,
    layout: Layout = SALES_LAYOUT,
) -> DataFrame:
    """Load export files into the vault, refresh the mart, and report its sales by year and country.

    Each layer commits its source metadata together with its data, so a rerun skips completed layers.
    Each file is loaded exactly once, even if it or other files change later, and newly added files are picked up.
    """
    vault = Layer(spark, output_path, VAULT)
    mart = Layer(spark, output_path, MART)
    load_new_exports(vault, input_path, load_date, layout=layout)
    if mart.marks.get("vault_version") != vault.version:
        refresh_from_layer(mart, vault)
    return reports.by_year(
        reports.star_join(mart, "DimDate", "DimCountry"), "country_code"
    )
