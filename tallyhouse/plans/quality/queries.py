"""Data quality queries for delivered records, stored tables and entire layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    find_duplicate_keys,
    find_orphan_keys,
    with_child_counts,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.intake.exports import unpack_exports
from tallyhouse.plans.intake.lines import LINE_KEY, has_line_key
from tallyhouse.plans.quality import deliveries, layers, reconciliation
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.scratch import new_scratch_path

# Maps each child table to its (foreign key column, parent table).
_FOREIGN_KEYS = {
    "order_lines": ("customer_id", "stored_customer_hub"),
    "stored_facts": ("customer_id", "stored_customer_hub"),
    "stored_customer_sat": ("hub_customer_id", "stored_customer_hub"),
    "diagnosis_groups": ("chapter", "diagnosis_chapters"),
}


def _load_scratch_layers(spark: SparkSession, data_dir: str) -> dict[str, Layer]:
    return layers.load_layers(
        spark,
        unpack_exports(spark, data_dir),
        new_scratch_path(spark, "layers"),
        date.today(),
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate order line keys, which would violate the primary key if loaded as is."""
    return find_duplicate_keys(
        read_input(spark, data_dir, "order_lines").filter(has_line_key()),
        LINE_KEY,
        "records",
    )


def check_satellite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose conflicting or duplicate rows in one delivery would violate a satellite's primary key."""
    return deliveries.find_satellite_key_conflicts(
        read_input(spark, data_dir, "order_lines")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values missing from their parent table, with the number of child rows for each."""
    orphans_by_table = {
        child: find_orphan_keys(
            read_input(spark, data_dir, child),
            column,
            read_input(spark, data_dir, parent),
            column,
        )
        for child, (column, parent) in _FOREIGN_KEYS.items()
    }
    return union_all(
        df.select(F.lit(child).alias("child_table"), "*")
        for child, df in orphans_by_table.items()
    )


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field values that violate the mart's type, length or not-null constraints."""
    return deliveries.find_domain_violations(
        read_input(spark, data_dir, "export_records")
    )


def customer_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reference each stored customer and flag the deletable customers. Nothing is deleted."""
    return with_child_counts(
        read_input(spark, data_dir, "stored_customer_hub").select(
            "hub_customer_id", "customer_id"
        ),
        satellite_rows=read_input(spark, data_dir, "stored_customer_sat").select(
            "hub_customer_id"
        ),
        fact_rows=read_input(spark, data_dir, "stored_facts").select("customer_id"),
        incoming_rows=read_input(spark, data_dir, "order_lines").select("customer_id"),
    )


def delivery_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, repeated, corrected, keyless, late and future-dated records in each delivery."""
    return deliveries.build_quality_scorecard(
        read_input(spark, data_dir, "order_lines")
    )


def exchange_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the source appears to have converted to USD at the wrong exchange rate."""
    return deliveries.find_exchange_rate_outliers(
        read_input(spark, data_dir, "order_lines")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and net revenue per year for the source, warehouse, vault and mart."""
    return reconciliation.compute_yearly_totals_by_layer(
        read_input(spark, data_dir, "order_lines")
    )


def country_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue the mart overcounts or drops because a sales organisation has multiple countries or none."""
    return reconciliation.compute_country_fanout(
        read_input(spark, data_dir, "order_lines")
    )


def layer_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into all three layers and count the violations of every declared constraint."""
    return layers.audit_layers(_load_scratch_layers(spark, data_dir).values())


def layer_reset(spark: SparkSession, data_dir: str, layer: str = "mart") -> DataFrame:
    """Load all three layers, reset one, and return every table's row count before and after the reset."""
    loaded_layers = _load_scratch_layers(spark, data_dir)
    before_df = layers.list_table_row_counts(loaded_layers.values(), "rows_before")
    loaded_layers[layer].reset()
    after_df = layers.list_table_row_counts(loaded_layers.values(), "rows_after")
    return before_df.join(after_df, ["layer", "table_name"]).withColumn(
        "was_reset", F.col("layer") == layer
    )
