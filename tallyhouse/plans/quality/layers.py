"""Load and audit jobs that span all three stored layers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import audit
from tallyhouse.operators.frames import row_counts, union_all
from tallyhouse.plans.mart.model import MART
from tallyhouse.plans.mart.refresh import run_pipeline
from tallyhouse.plans.vault.model import VAULT
from tallyhouse.plans.warehouse.load import load_exports
from tallyhouse.plans.warehouse.model import WAREHOUSE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layer import Layer, Snapshot

MODELS = {model.name: model for model in (WAREHOUSE, VAULT, MART)}


def open_layers(spark: SparkSession, root: str) -> dict[str, Layer]:
    """Return the warehouse, vault and mart layers under ``root``, keyed by name."""
    return {name: Layer(spark, root, model) for name, model in MODELS.items()}


def load_layers(
    spark: SparkSession, input_path: str, root: str, load_date: date
) -> dict[str, Layer]:
    """Load export files into all three layers. The warehouse loads concurrently with the other two."""
    run_concurrently(
        spark,
        lambda: load_exports(Layer(spark, root, WAREHOUSE), input_path),
        lambda: run_pipeline(spark, input_path, root, load_date),
    )
    return open_layers(spark, root)


def audit_layers(layers: Iterable[Snapshot]) -> DataFrame:
    """Return the violation count of every constraint declared in the given layers."""
    return union_all(
        _with_layer_name(layer, audit(layer.model, layer)) for layer in layers
    )


def list_table_row_counts(
    layers: Iterable[Snapshot], count_column: str = "row_count"
) -> DataFrame:
    """Return the row count of every table in the given layers."""
    return union_all(
        _with_layer_name(layer, row_counts(layer, "table_name", count_column))
        for layer in layers
    )


def _with_layer_name(layer: Snapshot, df: DataFrame) -> DataFrame:
    return df.select(F.lit(layer.model.name).alias("layer"), "*")
