"""Queries that publish stored layers as SQL tables."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import constant_table
from tallyhouse.plans.publishing.other_site import MODELS, split_tables
from tallyhouse.plans.publishing.totals import compute_column_totals
from tallyhouse.session import map_concurrently
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Model
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.sql_tables import publish_tables

_TOTALS_SCHEMA = (
    "run int, layer string, table_name string, column_name string, position int, data_type string, "
    "row_count bigint, non_null bigint, value_sum decimal(38,6)"
)


def layer_sql_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    namespaces: Mapping[str, str] | None = None,
) -> DataFrame:
    """Take over another site's three layers in two runs, and total every column as a new session finds it by name.

    The first run stores the rows with an even id and publishes the names. The second appends the others to warehouse
    and vault and refreshes the mart in full; the names follow by themselves. ``root`` is where the layers are stored,
    and ``namespaces`` are their names by layer. By default both are new ones, which displace nothing.
    """
    root, suffix = root or new_scratch_path(spark, "site"), uuid4().hex[:8]

    def import_layer(model: Model) -> list[tuple]:
        layer = Layer(spark, root, model)
        namespace = (namespaces or {}).get(model.name, f"{model.name}_{suffix}")
        input_df = read_input(spark, data_dir, f"stored_{model.name}")
        is_first_batch = F.col("row_id") % 2 == 0

        def collect_totals() -> list[Row]:
            return compute_column_totals(
                spark.newSession(), namespace, list(layer)
            ).collect()

        layer.draft().replace(
            split_tables(input_df.filter(is_first_batch), model)
        ).publish()
        publish_tables(layer, namespace)
        first_totals = collect_totals()
        if model.name == "mart":
            layer.draft().replace(split_tables(input_df, model)).publish()
        else:
            layer.draft().append(
                split_tables(input_df.filter(~is_first_batch), model)
            ).publish()
        return [
            (run, model.name, *row)
            for run, totals in [(1, first_totals), (2, collect_totals())]
            for row in totals
        ]

    totals_by_layer = map_concurrently(spark, import_layer, MODELS)
    return constant_table(
        spark,
        [row for rows in totals_by_layer.values() for row in rows],
        _TOTALS_SCHEMA,
    )
