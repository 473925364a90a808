"""Queries that load, append to and export the vault, or build its individual tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import constant_table, union_all
from tallyhouse.operators.versions import with_change_flag
from tallyhouse.plans.intake.exports import unpack_exports
from tallyhouse.plans.vault import builders, customers, model
from tallyhouse.sources.database import embedded_database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Deliveries before this date form the initial load; the rest are appended incrementally.
INITIAL_LOAD_END = date(2020, 1, 1)


def _read_keyed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return builders.with_business_keys(read_input(spark, data_dir, "order_lines"))


def vault_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the six master-data hubs, with business keys as strings and dense ids in key order."""
    hub_dfs = builders.build_hubs(
        _read_keyed_order_lines(spark, data_dir),
        [hub for hub in model.HUBS if hub is not model.ORDER_LINE],
    )
    return union_all(
        hub_df.select(F.lit(hub.name), hub.id, builders.format_business_key(hub)).toDF(
            "hub", "hub_id", "business_key"
        )
        for hub, hub_df in hub_dfs.items()
    )


def vault_hub_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line hub, with dense ids in lexicographic key order. It has about as many rows as the source."""
    return builders.build_new_hub_rows(
        model.ORDER_LINE, _read_keyed_order_lines(spark, data_dir)
    ).drop("load_date")


def vault_pair_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three master-data links, with one row per link and distinct pair of hub ids."""
    keyed_df = _read_keyed_order_lines(spark, data_dir)
    links = [link for link in model.LINKS if len(link.hubs) == 2]
    hub_dfs = builders.build_hubs(
        keyed_df, list({hub for link in links for hub in link.hubs})
    )
    return union_all(
        builders.resolve_distinct(keyed_df, {hub: hub_dfs[hub] for hub in link.hubs})
        .select(F.lit(link.table.name), *link.ids)
        .toDF("link", "left_id", "right_id")
        for link in links
    )


def vault_link_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales link: distinct combinations of product, customer, date, order line, category and sales org."""
    keyed_df = _read_keyed_order_lines(spark, data_dir)
    return builders.resolve_distinct(
        keyed_df, builders.build_hubs(keyed_df, model.SALES.hubs)
    ).select(*model.SALES.ids)


def vault_descriptive_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct attribute values per delivery for each customer, product, category and country."""
    keyed_df = _read_keyed_order_lines(spark, data_dir)
    hub_dfs = builders.build_hubs(
        keyed_df, [model.CUSTOMER, model.PRODUCT, model.CATEGORY, model.COUNTRY]
    )
    return union_all(
        builders.resolve_distinct(keyed_df, {hub: hub_df}, "load_date", *hub.attributes)
        .select(
            F.lit(hub.satellite.name).alias("satellite"),
            "load_date",
            hub.id,
            *hub.attributes,
        )
        .withColumnsRenamed(
            dict(zip([hub.id, *hub.attributes], ["hub_id", "description", "detail"]))
        )
        for hub, hub_df in hub_dfs.items()
    )


def vault_sat_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date satellite, with year, month and day for each order date and load date."""
    return _build_derived_satellite(
        _read_keyed_order_lines(spark, data_dir), model.DATE
    )


def vault_sat_sales_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales org satellite, which has no attributes and only tracks the deliveries each org appears in."""
    return _build_derived_satellite(
        _read_keyed_order_lines(spark, data_dir), model.SALES_ORG
    )


def vault_sat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's measures with its order line hub id, including duplicates and corrections."""
    keyed_df = _read_keyed_order_lines(spark, data_dir)
    hub = model.ORDER_LINE
    measures_df = keyed_df.select("row_num", "load_date", *hub.key, *hub.attributes)
    return builders.resolve_hub_ids(
        measures_df, builders.build_hubs(keyed_df, [hub])
    ).select("load_date", hub.id, *hub.attributes)


def vault_hub_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new customers into a copy of the stored hub and return it with the inserted rows flagged."""
    vault = Layer.scratch(
        spark,
        model.VAULT,
        hubcustomer=read_input(spark, data_dir, "stored_customer_hub"),
    )
    before_merge = vault.snapshot()
    customers.merge_hub(
        vault, read_input(spark, data_dir, "order_lines"), "order_lines"
    )
    return vault.with_inserted_flag(before_merge, "hubcustomer")


def vault_satellite_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming customer versions into a copy of the stored satellite, flagging inserts and attribute changes."""
    vault = Layer.scratch(
        spark,
        model.VAULT,
        hubcustomer=read_input(spark, data_dir, "stored_customer_hub"),
        satcustomer=read_input(spark, data_dir, "stored_customer_sat"),
    )
    before_merge = vault.snapshot()
    customers.merge_satellite(vault, read_input(spark, data_dir, "order_lines"))
    merged_df = vault.with_inserted_flag(before_merge, "satcustomer")
    return with_change_flag(
        merged_df, [model.CUSTOMER.id], "load_date", model.CUSTOMER.attributes
    )


def _build_derived_satellite(keyed_df: DataFrame, hub: model.Hub) -> DataFrame:
    versions_df = builders.resolve_distinct(
        keyed_df, builders.build_hubs(keyed_df, [hub]), "load_date", *hub.attributes
    )
    return versions_df.select(*hub.satellite.columns)
