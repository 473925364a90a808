"""Incrementally update a stored mart from new vault loads, without rebuilding the fact table.

Only affected sales are recomputed: those on an order line with a new version or a new sale, and those of an
organisation with a new country. A fact's ``sales_key`` is stable for as long as the fact exists, and keys are
never reused.

Cost scales with the new loads, not the full history. Unaffected fact partitions and older satellite versions are not
read: every entity in the new loads has a version dated on or after the earliest of those loads, even in a backfill.
"""

from __future__ import annotations

import sys
from collections import ChainMap

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import (
    anti_join,
    prune_to_keys,
    lookup,
    key_pruning_filter,
)
from tallyhouse.operators.merge import repartition_for_write
from tallyhouse.operators.numbering import number_rows
from tallyhouse.plans.mart.dimensions import (
    Tables,
    build_dim_customer,
    build_dimension_tables,
    get_hub_members,
)
from tallyhouse.plans.mart.facts import FACT_IDENTITY, candidate_facts, with_measures
from tallyhouse.plans.mart.model import (
    DIM_CUSTOMER,
    FACT_SALES,
    MONTHLY_SUMMARY,
    REJECTED_FACTS,
    TOTALS,
)
from tallyhouse.plans.mart.refresh import refresh_from_layer
from tallyhouse.plans.mart.reports import star_join
from tallyhouse.plans.mart.summaries import validate_and_summarize
from tallyhouse.plans.vault.model import (
    CATEGORY,
    CUSTOMER,
    LOAD_DAY,
    ORDER_LINE,
    SALES,
    SALES_ORG,
    SALES_ORG_COUNTRY,
    Hub,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layer import LayerTransaction, Layer, Snapshot
from tallyhouse.sources.schema import Table
from tallyhouse.sources.scratch import (
    materialize,
    materialize_and_collect_distinct,
    scratch_scope,
)

_STORED_FACT_TABLE = FACT_SALES.as_stored
_VALUE_COLUMNS = [
    name
    for name in _STORED_FACT_TABLE.columns
    if name not in ("sales_key", *FACT_IDENTITY)
]
# Join key for rejected sales. Excludes the country, since a sale may have been rejected for not having one yet.
_SALE_KEY_COLUMNS = [
    name for name in FACT_IDENTITY if name not in ("country_key", "category_key")
]


def update_mart(mart: Layer, vault: Layer) -> list[Row]:
    """Apply vault loads since the mart's last refresh, and return the audit findings for exceeded column limits.

    Only month partitions with changed facts are rewritten, and an up-to-date mart is left untouched. Falls back to a
    full refresh if the mart was never built from this vault or the vault has since been reset.
    """
    applied_version = mart.marks.get("vault_version")
    if applied_version == vault.version:
        return []
    previous_vault = (
        Layer(vault.spark, vault.root, vault.model, applied_version)
        if applied_version in range(vault.version)
        else None
    )
    if (
        previous_vault is None
        or not vault.grew_from(previous_vault)
        or MONTHLY_SUMMARY.name not in mart.folders
    ):
        return refresh_from_layer(mart, vault)
    # A full refresh assigns consecutive keys from 1, and each incremental update records its high-water mark.
    transaction, max_sales_key = (
        mart.draft(),
        mart.marks["highest_sales_key"] or mart[TOTALS.name].first().total_transactions,
    )
    with scratch_scope(mart.spark):
        _, (months, upserted_facts) = run_concurrently(
            mart.spark,
            lambda: transaction.replace(
                build_dimension_tables(vault)
                | {DIM_CUSTOMER.name: _update_dim_customer(mart, vault, previous_vault)}
            ),
            lambda: _update_facts(
                transaction,
                _filter_to_affected_sales(vault, previous_vault),
                max_sales_key,
            ),
        )
        findings = validate_and_summarize(transaction, months, upserted_facts)
        max_sales_key = max(
            max_sales_key, upserted_facts.agg(F.max("sales_key")).first()[0] or 0
        )
    transaction.publish(vault_version=vault.version, highest_sales_key=max_sales_key)
    return findings


def diff_facts(before: Snapshot, after: Snapshot, vault: Tables) -> DataFrame:
    """Diff two mart snapshots, returning every fact with its business keys and its net revenue and profit in ``after``.

    ``change`` is ``inserted``, ``deleted``, ``updated`` if either amount differs, or ``kept``.
    Only rewritten month partitions are compared, since the others share the same files in both snapshots.
    """

    def select_amounts(df: DataFrame, *aliases: str) -> DataFrame:
        amounts = F.struct("net_revenue_usd", "gross_profit")
        return df.select(
            "sales_key", *FACT_IDENTITY, *(amounts.alias(alias) for alias in aliases)
        )

    _, old_facts = before.split_against(after, FACT_SALES.name)
    unchanged_facts, new_facts = after.split_against(before, FACT_SALES.name)
    rewritten_facts = union_all(
        [select_amounts(old_facts, "old"), select_amounts(new_facts, "new")]
    )
    paired_facts = rewritten_facts.groupBy("sales_key", *FACT_IDENTITY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    facts = union_all(
        [materialize(paired_facts), select_amounts(unchanged_facts, "old", "new")]
    )
    enriched_facts = star_join(
        after,
        "DimDate",
        "DimCustomer",
        "DimProduct",
        "DimSalesOrg",
        "DimCountry",
        facts=facts,
    )
    categories = get_hub_members(vault, CATEGORY).toDF("category_key", "prod_cat")
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("kept")
    )
    return lookup(
        enriched_facts,
        categories,
        ["category_key"],
        skew_from=facts,
        salt_by=["sales_key"],
    ).select(
        "order_number",
        "order_item",
        F.col("calendar_date").alias("order_date"),
        F.col("customer_id").cast("bigint"),
        "product_id",
        "prod_cat",
        F.col("sales_org_id").alias("sales_org"),
        F.col("country_code").alias("country"),
        "sales_key",
        change_type.alias("change"),
        "new.*",
    )


def _get_newly_loaded_ids(
    vault: Layer, previous_vault: Snapshot, hub: Hub, *tables: Table
) -> tuple[DataFrame, int]:
    """Return the hub IDs in rows added to the tables since ``previous_vault``, and the earliest load's epoch day."""
    added_rows = union_all(
        vault.added_since(previous_vault, table.name).select(hub.id, "load_date")
        for table in tables
    )
    ids, load_days = materialize_and_collect_distinct(
        added_rows.groupBy(hub.id).agg(F.min("load_date").alias("load_date")),
        F.expr(LOAD_DAY),
    )
    return ids.select(hub.id), min(load_days, default=0)


def _filter_vault_by_ids(
    vault: Layer, hub: Hub, ids: DataFrame, since: int | None, *links: Table
) -> dict[str, DataFrame]:
    """Filter a hub, its satellite and the given links to ``ids``, skipping satellite versions before ``since``."""
    versions = (
        vault[hub.satellite.name]
        if since is None
        else _read_versions_since(vault, hub, since)
    )
    pruning_filter = key_pruning_filter(ids, hub.id)
    # An ID has one row in its hub and one per day in its satellite, so only links need a pass to detect hot keys.
    unskewed_tables = {
        hub.satellite.name: versions,
        hub.table.name: vault[hub.table.name],
    }
    filtered_tables = {
        name: df.filter(pruning_filter).join(ids, hub.id, "left_semi")
        for name, df in unskewed_tables.items()
    }
    return filtered_tables | {
        link.name: lookup(
            vault[link.name].filter(pruning_filter), ids, [hub.id], "left_semi"
        )
        for link in links
    }


def _read_versions_since(vault: Layer, hub: Hub, epoch_day: int) -> DataFrame:
    is_recent = F.col("load_date") >= F.date_from_unix_date(F.lit(epoch_day))
    return vault.read(hub.satellite.name, range(epoch_day, sys.maxsize)).filter(
        is_recent
    )


def _update_dim_customer(
    mart: Layer, vault: Layer, previous_vault: Snapshot
) -> DataFrame:
    """Upsert newly loaded customers into the customer dimension, the only dimension that grows with sales volume."""
    ids, since = _get_newly_loaded_ids(
        vault, previous_vault, CUSTOMER, CUSTOMER.table, CUSTOMER.satellite
    )
    unchanged_customers = mart[DIM_CUSTOMER.name].join(
        ids.toDF("customer_key"), "customer_key", "left_anti"
    )
    return unchanged_customers.unionByName(
        build_dim_customer(_filter_vault_by_ids(vault, CUSTOMER, ids, since))
    )


def _filter_to_affected_sales(vault: Layer, previous_vault: Snapshot) -> Tables:
    """Return the vault with the order line hub, its satellite and the sales link filtered to the affected sales."""
    line_id = ORDER_LINE.id
    link_name = SALES.table.name
    changed_line_ids, since = _get_newly_loaded_ids(
        vault, previous_vault, ORDER_LINE, SALES.table, ORDER_LINE.satellite
    )
    filtered_tables = _filter_vault_by_ids(
        vault, ORDER_LINE, changed_line_ids, since, SALES.table
    )
    changed_orgs = vault.added_since(
        previous_vault, SALES_ORG_COUNTRY.table.name
    ).select(SALES_ORG.id)
    if changed_orgs.isEmpty():
        return ChainMap(
            {link_name: materialize(filtered_tables[link_name].select(*SALES.ids))},
            filtered_tables,
            vault,
        )
    # A new country adds a fact for every sale of its organisation, including historical sales.
    changed_org_sales = lookup(
        vault[link_name], changed_orgs, [SALES_ORG.id], "left_semi"
    )
    historical_sales = lookup(
        changed_org_sales,
        changed_line_ids,
        [line_id],
        "left_anti",
        skew_from=vault[link_name],
    )
    affected_sales = materialize(
        union_all([filtered_tables[link_name], historical_sales]).select(*SALES.ids)
    )
    affected_line_ids = materialize(affected_sales.select(line_id).distinct())
    return ChainMap(
        {link_name: affected_sales},
        _filter_vault_by_ids(vault, ORDER_LINE, affected_line_ids, since=None),
        vault,
    )


def _update_facts(
    transaction: LayerTransaction, affected_tables: Tables, max_sales_key: int
) -> tuple[set[int], DataFrame]:
    """Stage fact changes in the transaction, and return the changed month partitions and the upserted facts."""
    partition_expr = F.expr(FACT_SALES.partition)
    candidates, months = materialize_and_collect_distinct(
        with_measures(candidate_facts(affected_tables)), partition_expr
    )
    new_rejects = candidates.filter(F.isnotnull("reason"))
    retained_rejects = anti_join(
        transaction[REJECTED_FACTS.name], candidates, _SALE_KEY_COLUMNS
    )
    transaction.replace(
        {
            REJECTED_FACTS.name: retained_rejects.unionByName(
                REJECTED_FACTS.conform(new_rejects)
            )
        }
    )

    value_struct = F.struct(
        *(
            F.col(name).cast(_STORED_FACT_TABLE[name].type).alias(name)
            for name in _VALUE_COLUMNS
        )
    )
    source = candidates.select(
        *FACT_IDENTITY,
        "order_date",
        F.when(F.isnull("reason"), value_struct).alias("new"),
    )
    existing_facts = transaction.read(FACT_SALES.name, months, internal=True)
    target = existing_facts.select(
        *FACT_IDENTITY, "sales_key", value_struct.alias("old")
    )
    joined = source.join(
        prune_to_keys(target, source, FACT_IDENTITY), FACT_IDENTITY, "left"
    )
    changes, months = materialize_and_collect_distinct(
        joined.filter("NOT old <=> new").drop("old"), partition_expr
    )

    upserts = changes.filter(F.isnotnull("new")).select(
        "sales_key", *FACT_IDENTITY, "new.*"
    )
    inserts = number_rows(
        upserts.filter(F.isnull("sales_key")),
        FACT_IDENTITY,
        "sales_key",
        after=max_sales_key,
    )
    stale_keys = changes.select("sales_key").dropna()
    unchanged_facts = transaction.read(FACT_SALES.name, months, internal=True).join(
        stale_keys, "sales_key", "left_anti"
    )
    upserted_facts = union_all([upserts.filter(F.isnotnull("sales_key")), inserts])
    if months:
        transaction.replace(
            {
                FACT_SALES.name: repartition_for_write(
                    union_all([unchanged_facts, upserted_facts]),
                    FACT_SALES,
                    len(months),
                )
            },
            months,
        )
    return months, upserted_facts
