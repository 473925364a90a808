"""Standalone merges into the customer hub and satellite, for when other source systems also write to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import all_not_null
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import insert_if_absent
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.vault.builders import build_new_hub_rows
from tallyhouse.plans.vault.model import CUSTOMER, UNKNOWN_CUSTOMERS
from tallyhouse.sources.layer import Layer


def get_customer_hub_ids(hub_df: DataFrame) -> DataFrame:
    """Return the hub id for each non-null customer key, taking the lowest if another source inserted duplicates."""
    return (
        hub_df.filter(all_not_null(*CUSTOMER.key))
        .groupBy(*CUSTOMER.key)
        .agg(F.min(CUSTOMER.id).alias(CUSTOMER.id))
    )


def merge_hub(vault: Layer, records: DataFrame, source_system: str) -> None:
    """Insert new customers with sequential ids, ordered by first load date. Existing rows are left unchanged."""
    table_name = CUSTOMER.table.name
    # Deduplicate first: other sources may have stored the same key many times, especially the null key.
    stored_df = (
        vault[table_name]
        .groupBy(*CUSTOMER.key)
        .agg(F.max(CUSTOMER.id).alias(CUSTOMER.id))
    )
    new_df = build_new_hub_rows(
        CUSTOMER,
        records.filter(all_not_null(*CUSTOMER.key)),
        stored_df,
        by_arrival=True,
    )
    vault.draft().append(
        {table_name: new_df.withColumn("source_system", F.lit(source_system))}
    ).publish()


def merge_satellite(vault: Layer, records: DataFrame) -> None:
    """Insert one version per known customer and load date, including late-arriving versions between stored ones.

    Stored versions take precedence over incoming ones. Records with no matching customer in the hub are quarantined.
    """
    ids_df = get_customer_hub_ids(vault[CUSTOMER.table.name])
    versions_df = first_per_key(
        records, [*CUSTOMER.key, "load_date"], ["row_num"], CUSTOMER.attributes
    )
    candidate_dfs = {
        CUSTOMER.satellite.name: versions_df.join(ids_df, CUSTOMER.key),
        UNKNOWN_CUSTOMERS.name: lookup(
            records.select(*UNKNOWN_CUSTOMERS.columns),
            ids_df,
            CUSTOMER.key,
            "left_anti",
        ),
    }
    insert_if_absent(vault.draft(), candidate_dfs).publish()
