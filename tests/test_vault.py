"""Tests for incremental, repeated and interrupted Data Vault loads. All records are synthetic."""

from __future__ import annotations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans.vault import customers
from tallyhouse.plans.vault.model import VAULT
from tallyhouse.sources.layer import Layer
from tests.comparing import rows_of
from tests.made_up import APRIL, MARCH, MAY, input_table, order_lines


def test_merge_hub_assigns_same_ids_for_incremental_and_repeated_full_loads(spark):
    existing_hub_df = input_table(
        spark, "stored_customer_hub", {"hub_customer_id": 40, "customer_id": 7}
    )
    source_rows = [
        (APRIL, 1),
        (MARCH, 9),
        (MARCH, 10),
        (APRIL, 9),
        (MARCH, 7),
        (MARCH, None),
    ]
    source_df = order_lines(
        spark,
        *(
            {"load_date": load_date, "customer_id": customer_id}
            for load_date, customer_id in source_rows
        ),
    )
    full_load_vault, incremental_vault = (
        Layer.scratch(spark, VAULT, hubcustomer=existing_hub_df) for _ in range(2)
    )

    for load_date in (MARCH, APRIL):
        customers.merge_hub(full_load_vault, source_df, "shop")
        customers.merge_hub(
            incremental_vault, source_df.filter(F.col("load_date") == load_date), "shop"
        )

    assert rows_of(
        full_load_vault["hubcustomer"], "hub_customer_id", "customer_id"
    ) == [(40, 7), (41, 10), (42, 9), (43, 1)]
    assert rows_of(incremental_vault["hubcustomer"]) == rows_of(
        full_load_vault["hubcustomer"]
    )


def test_merge_satellite_inserts_and_quarantines_rows_idempotently(spark):
    existing_versions = (
        {"hub_customer_id": 1, "load_date": load_date, "city": "Kiel"}
        for load_date in (MARCH, MAY)
    )
    vault = Layer.scratch(
        spark,
        VAULT,
        hubcustomer=input_table(
            spark, "stored_customer_hub", {"hub_customer_id": 1, "customer_id": 7}
        ),
        satcustomer=input_table(spark, "stored_customer_sat", *existing_versions),
    )
    source_df = order_lines(
        spark,
        {},
        {"load_date": APRIL},
        {"load_date": APRIL, "city": "Ulm"},
        {"customer_id": 8},
    )

    for _ in range(2):
        customers.merge_satellite(vault, source_df)

    assert rows_of(vault["satcustomer"], "load_date", "city") == [
        (MARCH, "Kiel"),
        (APRIL, "Bonn"),
        (MAY, "Kiel"),
    ]
    assert rows_of(vault["unknown_customers"], "row_num", "customer_id") == [(4, 8)]
