"""Tests for the physical plans and partition sizes the jobs need in order to scale. The skewed data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.operators.winners import flag_first_row
from tallyhouse.plans.history.queries import sales_as_of_customer_version
from tallyhouse.plans.intake.exports import DELIVERY_ORDER
from tallyhouse.plans.mart import facts, reports
from tallyhouse.plans.mart.facts import candidate_facts
from tallyhouse.plans.models.queries import cost_imputation
from tallyhouse.plans.vault import builders
from tallyhouse.plans.vault.model import COUNTRY, CUSTOMER, DATE, ORDER_LINE, PRODUCT
from tallyhouse.plans.warehouse.queries import warehouse_load, warehouse_load_summary
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import materialize
from tests.comparing import (
    max_partition_fraction,
    get_physical_plan,
    rows_of,
    get_shuffle_columns,
)
from tests.made_up import order_lines
from tests.running import recorded_frames


@pytest.fixture
def with_hot_key(spark, configure, as_if_large, sample_dir):
    """Return a function that gives a third of the sample records the same values in load_date and the given columns."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.maxPartitionBytes": "256k",
        }
    )
    records = read_input(spark, sample_dir, "order_lines")
    hot_row = records.dropna().first()
    is_hot = F.pmod(F.hash("row_num"), 3) == 0

    def add_skew(*columns):
        overrides = {
            name: F.when(is_hot, hot_row[name]).otherwise(F.col(name))
            for name in ("load_date", *columns)
        }
        return records.withColumns(overrides)

    return add_skew


@pytest.mark.parametrize(
    "hub", [ORDER_LINE, CUSTOMER, PRODUCT, DATE], ids=lambda hub: hub.table.name
)
def test_hub_id_resolution_avoids_skew_on_hot_business_key(with_hot_key, hub):
    keyed_df = builders.with_business_keys(
        with_hot_key(*(["order_date"] if hub is DATE else hub.key))
    )

    resolved = builders.resolve_hub_ids(keyed_df, builders.build_hubs(keyed_df, [hub]))

    assert max_partition_fraction(resolved.filter(F.isnotnull(hub.id))) < 0.2
    assert resolved.filter(F.isnotnull(hub.id)).count() == keyed_df.count()


def test_deduplication_avoids_skew_on_heavily_duplicated_order_line(with_hot_key):
    records = with_hot_key(*ORDER_LINE.key)
    key = [*ORDER_LINE.key, "load_date"]

    flagged_df = flag_first_row(records, key, DELIVERY_ORDER, ORDER_LINE.attributes)

    assert max_partition_fraction(flagged_df) < 0.2
    assert (
        flagged_df.filter("is_first").count() == records.select(*key).distinct().count()
    )


def test_candidate_facts_avoid_skew_on_hot_order_date(with_hot_key):
    vault = builders.build_vault(
        with_hot_key("order_date", "sales_org"), DELIVERY_ORDER
    )

    assert (
        max_partition_fraction(
            candidate_facts(vault).filter(
                "order_date IS NOT NULL OR reason IS NOT NULL"
            )
        )
        < 0.2
    )


@pytest.mark.parametrize("query", [warehouse_load, cost_imputation])
def test_product_and_category_joins_do_not_shuffle_facts(
    spark, configure, sample_dir, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})

    assert "Exchange hashpartitioning(prod" not in get_physical_plan(
        query(spark, sample_dir)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_star_join_prunes_unused_columns(spark):
    facts_df = spark.range(3000).selectExpr(
        "id AS sales_key", "id % 2 AS date_key", "1 AS wanted", "2 AS unwanted"
    )
    mart = {
        "FactSales": materialize(facts_df),
        "DimDate": spark.range(2).selectExpr("id AS date_key", "2021 AS year"),
    }

    plan = get_physical_plan(
        reports.star_join(mart, "DimDate").select("year", "wanted")
    )

    assert "_salt" in plan and "unwanted" not in plan


def test_load_summary_scans_input_once(spark, sample_dir):
    assert (
        get_physical_plan(warehouse_load_summary(spark, sample_dir)).count("FileScan")
        == 1
    )


def test_as_of_lookup_reads_materialized_current_lines(spark, sample_dir):
    assert not [
        file
        for file in sales_as_of_customer_version(spark, sample_dir).inputFiles()
        if "order_lines" in file
    ]


@pytest.mark.usefixtures("as_if_large")
def test_unpublished_vault_never_shuffles_descriptions_with_amounts_even_for_hot_keys(
    spark,
):
    with recorded_frames() as frames:
        builders.build_vault(
            order_lines(spark, {}, {}, {"order_item": 20}), DELIVERY_ORDER
        )

    amount_shuffles = [
        shuffle
        for df in frames
        for shuffle in get_shuffle_columns(df)
        if "revenue" in shuffle
    ]
    assert amount_shuffles and not [
        shuffle
        for shuffle in amount_shuffles
        if {"cust_descr", "prod_descr"} & set(shuffle)
    ]


def test_country_join_does_not_shuffle_facts_when_link_has_few_distinct_rows(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    vault = builders.build_vault(
        order_lines(spark, {}, {"order_item": 20}), DELIVERY_ORDER
    )
    link_df = spark.range(100_000).selectExpr(
        "id % 2 + 1 AS hub_sales_org_id", "1L AS hub_country_id"
    )

    candidates = candidate_facts(vault | {"linksalesorgcountry": link_df.distinct()})

    assert not [
        shuffle
        for shuffle in get_shuffle_columns(candidates)
        if "hub_country_id" in shuffle
    ]
    assert "hashpartitioning(hub_sales_org_id" not in get_physical_plan(candidates)
    assert candidates.filter("country_key = 1").count() == 2


def test_records_with_identical_product_attributes_are_deduplicated(spark):
    keyed_df = builders.with_business_keys(
        order_lines(spark, *({"prod_descr": text} for text in "BABAB"))
    )

    resolved, _ = builders.resolve_records(
        keyed_df, builders.build_hubs(keyed_df, [PRODUCT]), DELIVERY_ORDER
    )

    assert rows_of(resolved[PRODUCT], "prod_descr", "row_num") == [("A", 2), ("B", 1)]
    satellite = materialize(
        builders.satellite_rows(PRODUCT, resolved[PRODUCT], DELIVERY_ORDER)
    )
    assert rows_of(satellite, "prod_descr") == [("B",)]
    assert rows_of(
        builders.find_discarded_variants(PRODUCT, resolved[PRODUCT], satellite),
        "records",
    ) == [(2,)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("customer", [7, None])
def test_records_with_identical_customer_attributes_are_deduplicated_in_one_scan(
    spark, customer
):
    overrides = [{"city": city} for city in (None, "Ulm", None, "Ulm")] + [
        {"city": "Ulm", "country": None}
    ]
    source_df = materialize(
        order_lines(
            spark, *(override | {"customer_id": customer} for override in overrides)
        )
    )
    keyed_df = builders.with_business_keys(source_df)
    hubs = builders.build_hubs(keyed_df, [CUSTOMER, COUNTRY])

    with recorded_frames() as frames:
        resolved = builders.resolve_records(keyed_df, hubs, DELIVERY_ORDER)[0][CUSTOMER]

    scans = [df for df in frames if set(source_df.inputFiles()) & set(df.inputFiles())]
    assert sum("city" in df.columns for df in scans) == 1
    assert rows_of(resolved, "row_num", "records") == [(1, 2), (2, 2), (5, 1)]
    satellite = materialize(builders.satellite_rows(CUSTOMER, resolved, DELIVERY_ORDER))
    assert rows_of(satellite, CUSTOMER.id, "city") == [(1 if customer else 0, None)]
    assert rows_of(
        builders.find_discarded_variants(CUSTOMER, resolved, satellite.limit(0)),
        "records",
    ) == [(3,)]
    existing_satellite = satellite.withColumn("city", F.lit("Ulm"))
    assert rows_of(
        builders.find_discarded_variants(CUSTOMER, resolved, existing_satellite),
        "records",
    ) == [(2,)]


def test_partition_count_for_line_and_fact_sorts_scales_with_input_size(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 10)
    monkeypatch.setattr(facts, "_MIN_FACTS_PER_TASK", 1)
    num_partitions = spark.sparkContext.defaultParallelism + 5
    records = order_lines(
        spark, *({"order_number": number} for number in range(10 * num_partitions))
    )

    with recorded_frames() as frames:
        vault = builders.build_vault(records, DELIVERY_ORDER)
        facts_df = facts.build_fact_tables(vault)["FactSales"]

    plans = "".join(get_physical_plan(df) for df in frames if "revenue" in df.columns)
    for key in ("order_item", ORDER_LINE.id):
        assert re.search(rf"hashpartitioning\(.*{key}#\w+, {num_partitions}\)", plans)
    assert len(facts.estimate_fact_ranges(vault)) == num_partitions
    assert rows_of(facts_df, "order_number", "sales_key") == [
        (number, number + 1) for number in range(10 * num_partitions)
    ]
