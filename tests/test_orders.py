"""Tests for single-order lookups and data skipping on the fact table, using synthetic facts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.mart.adoption import IMPORTED_MART, import_mart
from tallyhouse.plans.mart.model import FACT_SALES, MART
from tallyhouse.plans.mart.orders import get_order_details, get_order_facts
from tallyhouse.plans.mart.periods import Period, read_period_facts
from tallyhouse.sources.layer import Layer
from tests.comparing import rows_of, count_scanned_rows
from tests.made_up import input_table
from tests.running import configured

FACT_COUNT = 60_000
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}


@pytest.fixture(scope="module")
def mart(spark):
    """Import a mart from unsorted facts: 1,000 four-row orders per month, plus one order with a third of all rows."""
    facts_df = (
        spark.range(FACT_COUNT)
        .orderBy(F.hash("id"))
        .selectExpr(
            "id AS row_id",
            "IF(id < 40000, id DIV 4, 99999) AS order_number",
            "INT(id % 4 * 10) AS order_item",
            "least(id DIV 4000, 10) AS date_key",
        )
    )
    edge_cases = [
        {"order_number": 5, "date_key": 7, "customer_key": 1},
        {"order_number": 5, "customer_key": 2},
        {},
    ]
    dates = [
        {"row_id": key, "date_key": key, "calendar_date": date(2020, 12 - key, 1)}
        for key in range(11)
    ]
    customers = [
        {"row_id": 9, "customer_key": 1, "customer_name": "later"},
        {"customer_name": "no key"},
    ]
    tables = {
        "FactSales": union_all(
            [
                facts_df,
                input_table(
                    spark, "stored_mart", *({"row_id": -1, **row} for row in edge_cases)
                ),
            ]
        ),
        "DimDate": input_table(spark, "stored_mart", *dates),
        "DimCustomer": input_table(
            spark,
            "stored_mart",
            *customers,
            customers[0] | {"row_id": 3, "customer_name": "first"},
        ),
    }
    imported_mart = Layer.scratch(spark, IMPORTED_MART)
    with configured(
        spark,
        SMALL_PAGE_OPTIONS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        import_mart(imported_mart, tables)
    return imported_mart


def test_import_stores_each_fact_once_and_splits_largest_order_across_files(mart):
    file_stats = (
        mart["FactSales"]
        .groupBy(F.input_file_name())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )

    assert file_stats[0] == FACT_COUNT + 3 and file_stats[1] < FACT_COUNT / 5
    assert (
        read_period_facts(mart, Period(date(2020, 12, 1), date(2020, 12, 1))).count()
        == 4000
    )


def test_order_lookup_prunes_month_partitions_and_parquet_pages(mart):
    order_df = get_order_facts(mart, 8123)

    assert rows_of(order_df, "row_id") == [(4 * 8123 + item,) for item in range(4)]
    assert {file.split("part=")[1][:6] for file in order_df.inputFiles()} == {"202004"}
    assert count_scanned_rows(order_df) <= 400


def test_order_lookup_handles_multiple_dates_and_missing_or_duplicate_dimension_rows(
    mart,
):
    assert rows_of(
        get_order_details(mart, 5), "calendar_date", "customer_name", "product_name"
    ) == [
        (None, None, None),
        (date(2020, 5, 1), "first", None),
        *[(date(2020, 12, 1), None, None)] * 4,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_order_lookup_filters_by_item_and_never_matches_null(mart):
    assert rows_of(get_order_details(mart, 5, 0), "row_id", "calendar_date") == [
        (20, date(2020, 12, 1))
    ]
    assert [
        get_order_facts(mart, *key).count()
        for key in [(None,), (10**6,), (5, 7), (99999, 10)]
    ] == [0, 0, 0, 5000]


def test_facts_are_sorted_by_order_number_on_write(spark, configure):
    configure(SMALL_PAGE_OPTIONS)
    unsorted_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id * 7919 % 20000 AS order_number"
    )

    mart = Layer.scratch(
        spark,
        MART,
        FactSales=union_all([unsorted_df, FACT_SALES.as_stored.empty(spark)]),
    )

    assert 1 <= count_scanned_rows(get_order_facts(mart, 12_345)) <= 400
