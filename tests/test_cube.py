"""Tests for the sales cube's query plan and distinct customer counts. All records are synthetic."""

from __future__ import annotations

from tallyhouse.plans.analytics.revenue import build_sales_cube
from tests.comparing import rows_of, get_shuffle_columns
from tests.made_up import order_lines


def test_customers_are_not_shuffled_per_grouping_set(spark):
    customer_ids = [7] * 100 + [None] * 100 + list(range(100, 300))
    overrides = (
        {"order_number": n, "customer_id": customer_id, "prod_cat": "AB"[n % 2]}
        for n, customer_id in enumerate(customer_ids)
    )

    cube_df = build_sales_cube(order_lines(spark, *overrides))

    customer_shuffles = [
        set(shuffle)
        for shuffle in get_shuffle_columns(cube_df)
        if "customer_id" in shuffle
    ]
    assert not [
        shuffle
        for shuffle in customer_shuffles
        if shuffle & {"spark_grouping_id", "rolled_up"}
    ]
    assert rows_of(
        cube_df.filter("rolled_up >= 6"), "prod_cat", "line_count", "customers"
    ) == [
        (None, 400, 201),
        ("A", 200, 101),
        ("B", 200, 101),
    ]
