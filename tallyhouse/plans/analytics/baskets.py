"""Market basket analysis: products that are frequently ordered together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.plans.intake.lines import current_lines
from tallyhouse.sources.scratch import materialize


def frequent_sets(
    order_lines_df: DataFrame,
    min_support: Fraction = Fraction(2, 1000),
    min_orders: int = 3,
) -> DataFrame:
    """Return the frequent itemsets of two or more products, with their order count and support."""
    order_products_df = materialize(
        current_lines(order_lines_df, "product_id")
        .select("order_number", "product_id")
        .dropna()
        .distinct()
    )
    num_orders = order_products_df.select("order_number").distinct().count()
    return frequent_itemsets(
        order_products_df, max(min_orders, math.ceil(num_orders * min_support))
    ).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        F.try_divide("baskets", F.lit(num_orders)).alias("support"),
    )
