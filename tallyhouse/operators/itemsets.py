"""Level-wise frequent itemset mining, extending itemsets by one item per iteration.

MLlib's FP-growth builds one in-memory tree from all baskets that contain an item, and that tree grows with the data.
Here each row is a frequent itemset and its suffix in one basket: the later items that extend it to another frequent
itemset. Each iteration counts only those candidates, and materializes the rows that can be extended further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.skew import num_shuffle_partitions
from tallyhouse.sources.scratch import materialize


def frequent_itemsets(basket_items: DataFrame, least: int) -> DataFrame:
    """Return every itemset of two or more items with a support count of at least ``least``.

    ``basket_items`` has distinct (basket id, item name) rows. The result has the sorted ``items`` and their
    support count, ``baskets``.
    """
    basket_items = basket_items.toDF("basket", "item")
    frequent_items = materialize(
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= least)
        .select("item")
    )
    # The compute cost of a basket far exceeds its size, so small partitions must not be coalesced.
    repartitioned = lookup(
        basket_items, frequent_items, ["item"], "left_semi"
    ).repartition(num_shuffle_partitions(basket_items), "basket")
    basket_itemsets = repartitioned.groupBy("basket").agg(
        F.array().cast("array<string>").alias("items"),
        F.sort_array(F.collect_list("item")).alias("later"),
    )
    frequent_by_level = []
    while True:
        extended = _extend_itemsets(
            materialize(basket_itemsets.filter(F.size("later") > 1))
        )
        support_counts = (
            extended.select("items", F.explode("later").alias("item"))
            .groupBy("items", "item")
            .count()
        )
        frequent_by_level.append(
            materialize(support_counts.filter(F.col("count") >= least))
        )
        if frequent_by_level[-1].isEmpty():
            break
        extensions = materialize(
            frequent_by_level[-1]
            .groupBy("items")
            .agg(F.collect_list("item").alias("onward"))
        )
        extensible = lookup(
            extended,
            extensions.filter(F.size("onward") > 1),
            ["items"],
            "inner",
            salt_by=["basket"],
        )
        basket_itemsets = extensible.select(
            "basket", "items", F.array_intersect("later", "onward").alias("later")
        )
    return (
        union_all(frequent_by_level)
        .select(F.array_append("items", F.col("item")), "count")
        .toDF("items", "baskets")
    )


def _extend_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each suffix item except the last, keeping the subsequent items as the new suffix."""
    exploded = basket_itemsets.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.size("later") - 1))
    )
    return exploded.select(
        "basket",
        F.array_append("items", F.element_at("later", F.col("place"))).alias("items"),
        F.slice("later", F.col("place") + 1, F.size("later")).alias("later"),
    )
