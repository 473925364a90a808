"""Customer analytics: rankings, ABC classification, retention, activity and entity resolution."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum, fraction_of_total
from tallyhouse.functions.text import all_not_null, blank_to_null
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import with_running_total
from tallyhouse.operators.sketches import distinct_sketch, estimate_distinct_count
from tallyhouse.plans.intake.lines import current_lines
from tallyhouse.sources.scratch import materialize

# A customer qualifies for a class if higher-ranked customers account for less than this share of total revenue.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def top_customers_per_organisation(
    order_lines_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top customers by net revenue per organisation and year, with their revenue share.

    The organisation's total row is ranked in the same window, ahead of its customers. Spark applies the rank limit
    in each task before the shuffle, so no task has to hold all of an organisation's customers.
    """
    group_cols = ["sales_org", "year"]
    revenue = F.col("net_revenue_usd")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.isnotnull("customer_id"), revenue.desc(), "customer_id"
    )
    return (
        current_lines(order_lines_df, *group_cols, "customer_id", "net_revenue_usd")
        .dropna(subset=[*group_cols, "customer_id"])
        .groupBy(*group_cols, "customer_id", "order_number")
        .agg(F.sum(revenue).alias("net_revenue_usd"))
        .groupingSets(
            [[*group_cols, "customer_id"], group_cols], *group_cols, "customer_id"
        )
        .agg(
            F.count("*").alias("order_count"),
            money_sum(revenue).alias("net_revenue_usd"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n + 1)
        .withColumn(
            "share",
            fraction_of_total(
                revenue,
                F.first(revenue).over(Window.partitionBy(*group_cols).orderBy("rank")),
            ),
        )
        .filter(F.col("rank") > 1)
        .select(
            *group_cols,
            (F.col("rank") - 1).alias("position"),
            "customer_id",
            "order_count",
            revenue,
            "share",
        )
    )


def abc_classes(order_lines_df: DataFrame) -> DataFrame:
    """Rank customers by net revenue and assign ABC classes by the cumulative share of higher-ranked customers."""
    revenue = F.col("net_revenue_usd")
    customer_revenue_df = (
        current_lines(order_lines_df, "customer_id", "net_revenue_usd")
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.sum(revenue).alias("net_revenue_usd"))
        .withColumn("gain", F.greatest(revenue, F.lit(0)))
    )
    preceding_revenue = F.col("running_total") - F.col("gain")
    total_revenue = F.col("grand_total")
    abc_class = (
        F.when(revenue <= 0, "C")
        .when(preceding_revenue < total_revenue * F.lit(CLASS_A_SHARE), "A")
        .when(preceding_revenue < total_revenue * F.lit(CLASS_B_SHARE), "B")
        .otherwise("C")
    )
    return with_running_total(
        customer_revenue_df, [revenue.desc(), "customer_id"], "gain"
    ).select(
        "customer_id",
        "position",
        revenue.cast(MONEY_TOTAL_TYPE),
        F.col("running_total").cast(MONEY_TOTAL_TYPE).alias("cumulative_usd"),
        abc_class.alias("abc_class"),
    )


def cohort_retention(order_lines_df: DataFrame) -> DataFrame:
    """Compute yearly active customers, retention and revenue for cohorts defined by first purchase year."""
    active_count = F.col("active_customers")
    # Every customer is active in the cohort's first year, so that year's count is the cohort size.
    cohort_size = F.first(active_count).over(
        Window.partitionBy("cohort_year").orderBy("year")
    )
    return (
        current_lines(order_lines_df, "customer_id", "year", "net_revenue_usd")
        .dropna(subset=["customer_id", "year"])
        .groupBy("customer_id", "year")
        .agg(F.sum("net_revenue_usd").alias("net_revenue_usd"))
        .withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_year", "year")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("net_revenue_usd").alias("net_revenue_usd"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", active_count / F.col("cohort_size"))
        .select(
            "cohort_year",
            "year",
            "cohort_size",
            active_count,
            "retention",
            "net_revenue_usd",
        )
    )


def active_customers(order_lines_df: DataFrame) -> DataFrame:
    """Estimate each organisation's distinct customers per month and over the trailing twelve months.

    One HyperLogLog sketch is built per organisation and month. The trailing counts merge these sketches instead of
    replicating the order lines.
    """
    monthly_sketches_df = (
        order_lines_df.filter(all_not_null("sales_org", "order_date", "customer_id"))
        .groupBy("sales_org", F.trunc("order_date", "month").alias("month"))
        .agg(distinct_sketch("customer_id").alias("buyers"))
    )
    return (
        monthly_sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(11)))
        )
        .groupBy("sales_org", F.add_months("month", "age").alias("order_month"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("buyers"))).alias(
                "customers_month"
            ),
            estimate_distinct_count("buyers").alias("customers_12_months"),
        )
        .dropna(subset="customers_month")
    )


def identity_clusters(order_lines_df: DataFrame) -> DataFrame:
    """Cluster customer IDs into companies, as connected components of IDs that share a name and city.

    Each ID is linked to the lowest ID with the same name and city, which avoids generating all pairs.
    """
    match_keys = ["cust_descr", "city"]
    identities_df = materialize(
        order_lines_df.filter(all_not_null("customer_id"))
        .select("customer_id", *match_keys)
        .distinct()
        .withColumns({key: F.lower(blank_to_null(key)) for key in match_keys})
    )
    matchable_df = identities_df.dropna()
    shared_identities_df = (
        matchable_df.groupBy(*match_keys)
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter("lowest < highest")
    )
    components_df = connected_components(
        lookup(matchable_df, shared_identities_df, match_keys, "inner").select(
            "customer_id", "lowest"
        )
    )
    components_df = components_df.toDF("customer_id", "cluster_id")
    members_df = (
        identities_df.select("customer_id")
        .distinct()
        .join(components_df, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    cluster_sizes_df = components_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clusters_df = lookup(
        members_df, cluster_sizes_df, ["cluster_id"], skew_from=components_df
    ).fillna({"cluster_size": 1})
    return clusters_df.select("customer_id", "cluster_id", "cluster_size")
