"""Revenue and margin analytics over the current order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import margin
from tallyhouse.functions.numbers import money_sum, fraction_of_total
from tallyhouse.operators.skew import HotKeys, num_partitions_for_tables
from tallyhouse.plans.intake.lines import LINE_KEY, current_lines

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_sales_cube(order_lines_df: DataFrame) -> DataFrame:
    """Build a cube of line count, distinct customers, revenue and profit by year, organisation and category.

    ``rolled_up`` is a grouping ID with one bit per rolled-up dimension, which distinguishes subtotals from null values.
    Lines are partitioned by customer, so the expansion into eight grouping sets happens after the shuffle and
    per-partition customer counts are additive. Hot customers' lines are pre-aggregated before the shuffle.
    """
    dimensions = ("year", "sales_org", "prod_cat")
    measures = ("net_revenue_usd", "gross_profit")

    def aggregate_by_customer(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("customer_id", *keys).agg(
            *(F.sum(name).alias(name) for name in ("lines", *measures))
        )

    lines_df = (
        current_lines(order_lines_df, *dimensions, "customer_id", *measures)
        .drop(*LINE_KEY)
        .withColumn("lines", F.lit(1))
    )
    if hot_keys := HotKeys.of(order_lines_df, ["customer_id"]):
        lines_df = lines_df.filter(~hot_keys.holds_row()).unionByName(
            aggregate_by_customer(lines_df.filter(hot_keys.holds_row()), *dimensions)
        )
    # Unlike Spark's built-in cube, explode preserves the output partitioning by customer.
    expanded_df = (
        lines_df.repartition(num_partitions_for_tables(order_lines_df), "customer_id")
        .withColumn("rolled_up", F.explode(F.lit(list(range(8)))))
        .withColumns(
            {
                dimension: F.expr(f"IF((rolled_up & {bit}) = 0, {dimension}, NULL)")
                for dimension, bit in zip(dimensions, (4, 2, 1))
            }
        )
    )
    return (
        aggregate_by_customer(expanded_df, "rolled_up", *dimensions)
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("customer_id").alias("customers"),
            *(money_sum(measure).alias(measure) for measure in measures),
        )
    )


def compute_monthly_growth(order_lines_df: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with year-to-date totals and year-over-year growth."""
    keys = ["prod_cat", "year", "month"]
    revenue = F.col("net_revenue_usd")
    prior_year_revenue = F.col("prior_year_usd")
    ytd_window = Window.partitionBy("prod_cat", "year").orderBy("month")
    prior_year_window = (
        Window.partitionBy("prod_cat", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        current_lines(order_lines_df, *keys, "net_revenue_usd")
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(money_sum(revenue).alias("net_revenue_usd"))
        .withColumn("year_to_date_usd", F.sum(revenue).over(ytd_window))
        .withColumn("prior_year_usd", F.sum(revenue).over(prior_year_window))
        .withColumn(
            "growth",
            fraction_of_total(revenue - prior_year_revenue, prior_year_revenue),
        )
    )


def estimate_margin_quantiles(order_lines_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the margin in each category."""
    revenue = F.col("net_revenue_usd")
    margin_pct = margin(F.col("gross_profit"), revenue).cast("double")
    return (
        current_lines(order_lines_df, "prod_cat", "net_revenue_usd", "gross_profit")
        .filter(revenue > 0)
        .groupBy("prod_cat")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(
                margin_pct, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("found"),
        )
        .select(
            "prod_cat",
            "line_count",
            *(
                F.get("found", index).alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )
