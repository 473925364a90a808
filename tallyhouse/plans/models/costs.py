"""Impute missing order line costs, which the mart treats as 0 and therefore overstates profit.

There are two estimators: quantity times the product's unit cost, adjusted for yearly drift, and revenue times the
product's typical cost-to-revenue ratio. Each product uses the one with the lower spread in the training data. Both
use medians in log space, so they are robust to free items, nominal prices and conversion errors. Unseen products
fall back to their category's cost ratio, then to the global ratio.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sketches import median_and_iqr
from tallyhouse.plans.intake.lines import LINE_KEY, current_lines
from tallyhouse.session import map_concurrently
from tallyhouse.sources.scratch import materialize

_FEATURE_COLUMNS = (
    "load_date",
    "product_id",
    "prod_cat",
    "sales_quantity",
    "revenue_usd",
)
# Quantize log prices to three decimal places, a relative precision of 0.1%.
_LOG_QUANTIZATION = {"places": 3, "limit": 50}


def impute_costs(records_df: DataFrame, holdout_from: date) -> DataFrame:
    """Train on lines with known costs loaded before ``holdout_from`` and predict costs for the remaining lines.

    ``role`` is ``missing`` for lines without costs and ``holdout`` for lines with actual costs to evaluate against.
    """
    lines_df = materialize(
        current_lines(records_df, *_FEATURE_COLUMNS, "costs_usd").dropna(
            subset="revenue_usd"
        )
    )
    lines_df = lines_df.withColumn(
        "years", F.date_diff("load_date", F.lit(holdout_from)) / 365.25
    )
    is_training = F.isnotnull("costs_usd") & (F.col("load_date") < F.lit(holdout_from))
    predictions_df = _predict_costs(
        lines_df.filter(is_training), lines_df.filter(~is_training)
    )
    role = F.when(F.isnull("costs_usd"), "missing").otherwise("holdout")
    return predictions_df.select(
        *LINE_KEY, role.alias("role"), "costs_usd", "predicted_costs_usd"
    )


def _predict_costs(training_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    log_costs_df = training_df.withColumns(
        {
            "log_unit": _log_costs_per("sales_quantity"),
            "log_share": _log_costs_per("revenue_usd"),
        }
    )
    drift = F.col("years") * _estimate_yearly_drift(log_costs_df)
    ratio_stats = median_and_iqr("log_share", **_LOG_QUANTIZATION)
    product_stats_df = log_costs_df.groupBy("product_id").agg(
        median_and_iqr(F.col("log_unit") - drift, **_LOG_QUANTIZATION).alias("unit"),
        ratio_stats.alias("share"),
    )
    category_stats_df = log_costs_df.groupBy("prod_cat").agg(
        ratio_stats["centre"].alias("category_share")
    )
    products_df, categories_df = map_concurrently(
        lines_df.sparkSession, materialize, [product_stats_df, category_stats_df]
    ).values()
    global_log_ratio = log_costs_df.agg(ratio_stats["centre"]).scalar()

    use_unit_cost = F.coalesce(
        F.col("unit.spread") <= F.col("share.spread"), F.lit(True)
    )
    cost_from_quantity = F.when(
        use_unit_cost, F.col("sales_quantity") * F.exp(F.col("unit.centre") + drift)
    )
    cost_from_revenue = F.col("revenue_usd") * F.exp(
        F.coalesce("share.centre", "category_share", global_log_ratio)
    )
    enriched_df = lookup(
        lookup(lines_df, products_df, ["product_id"]),
        categories_df,
        ["prod_cat"],
        skew_from=lines_df,
    )
    return enriched_df.withColumn(
        "predicted_costs_usd",
        F.coalesce(finite_or_null(cost_from_quantity), cost_from_revenue, F.lit(0.0)),
    )


def _log_costs_per(denominator: str) -> Column:
    """Return the log of costs divided by ``denominator``, or null if the ratio is not positive."""
    return F.ln(F.try_divide(F.col("costs_usd").cast("double"), denominator))


def _estimate_yearly_drift(log_costs_df: DataFrame) -> float:
    """Estimate the yearly change in log unit cost as the median of per-product slopes, weighted by line count."""
    slopes_df = log_costs_df.groupBy("product_id").agg(
        F.regr_slope("log_unit", "years").alias("slope"),
        F.count("log_unit").alias("lines"),
    )
    return (
        slopes_df.agg(
            median_and_iqr("slope", places=4, limit=1, weight="lines")["centre"]
        ).first()[0]
        or 0.0
    )
