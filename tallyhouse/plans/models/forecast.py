"""Forecast a year of monthly revenue per category as a linear trend with multiplicative seasonality.

A single category's history is noisy, so both components are shrunk towards estimates pooled across all categories.
A category's own trend or seasonality contributes only where it deviates by more than noise explains. Reclassifying
a large product causes a level shift that a trend cannot capture, so recent residuals are used to correct the level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.frames import fill_defaults
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.intake.lines import current_lines
from tallyhouse.sources.scratch import materialize

# A deviation is significant once its square exceeds this multiple of the noise variance (two standard errors).
_SIGNIFICANCE_THRESHOLD = 4.0
# Candidate half-lives, in months, for the level correction. Each category uses the one with the lowest backtest error.
_HALF_LIVES = (3, 6, 12)


def forecast_year(records_df: DataFrame, first_year: int, year: int) -> DataFrame:
    """Forecast each month of ``year``, training on ``first_year`` through the preceding year.

    The result also includes actual revenue and a seasonal naive baseline: the same month of the previous year.
    """
    if year - first_year < 3:
        raise ValueError("A trend and its noise need at least three years of history.")
    monthly_df = materialize(_aggregate_monthly_revenue(records_df, first_year, year))
    history_df = monthly_df.filter(F.col("year") < year).withColumn(
        "revenue", F.col("revenue").cast("double")
    )
    actuals_df = monthly_df.groupBy("prod_cat", "month").agg(
        money_sum(F.when(F.col("year") == year, F.col("revenue"))).alias("actual_usd"),
        money_sum(F.when(F.col("year") == year - 1, F.col("revenue"))).alias(
            "baseline_usd"
        ),
    )
    components_df = materialize(
        _estimate_seasonality(history_df).join(_fit_trends(history_df), "prod_cat")
    )
    forecast = (_trend_level(F.lit(year)) + F.col("jump")) * F.col("season")
    return (
        actuals_df.join(components_df, ["prod_cat", "month"])
        .join(
            _estimate_level_shifts(
                history_df.join(components_df, ["prod_cat", "month"]), first_year
            ),
            "prod_cat",
        )
        .select(*actuals_df.columns, forecast.alias("forecast_usd"))
    )


def _aggregate_monthly_revenue(
    records_df: DataFrame, first_year: int, year: int
) -> DataFrame:
    """Return monthly revenue for categories with order lines before ``year``, filling missing months with 0."""
    revenue_df = (
        current_lines(records_df, "prod_cat", "year", "month", "net_revenue_usd")
        .filter(F.isnotnull("prod_cat") & F.col("year").between(first_year, year))
        .groupBy("prod_cat", "year", "month")
        .agg(money_sum("net_revenue_usd").alias("revenue"))
    )
    year_month = F.col("year") * 100 + F.col("month")
    return (
        revenue_df.groupBy("prod_cat")
        .agg(
            F.min("year").alias("since"),
            F.map_from_entries(F.collect_list(F.struct(year_month, "revenue"))).alias(
                "sold"
            ),
        )
        .filter(F.col("since") < year)
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(year))))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            "prod_cat",
            "year",
            "month",
            F.try_element_at("sold", year_month).alias("revenue"),
        )
        .transform(fill_defaults, {"revenue": 0})
    )


def _trend_level(year: Column) -> Column:
    """Return the annual revenue that a category's trend predicts for ``year``."""
    return F.col("mean") + F.col("slope") * (year - F.col("middle_year"))


def _fit_trends(history_df: DataFrame) -> DataFrame:
    """Fit a linear trend per category, given by its ``slope`` and its ``mean`` annual revenue at ``middle_year``."""
    yoy_change = F.col("revenue") - F.lag("revenue").over(
        Window.partitionBy("prod_cat").orderBy("year")
    )
    yearly_df = (
        history_df.groupBy("prod_cat", "year")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("change", yoy_change)
    )
    ols_slope = F.regr_slope("revenue", "year")
    residual_sum_squares = F.regr_syy("revenue", "year") - ols_slope * F.regr_sxy(
        "revenue", "year"
    )
    trends_df = yearly_df.groupBy("prod_cat").agg(
        F.avg("revenue").alias("mean"),
        F.avg("year").alias("middle_year"),
        ols_slope.alias("fitted"),
        (
            residual_sum_squares / (F.count("*") - 2) / F.regr_sxx("revenue", "year")
        ).alias("slope_variance"),
        F.median("change").alias("usual_change"),
    )
    pooled_growth_rate = trends_df.agg(
        F.coalesce(F.try_divide(F.sum("fitted"), F.sum("mean")), F.lit(0.0))
    ).scalar()
    # Use the median yearly change as the category's own slope so a single level shift is not mistaken for a trend.
    deviation = F.col("usual_change") - F.col("common")
    slope = F.col("common") + deviation * _shrinkage_weight(
        deviation * deviation, F.col("slope_variance")
    )
    trends_df = trends_df.withColumn("common", F.col("mean") * pooled_growth_rate)
    return trends_df.select("prod_cat", "mean", "middle_year", slope.alias("slope"))


def _estimate_level_shifts(fitted_df: DataFrame, first_year: int) -> DataFrame:
    """Estimate each category's recent annual offset from its trend, or 0 if no correction lowers backtest error."""
    elapsed_months = (F.col("year") - first_year) * 12 + F.col("month")
    prior_months_window = (
        Window.partitionBy("prod_cat")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    residual = F.col("residual")
    season = F.col("season")

    def score_candidate(predicted_shift: Column, latest_shift: Column) -> Column:
        error = F.sum(
            F.when(
                F.col("year") > first_year,
                F.pow(residual - F.zeroifnull(predicted_shift) * season, 2),
            )
        )
        return F.struct(error.alias("error"), F.zeroifnull(latest_shift).alias("jump"))

    running_shifts = {}
    candidates = [score_candidate(F.lit(0.0), F.lit(0.0))]
    for half_life in _HALF_LIVES:
        weight = F.pow(2.0, elapsed_months / half_life)
        name = f"jump_{half_life}"
        weighted_residual = F.sum(weight * residual)
        weighted_season = F.sum(weight * F.abs(season))
        running_shifts[name] = F.try_divide(
            weighted_residual.over(prior_months_window),
            weighted_season.over(prior_months_window),
        )
        candidates.append(
            score_candidate(
                F.col(name), F.try_divide(weighted_residual, weighted_season)
            )
        )
    return (
        fitted_df.withColumn(
            "residual", F.col("revenue") - _trend_level(F.col("year")) * season
        )
        .withColumns(running_shifts)
        .groupBy("prod_cat")
        .agg(F.least(*candidates)["jump"].alias("jump"))
    )


def _estimate_seasonality(history_df: DataFrame) -> DataFrame:
    """Estimate each month's share of annual revenue per category."""
    total_revenue = history_df.agg(F.sum("revenue")).scalar()
    pooled_df = history_df.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    pooled_df = pooled_df.select(
        "month",
        F.coalesce(F.try_divide("revenue", total_revenue), F.lit(1 / 12)).alias(
            "common"
        ),
    )
    monthly_stats_df = history_df.groupBy("prod_cat", "month").agg(
        F.avg("revenue").alias("mean"),
        (F.var_samp("revenue") / F.count("*")).alias("mean_variance"),
    )
    category_window = Window.partitionBy("prod_cat")
    deviation = F.col("mean") - F.col("common") * F.col("yearly")
    weight = _shrinkage_weight(
        F.sum(deviation * deviation).over(category_window),
        F.sum("mean_variance").over(category_window),
    )
    category_adjustment = F.coalesce(
        F.try_divide(weight * deviation, F.col("yearly")), F.lit(0.0)
    )
    return (
        lookup(monthly_stats_df, pooled_df, ["month"])
        .withColumn("yearly", F.sum("mean").over(category_window))
        .select(
            "prod_cat", "month", (F.col("common") + category_adjustment).alias("season")
        )
    )


def _shrinkage_weight(squared_deviation: Column, noise_variance: Column) -> Column:
    """Return the positive-part James-Stein weight: 0 for insignificant deviations, approaching 1 for large ones."""
    return F.greatest(
        1
        - F.try_divide(
            _SIGNIFICANCE_THRESHOLD * F.abs(noise_variance), squared_deviation
        ),
        F.lit(0.0),
    )
