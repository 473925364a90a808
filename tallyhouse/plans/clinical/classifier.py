"""A robust naive Bayes classifier that predicts an eye diagnosis from pressure, refraction and acuity.

Some measurements are off by a factor of ten. Each class is therefore fitted with medians and quartiles and modelled
with Student's t distribution, whose heavy tails keep one outlier from outweighing two valid measurements.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_full_year_date
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.sketches import median_and_iqr
from tallyhouse.plans.clinical.records import MEASURES, clean_code, well_formed
from tallyhouse.sources.scratch import materialize

_DEGREES_OF_FREEDOM = 4
# The interquartile range of Student's t distribution with these degrees of freedom at unit scale.
_MAD_SCALE_FACTOR = 1.481
# Shrink each class's IQR towards the overall IQR with this many pseudo-observations, so rare classes are not overconfident.
_PRIOR_SAMPLE_SIZE = 5
_DECIMAL_PLACES = 2
_MAX_ABS_MEASUREMENT = 1000


def predict_diagnoses(exams_df: DataFrame, training_cutoff: date) -> DataFrame:
    """Train on labelled exams before ``training_cutoff`` and return all other complete exams with a ``predicted`` diagnosis."""
    is_complete = F.least(
        *(F.isnotnull(finite_or_null(measure)) for measure in MEASURES)
    )
    is_before_cutoff = F.coalesce(
        to_full_year_date("untersuchungsdatum") < F.lit(training_cutoff), F.lit(False)
    )
    labelled_df = materialize(
        exams_df.filter(is_complete)
        .distinct()
        .withColumn("label", well_formed(clean_code("diagnose")))
        .withColumn("trains", F.isnotnull("label") & is_before_cutoff)
    )
    class_costs = F.transform(
        "classes",
        lambda class_params: F.struct(
            _negative_log_probability(class_params).alias("cost"),
            class_params["label"].alias("label"),
        ),
    )
    return (
        labelled_df.filter(~F.col("trains"))
        .withColumn(
            "classes", _fit_class_parameters(labelled_df.filter("trains")).scalar()
        )
        .withColumn("predicted", F.array_min(class_costs)["label"])
        .select(
            "source_file",
            "patient_id",
            "untersuchungsdatum",
            *MEASURES,
            "label",
            "predicted",
        )
    )


def _fit_class_parameters(training_df: DataFrame) -> DataFrame:
    """Return a single row with an array of per-class parameters. The diagnosis code format bounds the array's length."""
    stat_exprs = [
        median_and_iqr(
            measure, places=_DECIMAL_PLACES, limit=_MAX_ABS_MEASUREMENT
        ).alias(measure)
        for measure in MEASURES
    ]
    class_stats_df = training_df.groupBy("label").agg(
        F.count("*").alias("exams"), *stat_exprs
    )
    distribution_params = []
    for measure in MEASURES:
        weighted_iqr_sum = F.col("exams") * F.col(
            f"{measure}.spread"
        ) + _PRIOR_SAMPLE_SIZE * F.col(f"overall.{measure}.spread")
        smoothed_iqr = F.greatest(
            weighted_iqr_sum / (F.col("exams") + _PRIOR_SAMPLE_SIZE),
            F.lit(10**-_DECIMAL_PLACES),
        )
        distribution_params.append(
            F.struct(
                f"{measure}.centre", (smoothed_iqr / _MAD_SCALE_FACTOR).alias("scale")
            ).alias(measure)
        )
    class_stats_df = class_stats_df.withColumn(
        "overall", training_df.agg(F.struct(*stat_exprs)).scalar()
    )
    return class_stats_df.agg(
        F.collect_list(F.struct("label", "exams", *distribution_params))
    )


def _negative_log_probability(class_params: Column) -> Column:
    """Return the negative log joint probability of a class and the row's measurements, up to an additive constant."""
    neg_log_prob = -F.ln(class_params["exams"])
    for measure in MEASURES:
        scale = class_params[measure]["scale"]
        scaled_residual = (F.col(measure) - class_params[measure]["centre"]) / scale
        neg_log_prob += F.ln(scale) + (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(
            scaled_residual * scaled_residual / _DEGREES_OF_FREEDOM
        )
    return neg_log_prob
