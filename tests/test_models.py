"""Tests for model accuracy on holdout data, holdout leakage, and empty or degenerate training data."""

from __future__ import annotations

import math
from datetime import date

import numpy
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.clinical.classifier import predict_diagnoses
from tallyhouse.plans.clinical.queries import eye_diagnosis_classifier
from tallyhouse.plans.intake.sql import CURRENT_LINES
from tallyhouse.plans.models import queries
from tallyhouse.plans.models.costs import impute_costs
from tallyhouse.plans.models.forecast import forecast_year
from tallyhouse.plans.models.segments import segment_customers
from tallyhouse.sources.inputs import read_input
from tests.comparing import assert_matches_sql, rows_of, run_sql
from tests.made_up import input_table, order_lines

NEW_YEAR = date(2023, 1, 1)

ACTUALS_SQL = f"""
SELECT prod_cat, due AS month, coalesce(sum(net) FILTER (year = 2023 AND month = due), 0) AS actual_usd,
       coalesce(sum(net) FILTER (year = 2022 AND month = due), 0) AS baseline_usd
FROM (SELECT *, unnest(range(1, 13)) AS due FROM {CURRENT_LINES}) WHERE prod_cat IS NOT NULL
GROUP BY prod_cat, due HAVING bool_or(year BETWEEN 2016 AND 2022)
"""
LINES_TO_ESTIMATE_SQL = f"""
SELECT order_number, order_item, if(costs_usd IS NULL, 'missing', 'holdout') AS role, costs_usd FROM {CURRENT_LINES}
WHERE revenue_usd IS NOT NULL AND (costs_usd IS NULL OR load_date >= '2023-01-01')
"""
CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, DATE '2024-01-01' - max(order_date) AS recency_days, count(DISTINCT order_number) AS order_count,
       sum(net) AS net_revenue_usd
FROM {CURRENT_LINES} WHERE customer_id IS NOT NULL AND order_date < '2024-01-01' GROUP BY customer_id
"""


def run_forecast(spark, sales):
    overrides = (
        {
            "order_number": n,
            "prod_cat": name,
            "order_date": date(year, month, 1),
            "revenue_usd": net,
            "discount_usd": 0,
        }
        for n, (name, year, month, net) in enumerate(sales)
    )
    return forecast_year(order_lines(spark, *overrides), 2016, 2023).collect()


def test_forecast_beats_prior_year_baseline(spark, sample_dir):
    rows = queries.revenue_forecast(spark, sample_dir).collect()

    error = sum(abs(row.forecast_usd - float(row.actual_usd)) for row in rows)
    assert error < 0.9 * float(
        sum(abs(row.baseline_usd - row.actual_usd) for row in rows)
    )


@pytest.mark.parametrize("year", [2020, 2021, 2022])
def test_forecast_beats_baseline_in_backtests_on_larger_dataset(spark, data_root, year):
    rows = forecast_year(
        read_input(spark, f"{data_root}/sf0.1", "order_lines"), queries.FIRST_YEAR, year
    ).collect()

    error = sum(abs(row.forecast_usd - float(row.actual_usd)) for row in rows)
    assert error < float(sum(abs(row.baseline_usd - row.actual_usd) for row in rows))


def test_forecast_fits_category_trend_and_seasonality_and_ignores_target_year(spark):
    sales = [("summer", year, 7, 1000) for year in range(2016, 2023)]
    sales += [
        ("winter", year, 1, 100 + 10 * (year - 2016)) for year in range(2016, 2023)
    ] + [("winter", 2023, 3, 5000)]

    rows = run_forecast(spark, sales)

    expected = {("summer", 7): 1000, ("winter", 1): 170}
    assert len(rows) == 24
    assert all(
        row.forecast_usd == pytest.approx(expected.get(row[:2], 0), abs=3)
        for row in rows
    )


def test_forecast_handles_product_category_change(spark):
    sales = [
        (name, year, month, net)
        for year in range(2016, 2023)
        for month in range(1, 13)
        for name, net in [
            ("old", 100),
            ("new", 100),
            ("old" if (year, month) < (2021, 5) else "new", 300),
        ]
    ]

    expected = {"old": 100, "new": 400}
    assert all(
        row.forecast_usd == pytest.approx(expected[row.prod_cat], rel=0.05)
        for row in run_forecast(spark, sales)
    )


def test_cost_imputation_beats_global_ratio_baseline_without_holdout_leakage(
    spark, sample_dir
):
    records = read_input(spark, sample_dir, "order_lines")
    perturbed_df = records.withColumn(
        "costs_usd", F.expr("IF(load_date >= '2023-01-01', 3, 1) * costs_usd")
    )
    train_filter = (
        "revenue_usd IS NOT NULL AND costs_usd IS NOT NULL AND load_date < '2023-01-01'"
    )
    ratio_sql = f"(SELECT sum(costs_usd) / sum(revenue_usd) FROM {CURRENT_LINES} WHERE {train_filter})"
    baseline_sql = f"SELECT sum(abs(revenue_usd * {ratio_sql} - costs_usd)) FROM {CURRENT_LINES} WHERE NOT ({train_filter})"

    estimates = impute_costs(records, NEW_YEAR)

    assert_matches_sql(
        estimates.drop("predicted_costs_usd"), sample_dir, LINES_TO_ESTIMATE_SQL
    )
    error = estimates.agg(
        F.sum(F.abs(F.col("predicted_costs_usd") - F.col("costs_usd")))
    ).first()[0]
    assert error <= 0.6 * run_sql(sample_dir, baseline_sql)[1][0][0]
    assert rows_of(impute_costs(perturbed_df, NEW_YEAR).drop("costs_usd")) == rows_of(
        estimates.drop("costs_usd")
    )


def test_cost_imputation_falls_back_from_product_to_category_to_global_to_zero(spark):
    no_product = {"product_id": None, "prod_cat": None, "revenue_usd": "10"}
    cases = [{"sales_quantity": -4}, {"product_id": "new"}, no_product]
    records = order_lines(
        spark,
        {},
        *({"order_number": 2 + n, "costs_usd": None, **c} for n, c in enumerate(cases)),
    )

    trained_df, untrained_df = (
        impute_costs(records, cutoff) for cutoff in (NEW_YEAR, date(2000, 1, 1))
    )

    assert [row[-1] for row in rows_of(trained_df)] == pytest.approx(
        [-120, 60, 6], rel=0.001
    )
    assert [row[-1] for row in rows_of(untrained_df)] == [0, 0, 0, 0]


def test_segments_are_compact_and_non_empty(spark, sample_dir):
    rows = queries.customer_segments(spark, sample_dir).collect()

    segments = numpy.array([row.segment for row in rows])
    points = numpy.log1p(
        numpy.array([row[1:4] for row in rows], dtype=float).clip(min=0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    distances = numpy.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert distances[segments, range(len(rows))].sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("customers", [1, 3])
def test_identical_customers_share_one_segment(spark, customers):
    records = order_lines(
        spark, *({"order_number": n, "customer_id": n} for n in range(customers))
    )

    assert (
        rows_of(segment_customers(records, NEW_YEAR), "segment") == [(0,)] * customers
    )


def test_classifier_splits_exams_into_training_and_prediction_sets(spark):
    # These patients and measurements are synthetic.
    def make_exam(patient_id, diagnosis, tensio, exam_date, visus=0.5):
        measures = {"tensio": tensio, "refraktion": visus * 4, "visus": visus}
        return {
            "source_file": "x",
            "patient_id": patient_id,
            "diagnose": diagnosis,
            "untersuchungsdatum": exam_date,
            **measures,
        }

    train_exams = [
        make_exam(0, " h40.1", 28.0 + n / 9, "1.2.2022", 0.2 + n / 300)
        for n in range(30)
    ]
    train_exams += [
        make_exam(0, "H25.8", 14.0 + n / 9, "31.12.2022", 0.6 + n / 300)
        for n in range(30)
    ]
    other_exams = [
        *[make_exam(1, "H25.8", 29.0, "1.1.2023", 0.2)] * 2,
        make_exam(2, "unclear", 15.0, "1.2.2022", 0.6),
        make_exam(3, "H35.3", 150.0, "30.2.2022", 0.65),
        make_exam(4, None, float("nan"), "1.1.2023"),
        make_exam(5, None, None, "1.1.2023"),
    ]

    predictions_df = predict_diagnoses(
        input_table(spark, "eye_exams", *train_exams, *other_exams), NEW_YEAR
    )
    untrained_df = predict_diagnoses(
        input_table(spark, "eye_exams", *other_exams), NEW_YEAR
    )

    assert rows_of(predictions_df, "patient_id", "label", "predicted") == [
        (1, "H25.8", "H40.1"),
        (2, None, "H25.8"),
        (3, "H35.3", "H25.8"),
    ]
    assert rows_of(untrained_df, "predicted") == [(None,)] * 3
