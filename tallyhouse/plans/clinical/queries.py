"""Queries that load and analyse the practices' patient histories and exams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.clinical import diagnoses
from tallyhouse.plans.clinical.classifier import predict_diagnoses
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.layer import Layer

TRAINING_CUTOFF_DATE = date(2023, 1, 1)


def diagnosis_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's prior diagnoses, one row per code, with its group and chapter."""
    tables = read_inputs(
        spark, data_dir, "patient_histories", "diagnosis_groups", "diagnosis_chapters"
    )
    return diagnoses.classify_history(*tables)


def diagnosis_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare practices by the share of their patients with a prior diagnosis in each chapter."""
    return diagnoses.prevalence(
        *read_inputs(spark, data_dir, "patient_histories", "diagnosis_groups")
    )


def eye_measures_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the eye measurements by eye diagnosis and by chapter of the patients' prior diagnoses."""
    tables = read_inputs(
        spark, data_dir, "eye_exams", "patient_histories", "diagnosis_groups"
    )
    return diagnoses.average_measures_by_history(*tables)


def eye_diagnosis_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a diagnosis for unlabelled exams and exams from 2023 onward, training on the earlier ones."""
    return predict_diagnoses(
        read_input(spark, data_dir, "eye_exams"), TRAINING_CUTOFF_DATE
    )
