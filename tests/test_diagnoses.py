"""Tests for the physical plan of the join between eye exams and patient histories."""

from __future__ import annotations

from tallyhouse.operators import skew
from tallyhouse.plans.clinical.diagnoses import average_measures_by_history
from tallyhouse.sources.inputs import read_inputs
from tests.comparing import get_physical_plan


def test_patient_join_sizes_partitions_by_row_count_and_avoids_broadcast(
    spark, sample_dir, monkeypatch
):
    exams_df, histories_df, groups_df = read_inputs(
        spark, sample_dir, "eye_exams", "patient_histories", "diagnosis_groups"
    )
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 1)

    plan = get_physical_plan(
        average_measures_by_history(exams_df, histories_df, groups_df)
    )

    assert "SortMergeJoin [practice" in plan
    assert (
        plan.count(f", {exams_df.count() + histories_df.count()}), REPARTITION_BY_NUM")
        == 3
    )
