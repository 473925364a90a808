"""Map diagnosis codes to groups and chapters, and aggregate metrics by chapter."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.skew import num_partitions_for_tables
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.clinical.records import (
    MEASURES,
    PATIENT,
    clean_code,
    history_codes,
    of_patients,
    well_formed,
)
from tallyhouse.sources.scratch import materialize

# All three-character prefixes of a well-formed code: A00 to Z99.
_CODE_STEMS = " ".join(
    f"{letter}{number:02d}" for letter in ascii_uppercase for number in range(100)
)


def build_stem_group_lookup(groups: DataFrame) -> DataFrame:
    """Map each three-character code stem to its group. If ranges overlap, use the one with the lowest start.

    Expanding the ranges yields at most 2,600 rows and turns the range join into an equi-join.
    """
    stems_in_range = F.filter(
        F.split(F.lit(_CODE_STEMS), " "),
        lambda stem: stem.between(F.col("code_from"), F.col("code_to")),
    )
    stems = groups.select(
        F.explode(stems_in_range).alias("stem"),
        F.col("code_from").alias("group_from"),
        F.col("title").alias("group_title"),
        "chapter",
    )
    return first_per_key(
        stems, ["stem"], ["group_from"], ["group_from", "group_title", "chapter"]
    )


def with_diagnosis_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the group and chapter for each row's cleaned ``code``, plus a ``status`` explaining unmatched codes."""
    stems = df.withColumn("stem", F.substring(well_formed("code"), 1, 3))
    status = (
        F.when(F.isnull("stem"), "malformed")
        .when(F.isnull("group_from"), "no_group")
        .otherwise("ok")
    )
    return (
        stems.join(F.broadcast(build_stem_group_lookup(groups)), "stem", "left")
        .withColumn("status", status)
        .drop("stem")
    )


def classify_history(
    histories: DataFrame, groups: DataFrame, chapters: DataFrame
) -> DataFrame:
    """Return one row per patient and distinct history code, with its group and chapter."""
    classified = with_diagnosis_groups(
        history_codes(histories).dropna().distinct(), groups
    )
    with_titles = lookup(
        classified, chapters.withColumnRenamed("title", "chapter_title"), ["chapter"]
    )
    return with_titles.select(
        *PATIENT,
        "code",
        "status",
        "group_from",
        "group_title",
        "chapter",
        "chapter_title",
    )


def collect_patient_chapters(histories: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per patient with a history, with an array of its distinct ``chapters``."""
    classified = with_diagnosis_groups(history_codes(histories), groups)
    return classified.groupBy(*PATIENT).agg(F.collect_set("chapter").alias("chapters"))


def prevalence(histories: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the share of patients with a prior diagnosis in each chapter, per practice and overall."""
    # Append a null chapter for every patient, so the null group holds the practice's total patient count.
    exploded_chapter = F.explode(F.array_append("chapters", F.lit(None).cast("bigint")))
    counts = materialize(
        collect_patient_chapters(histories, groups)
        .select("practice", exploded_chapter.alias("chapter"))
        .groupBy("practice", "chapter")
        .agg(F.count("*").alias("affected"))
    )
    practice_sizes = counts.filter(F.isnull("chapter")).select(
        "practice", F.col("affected").alias("patients")
    )
    affected = counts.dropna(subset="chapter")
    chapter_totals = affected.groupBy("chapter").agg(
        F.sum("affected").alias("all_affected")
    )
    return lookup(
        lookup(affected, practice_sizes, ["practice"]),
        chapter_totals,
        ["chapter"],
        skew_from=affected,
    ).select(
        "practice",
        "chapter",
        "affected",
        "patients",
        (F.col("affected") / F.col("patients")).alias("prevalence"),
        (F.col("all_affected") / practice_sizes.agg(F.sum("patients")).scalar()).alias(
            "overall_prevalence"
        ),
    )


def average_measures_by_history(
    exams: DataFrame, histories: DataFrame, groups: DataFrame
) -> DataFrame:
    """Average the measurements by eye diagnosis and history chapter. The chapter is null for patients with none.

    Exams are pre-aggregated per patient before the join, so patients with many exams do not cause skew.

    Both tables compress well, so file size is a poor estimate of data size. Partition counts are therefore based on
    row counts, deduplication runs after a repartition instead of in the scan task, and histories are never broadcast.
    """
    num_partitions = num_partitions_for_tables(exams, histories)
    partial_aggs = [
        agg_func(finite_or_null(measure)).alias(f"{measure}_{name}")
        for measure in MEASURES
        for name, agg_func in (("sum", F.sum), ("count", F.count))
    ]
    per_patient = (
        of_patients(exams.repartition(num_partitions, *exams.columns).distinct())
        .withColumn("diagnose", well_formed(clean_code("diagnose")))
        .dropna(subset="diagnose")
        .groupBy(*PATIENT, "diagnose")
        .agg(F.count("*").alias("exams"), *partial_aggs)
    )
    means = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"mean_{name}")
        for name in MEASURES
    ]
    chapters = collect_patient_chapters(histories, groups).repartition(
        num_partitions, *PATIENT
    )
    return (
        per_patient.repartition(num_partitions, *PATIENT)
        .join(chapters.hint("merge"), list(PATIENT), "left")
        .withColumn("chapter", F.explode_outer("chapters"))
        .groupBy("diagnose", "chapter")
        .agg(F.sum("exams").alias("exams"), F.count("*").alias("patients"), *means)
    )
