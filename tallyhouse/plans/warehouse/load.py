"""Load the warehouse. Loads only insert keys that are not already stored, so they are safe to rerun."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import constant_table, row_counts, sum_by_name
from tallyhouse.operators.merge import insert_if_absent
from tallyhouse.plans.intake.exports import DELIVERY_ORDER, FILE_ORDER, SALES_LAYOUT
from tallyhouse.plans.warehouse import tables
from tallyhouse.plans.warehouse.error_report import write_error_report
from tallyhouse.plans.warehouse.model import (
    DIMENSIONS,
    ERROR_REPORTS,
    FACT_SALES,
    LOAD_COUNTS,
    MERGE_COUNTS,
    REFUSED_FACTS,
)
from tallyhouse.plans.warehouse.validation import clean, error_log, validate
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import Layout, read_records
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's counts of flagged records and rejected facts, and the path of its error report, if any."""

    flagged: int
    refused: int
    error_report: str | None


@dataclass(frozen=True)
class MergeCounts:
    """Row counts for a fact merge. Skipped facts had a key that was already stored or duplicated in the batch."""

    inserted: int
    skipped: int
    refused: int


def load_exports(
    warehouse: Layer, path: str, layout: Layout = SALES_LAYOUT
) -> LoadResult:
    """Validate the export files under ``path``, load their dimensions and facts, and write an error report.

    The tables, counts and report are published as a single version.
    """
    spark, draft = warehouse.spark, warehouse.draft()
    with scratch_scope(spark):
        validated_df = read_records(spark, path, layout, _validate_for_storage)

        def write_tables() -> None:
            insert_if_absent(draft, tables.build_dimensions(validated_df, FILE_ORDER))
            insert_if_absent(draft, _build_fact_candidates(validated_df, FILE_ORDER))

        def write_report() -> LoadResult:
            flagged_count, rejected_count = validated_df.agg(
                F.count_if("flagged"), F.count("refusal")
            ).first()
            if not flagged_count and not rejected_count:
                return LoadResult(0, 0, None)
            report_path = draft.add_report(ERROR_REPORTS)
            write_error_report(
                error_log(validated_df, FILE_ORDER, with_refused=True),
                "file_name",
                FILE_ORDER,
                report_path,
            )
            return LoadResult(flagged_count, rejected_count, report_path)

        _, result = run_concurrently(spark, write_tables, write_report)
        error_counts_df = constant_table(
            spark,
            [("Errors", result.flagged), ("Refused", result.refused)],
            LOAD_COUNTS.ddl,
        )
        draft.replace(
            {LOAD_COUNTS.name: row_counts(draft).union(error_counts_df)}
        ).publish()
    log.info("Loaded %s into %s: %s", path, warehouse.path, result)
    return result


def merge_facts(warehouse: Layer, records: DataFrame) -> MergeCounts:
    """Insert facts from raw text records. On a key conflict, keep the stored row, or else the earliest record."""
    with scratch_scope(warehouse.spark):
        staged_df = stage_cleaned_records(records)
        incoming_count, rejected_count = staged_df.agg(
            F.count("order_item"), F.count("refusal")
        ).first()
        draft = insert_if_absent(
            warehouse.draft(), _build_fact_candidates(staged_df, DELIVERY_ORDER)
        )
    inserted_count = draft.added_since(warehouse, FACT_SALES.name).count()
    counts = MergeCounts(
        inserted_count, incoming_count - rejected_count - inserted_count, rejected_count
    )
    draft.replace(
        {
            MERGE_COUNTS.name: constant_table(
                warehouse.spark, [astuple(counts)], MERGE_COUNTS.ddl
            )
        }
    ).publish()
    log.info("Merged facts into %s: %s", warehouse.path, counts)
    return counts


def quarantine_and_list_rejects(
    warehouse: Layer, records: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Quarantine records that do not fit the fact schema, and return all records a merge into ``stored_facts`` excludes."""
    staged_df = stage_cleaned_records(records)
    insert_if_absent(
        warehouse.draft(),
        {REFUSED_FACTS.name: tables.build_refused_facts(staged_df, DELIVERY_ORDER)},
    ).publish()
    return tables.find_rejected_records(staged_df, stored_facts, DELIVERY_ORDER)


def stage_cleaned_records(records: DataFrame) -> DataFrame:
    """Clean and materialize text records for reuse by fact and order jobs. Only rejected records keep raw fields."""
    cleaned_df = clean(records).drop(
        "cust_descr",
        "city",
        "country",
        "prod_descr",
        "prod_cat",
        "cat_descr",
        "division",
    )
    return materialize(
        cleaned_df.withColumn("raw", F.when(F.isnotnull("refusal"), F.col("raw")))
    )


def summarize_load(records: DataFrame) -> DataFrame:
    """Return the table and error counts that loading the raw text records would produce, ignoring stored rows."""
    renamed_df = tables.rename_to_warehouse_columns(validate(records))
    # Dimensions count distinct keys. Facts and errors use a constant key and count its rows.
    dimension_keys = {
        table.name: F.col(table.key[0]).cast("string") for table in DIMENSIONS
    }
    constant_keys = {
        FACT_SALES.name: F.when(F.isnotnull("order_item"), ""),
        "Errors": F.when(F.col("flagged"), ""),
    }
    keys_df = renamed_df.select(
        *(
            key_expr.alias(name)
            for name, key_expr in (dimension_keys | constant_keys).items()
        )
    )
    weight = (
        F.when(F.isnull("key"), 0)
        .when(F.col("name").isin(*constant_keys), F.col("count"))
        .otherwise(1)
    )
    counts_df = (
        keys_df.unpivot([], None, "name", "key")
        .groupBy("name", "key")
        .count()
        .select("name", weight)
    )
    return sum_by_name(counts_df, dimension_keys | constant_keys).toDF(
        *LOAD_COUNTS.columns
    )


def _validate_for_storage(records: DataFrame) -> DataFrame:
    """Validate records, keeping raw fields only for rows that go to the error report or quarantine."""
    return validate(records).withColumn(
        "raw", F.when(F.col("flagged") | F.isnotnull("refusal"), F.col("raw"))
    )


def _build_fact_candidates(
    cleaned_df: DataFrame, order_by: tuple[str, str]
) -> dict[str, DataFrame]:
    return {
        FACT_SALES.name: tables.build_facts(cleaned_df, order_by),
        REFUSED_FACTS.name: tables.build_refused_facts(cleaned_df, order_by),
    }
