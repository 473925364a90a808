"""Streaming validation of raw text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.warehouse.validation import validate
from tallyhouse.sources.inputs import SALES_FIELDS
from tallyhouse.sources.layer import LayerTransaction
from tallyhouse.sources.schema import Field, Model, Table, make_fields
from tallyhouse.streaming.feed import StreamingPipeline

CLEAN = "clean"

RULE_COUNTS = Table(
    "rule_counts",
    (Field("load_date", "date"), Field("rule", "string"), Field("records", "bigint")),
    key=("load_date", "rule"),
)
ERROR_LOG = Table(
    "error_log",
    (
        Field("load_date", "date"),
        Field("row_num", "bigint"),
        *make_fields("array<string>", "rules", "messages"),
        *make_fields("string", *SALES_FIELDS),
    ),
    key=("load_date", "row_num"),
)
VALIDATION = Model("validation", (RULE_COUNTS, ERROR_LOG))


def validate_batch(draft: LayerTransaction, records: DataFrame) -> None:
    """Append flagged records to the error log and update the counts per delivery and rule type.

    The rules are evaluated only once: counts are derived from the newly logged rows, and all other records count as
    clean.
    """
    initial_snapshot = draft.snapshot()
    flagged_df = validate(records).filter("flagged")
    finding_columns = (
        F.array_distinct("findings.kind").alias("rules"),
        F.col("findings.message").alias("messages"),
    )
    draft.append(
        {
            ERROR_LOG.name: flagged_df.select(
                "load_date", "row_num", *finding_columns, "raw.*"
            )
        }
    )

    logged_df = draft.added_since(initial_snapshot, ERROR_LOG.name)
    totals_and_deltas = (
        draft[RULE_COUNTS.name],
        logged_df.select("load_date", F.explode("rules"), F.lit(1)),
        records.select("load_date", F.lit(CLEAN), F.lit(1)),
        logged_df.select("load_date", F.lit(CLEAN), F.lit(-1)),
    )
    grouped_counts = union_all(
        df.toDF(*RULE_COUNTS.columns) for df in totals_and_deltas
    ).groupBy(*RULE_COUNTS.key)
    draft.replace(
        {
            RULE_COUNTS.name: grouped_counts.agg(
                F.sum("records").alias("records")
            ).filter("records > 0")
        }
    )


FEED = StreamingPipeline("export_records", VALIDATION, validate_batch)
