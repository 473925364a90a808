"""Human-readable error report: the flagged record count, followed by each record's error messages and fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all

# Report templates.
REPORT_HEADER = (
    "FEHLERBERICHT\n" + "=" * 80 + "\n\nAnzahl fehlerhafter Datensätze: {count}\n"
)
ENTRY_TEMPLATE = "\nZeile %d (%s):\n" + "-" * 40 + "\n  • %s\n  Daten: %s\n"
MESSAGE_SEPARATOR = "\n  • "


def write_error_report(
    errors_df: DataFrame, delivery_col: str, order_by: Sequence[str], path: str
) -> int:
    """Write an error log as a text report and return its record count. Nothing is written if the log is empty.

    Each entry identifies its delivery by ``delivery_col``. The output is a new directory of part files that form the
    report when concatenated in name order. ``errors_df`` is scanned more than once, so it should be materialized.
    """
    flagged_count = errors_df.count()
    if flagged_count:
        entry = F.format_string(
            ENTRY_TEMPLATE,
            "row_num",
            F.col(delivery_col).cast("string"),
            F.array_join("errors", MESSAGE_SEPARATOR),
            F.to_json("fields", {"ignoreNullFields": "false"}),
        )
        # The header row has null sort keys, so it sorts first.
        header_df = errors_df.sparkSession.range(1).select(
            F.lit(REPORT_HEADER.format(count=flagged_count)).alias("heading")
        )
        union_all([header_df, errors_df]).orderBy(*order_by).select(
            F.coalesce("heading", entry)
        ).write.text(path)
    return flagged_count
