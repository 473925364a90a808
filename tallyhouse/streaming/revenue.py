"""Incrementally maintain monthly revenue from new, duplicate, corrected and late-arriving order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import MONEY_TYPE
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import range_partition_expr, upsert
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.intake.lines import (
    LINE_KEY,
    has_line_key,
    latest_first_order,
    with_reporting_columns,
)
from tallyhouse.sources.layer import LayerTransaction
from tallyhouse.sources.schema import Field, Model, Table, make_fields
from tallyhouse.streaming.feed import StreamingPipeline

_GROUP_FIELDS = (*make_fields("int", "year", "month"), Field("sales_org", "string"))
_AMOUNT_COLUMNS = ("net_revenue_usd", "gross_profit")

COUNTED_LINES = Table(
    "counted_lines",
    (
        Field("order_number", "bigint"),
        Field("order_item", "int"),
        Field("load_date", "date"),
        Field("row_num", "bigint"),
        *_GROUP_FIELDS,
        *make_fields(MONEY_TYPE, *_AMOUNT_COLUMNS),
    ),
    key=LINE_KEY,
    partition=range_partition_expr("order_number"),
    comment="What each line adds to the summary now, so that a correction can take it back",
)
MONTHLY_REVENUE = Table(
    "monthly_revenue",
    (
        *_GROUP_FIELDS,
        Field("transactions", "bigint"),
        *make_fields(MONEY_TOTAL_TYPE, *_AMOUNT_COLUMNS),
    ),
    key=("year", "month", "sales_org"),
)
LIVE_REVENUE = Model("live_revenue", (COUNTED_LINES, MONTHLY_REVENUE))


def book_batch(draft: LayerTransaction, records: DataFrame) -> None:
    """Upsert the batch's order lines and apply the resulting deltas to the monthly summary."""
    changes = upsert(
        draft,
        COUNTED_LINES.name,
        with_reporting_columns(records.filter(has_line_key())),
        _get_latest_lines,
    )
    totals_and_deltas = (
        draft[MONTHLY_REVENUE.name],
        _build_revenue_deltas(changes.added, 1),
        _build_revenue_deltas(changes.removed, -1),
    )
    sum_exprs = [
        F.sum(measure).alias(measure) for measure in MONTHLY_REVENUE.attributes
    ]
    summary = (
        union_all(totals_and_deltas)
        .groupBy(*MONTHLY_REVENUE.key)
        .agg(*sum_exprs)
        .filter("transactions > 0")
    )
    draft.replace({MONTHLY_REVENUE.name: summary})


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return first_per_key(
        lines, LINE_KEY, latest_first_order(), COUNTED_LINES.attributes
    )


def _build_revenue_deltas(lines: DataFrame, sign: int) -> DataFrame:
    signed_amounts = [
        (F.col(amount) * sign).alias(amount) for amount in _AMOUNT_COLUMNS
    ]
    return lines.dropna(subset="year").select(
        *MONTHLY_REVENUE.key, F.lit(sign).alias("transactions"), *signed_amounts
    )


FEED = StreamingPipeline("order_lines", LIVE_REVENUE, book_batch)
