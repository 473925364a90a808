"""Build the mart's sales fact table from a mapping of vault tables."""

from __future__ import annotations

from collections import ChainMap
from itertools import compress, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import measures
from tallyhouse.functions.dates import date_from_key
from tallyhouse.functions.numbers import AMOUNT_TYPE
from tallyhouse.operators.frames import fill_defaults
from tallyhouse.operators.joins import lookup, materialize_unless_broadcastable
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.ranges import RangePartitioner
from tallyhouse.operators.skew import (
    repartition_by_key,
    num_shuffle_partitions,
    num_partitions_for_tables,
)
from tallyhouse.plans.intake.exports import AMOUNT_FIELDS
from tallyhouse.plans.intake.lines import LINE_KEY
from tallyhouse.plans.mart.dimensions import (
    Tables,
    get_members_with_latest_attributes,
    get_hub_members,
)
from tallyhouse.plans.mart.model import FACT_SALES, REJECTED_FACTS
from tallyhouse.plans.vault import model as vault_model
from tallyhouse.session import run_concurrently

_MIN_FACTS_PER_TASK = 20_000
# Decimal types that Spark stores in a single 64-bit word. Each column is cast to the last one that is lossless.
_NARROW_AMOUNTS = ("decimal(18,6)", "decimal(15,2)")

# Default values for null order line attributes.
DEFAULTS = {
    "sales_quantity": 0,
    "unit_of_measure": "ST",
    "currency": "EUR",
} | dict.fromkeys(AMOUNT_FIELDS, 0)

# Maps hub ID columns to dimension keys, in tie-breaking order for facts of the same order line.
_DIMENSION_KEYS = {
    vault_model.DATE.id: "date_key",
    vault_model.CUSTOMER.id: "customer_key",
    vault_model.PRODUCT.id: "product_key",
    vault_model.SALES_ORG.id: "sales_org_key",
    vault_model.COUNTRY.id: "country_key",
}
# A sale booked under two categories produces two facts that differ only in their category key.
FACT_IDENTITY = [*LINE_KEY, *_DIMENSION_KEYS.values(), "category_key"]


def get_rejection_reason(
    missing_key: Column, no_country: Column, profit: Column, net: Column
) -> Column:
    """Return the first matching reason to exclude a sale from the fact table, or null if the sale is valid."""
    return (
        F.when(missing_key, "missing_key")
        .when(no_country, "no_country")
        .when(measures.margin_overflows(profit, net), "margin_overflow")
    )


def candidate_facts(vault: Tables) -> DataFrame:
    """Return each sale with the latest amounts of its order line and a nullable rejection ``reason``.

    The country comes from the sales organisation, so an organisation in two countries produces two rows per sale.
    """
    sales = vault[vault_model.SALES.table.name].select(*vault_model.SALES.ids)
    countries = materialize_unless_broadcastable(
        vault[vault_model.SALES_ORG_COUNTRY.table.name]
        .select(*vault_model.SALES_ORG_COUNTRY.ids)
        .filter(F.col(vault_model.COUNTRY.id) != vault_model.UNKNOWN_ID)
    )
    with_amounts = lookup(
        sales,
        get_members_with_latest_attributes(vault, vault_model.ORDER_LINE),
        [vault_model.ORDER_LINE.id],
    )
    with_country = lookup(
        with_amounts, countries, [vault_model.SALES_ORG.id], skew_from=sales
    )
    dates = get_hub_members(vault, vault_model.DATE).select(
        vault_model.DATE.id, date_from_key("date_id").alias("order_date")
    )
    with_date = lookup(with_country, dates, [vault_model.DATE.id], skew_from=sales)
    reason = get_rejection_reason(
        missing_key=F.array_contains(
            F.array(*vault_model.SALES.ids), vault_model.UNKNOWN_ID
        ),
        no_country=F.isnull(vault_model.COUNTRY.id),
        profit=measures.gross_profit(),
        net=measures.net_revenue_usd(),
    )
    key_renames = _DIMENSION_KEYS | {vault_model.CATEGORY.id: "category_key"}
    candidates = with_date.withColumn("reason", reason).withColumnsRenamed(key_renames)
    return candidates.select(
        *FACT_IDENTITY, "order_date", *vault_model.ORDER_LINE.attributes, "reason"
    )


def with_measures(candidates: DataFrame) -> DataFrame:
    """Fill defaults and derive measures from unrounded amounts. Values are rounded once, on cast to the table schema."""
    with_net_measures = fill_defaults(candidates, DEFAULTS).withColumns(
        measures.net_measures()
    )
    margin = measures.margin_or_null(F.col("gross_profit"), F.col("net_revenue_usd"))
    return with_net_measures.withColumn("gross_profit_margin", margin)


def build_fact_tables(vault: Tables) -> dict[str, DataFrame]:
    """Build the fact and quarantine tables, running the joins once. Keys start at 1, sorted by order number and item."""
    spark = vault[vault_model.SALES.table.name].sparkSession
    is_rejected = F.isnotnull("reason")
    candidates, ranges = run_concurrently(
        spark,
        lambda: candidate_facts(_repartition_by_line(vault)),
        lambda: estimate_fact_ranges(vault),
    )
    facts = with_measures(
        number_rows(
            candidates, FACT_IDENTITY, "sales_key", skip=is_rejected, ranges=ranges
        )
    )
    return {
        FACT_SALES.name: facts.filter(~is_rejected),
        REJECTED_FACTS.name: facts.filter(is_rejected),
    }


def _downcast_amounts(versions: DataFrame) -> tuple[DataFrame, int]:
    """Downcast amount columns where lossless, reducing their shuffle size to a third.

    Also return the row count, which is computed in the same pass that checks the casts.
    """
    amount_columns = [
        column for column, dtype in versions.dtypes if dtype == AMOUNT_TYPE
    ]
    casts = [
        (column, F.col(column).try_cast(dtype))
        for column, dtype in product(amount_columns, _NARROW_AMOUNTS)
    ]
    lossless_checks = (
        F.every(cast_amount.eqNullSafe(F.col(column))) for column, cast_amount in casts
    )
    row_count, *is_lossless = versions.agg(F.count("*"), *lossless_checks).first()
    return versions.withColumns(dict(compress(casts, is_lossless))), row_count


def _repartition_by_line(vault: Tables) -> Tables:
    """Downcast the order line satellite and repartition it by line ID, so joins on that key reuse the partitioning."""
    hub = vault_model.ORDER_LINE
    versions, row_count = _downcast_amounts(vault[hub.satellite.name])
    return ChainMap(
        {hub.satellite.name: repartition_by_key(versions, [hub.id], row_count)}, vault
    )


def estimate_fact_ranges(vault: Tables) -> RangePartitioner:
    """Estimate balanced ranges of the fact sort key from a sample of the sales link joined to the order line hub.

    Sampling sales rather than order lines allows a heavily skewed line to be split across several ranges.
    """
    sales = vault[vault_model.SALES.table.name].withColumnsRenamed(_DIMENSION_KEYS)
    dimension_keys = [key for key in _DIMENSION_KEYS.values() if key in sales.columns]

    def join_line_keys(sample: DataFrame) -> DataFrame:
        lines = get_hub_members(vault, vault_model.ORDER_LINE)
        return lines.join(F.broadcast(sample), vault_model.ORDER_LINE.id).select(
            *LINE_KEY, *dimension_keys
        )

    link_keys = sales.select(vault_model.ORDER_LINE.id, *dimension_keys)
    num_partitions = max(
        num_shuffle_partitions(sales), num_partitions_for_tables(sales)
    )
    return RangePartitioner.of(
        link_keys, num_partitions, min_rows=_MIN_FACTS_PER_TASK, keys_of=join_line_keys
    )
