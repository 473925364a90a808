"""Net revenue, gross profit and margin of an order line. Null amounts are treated as 0."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import divide_and_round

# Wide enough to hold any difference of parseable amounts.
MONEY_TYPE = "decimal(16,2)"
MARGIN_TYPE = "decimal(5,2)"

# Smallest ratio of profit to net revenue at which the margin rounds to 1000.00% or more.
_MARGIN_OVERFLOW_RATIO = Decimal("9.99995")


def _null_to_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0))


def net_revenue() -> Column:
    """Return revenue minus discount, in the order line's currency."""
    return _null_to_zero("revenue") - _null_to_zero("discount")


def net_revenue_usd() -> Column:
    """Return revenue minus discount, in US dollars."""
    return _null_to_zero("revenue_usd") - _null_to_zero("discount_usd")


def gross_profit() -> Column:
    """Return net revenue minus costs, in US dollars."""
    return net_revenue_usd() - _null_to_zero("costs_usd")


def net_measures() -> dict[str, Column]:
    """Return the three derived measures, unrounded and keyed by column name."""
    return {
        "net_revenue": net_revenue(),
        "net_revenue_usd": net_revenue_usd(),
        "gross_profit": gross_profit(),
    }


def margin(profit: Column, net_amount: Column) -> Column:
    """Return profit as a percentage of net revenue, to two decimal places. Null unless net revenue is positive."""
    return F.when(net_amount > 0, divide_and_round(profit * 100, net_amount))


def margin_overflows(profit: Column, net_amount: Column) -> Column:
    """Check, without dividing, whether the margin falls outside ±999.99."""
    return (net_amount > 0) & (
        F.abs(profit) >= net_amount * F.lit(_MARGIN_OVERFLOW_RATIO)
    )


def margin_or_null(profit: Column, net_amount: Column) -> Column:
    """Return the margin cast to the mart's ``MARGIN_TYPE``, or null on overflow."""
    return F.when(
        ~margin_overflows(profit, net_amount),
        margin(profit, net_amount).try_cast(MARGIN_TYPE),
    )
