"""Numeric parsing and exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, as_column, extract_first_match

AMOUNT_TYPE = "decimal(19,6)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Validate before casting: Spark's casts accept extra formats, such as 1e3, and throw internally on invalid input.
_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\z"
_AMOUNT_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]{1,13}(?:[.,][0-9]{0,6})?|[.,][0-9]{1,6}))\s*\z"
)


def to_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits, with optional sign and padding, as a bigint. Return null for any other input."""
    return extract_first_match(text, _INTEGER_PATTERN).try_cast("bigint")


def to_amount(text: ColumnOrName) -> Column:
    """Parse an exact amount with a decimal comma or point. Return null for any other input, such as ``1.234,56``.

    Casting inside ``transform`` also keeps codegen from putting all of a record's casts in one method, which
    would exceed the JVM's 8,000-byte JIT compilation limit and run several times slower.
    """
    matches = F.regexp_extract_all(text, F.lit(_AMOUNT_PATTERN))
    return F.get(
        F.transform(
            matches,
            lambda number: F.replace(number, F.lit(","), F.lit(".")).try_cast(
                AMOUNT_TYPE
            ),
        ),
        0,
    )


def is_amount(text: ColumnOrName) -> Column:
    """Check, without casting, whether :func:`to_amount` can parse the text."""
    return as_column(text).rlike(_AMOUNT_PATTERN)


def overflows_type(number: ColumnOrName, sql_type: str) -> Column:
    """Return whether the number overflows ``sql_type``. False for null input."""
    number = as_column(number)
    return number.isNotNull() & number.try_cast(sql_type).isNull()


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def divide_and_round(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and round the exact quotient to two places, with ties rounded away from zero.

    Decimal division already rounds to its result scale, so rounding again could round ...4999 up as a tie.
    Truncating to three places avoids this double rounding. The quotient must be below 9e15.
    """
    thousandths = F.call_function("div", numerator * 1000, denominator)
    return F.round(thousandths * F.lit(Decimal("0.001")), 2)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts and cast the total to the two-decimal type shared by all reports."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def fraction_of_total(part: Column, total: Column) -> Column:
    """Return ``part / total`` as an unrounded double. Null unless ``total`` is positive."""
    return F.when(total > 0, part.cast("double") / total.cast("double"))
