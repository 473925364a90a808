"""Country and currency code standardization.

The two rule sets differ intentionally. The warehouse *corrects* codes: it replaces a few exact matches,
logs each correction and leaves other values unchanged. The vault *normalizes* them, ignoring case and padding.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, map_value, trimmed

# Exact-match corrections applied by the warehouse.
CURRENCY_CORRECTIONS = {"€": "EUR", "$": "USD", "£": "GBP"}
COUNTRY_CORRECTIONS = {"GER": "DE", "USA": "US", "UK": "GB", "FRA": "FR"}

# Uppercase aliases normalized by the vault, and its country name lookup.
CURRENCY_ALIASES = {"€": "EUR", "EURO": "EUR"}
COUNTRY_ALIASES = {"GER": "DE", "DEU": "DE", "USA": "US", "U.S.": "US"}
COUNTRY_NAMES = {"DE": "Germany", "US": "United States"}

CURRENCY_LENGTH = 3
COUNTRY_LENGTH = 2


def repaired(code: ColumnOrName, corrections: Mapping[str, str]) -> Column:
    """Return the correction for the trimmed code, or the original untrimmed code if there is none."""
    return F.coalesce(map_value(trimmed(code), corrections), code)


def needs_correction(code: ColumnOrName, corrections: Mapping[str, str]) -> Column:
    """Return whether :func:`repaired` would replace the code. Never null."""
    return map_value(trimmed(code), corrections).isNotNull()


def has_wrong_length(code: ColumnOrName, length: int) -> Column:
    """Return whether an already trimmed code is neither empty nor ``length`` characters long. Never null."""
    return ~F.coalesce(F.length(code), F.lit(0)).isin(0, length)


def normalize_code(code: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Trim and uppercase the code, then resolve aliases. Nulls are preserved."""
    upper_code = F.upper(trimmed(code))
    return F.coalesce(map_value(upper_code, aliases), upper_code)


def normalized_country(code: ColumnOrName) -> Column:
    """Normalize a country code using the vault's rules."""
    return normalize_code(code, COUNTRY_ALIASES)


def normalized_currency(code: ColumnOrName) -> Column:
    """Normalize a currency code using the vault's rules."""
    return normalize_code(code, CURRENCY_ALIASES)


def country_name(code: ColumnOrName) -> Column:
    """Look up the name for a normalized country code, falling back to the code itself."""
    return F.coalesce(map_value(code, COUNTRY_NAMES), code)
