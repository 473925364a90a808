"""String helpers for trimming text and handling missing values in exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# All Unicode whitespace, including tabs and no-break spaces. By default Spark trims only ASCII spaces.
_WHITESPACE_CHARS = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_NON_BLANK_PATTERN = r"(?U)\S"

# Placeholders that spreadsheets and scripts write for missing values.
MISSING_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null. Unlike ``regexp_substr``, this runs the regex once."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(F.make_valid_utf8(text), F.lit(_WHITESPACE_CHARS))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, without trimming."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text and return null if the result is empty."""
    trimmed_text = trimmed(text)
    return F.when(trimmed_text != "", trimmed_text)


def marker_to_null(text: ColumnOrName) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_MARKERS), text)


def is_empty(text: ColumnOrName) -> Column:
    """Return whether the text is null or ``''``. Never null."""
    return F.coalesce(text, F.lit("")) == ""


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace. Never null."""
    return F.isnull(text) | ~as_column(text).rlike(_NON_BLANK_PATTERN)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, map(F.isnotnull, columns))


def map_value(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Look up the text in ``replacements``, returning null if there is no match."""
    entries = [F.lit(part) for entry in replacements.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), as_column(text))


def composite_key(
    head: ColumnOrName, tail: ColumnOrName, missing_head: str | None = None
) -> Column:
    """Build the key ``head-tail``. Null if either part is null, unless ``missing_head`` replaces a null ``head``."""
    head_text = F.coalesce(as_column(head).cast("string"), F.lit(missing_head))
    return F.concat(head_text, F.lit("-"), as_column(tail).cast("string"))


def content_digest(*columns: str) -> Column:
    """Hash the columns to a 32-byte SHA-256 digest that can be shuffled in place of the full values.

    JSON encoding keeps nulls and column boundaries unambiguous.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
