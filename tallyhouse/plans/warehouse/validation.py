"""Clean and validate raw text records for the warehouse. Invalid records are flagged, never dropped."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import codes
from tallyhouse.functions.numbers import overflows_type
from tallyhouse.functions.text import (
    blank_to_null,
    composite_key,
    is_blank,
    is_empty,
    trimmed,
)
from tallyhouse.plans.intake.exports import (
    AMOUNT_FIELDS,
    FIELD_COUNT,
    HEADER_NAMES,
    parse_field,
)
from tallyhouse.plans.warehouse.model import FACT_SALES, MAX_TEXT_LENGTH
from tallyhouse.sources.inputs import SALES_FIELDS

# Error report messages are in German for the report's users and refer to fields by their header names.
ROW_PREFIX = "Zeile %d: "
CURRENCY_REPAIRED_MSG = "Währung '%s' automatisch zu '%s' korrigiert"
COUNTRY_REPAIRED_MSG = "Ländercode '%s' automatisch zu '%s' korrigiert"
MISSING_FIELD_MSG = "{field} fehlt"
INVALID_DATE_MSG = "Ungültiges Datumsformat '%s'"
MISSING_OR_BLANK_MSG = "{field} fehlt oder ist leer"
INVALID_NUMBER_MSG = "{field} hat ungültigen Wert '%s'"
INVALID_CURRENCY_MSG = "Ungültige Währung '%s' (sollte 3-stelliger Code sein)"
INVALID_COUNTRY_MSG = "Ungültiger Ländercode '%s' (sollte 2-stellig sein)"
SHORT_RECORD_MSG = "Unerwarteter Fehler: nur %d von %d Feldern"
FACT_REJECTED_MSG = "FactSales nicht eingefügt: %s"

_REPAIRS = {
    "currency": codes.CURRENCY_CORRECTIONS,
    "country": codes.COUNTRY_CORRECTIONS,
}
_REQUIRED_TEXT_FIELDS = ("order_number", "order_item", "country")
_REQUIRED_NUMERIC_FIELDS = ("customer_id", "order_number")
# order_item stays a string in the warehouse, so "010" and "10" are different order lines.
_NUMERIC_FIELDS = (*_REQUIRED_NUMERIC_FIELDS, "sales_quantity", *AMOUNT_FIELDS)


class ValidationRule(NamedTuple):
    """A rule that flags a cleaned record: its kind, a condition that is never null, and an error message."""

    kind: str
    applies: Column
    message: Column


def clean(records: DataFrame) -> DataFrame:
    """Trim, correct and cast the fields; blank or unparseable values become null.

    Adds ``raw``, a struct of the original values; ``line_key``, null when ``order_item`` is missing; and
    ``refusal``, the fact table constraint that the record violates, if any.
    """
    field_exprs = {field: blank_to_null(field) for field in SALES_FIELDS}
    field_exprs |= {
        field: blank_to_null(codes.repaired(field, corrections))
        for field, corrections in _REPAIRS.items()
    }
    field_exprs |= {
        field: parse_field(field) for field in ("order_date", *_NUMERIC_FIELDS)
    }
    longest_length = F.greatest(
        *(F.length(field.name) for field in FACT_SALES.fields if field.max_length)
    )
    reject_reason = F.when(longest_length > MAX_TEXT_LENGTH, "too_long").when(
        overflows_type("sales_quantity", "int"), "out_of_range"
    )
    return (
        records.withColumns({"raw": F.struct(*SALES_FIELDS), **field_exprs})
        .withColumn(
            "line_key", composite_key("order_number", "order_item", missing_head="None")
        )
        .withColumn("refusal", F.when(F.isnotnull("order_item"), reject_reason))
    )


def rules() -> list[ValidationRule]:
    """Return the validation rules for the output of :func:`clean`, in the order their messages are reported."""
    validation_rules = [
        _repair_rule("currency", CURRENCY_REPAIRED_MSG),
        _repair_rule("country", COUNTRY_REPAIRED_MSG),
    ]
    validation_rules += [
        ValidationRule(
            "missing",
            is_empty(f"raw.{field}"),
            F.lit(MISSING_FIELD_MSG.format(field=HEADER_NAMES[field])),
        )
        for field in _REQUIRED_TEXT_FIELDS
    ]
    raw_date = F.coalesce("raw.order_date", F.lit(""))
    validation_rules.append(
        ValidationRule(
            "bad_date",
            F.isnull("order_date"),
            F.format_string(INVALID_DATE_MSG, raw_date),
        )
    )
    validation_rules += [
        rule for field in _NUMERIC_FIELDS for rule in _number_rules(field)
    ]
    return validation_rules + [
        _length_rule("currency", codes.CURRENCY_LENGTH, INVALID_CURRENCY_MSG),
        _length_rule("country", codes.COUNTRY_LENGTH, INVALID_COUNTRY_MSG),
    ]


def validate(records: DataFrame) -> DataFrame:
    """Clean the records and add ``flagged`` and, for flagged ones, ``findings``: each failed rule's kind and message.

    Records read from a file have a ``field_count`` column. A record with too few fields gets only a
    ``short_record`` finding, since separate errors for the missing fields would be noise.
    """
    validation_rules = rules()
    flagged = reduce(or_, (rule.applies for rule in validation_rules))
    findings = F.array_compact(
        F.array(
            *(F.when(rule.applies, _build_finding(rule)) for rule in validation_rules)
        )
    )
    if "field_count" in records.columns:
        message = F.format_string(SHORT_RECORD_MSG, "field_count", F.lit(FIELD_COUNT))
        field_count_rule = ValidationRule(
            "short_record", F.col("field_count") < FIELD_COUNT, message
        )
        flagged = field_count_rule.applies | flagged
        findings = F.when(
            field_count_rule.applies, F.array(_build_finding(field_count_rule))
        ).otherwise(findings)
    return (
        clean(records)
        .withColumn("flagged", flagged)
        .withColumn("findings", F.when(F.col("flagged"), findings))
    )


def error_log(
    validated: DataFrame, order_by: tuple[str, ...], *, with_refused: bool = False
) -> DataFrame:
    """Return each flagged record's ``order_by`` columns, row-numbered ``errors`` and corrected ``fields``.

    ``with_refused`` also includes records that violate fact table constraints, with the reason as the last message.
    """
    if with_refused:
        reject_rule = ValidationRule(
            "refused",
            F.isnotnull("refusal"),
            F.format_string(FACT_REJECTED_MSG, "refusal"),
        )
        findings = F.array_append(
            F.coalesce("findings", F.array()),
            F.when(reject_rule.applies, _build_finding(reject_rule)),
        )
        updated_columns = {
            "flagged": F.col("flagged") | reject_rule.applies,
            "findings": F.array_compact(findings),
        }
        validated = validated.withColumns(updated_columns)
    prefix = F.format_string(ROW_PREFIX, "row_num")
    fields = F.col("raw")
    for field, corrections in _REPAIRS.items():
        fields = fields.withField(field, codes.repaired(f"raw.{field}", corrections))
    errors = F.transform(
        "findings", lambda finding: F.concat(prefix, finding["message"])
    )
    return validated.filter("flagged").select(
        *order_by, errors.alias("errors"), fields.alias("fields")
    )


def _build_finding(rule: ValidationRule) -> Column:
    return F.struct(F.lit(rule.kind).alias("kind"), rule.message.alias("message"))


def _repair_rule(field: str, template: str) -> ValidationRule:
    raw_column = f"raw.{field}"
    message = F.format_string(template, trimmed(raw_column), field)
    return ValidationRule(
        f"{field}_repaired",
        codes.needs_correction(raw_column, _REPAIRS[field]),
        message,
    )


def _number_rules(field: str) -> list[ValidationRule]:
    raw_column = f"raw.{field}"
    header_name = HEADER_NAMES[field]
    parsed_is_null = F.isnull(field)
    raw_is_blank = is_blank(raw_column)
    parse_rule = ValidationRule(
        "bad_number",
        parsed_is_null & ~raw_is_blank,
        F.format_string(INVALID_NUMBER_MSG.format(field=header_name), raw_column),
    )
    if field not in _REQUIRED_NUMERIC_FIELDS:
        return [parse_rule]
    return [
        parse_rule,
        ValidationRule(
            "missing",
            parsed_is_null & raw_is_blank,
            F.lit(MISSING_OR_BLANK_MSG.format(field=header_name)),
        ),
    ]


def _length_rule(field: str, length: int, template: str) -> ValidationRule:
    return ValidationRule(
        "bad_code",
        codes.has_wrong_length(field, length),
        F.format_string(template, field),
    )
