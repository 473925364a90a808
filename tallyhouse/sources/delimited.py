"""Parallel reader for delimited text files that tracks each record's row number within its file.

Spark's CSV reader exposes neither a record's position nor its field count, and loads need both: deduplication
keeps the first record per key, and records with too few or too many fields are handled differently. Files are
therefore scanned as lines, with any input split size, and parsed into fields using built-in functions.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.frames import constant_table
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.quoted_lines import QUOTED_BODY_PATTERN, read_record_texts
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.text_files import (
    SPLIT_COLUMNS,
    scan_lines,
    split_order,
    with_file_name,
)

log = logging.getLogger(__name__)

_LINES_PER_PREVIEWED_RECORD = 64
_RECORD_COLUMNS = ("file_name", "row_num", "field_count", "line_text")
_SCAN_COLUMNS = (*SPLIT_COLUMNS, "_task", "_line_id", "_record_id", "_is_usual_header")


@dataclass(frozen=True)
class Layout:
    """Layout of a delimited file. ``headings`` are the expected header names for ``fields``.

    By default, fields are matched by position and each record is one line. If ``by_name`` is set, fields are matched
    against each file's header, and quoted fields may contain line breaks.
    """

    fields: tuple[str, ...]
    separator: str = ";"
    header: bool = True
    headings: tuple[str, ...] = ()
    by_name: bool = False


def split_fields(line: Column, separator: str = ";") -> Column:
    """Split a line into an array of fields.

    A field that starts with a quote extends to its closing quote or the end of the line, may contain separators,
    and escapes quotes by doubling them. Any other quote is treated as a literal character.
    """
    sep_pattern = re.escape(separator)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line),
        F.lit(f'{sep_pattern}((?:"{QUOTED_BODY_PATTERN})?[^{sep_pattern}]*+)'),
    )

    def unquote_field(field: Column) -> Column:
        body, rest = (
            F.regexp_extract(field, f'(?s)^"({QUOTED_BODY_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        content = F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)
        return F.when(field.startswith('"'), content).otherwise(field)

    return F.when(line.contains('"'), F.transform(raw_fields, unquote_field)).otherwise(
        F.split(line, sep_pattern, -1)
    )


def infer_layout_from_header(
    spark: SparkSession, path: str, separator: str = ";"
) -> Layout:
    """Infer the layout from the first file's header, normalizing the header names into valid column names."""
    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    if not files:
        raise ValueError(f"There is no file with a header under {path}.")
    headings = (
        spark.read.text(unquote(min(files)))
        .select(split_fields(F.col("value"), separator))
        .first()[0]
    )
    names = [
        re.sub(r"\W+", "_", heading.lower()).strip("_") or "column"
        for heading in headings
    ]
    name_counts = Counter([*names, *_RECORD_COLUMNS])
    unique_names = (
        name if name_counts[name] == 1 else f"{name}_{i}"
        for i, name in enumerate(names, start=1)
    )
    return Layout(tuple(unique_names), separator)


def with_parsed_fields(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``field_count`` and one string column per field of ``line_text``. Empty and missing fields are null."""
    fields = {
        name: empty_to_null(F.get("_fields", i)) for i, name in enumerate(layout.fields)
    }
    return (
        lines_df.withColumn(
            "_fields", split_fields(F.col("line_text"), layout.separator)
        )
        .withColumns({"field_count": F.size("_fields"), **fields})
        .drop("_fields")
    )


def read_records(
    spark: SparkSession,
    path: str,
    layout: Layout,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read the records of a delimited file or a folder of files.

    Each record has ``file_name``, ``row_num``, ``field_count`` and the layout's fields; records with too few or too
    many fields also retain ``line_text``. The header is row 1, and empty lines are not numbered. When reading by
    position, a warning is logged if a header differs from the layout's headings.

    The files are scanned once and materialized, because Spark may split them differently on a second scan.
    ``transform`` adds or modifies columns before materialization, so downstream jobs do not recompute them. It must
    preserve all rows and pass through unknown columns. ``only`` restricts the files scanned, as in ``scan_lines``.
    """
    if layout.by_name:
        return materialize(
            transform(
                read_by_header(spark, path, layout, only)[0].drop("header_status")
            )
        )
    lines_df = with_parsed_fields(scan_lines(spark, path, only), layout)
    is_expected_header = (
        F.array(*layout.fields) == F.lit(list(layout.headings))
        if layout.headings
        else F.lit(True)
    )
    derived_columns = {
        # Assigns consecutive IDs to the non-empty lines within each task.
        "_record_id": F.when(F.col("line_text") != "", F.monotonically_increasing_id()),
        "_is_usual_header": is_expected_header,
        "line_text": _text_if_malformed(layout),
    }
    lines_df = materialize(transform(lines_df.withColumns(derived_columns)))
    return (
        lookup(
            lines_df.drop(*SPLIT_COLUMNS),
            _build_split_index(lines_df, path, layout),
            ["_task"],
            "inner",
            salt_by=["_line_id"],
        )
        .filter(F.col("_record_id").between(F.col("_first_id"), F.col("_last_id")))
        .withColumn(
            "row_num",
            F.col("_record_id") - F.col("_first_id") + F.col("_first_row_num"),
        )
        .filter(F.col("row_num") > int(layout.header))
        .select(
            "file_name",
            "row_num",
            *(name for name in lines_df.columns if name not in _SCAN_COLUMNS),
        )
    )


def read_by_header(
    spark: SparkSession, path: str, layout: Layout, only: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return ``(records, headers)``, matching fields by exact header name. Records are as in :func:`read_records`.

    Fields missing from a file are null, unknown columns are ignored, and duplicate header names resolve to the first
    occurrence. ``field_count`` is the layout's field count plus the record's surplus or deficit against its header.

    Each header row lists its ``missing``, ``unknown`` and ``moved`` headings. The first non-empty list sets the
    ``header_status`` of the header and its records to ``missing``, ``extra`` or ``reordered``; the default is ``usual``.
    """
    text_dfs = read_record_texts(spark, path, layout.separator, only)
    raw_headers_df, data_df = (
        df.withColumn("_fields", split_fields(F.col("line_text"), layout.separator))
        for df in text_dfs
    )
    expected = F.lit(list(layout.headings))
    parsed = F.col("_fields")
    known = F.filter(parsed, lambda heading: F.array_contains(expected, heading))
    reordered = F.zip_with(
        known,
        F.array_intersect(expected, parsed),
        lambda x, y: F.when(~x.eqNullSafe(y), x),
    )
    status = (
        F.when(F.size("missing") > 0, "missing")
        .when(F.size("unknown") > 0, "extra")
        .when(F.size("moved") > 0, "reordered")
        .otherwise("usual")
    )
    headers_df = raw_headers_df.select(
        "file_name",
        F.array_except(expected, parsed).alias("missing"),
        F.array_except(parsed, expected).alias("unknown"),
        F.array_compact(reordered).alias("moved"),
        F.transform(
            expected, lambda heading: F.array_position(parsed, heading).cast("int") - 1
        ).alias("_places"),
        (F.size(parsed) - len(layout.fields)).alias("_surplus"),
    )
    headers_df = materialize(headers_df.withColumn("header_status", status))
    fields = [
        empty_to_null(F.get(parsed, F.col("_places")[i])).alias(name)
        for i, name in enumerate(layout.fields)
    ]
    records_df = (
        lookup(data_df, headers_df, ["file_name"], "inner", salt_by=["row_num"])
        .withColumn("field_count", F.size(parsed) - F.col("_surplus"))
        .withColumn("line_text", _text_if_malformed(layout))
        .select(
            "file_name", "row_num", "header_status", "line_text", "field_count", *fields
        )
    )
    return records_df, headers_df.drop("_places", "_surplus")


def preview_records(
    spark: SparkSession, path: str, layout: Layout, count: int
) -> DataFrame:
    """Return the first ``count`` records in file order, parsed by position, skipping those with too many fields.

    Collects the leading lines in one scan without materializing. Falls back to a full read if they yield too few records.
    """
    lines_df = with_file_name(scan_lines(spark, path), path)
    line_limit = _LINES_PER_PREVIEWED_RECORD * count
    head_lines = with_parsed_fields(
        lines_df.orderBy("file_name", *split_order(), "_line_id").limit(line_limit),
        layout,
    ).collect()
    records = []
    for file_name, file_lines in groupby(head_lines, lambda line: line.file_name):
        data_lines = (
            line
            for i, line in enumerate(file_lines)
            if line.line_text and i >= layout.header
        )
        records += [
            (file_name, row_num, *(line[field] for field in layout.fields))
            for row_num, line in enumerate(data_lines, start=1 + layout.header)
            if line.field_count <= len(layout.fields)
        ]
    if len(records) < count and len(head_lines) == line_limit:
        valid_df = read_records(spark, path, layout).filter(
            F.col("field_count") <= len(layout.fields)
        )
        return (
            valid_df.select("file_name", "row_num", *layout.fields)
            .orderBy("file_name", "row_num")
            .limit(count)
        )
    fields_ddl = ", ".join(f"`{field}` string" for field in layout.fields)
    return constant_table(
        spark, records[:count], f"file_name string, row_num bigint, {fields_ddl}"
    )


def _text_if_malformed(layout: Layout) -> Column:
    return F.when(F.col("field_count") != len(layout.fields), F.col("line_text"))


def _build_split_index(lines_df: DataFrame, path: str, layout: Layout) -> DataFrame:
    """Materialize one row per input split with its file name, record ID range and first row number."""
    splits_df = lines_df.groupBy(*SPLIT_COLUMNS, "_task").agg(
        F.count("_record_id").alias("records"),
        F.min("_record_id").alias("_first_id"),
        F.max("_record_id").alias("_last_id"),
        F.min_by(F.isnull("_record_id"), "_line_id").alias("starts_empty"),
        F.min_by("_is_usual_header", "_line_id").alias("starts_as_usual"),
    )
    file_window = Window.partitionBy("file_name").orderBy(*split_order())
    has_empty_header = F.first("starts_empty").over(file_window) & F.lit(layout.header)
    row_offset = (
        F.sum("records").over(file_window)
        - F.col("records")
        + has_empty_header.cast("int")
    )
    mismatched_file = F.when(
        (F.row_number().over(file_window) == 1) & ~F.col("starts_as_usual"),
        F.col("file_name"),
    )
    header_metrics = Observation()
    index_df = materialize(
        with_file_name(splits_df, path)
        .withColumns({"_first_row_num": row_offset + 1, "unusual": mismatched_file})
        .observe(
            header_metrics,
            F.count("unusual").alias("files"),
            F.min("unusual").alias("first"),
        )
        .select("_task", "_first_id", "_last_id", "_first_row_num", "file_name")
    )
    if header_metrics.get["files"]:
        log.warning(
            "Read by position despite an unusual header: %(first)s (%(files)d such files)",
            header_metrics.get,
        )
    return index_df
