"""Tests for reading delimited files, with Python's csv module as the reference. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import constant_table
from tallyhouse.plans.intake.exports import INTAKE, load_by_header
from tallyhouse.plans.profiling.columns import profile_files
from tallyhouse.sources.delimited import (
    Layout,
    preview_records,
    read_by_header,
    read_records,
    split_fields,
)
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.quoted_lines import read_record_texts
from tallyhouse.sources.text_files import write_lines
from tests.comparing import sort_rows, get_physical_plan, rows_of, get_shuffle_columns
from tests.made_up import make_export_line, write_export
from tests.running import recorded_frames

TWO_FIELD_LAYOUT = Layout(("a", "b"))
LAYOUT_WITH_HEADINGS = Layout(("a", "b"), headings=("A", "B"))


@pytest.mark.parametrize("separator", [";", "|"])
def test_split_fields_matches_csv_module_on_all_short_lines(spark, separator):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product(f'a "{separator}', repeat=length)
    ]

    lines_df = constant_table(spark, [(line,) for line in lines], "line string")
    fields_by_line = dict(
        lines_df.select("line", split_fields(F.col("line"), separator)).collect()
    )

    assert fields_by_line == {
        line: next(csv.reader([line], delimiter=separator)) for line in lines
    }


def test_split_fields_preserves_long_quoted_field(spark):
    content = 'x;"' * 20_000
    line = '1;"' + content.replace('"', '""') + '";3'

    assert spark.range(1).select(split_fields(F.lit(line))).first()[0] == [
        "1",
        content,
        "3",
    ]


@pytest.mark.parametrize("split_bytes", ["97", "1k", "128m"])
def test_row_numbers_are_independent_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    rng, expected = Random(5), []
    for name, record_count in {
        "first.csv": 400,
        "second + 100%.csv": 150,
        "header only.csv": 0,
    }.items():
        endings = rng.choices(
            ["\n", "\r\n", "\n\n", "\r\n" * 120], weights=[80, 10, 9, 1], k=record_count
        )
        lines = [
            f"{row_num};x{ending}" for row_num, ending in enumerate(endings, start=2)
        ]
        (tmp_path / name).write_bytes("".join(["a;b\r\n", *lines]).encode("utf-8-sig"))
        expected += [
            (name, row_num, str(row_num)) for row_num in range(2, record_count + 2)
        ]
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    assert (
        rows_of(
            read_records(spark, str(tmp_path), TWO_FIELD_LAYOUT),
            "file_name",
            "row_num",
            "a",
        )
        == expected
    )


def test_malformed_records_keep_field_count_and_raw_line(spark, tmp_path):
    (tmp_path / "f.csv").write_text("a;b\n1\n1;\n1;2;3\n \n")

    assert rows_of(
        read_records(spark, str(tmp_path), TWO_FIELD_LAYOUT),
        "row_num",
        "field_count",
        "a",
        "b",
        "line_text",
    ) == [
        (2, 1, "1", None, "1"),
        (3, 2, "1", None, None),
        (4, 3, "1", "2", "1;2;3"),
        (5, 1, " ", None, " "),
    ]


def test_reads_gzip_file_without_header(spark, tmp_path):
    path = tmp_path / "codes.csv.gz"
    path.write_bytes(gzip.compress("1,ä\n\n2,ö".encode("utf-8-sig")))

    records_df = read_records(
        spark, str(path), Layout(("a", "b"), separator=",", header=False)
    )

    assert rows_of(records_df, "row_num", "a", "b") == [(1, "1", "ä"), (2, "2", "ö")]


def test_profile_infers_and_casts_column_types_for_custom_layout(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        "id;price;day;note;spare\n1;2;3.2.2022;7;\nNA;1,5;soon;x;\n3;4;5;6;7;8\n"
    )

    profile = profile_files(
        spark, str(tmp_path), Layout(("id", "price", "day", "note", "spare")), ["day"]
    )

    inferred_types = [
        inferred_type
        for _, inferred_type in rows_of(profile.columns, "position", "inferred_type")
    ]
    assert inferred_types == ["integer", "decimal", "date", "text", "text"]
    assert rows_of(profile.typed_records().drop("file_name")) == [
        (2, 1, 2, date(2022, 2, 3), "7", None),
        (3, None, Decimal("1.5"), None, "x", None),
    ]
    stored = profile.store(str(tmp_path / "out"))
    assert rows_of(stored["preview"], "row_num", "id", "price") == [
        (2, "1", "2"),
        (3, "NA", "1,5"),
    ]
    assert rows_of(stored["columns"]) == rows_of(profile.columns)


@pytest.mark.usefixtures("as_if_large")
def test_large_file_is_written_in_parallel_and_read_back_in_order(spark, tmp_path):
    lines_df = spark.range(1, 5001).selectExpr(
        "'big.csv' AS file_name", "id AS line_no", "id || ';x' AS line_text"
    )

    write_lines(lines_df.repartition(4), str(tmp_path / "out"))

    assert len(list(tmp_path.glob("out/*/part-*"))) > 1
    records_df = read_records(spark, str(tmp_path / "out"), TWO_FIELD_LAYOUT)
    assert rows_of(records_df, "file_name", "row_num", "a") == [
        ("big.csv", n, str(n)) for n in range(2, 5001)
    ]


def test_file_names_of_any_length_round_trip(spark, tmp_path):
    names = ["ü" * 125 + "x.csv", "y" * 1000, "_hidden/../=.csv"]
    lines = [(name, line_no, "1;2") for name in names for line_no in (1, 2)]

    write_lines(
        constant_table(spark, lines, "file_name string, line_no int, line_text string"),
        f"{tmp_path}/out",
    )
    (tmp_path / "out" / ("z" * 251 + ".csv")).write_text("a;b\n1;2\n")

    assert rows_of(
        read_records(spark, f"{tmp_path}/out", TWO_FIELD_LAYOUT), "file_name"
    ) == sort_rows((name,) for name in [*names, "z" * 251 + ".csv"])


@pytest.mark.parametrize(
    "name", ["_late.csv", ".late.csv", "march/_late.csv", "_march/late.csv"]
)
def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path, name):
    for allowed_name in ("export.csv", "_SUCCESS", ".other.csv.crc"):
        (tmp_path / allowed_name).write_text("a;b\n1;2\n")
    preview_df = preview_records(spark, str(tmp_path), TWO_FIELD_LAYOUT, 5)
    assert preview_df.count() == 1 and preview_df.inputFiles() == []

    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("a;b\n3;4\n")

    with pytest.raises(ValueError, match=name.removesuffix("/late.csv")):
        read_records(spark, str(tmp_path), TWO_FIELD_LAYOUT)


def test_distinguishes_same_file_name_in_different_subdirectories(spark, tmp_path):
    for month in ("02", "01"):
        (tmp_path / "a b" / month).mkdir(parents=True)
        (tmp_path / "a b" / month / "export.csv").write_text(f"a;b\n{month};x\n")

    for path in (f"{tmp_path}/a b", f"{tmp_path}/a b/0*"):
        assert rows_of(
            read_records(spark, path, TWO_FIELD_LAYOUT), "file_name", "row_num", "a"
        ) == [
            ("01/export.csv", 2, "01"),
            ("02/export.csv", 2, "02"),
        ]


def test_preview_skips_any_number_of_blank_lines_and_lines_with_extra_fields(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("a;b\n" + "1;2;3\n\n" * 100 + "x\n")
    (tmp_path / "b.csv").write_text("\ny;z\nlast;one\n")

    assert rows_of(preview_records(spark, str(tmp_path), TWO_FIELD_LAYOUT, 2)) == [
        ("a.csv", 102, "x", None),
        ("b.csv", 2, "y", "z"),
    ]


def test_header_mismatch_is_reported_and_columns_can_be_mapped_by_name(
    spark, tmp_path, caplog
):
    files = {
        "usual": '"A";B\n1;2',
        "reordered": "B;A\n2;1",
        "extra": "C;A;B\n0;1;2",
        "missing": "B;C\n2;0;9",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))

    read_records(spark, str(tmp_path), LAYOUT_WITH_HEADINGS)
    records_df, headers_df = read_by_header(spark, str(tmp_path), LAYOUT_WITH_HEADINGS)

    assert "unusual header: extra (3 such files)" in caplog.text
    assert rows_of(
        records_df, "file_name", "header_status", "field_count", "a", "b"
    ) == [
        ("extra", "extra", 2, "1", "2"),
        ("missing", "missing", 3, None, "2"),
        ("reordered", "reordered", 2, "1", "2"),
        ("usual", "usual", 2, "1", "2"),
    ]
    assert rows_of(headers_df, "file_name", "missing", "unknown", "moved") == [
        ("extra", [], ["C"], []),
        ("missing", ["A"], ["C"], []),
        ("reordered", [], [], ["B", "A"]),
        ("usual", [], [], []),
    ]


@pytest.mark.parametrize("split_bytes", ["61", "128m"])
def test_quoted_newlines_match_csv_module_for_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    rng, expected = Random(8), []
    for name in ("first.csv", "second.csv"):
        tokens = rng.choices(["x", "yy", ";", '"', ';"', "\n", "\n"], k=1200)
        text = "".join(["A;B\n", *tokens, '\n"', "z\n" * 90, "z"])
        (tmp_path / name).write_bytes(text.replace("\n", "\r\n").encode())
        records = [
            record
            for record in csv.reader(text.splitlines(keepends=True), delimiter=";")
            if record
        ][1:]
        for row_num, record in enumerate(records, start=2):
            expected.append(
                (
                    name,
                    row_num,
                    len(record),
                    *(field or None for field in [*record, ""][:2]),
                )
            )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    records, _ = read_by_header(spark, str(tmp_path), LAYOUT_WITH_HEADINGS)

    assert rows_of(records, "file_name", "row_num", "field_count", "a", "b") == expected


@pytest.mark.usefixtures("as_if_large")
def test_record_assembly_shuffles_only_multiline_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "A;B\n" + 'plain;"quoted"\n' * 5000 + 'two;"li\nnes"\n'
    )
    tables_before = spark.catalog.listTables()

    with recorded_frames() as dfs:
        _, records_df = read_record_texts(spark, str(tmp_path), ";")

    assert (
        sum("line_text" in df.columns for df in dfs) == 1
        and spark.catalog.listTables() == tables_before
    )
    assert not [
        shuffle
        for df in dfs
        for shuffle in get_shuffle_columns(df)
        if "_line_id" in shuffle
    ]
    (text_shuffle,) = [
        shuffle
        for shuffle in get_shuffle_columns(records_df)
        if "_state" not in shuffle
    ]
    assert text_shuffle == ["file_name", "row_num", "buf"]
    assert rows_of(records_df.filter("row_num > 5000"), "line_text") == [
        ('plain;"quoted"',),
        ('two;"li\nnes"',),
    ]


def test_load_by_header_stores_records_and_overwrites_header_report(spark, tmp_path):
    intake = Layer.scratch(spark, INTAKE)
    input_dir = write_export(tmp_path, "usual.csv", make_export_line())
    (tmp_path / "odd.csv").write_text(
        'Note;City;OrderNumber\nx;"Bad\nEms";7\nx;"Bad\nEms";7\n'
    )

    load_by_header(intake, input_dir)

    assert rows_of(
        intake["records"],
        "file_name",
        "row_num",
        "header_status",
        "order_number",
        "city",
        "revenue",
    ) == [
        ("odd.csv", 2, "missing", "7", "Bad\nEms", None),
        ("odd.csv", 3, "missing", "7", "Bad\nEms", None),
        ("usual.csv", 2, "usual", "1", "Bonn", "90"),
    ]
    ((*name_and_status, missing, unknown, moved),) = rows_of(intake["unusual_headers"])
    assert (name_and_status, len(missing), unknown, moved) == (
        ["odd.csv", "missing"],
        19,
        ["Note"],
        ["City", "OrderNumber"],
    )

    load_by_header(intake, f"{input_dir}/usual.csv")

    assert (intake["records"].count(), intake["unusual_headers"].count()) == (1, 0)


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_multiline_records_are_assembled_without_window_sort(
    spark, configure, tmp_path, batch_rows
):
    record_texts = [f'{i};"a\n\nb"' for i in range(50)]
    (tmp_path / "a.csv").write_text("\n".join(["A;B", *record_texts]))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})

    _, records_df = read_record_texts(spark, str(tmp_path), ";")

    assert "Window" not in get_physical_plan(records_df)
    assert rows_of(records_df, "row_num", "line_text") == list(
        enumerate(record_texts, start=2)
    )
