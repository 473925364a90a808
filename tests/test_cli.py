"""End-to-end CLI tests, from input files to printed output. All records and patients are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.history.line_store import LINE_STORE
from tallyhouse.plans.intake.exports import HEADER
from tallyhouse.plans.vault.model import VAULT
from tallyhouse.plans.warehouse.model import WAREHOUSE
from tallyhouse.sources.database import embedded_database
from tallyhouse.sources.layer import Layer
from tallyhouse.streaming.revenue import LIVE_REVENUE
from tests.comparing import rows_of
from tests.made_up import (
    APRIL,
    make_export_line,
    export_records,
    order_lines,
    write_export,
)


@pytest.fixture
def tallyhouse(spark, capsys):
    """Run a CLI command and return its stdout with all spaces removed, to ignore table padding."""

    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_end_to_end_from_export_files_to_reports_and_database(
    spark, tallyhouse, tmp_path
):
    lines = make_export_line(city="x" * 101), make_export_line(
        order_item="20", country="GER"
    )
    source = write_export(tmp_path / "in", "export.csv", *lines)
    root = tmp_path / "out"

    assert "|16|revenue|integer|2|2|2|" in tallyhouse("profile", source)
    assert "|Errors|1|" in tallyhouse("load-warehouse", source, root)
    assert "|Hubs|8|7|" in tallyhouse(
        "load-vault", source, root, "--load-date", "2021-03-03"
    )
    tallyhouse("refresh-mart", root)
    assert "|2021|Germany|2|180.00|60.00|" in tallyhouse(
        "report", root, "by-year-country"
    )
    assert "|Bell|" in tallyhouse(
        "sql",
        root,
        "SELECT ProductName FROM DimProduct WHERE ProductCategoryID = 'ACC'",
    )
    assert [
        tallyhouse("order", root, 1, *item_args).count("|Bell|")
        for item_args in ([], ["--item", 20])
    ] == [2, 1]
    tallyhouse("publish", root, "mart", "--namespace", "from_the_command_line")
    totals = tallyhouse(
        "control-totals", "mart", "--namespace", "from_the_command_line"
    )
    assert "|FactSales|orderitem|8|bigint|2|2|30.000000|" in totals
    assert "|mart|DimCustomer|length|city|1|" in tallyhouse("audit", root)
    with embedded_database(spark) as database:
        assert "|FactSales|2|" in tallyhouse(
            "export", root, "mart", database.url, "--compact-names"
        )
        merge_output = tallyhouse(
            "merge-database",
            root,
            "mart",
            database.url,
            tmp_path / "refused",
            "--compact-names",
        )
        assert "|FactSales|0|2|0|" in merge_output
    for command, row_count in {
        ("sql", "SELECT * FROM range(300)"): 300,
        ("report", "row-counts"): 6,
        ("audit",): 1,
    }.items():
        tallyhouse(command[0], root, *command[1:], "--output", tmp_path / command[0])
        assert spark.read.parquet(str(tmp_path / command[0])).count() == row_count

    assert tallyhouse("unused", root, "mart") == ""
    tallyhouse("reset", root, "mart")
    assert "|0|NULL|NULL|NULL|NULL|" in tallyhouse("report", root, "totals")
    assert "mart/FactSales/" in tallyhouse("unused", root, "mart")


@pytest.mark.parametrize(
    ("command", "records", "model", "table"),
    [
        (["merge-facts"], export_records, WAREHOUSE, "FactSales"),
        (["append-vault", "web_shop"], order_lines, VAULT, "linkfactsales"),
        (["upsert-lines"], order_lines, LINE_STORE, "current_lines"),
    ],
    ids=["merge-facts", "append-vault", "upsert-lines"],
)
def test_loads_from_parquet(
    spark, tallyhouse, tmp_path, command, records, model, table
):
    records(spark, {}, {}).write.parquet(str(tmp_path / "batch"))

    tallyhouse(command[0], tmp_path / "batch", tmp_path, *command[1:])

    assert Layer(spark, str(tmp_path), model)[table].count() == 1


def test_loads_reordered_columns_by_header(spark, tallyhouse, tmp_path):
    header = HEADER.replace("Revenue;Currency;Discount", "Discount;Currency;Revenue")
    (tmp_path / "export.csv").write_text(
        "\n".join([header, make_export_line(revenue="9", discount="90", city='"A\nB"')])
    )

    assert "|reordered|[]|[]|[Discount,Revenue]|" in tallyhouse(
        "load-records", tmp_path / "export.csv", tmp_path
    )
    tallyhouse("load-warehouse", tmp_path / "export.csv", tmp_path, "--by-header")

    warehouse = Layer(spark, str(tmp_path), WAREHOUSE)
    assert rows_of(warehouse["Order"], "revenue", "discount") == [(90, 9)]
    assert rows_of(warehouse["Customer"], "city") == [("A\nB",)]


def test_load_new_skips_already_loaded_files(tallyhouse, tmp_path):
    source = write_export(tmp_path / "in", "export.csv", make_export_line())

    outputs = [
        tallyhouse("load-new", source, tmp_path, "--load-date", day)
        for day in ("2021-03-03", "2021-04-03")
    ]

    assert ["|export.csv|1|" in output for output in outputs] == [True, False]


def test_profile_infers_column_names_from_header(tallyhouse, tmp_path):
    text = 'Id;"Price; net";Seen on;id;;Row num\n1;2,5;3.2.2022;x;;7\n'
    (tmp_path / "a b+c.csv").write_bytes(text.encode("utf-8-sig"))

    output = tallyhouse("profile", tmp_path, "--any-layout", "--date-field", "seen_on")

    columns = (
        "id_1|integer",
        "price_net|decimal",
        "seen_on|date",
        "id_4|text",
        "column|text",
        "row_num_6|integer",
    )
    assert all(f"|{column}|" in output for column in columns)


def test_query_prints_or_writes_result(spark, tallyhouse, hostile_dir, tmp_path):
    assert "|diagnosis_groups|44|1|" in tallyhouse(
        "query", "check_foreign_keys", hostile_dir
    )

    tallyhouse(
        "query", "divisions_per_product", hostile_dir, "--output", tmp_path / "result"
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_export_from_unpublished_root_fails_instead_of_emptying_database(
    tallyhouse, tmp_path
):
    with pytest.raises(SystemExit, match="Nothing has been published"):
        tallyhouse(
            "export", tmp_path, "vault", "jdbc:postgresql://example.invalid/sales"
        )


def test_stream_processes_files_added_since_last_run(spark, tallyhouse, tmp_path):
    for batch in ([{}], [{"order_item": 20}, {"load_date": APRIL}]):
        order_lines(spark, *batch).write.mode("append").parquet(str(tmp_path / "inbox"))
        tallyhouse(
            "stream", "revenue", tmp_path / "inbox", tmp_path, "--range-width", 1
        )

    assert tallyhouse("unused", tmp_path, "live_revenue").count("/counted_lines/") == 1
    assert rows_of(Layer(spark, str(tmp_path), LIVE_REVENUE)["monthly_revenue"]) == [
        (2021, 2, "DN00", 2, 180, 60)
    ]
