"""Tests for validation messages, error reports, and repeated or interrupted warehouse loads. All records are synthetic."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.intake.exports import DELIVERY_ORDER
from tallyhouse.plans.warehouse.error_report import write_error_report
from tallyhouse.plans.warehouse.load import MergeCounts, load_exports, merge_facts
from tallyhouse.plans.warehouse.model import WAREHOUSE
from tallyhouse.plans.warehouse.validation import error_log, validate
from tallyhouse.sources.layer import Layer
from tests.comparing import collect_layer_rows, rows_of
from tests.made_up import APRIL, MARCH, make_export_line, export_records, write_export


def read_report_text(path):
    return "".join(
        part_file.read_text(encoding="utf-8")
        for part_file in sorted(Path(path).glob("part-*"))
    )


def test_validate_orders_messages_by_rule_and_keeps_all_records(spark):
    multi_error_record = {
        "currency": " $",
        "country": "",
        "order_number": None,
        "order_date": None,
        "revenue": " 1.234,56",
    }
    invalid_code_records = [{"country": "GER"}, {"country": "ger", "currency": "Euro"}]
    validated_df = validate(
        export_records(
            spark, {}, {"order_item": " "}, *invalid_code_records, multi_error_record
        )
    )

    assert validated_df.count() == 5
    assert dict(
        rows_of(error_log(validated_df, DELIVERY_ORDER), "row_num", "errors")
    ) == {
        3: ["Zeile 3: Ländercode 'GER' automatisch zu 'DE' korrigiert"],
        4: [
            "Zeile 4: Ungültige Währung 'Euro' (sollte 3-stelliger Code sein)",
            "Zeile 4: Ungültiger Ländercode 'ger' (sollte 2-stellig sein)",
        ],
        5: [
            "Zeile 5: Währung '$' automatisch zu 'USD' korrigiert",
            "Zeile 5: OrderNumber fehlt",
            "Zeile 5: Country fehlt",
            "Zeile 5: Ungültiges Datumsformat ''",
            "Zeile 5: OrderNumber fehlt oder ist leer",
            "Zeile 5: Revenue hat ungültigen Wert ' 1.234,56'",
        ],
    }


@pytest.mark.usefixtures("as_if_large")
def test_error_report_preserves_order_across_part_files(spark, tmp_path):
    error_log_df = error_log(
        validate(export_records(spark, *[{"currency": "€"}] * 120)), DELIVERY_ORDER
    )

    assert (
        write_error_report(
            error_log_df, "load_date", ["row_num"], str(tmp_path / "report")
        )
        == 120
    )

    lines = read_report_text(tmp_path / "report").splitlines()
    assert (
        lines[0] == "FEHLERBERICHT"
        and lines[3] == "Anzahl fehlerhafter Datensätze: 120"
    )
    assert [line for line in lines if line.startswith("Zeile")] == [
        f"Zeile {n} ({MARCH}):" for n in range(1, 121)
    ]
    assert "  • Zeile 20: Währung '€' automatisch zu 'EUR' korrigiert" in lines
    assert '"currency":"EUR"' in lines[-2]


def test_valid_records_produce_no_error_report(spark, tmp_path):
    error_log_df = error_log(validate(export_records(spark, {})), DELIVERY_ORDER)

    assert (
        write_error_report(
            error_log_df, "load_date", ["row_num"], str(tmp_path / "report")
        )
        == 0
    )
    assert not (tmp_path / "report").exists()


def test_interrupted_load_completes_on_retry_and_is_idempotent(
    spark, tmp_path, stop_before_publish
):
    source = write_export(
        tmp_path / "in",
        "export.csv",
        make_export_line(
            customer_id="0", city=" ", revenue="10", sales_quantity="3000000000"
        ),
        make_export_line(customer_id="0", revenue="20"),
        make_export_line(order_number="", order_item="010"),
        "2;10;14.02.21",
    )

    def run_load():
        warehouse = Layer(spark, str(tmp_path), WAREHOUSE)
        return load_exports(warehouse, source), collect_layer_rows(warehouse)

    stop_before_publish(1)
    with pytest.raises(InterruptedError):
        run_load()
    assert Layer(spark, str(tmp_path), WAREHOUSE).folders == {}
    result, rows_by_table = run_load()

    assert [fact[0] for fact in rows_by_table["FactSales"]] == [
        "1-10",
        "2-10",
        "None-010",
    ]
    assert rows_by_table["Customer"] == [
        (0, "DE", "Velo KG", None),
        (7, "DE", "Velo KG", "Bonn"),
    ]
    assert rows_by_table["Order"] == [
        (1, "DN00", "EUR", Decimal(10), Decimal(9)),
        (2, None, None, None, None),
    ]
    assert [rejected_row[:3] for rejected_row in rows_by_table["RefusedFacts"]] == [
        ("export.csv", 2, "out_of_range")
    ]
    assert {("FactSales", 3), ("Errors", 2), ("Refused", 1)} <= set(
        rows_by_table["LoadCounts"]
    )
    assert "Zeile 5: Unerwarteter Fehler: nur 3 von 21 Feldern" in read_report_text(
        result.error_report
    )
    assert "Zeile 2: FactSales nicht eingefügt: out_of_range" in read_report_text(
        result.error_report
    )
    assert (result.flagged, result.refused) == (2, 1)
    published_warehouse = Layer(spark, str(tmp_path), WAREHOUSE)
    assert published_warehouse.version == 1 and published_warehouse.report_paths(
        "error_reports"
    ) == [result.error_report]
    assert (
        sum(
            "/error_reports/" in folder
            for folder in published_warehouse.unused_folders()
        )
        == 1
    )
    assert run_load()[1] == rows_by_table


def test_merge_facts_produces_same_rows_for_incremental_and_repeated_full_loads(spark):
    source_df = export_records(
        spark,
        {"load_date": APRIL, "revenue_usd": "1"},
        {"revenue_usd": "2", "product_id": "x" * 255},
        {"revenue_usd": "3"},
        {"load_date": APRIL, "order_item": "20"},
        {"order_item": ""},
    )
    full_load_warehouse = Layer.scratch(spark, WAREHOUSE)
    incremental_warehouse = Layer.scratch(spark, WAREHOUSE)

    assert merge_facts(full_load_warehouse, source_df) == MergeCounts(
        inserted=2, skipped=1, refused=1
    )
    assert merge_facts(full_load_warehouse, source_df) == MergeCounts(
        inserted=0, skipped=3, refused=1
    )
    for load_date in (MARCH, APRIL):
        merge_facts(
            incremental_warehouse, source_df.filter(F.col("load_date") == load_date)
        )

    assert rows_of(full_load_warehouse["FactSales"], "line_key", "revenue_usd") == [
        ("1-10", 3),
        ("1-20", 100),
    ]
    assert collect_layer_rows(incremental_warehouse) | {
        "MergeCounts": [(0, 3, 1)]
    } == collect_layer_rows(full_load_warehouse)
