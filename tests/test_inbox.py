"""Tests for incrementally loading each file in a directory exactly once. All files are synthetic."""

from __future__ import annotations

import os
from datetime import date

import pytest

from tallyhouse.plans.intake.exports import HEADER, SALES_LAYOUT_BY_NAME
from tallyhouse.plans.mart.refresh import run_pipeline
from tallyhouse.plans.vault import inbox
from tallyhouse.plans.vault.inbox import summarize_line_versions, load_new_exports
from tallyhouse.plans.vault.model import VAULT
from tallyhouse.sources.files import Folder
from tallyhouse.sources.layer import Layer
from tests.comparing import get_physical_plan, rows_of
from tests.made_up import APRIL, MARCH, MAY, make_export_line, order_lines, write_export

JUNE = date(2021, 6, 3)


def make_sale_line(order_number, revenue):
    return make_export_line(
        order_number=str(order_number),
        revenue_usd=str(revenue),
        discount_usd="0",
        costs_usd="0",
    )


@pytest.fixture
def offered(monkeypatch):
    """Stub the vault load and record the file names passed to it in each run. The vault tables are not built."""
    files_per_run = []

    def stub_draft_exports(vault, records_df, *_):
        files_per_run.append(
            [name for (name,) in rows_of(records_df.select("file_name").distinct())]
        )
        return vault.draft()

    monkeypatch.setattr(inbox, "draft_exports", stub_draft_exports)
    return files_per_run


def test_late_arriving_file_does_not_revert_revenue_correction(spark, tmp_path):
    root = str(tmp_path / "lake")
    first_dir = write_export(tmp_path / "a", "sales.csv", make_sale_line(1, 100))
    vault = Layer(spark, root, VAULT)
    load_new_exports(vault, first_dir, MARCH)
    load_new_exports(
        vault, write_export(tmp_path / "b", "sales.csv", make_sale_line(1, 250)), APRIL
    )
    write_export(
        tmp_path / "a",
        "late.csv",
        make_sale_line(2, 5),
        make_sale_line(3, 7) + ";one field too many",
    )

    assert rows_of(run_pipeline(spark, first_dir, root, MAY), "net_revenue_usd") == [
        (255,)
    ]
    os.utime(tmp_path / "a" / "sales.csv", (0, 0))
    assert rows_of(run_pipeline(spark, first_dir, root, JUNE), "net_revenue_usd") == [
        (255,)
    ]

    vault = Layer(spark, root, VAULT)
    assert vault.version == 3
    assert rows_of(vault["loaded_files"], "load_date", "file_name", "records") == [
        (MARCH, "sales.csv", 1),
        (APRIL, "sales.csv", 1),
        (MAY, "late.csv", 2),
    ]
    assert rows_of(vault["skipped_records"], "file_name", "row_num") == [
        ("late.csv", 3)
    ]
    assert rows_of(
        summarize_line_versions(vault),
        "order_number",
        "versions",
        "first_load",
        "last_load",
        "revenue_usd",
    ) == [
        (1, 2, MARCH, APRIL, 250),
        (2, 1, MAY, MAY, 5),
    ]


def test_deduplicates_files_by_record_content_and_order(
    spark, configure, tmp_path, offered
):
    vault = Layer.scratch(spark, VAULT)
    lines = [make_sale_line(order_number, 10) for order_number in range(20)]
    input_dir = write_export(tmp_path, "b 100%.csv", *lines)
    write_export(tmp_path, "twin.csv", *lines)
    assert load_new_exports(vault, input_dir, MARCH) == 1

    (tmp_path / "saved again.csv").write_bytes(
        "\r\n".join([HEADER, "", *lines]).encode("utf-8-sig")
    )
    write_export(tmp_path / "archive", "b 100%.csv", *lines)
    write_export(tmp_path, "reversed.csv", *reversed(lines))
    write_export(tmp_path, "twice.csv", *lines, *lines)
    write_export(tmp_path, "no city.csv", make_export_line(cust_descr="x", city=""))
    write_export(tmp_path, "no name.csv", make_export_line(cust_descr="", city="x"))
    write_export(tmp_path, "twin.csv", *lines[1:])
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert load_new_exports(vault, input_dir, APRIL) == 5

    write_export(tmp_path, "by header.csv", *lines)
    assert load_new_exports(vault, input_dir, MAY, layout=SALES_LAYOUT_BY_NAME) == 0
    assert offered == [
        ["b 100%.csv"],
        ["no city.csv", "no name.csv", "reversed.csv", "twice.csv", "twin.csv"],
    ]


def test_loaded_files_and_known_duplicates_are_not_reread(spark, tmp_path, offered):
    vault = Layer.scratch(spark, VAULT)
    input_dir = write_export(tmp_path, "a.csv", make_sale_line(1, 10))
    write_export(tmp_path, "copy.csv", make_sale_line(1, 10))
    load_new_exports(vault, input_dir, MARCH)
    # Change the content but keep the size and mtime, so only rereading the file would detect the change.
    for name in ("a.csv", "copy.csv"):
        original_stat = (tmp_path / name).stat()
        write_export(tmp_path, name, make_sale_line(2, 20))
        os.utime(
            tmp_path / name, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )

    assert load_new_exports(vault, input_dir, APRIL) == 0
    vault.reset()
    assert load_new_exports(vault, input_dir, MAY) == 1


@pytest.mark.parametrize(
    ("nth", "loaded_on"),
    [(1, APRIL), (2, MARCH)],
    ids=["before the vault", "after the vault"],
)
def test_retry_after_interruption_loads_each_file_exactly_once(
    spark, tmp_path, offered, stop_before_publish, nth, loaded_on
):
    vault = Layer.scratch(spark, VAULT)
    input_dir = write_export(tmp_path, "a.csv", make_sale_line(1, 10))
    write_export(tmp_path, "copy.csv", make_sale_line(1, 10))

    stop_before_publish(nth)
    with pytest.raises(InterruptedError):
        load_new_exports(vault, input_dir, MARCH)
    load_new_exports(vault, input_dir, APRIL)

    assert (
        vault.version,
        rows_of(vault["loaded_files"], "file_name", "load_date"),
    ) == (1, [("a.csv", loaded_on)])


def test_empty_directory_is_noop_and_hidden_file_is_rejected(spark, tmp_path):
    vault = Layer.scratch(spark, VAULT)

    assert (load_new_exports(vault, str(tmp_path), MARCH), vault.version) == (0, 0)
    with pytest.raises(ValueError, match="_late.csv"):
        load_new_exports(
            vault, write_export(tmp_path, "_late.csv", make_sale_line(1, 10)), MARCH
        )


def test_scans_for_hidden_files_once_per_run(spark, tmp_path, offered, monkeypatch):
    scanned_paths = []
    monkeypatch.setattr(
        Folder, "hidden", lambda folder: scanned_paths.append(folder.path) or []
    )

    load_new_exports(
        Layer.scratch(spark, VAULT),
        write_export(tmp_path, "a.csv", make_sale_line(1, 10)),
        MARCH,
    )

    assert len(scanned_paths) == 1 and offered == [["a.csv"]]


def test_latest_version_preserves_nulls_and_prunes_unused_columns(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    records_df = order_lines(
        spark,
        {"costs_usd": "7"},
        {"load_date": APRIL, "revenue_usd": "3", "costs_usd": None},
    )
    versions_df = records_df.selectExpr(
        "*", "1L AS hub_fact_sales_id", "'shop' AS source_system"
    )
    vault = Layer.scratch(
        spark, VAULT, hubfactsales=versions_df.limit(1), satfactsales=versions_df
    )

    latest_df = summarize_line_versions(vault).select(
        "versions", "revenue_usd", "costs_usd"
    )

    assert "unit_of_measure" not in get_physical_plan(latest_df)
    assert rows_of(latest_df) == [(2, 3, None)]
