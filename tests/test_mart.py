"""Tests for the mart's business rules on synthetic records and for reports on a stored mart."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.plans.intake.exports import DELIVERY_ORDER
from tallyhouse.plans.mart import facts, queries, sql
from tallyhouse.plans.mart.model import MART
from tallyhouse.plans.mart.refresh import refresh_mart, run_pipeline
from tallyhouse.plans.mart.views import create_views
from tallyhouse.plans.vault.builders import build_vault
from tallyhouse.plans.vault.model import VAULT
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.scratch import materialize
from tests.comparing import (
    assert_matches_sql,
    collect_layer_rows,
    max_partition_fraction,
    get_physical_plan,
    rows_of,
    run_sql,
)
from tests.made_up import APRIL, MARCH, MAY, make_export_line, order_lines, write_export
from tests.running import recorded_frames

AMOUNTS = ("revenue", "discount", "revenue_usd", "discount_usd", "costs_usd")


def amounts(*values):
    return dict(zip(AMOUNTS, values))


@pytest.fixture(scope="module")
def stored_mart(spark, hostile_dir):
    mart = Layer.scratch(spark, MART)
    refresh_mart(
        mart, build_vault(read_input(spark, hostile_dir, "order_lines"), DELIVERY_ORDER)
    )
    return mart


def test_refresh_applies_business_rules_and_is_idempotent(spark):
    records = order_lines(
        spark,
        {"order_item": 100, **amounts("166.7", "5", "218.28", "6.55", "100")},
        {"order_item": 20, "revenue_usd": "1"},
        {
            "order_item": 20,
            "load_date": APRIL,
            "city": "x" * 101,
            **amounts("0", "0", "12800", "640", "8320"),
        },
        {
            "order_number": 2,
            "prod_cat": "AAA",
            **dict.fromkeys([*AMOUNTS, "currency", "unit_of_measure"]),
        },
        {"order_number": 3, "revenue_usd": "1", "discount_usd": "0", "costs_usd": "20"},
        {"order_number": 4, "order_date": None},
        {"order_number": 5, "sales_org": "XX00", "country": None},
        {
            "order_number": 6,
            "sales_org": "UE00",
            "country": "usa",
            "order_date": date(2007, 5, 6),
        },
        {
            "order_number": 6,
            "sales_org": "UE00",
            "country": "CA",
            "order_date": date(2007, 5, 6),
        },
    )
    vault = build_vault(records, DELIVERY_ORDER)
    mart = Layer.scratch(spark, MART)

    violations = refresh_mart(mart, vault)
    snapshot = collect_layer_rows(mart)
    refresh_mart(mart, vault)

    columns = (
        "sales_key",
        "order_number",
        "order_item",
        "net_revenue_usd",
        "gross_profit",
        "gross_profit_margin",
    )
    assert rows_of(mart["FactSales"], *columns) == [
        (1, 1, 20, 12160, 3840, Decimal("31.58")),
        (2, 1, 100, Decimal("211.73"), Decimal("111.73"), Decimal("52.77")),
        (3, 2, 10, 0, 0, None),
        (4, 6, 10, 90, 30, Decimal("33.33")),
        (5, 6, 10, 90, 30, Decimal("33.33")),
    ]
    assert rows_of(
        mart["FactSales"].filter("order_number = 2"), "unit_of_measure", "currency"
    ) == [("ST", "EUR")]
    assert rows_of(mart["RejectedFacts"], "order_number", "reason") == [
        (3, "margin_overflow"),
        (4, "missing_key"),
        (5, "no_country"),
    ]
    assert snapshot["DimDate"][0] == (
        1,
        date(2007, 5, 6),
        2007,
        5,
        6,
        2,
        "May      ",
        0,
        "Sunday   ",
        True,
    )
    assert snapshot["AmbiguousProducts"] == [("P1", "AAA", 2)]
    assert (
        violations
        == snapshot["ExceededLimits"]
        == [("DimCustomer", "length", "city", 1)]
    )
    schema = spark.read.parquet(*mart["FactSales"].inputFiles()).schema
    assert all(
        schema[field.name].metadata.get("comment") == field.comment
        for field in MART["FactSales"].fields
    )
    assert collect_layer_rows(mart) == snapshot


def test_pipeline_interrupted_at_any_publish_stays_consistent_and_resumes(
    spark, tmp_path, stop_before_publish
):
    march_export = write_export(
        tmp_path / "march",
        "export.csv",
        make_export_line(),
        make_export_line(order_item="20"),
    )
    root = str(tmp_path / "out")

    def read_state():
        vault = Layer(spark, root, VAULT)
        mart = Layer(spark, root, MART)
        sales_counts = [
            vault[name].count() for name in ("linkfactsales", "satfactsales")
        ]
        return (
            vault.version,
            mart.version,
            *sales_counts,
            rows_of(mart["Totals"], "total_net_revenue_usd"),
        )

    for publish_number, expected in [(1, (0, 0, 0, 0, [])), (2, (1, 0, 2, 2, []))]:
        stop_before_publish(publish_number)
        with pytest.raises(InterruptedError):
            run_pipeline(spark, march_export, root, MARCH)
        assert read_state() == expected
    for rerun_date in (APRIL, MAY):
        assert rows_of(run_pipeline(spark, march_export, root, rerun_date)) == [
            (2021, "DE", 2, 180, 60)
        ]
        assert read_state() == (1, 1, 2, 2, [(180,)])

    write_export(
        tmp_path / "march", "added later.csv", make_export_line(revenue_usd="110,005")
    )
    assert rows_of(run_pipeline(spark, march_export, root, APRIL)) == [
        (2021, "DE", 2, Decimal("190.01"), Decimal("70.01"))
    ]


def test_facts_are_joined_once_and_numbered_across_range_partitions(
    spark, monkeypatch, hostile_dir
):
    vault = build_vault(read_input(spark, hostile_dir, "order_lines"), DELIVERY_ORDER)
    candidates = facts.candidate_facts(vault)
    observation = Observation()
    monkeypatch.setattr(
        facts,
        "candidate_facts",
        lambda _: candidates.observe(observation, F.count("*").alias("rows")),
    )
    monkeypatch.setattr(facts, "_MIN_FACTS_PER_TASK", 10)

    facts_df = MART["FactSales"].conform(facts.build_fact_tables(vault)["FactSales"])

    assert observation.get["rows"] == candidates.count()
    assert_matches_sql(facts_df, hostile_dir, sql.MART_REFRESH)
    assert (
        max_partition_fraction(
            facts.estimate_fact_ranges(vault)
            .partition(candidates)
            .filter("reason IS NULL")
        )
        < 0.25
    )


def test_period_filter_prunes_month_partitions(spark, stored_mart, hostile_dir):
    report_df = cli.report(
        spark, stored_mart.root, "by-year", [date(2021, 1, 1), date(2021, 12, 31)]
    )

    assert_matches_sql(
        report_df, hostile_dir, f"FROM ({sql.YEARLY_SUMMARY}) WHERE year = 2021"
    )
    months = {
        file.split("part=")[1][:6]
        for file in report_df.inputFiles()
        if "/FactSales/" in file
    }
    assert months == {"202101", "202102", "202112"}


def test_stored_summaries_match_reference_sql(stored_mart, hostile_dir):
    expected = {
        "RowCounts": sql.MART_ROW_COUNTS,
        "Totals": sql.FACT_TOTALS,
        "YearlySummary": sql.YEARLY_SUMMARY,
    }

    for name, statement in expected.items():
        assert_matches_sql(stored_mart[name], hostile_dir, statement)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        ("by-year-country", sql.SALES_BY_YEAR_COUNTRY),
        ("by-year", sql.YEARLY_SUMMARY),
        ("by-month", sql.MONTHLY_TREND),
        ("top-products", sql.TOP_PRODUCTS),
    ],
    ids=["by-year-country", "by-year", "by-month", "top-products"],
)
def test_stored_mart_reports_match_reference_sql(
    spark, stored_mart, hostile_dir, report, expected
):
    result = cli.report(spark, stored_mart.root, report)

    assert_matches_sql(result, hostile_dir, expected)
    assert [row[:2] for row in result.collect()] == [
        row[:2] for row in run_sql(hostile_dir, expected)[1]
    ]


def test_mart_views_are_queryable_with_spark_sql(spark, stored_mart, hostile_dir):
    create_views(stored_mart)

    result = spark.sql(
        """SELECT Year AS year, count(*) AS transactions, sum(NetRevenueUSD) AS net_revenue_usd,
                  sum(GrossProfit) AS gross_profit
           FROM FactSales JOIN DimDate USING (DateKey) GROUP BY ALL"""
    )

    assert_matches_sql(result, hostile_dir, sql.YEARLY_SUMMARY)
    assert (
        spark.table("FactSales").schema["GrossProfit"].metadata["comment"]
        == "net_revenue_usd less costs_usd"
    )


def test_direct_report_shuffles_order_lines_once_and_prunes_description_columns(
    spark, configure, sample_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    plan = get_physical_plan(queries.sales_by_year_country(spark, sample_dir))

    assert (
        plan.count("Exchange hashpartitioning(order_number") == 1
        and "SortMergeJoin" not in plan
    )
    assert (
        "PushedFilters: [IsNotNull(order_number), IsNotNull(order_item)]" in plan
        and "descr" not in plan
    )


def test_whole_cent_amounts_are_downcast_and_sub_cent_amounts_are_not_rounded(spark):
    vault = build_vault(
        order_lines(spark, amounts("9", "0", "10", "0", "4")), DELIVERY_ORDER
    )
    upcast_cols = {name: F.col(name).cast("decimal(19,6)") for name in AMOUNTS}
    sub_cent_cols = {
        name: F.lit("0.004").cast("decimal(19,6)")
        for name in ("discount_usd", "costs_usd")
    }
    vault["satfactsales"] = vault["satfactsales"].withColumns(
        upcast_cols | sub_cent_cols
    )

    facts_df = facts.build_fact_tables(vault)["FactSales"]

    assert facts_df.select("revenue_usd").dtypes == [("revenue_usd", "decimal(15,2)")]
    assert rows_of(facts_df, "revenue_usd", "gross_profit") == [(10, Decimal("9.992"))]


@pytest.mark.parametrize(("lines", "profits"), [(0, [(0,), (0,)]), (2, [(30,), (0,)])])
def test_line_version_types_and_row_count_are_computed_in_one_scan(
    spark, monkeypatch, lines, profits
):
    vault = build_vault(
        order_lines(spark, {}, {"order_item": 20, **dict.fromkeys(AMOUNTS)}),
        DELIVERY_ORDER,
    )
    upcast_cols = {name: F.col(name).cast("decimal(19,6)") for name in AMOUNTS}
    versions = materialize(vault["satfactsales"].withColumns(upcast_cols).limit(lines))
    monkeypatch.setattr(type(versions), "count", lambda df: len(df.collect()))

    with recorded_frames() as frames:
        facts_df = facts.build_fact_tables(vault | {"satfactsales": versions})[
            "FactSales"
        ]

    # The join accounts for the second scan.
    assert (
        sum(bool(set(versions.inputFiles()) & set(df.inputFiles())) for df in frames)
        <= 2
    )
    assert [
        row[1:] for row in rows_of(facts_df, "sales_key", "gross_profit")
    ] == profits


def test_sub_cent_amounts_are_downcast_only_when_lossless(spark):
    vault = build_vault(order_lines(spark, {}), DELIVERY_ORDER)
    sub_cent_amounts = {"revenue": "1000000000000.004", "costs_usd": "0.004"}
    columns = {
        name: F.lit(amount).cast("decimal(19,6)")
        for name, amount in sub_cent_amounts.items()
    }

    facts_df = facts.build_fact_tables(
        vault | {"satfactsales": vault["satfactsales"].withColumns(columns)}
    )["FactSales"]

    assert facts_df.select(*sub_cent_amounts).dtypes == [
        ("revenue", "decimal(19,6)"),
        ("costs_usd", "decimal(18,6)"),
    ]
    assert rows_of(facts_df, *sub_cent_amounts) == [
        tuple(map(Decimal, sub_cent_amounts.values()))
    ]
