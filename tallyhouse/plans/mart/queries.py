"""Query entry points for mart refreshes, individual dimensions and the standard reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.intake.exports import DELIVERY_ORDER, unpack_exports
from tallyhouse.plans.mart import dimensions, direct, reports
from tallyhouse.plans.mart.adoption import IMPORTED_MART, import_mart
from tallyhouse.plans.mart.increments import diff_facts, update_mart
from tallyhouse.plans.mart.model import DIM_DATE, DIMENSIONS, FACT_SALES, MART
from tallyhouse.plans.mart.orders import get_order_details
from tallyhouse.plans.mart.periods import Period, aggregate_period_sales
from tallyhouse.plans.mart.refresh import refresh_mart, run_pipeline
from tallyhouse.plans.vault.builders import build_vault
from tallyhouse.plans.vault.model import (
    CATEGORY,
    COUNTRY,
    DATE,
    HUBS,
    PRODUCT,
    SALES_ORG,
    VAULT,
    Hub,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.inputs import read_input, read_inputs, read_layer_table
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Table
from tallyhouse.sources.scratch import new_scratch_path

# Deliveries on or after this date are applied to the mart incrementally rather than by a full refresh.
FIRST_UPDATE_DATE = date(2023, 7, 1)
REPORTING_PERIODS = {
    "year": Period(date(2022, 1, 1), date(2022, 12, 31)),
    "winter": Period(date(2019, 11, 15), date(2020, 2, 29)),
    "week": Period(date(2023, 6, 5), date(2023, 6, 11)),
    "all": None,
}


def _build_vault_for_hubs(
    spark: SparkSession, data_dir: str, *hubs: Hub
) -> dimensions.Tables:
    return build_vault(read_input(spark, data_dir, "order_lines"), DELIVERY_ORDER, hubs)


def _build_refreshed_mart(spark: SparkSession, vault: dimensions.Tables) -> Layer:
    mart = Layer.scratch(spark, MART)
    refresh_mart(mart, vault)
    return mart


def _build_imported_mart(
    spark: SparkSession, data_dir: str, *dimension_tables: Table
) -> Layer:
    mart = Layer.scratch(spark, IMPORTED_MART)
    table_names = [table.name for table in (*dimension_tables, FACT_SALES)]
    import_mart(
        mart,
        {
            name: read_layer_table(spark, data_dir, "stored_mart", name)
            for name in table_names
        },
    )
    return mart


def _cast_to_declared_types(facts: DataFrame) -> DataFrame:
    fields_to_cast = (
        field
        for field in FACT_SALES.fields
        if field.fits and field.name in facts.columns
    )
    return facts.withColumns(
        {field.name: F.col(field.name).cast(field.fits) for field in fields_to_cast}
    )


def mart_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store another site's facts by month, and report some periods' sales by product, customer and country."""
    return aggregate_period_sales(
        _build_imported_mart(spark, data_dir, DIM_DATE), REPORTING_PERIODS
    )


def mart_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store another site's mart, and look up its lowest, highest and largest order, and item 20 of the largest."""
    mart = _build_imported_mart(spark, data_dir, *DIMENSIONS)
    order_counts = (
        mart[FACT_SALES.name]
        .dropna(subset="order_number")
        .groupBy("order_number")
        .count()
    )
    order_with_most_facts = F.min_by(
        "order_number", F.struct(-F.col("count"), "order_number")
    )
    min_order, max_order, largest_order = order_counts.agg(
        F.min("order_number"), F.max("order_number"), order_with_most_facts
    ).first()
    lookups = {
        "lowest": (min_order,),
        "highest": (max_order,),
        "largest": (largest_order,),
        "line": (largest_order, 20),
    }
    details_by_lookup = map_concurrently(
        spark, lambda name: get_order_details(mart, *lookups[name]), lookups
    )
    result = union_all(
        facts.withColumn("lookup", F.lit(name))
        for name, facts in details_by_lookup.items()
    ).select(
        *("lookup", "row_id", "sales_key", "order_number", "order_item"),
        *(
            "calendar_date",
            "customer_name",
            "product_name",
            "sales_org_id",
            "country_code",
        ),
        *("sales_quantity", "net_revenue_usd", "gross_profit"),
    )
    return _cast_to_declared_types(result)


def export_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export files through the vault and mart with today's load date, and report sales by year and country."""
    return run_pipeline(
        spark,
        unpack_exports(spark, data_dir),
        new_scratch_path(spark, "chain"),
        date.today(),
    )


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a mart and count the rows of its six tables."""
    return reports.count_table_rows(
        _build_refreshed_mart(spark, _build_vault_for_hubs(spark, data_dir, *HUBS))
    )


def fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a mart and compute the grand totals of its fact table."""
    return reports.totals(
        _build_refreshed_mart(spark, _build_vault_for_hubs(spark, data_dir, *HUBS))[
            "FactSales"
        ]
    )


def sales_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions, net revenue and profit by year and sales organisation country."""
    return reports.by_year_and_country(
        direct.sales(read_input(spark, data_dir, "order_lines"))
    )


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions, net revenue and profit by year."""
    return reports.by_year(direct.sales(read_input(spark, data_dir, "order_lines")))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions, net revenue and average margin by month."""
    return reports.by_month(direct.sales(read_input(spark, data_dir, "order_lines")))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue."""
    return reports.best_sellers(
        direct.build_sales_with_products(read_input(spark, data_dir, "order_lines"))
    )


def mart_fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vault sales rejected from the mart, with their rejection reason and net revenue."""
    rejected_sales = direct.find_rejected_sales(
        read_input(spark, data_dir, "order_lines")
    )
    return rejected_sales.withColumn(
        "net_revenue_usd",
        F.col("net_revenue_usd").cast(FACT_SALES["net_revenue_usd"].fits),
    )


def mart_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    return dimensions.build_dim_date(_build_vault_for_hubs(spark, data_dir, DATE))


def mart_dim_country_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the country and sales organisation dimensions."""
    vault = _build_vault_for_hubs(spark, data_dir, COUNTRY, SALES_ORG)
    dimension_dfs = {
        "DimCountry": dimensions.build_dim_country(vault).toDF(
            "member_key", "code", "name"
        ),
        "DimSalesOrg": dimensions.build_dim_sales_org(vault).toDF("member_key", "code"),
    }
    return union_all(
        df.select(F.lit(name).alias("dimension"), "*")
        for name, df in dimension_dfs.items()
    )


def mart_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the stored hub and the latest versions in its satellite."""
    hub, satellite = read_inputs(
        spark, data_dir, "stored_customer_hub", "stored_customer_sat"
    )
    return dimensions.build_dim_customer({"hubcustomer": hub, "satcustomer": satellite})


def mart_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension and write it along with the report of products that have multiple categories."""
    product_tables = dimensions.build_product_tables(
        _build_vault_for_hubs(spark, data_dir, PRODUCT, CATEGORY)
    )
    return Layer.scratch(spark, MART, **product_tables)["DimProduct"]
