"""Tests for JDBC exports to an embedded database. All rows are synthetic."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from tallyhouse.plans.intake.exports import DELIVERY_ORDER
from tallyhouse.plans.vault.model import CUSTOMER
from tallyhouse.plans.warehouse import tables
from tallyhouse.plans.warehouse.model import COUNTRY, WAREHOUSE
from tallyhouse.plans.warehouse.validation import clean
from tallyhouse.sources.database import Database, compact_name, embedded_database
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Model
from tests.comparing import rows_of
from tests.made_up import export_records


@pytest.fixture(scope="module")
def warehouse(spark):
    long_text = "\N{BICYCLE} " * 30_000
    edge_case = {
        "order_number": "2",
        "customer_id": "8",
        "country": None,
        "city": None,
        "cust_descr": long_text,
    }
    cleaned_df = clean(
        export_records(spark, {}, edge_case, {"order_item": "20", "product_id": ""})
    )
    dimensions = tables.build_dimensions(cleaned_df, DELIVERY_ORDER)
    return Layer.scratch(
        spark,
        WAREHOUSE,
        **dimensions,
        FactSales=tables.build_facts(cleaned_df, DELIVERY_ORDER),
    )


def test_export_is_lossless_and_idempotent_and_enforces_key_constraints(
    spark, warehouse
):
    with embedded_database(spark) as database:
        counts = [database.export(WAREHOUSE, warehouse) for _ in range(2)]

        assert counts[0] == counts[1] and counts[0]["FactSales"] == 3
        for table in WAREHOUSE.tables:
            assert rows_of(database.read(table)) == rows_of(warehouse[table.name])
        for violating_sql in (
            'DELETE FROM "customer"',
            'INSERT INTO "date" SELECT * FROM "date"',
        ):
            with pytest.raises(Py4JJavaError, match="IntegrityConstraintViolation"):
                database.execute(violating_sql)


def test_retried_write_skips_already_committed_rows(spark, warehouse, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def commit_then_retry(*args):
        monkeypatch.undo()
        original_jdbc(*args)
        original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", commit_then_retry)
    with embedded_database(spark) as database:
        assert database.export(Model("countries", (COUNTRY,)), warehouse) == {
            "Country": 1
        }


def test_export_supports_compact_column_names(spark, warehouse):
    with embedded_database(spark, compact_name) as database:
        database.export(WAREHOUSE, warehouse)

        assert database.columns(WAREHOUSE["Customer"]) == [
            "customerid",
            "countrycode",
            "custdescr",
            "city",
        ]
        assert database.columns(WAREHOUSE["FactSales"])[0] == "orderitem"
        assert rows_of(database.read(WAREHOUSE["FactSales"])) == rows_of(
            warehouse["FactSales"]
        )


def test_ddl_uses_standard_types_for_other_databases(spark):
    statement = Database(
        spark, "jdbc:postgresql://example.invalid/sales"
    ).create_statement(CUSTOMER.satellite)

    assert statement == (
        'CREATE TABLE "satcustomer" ("hub_customer_id" BIGINT NOT NULL, "load_date" DATE NOT NULL, '
        '"cust_descr" TEXT, "city" TEXT, PRIMARY KEY ("hub_customer_id", "load_date"), '
        'FOREIGN KEY ("hub_customer_id") REFERENCES "hubcustomer" ON DELETE RESTRICT ON UPDATE RESTRICT)'
    )
