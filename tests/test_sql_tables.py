"""Tests for publishing layers as catalog tables that other sessions can query. All records are synthetic."""

from __future__ import annotations
from uuid import uuid4

import pytest

from tallyhouse.operators.frames import constant_table
from tallyhouse.plans.mart.model import MART
from tallyhouse.plans.mart.refresh import refresh_from_layer
from tallyhouse.plans.publishing.other_site import MODELS
from tallyhouse.plans.vault.model import VAULT
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Field, Model, Table
from tallyhouse.sources.sql_tables import publish_tables
from tests.comparing import get_physical_plan, rows_of

ORDER = Table(
    "Order",
    (
        Field("order_number", "bigint", comment='The seller\'s "number"'),
        Field("net_amount", "int"),
    ),
    partition="order_number DIV 10",
    internal=(Field("note", "string"),),
)
SHOP_MODEL = Model(
    "shop", (Table("Customer", (Field("customer_id", "decimal(9,0)"),)), ORDER)
)


@pytest.fixture
def namespace():
    return f"test_{uuid4().hex}"


@pytest.fixture
def shop(spark, tmp_path):
    return Layer(spark, str(tmp_path / "the shop's lake"), SHOP_MODEL)


def orders(spark, *order_numbers):
    return {
        ORDER.name: constant_table(
            spark,
            [(number, 5, "internal") for number in order_numbers],
            ORDER.as_stored.ddl,
        )
    }


def test_catalog_tables_reflect_published_changes_in_existing_reader_session(
    spark, shop, namespace
):
    publish_tables(shop, namespace.upper())
    reader_session = spark.newSession()
    writer_layer = Layer(spark.newSession(), shop.root, SHOP_MODEL)

    def read_order_numbers():
        return [
            number
            for (number,) in rows_of(
                reader_session.sql(f"SELECT OrderNumber FROM {namespace}.`Order`")
            )
        ]

    assert read_order_numbers() == [] and reader_session.table(
        f"{namespace}.customer"
    ).dtypes == [("customerid", "decimal(9,0)")]
    writer_layer.draft().append(orders(spark, 1, 1, 11)).publish()
    draft = writer_layer.draft().append(orders(spark, 2))
    assert read_order_numbers() == [1, 1, 11]
    draft.publish()
    assert read_order_numbers() == [1, 1, 2, 11]
    writer_layer.draft().replace(orders(spark, 3), partitions=[0]).publish()
    assert read_order_numbers() == [3, 11]
    writer_layer.draft().replace(orders(spark, 40)).publish()
    assert read_order_numbers() == [40] and reader_session.table(
        f"{namespace}.`order`"
    ).columns == ["ordernumber", "netamount"]
    writer_layer.reset()
    assert read_order_numbers() == []


def test_republishing_and_dropping_namespace_preserve_data(spark, shop, namespace):
    shop.draft().append(orders(spark, 1, 2)).publish()
    for _ in range(2):
        publish_tables(shop, namespace)
        assert (shop.version, rows_of(spark.table(f"{namespace}.`order`"))) == (
            1,
            [(1, 5), (2, 5)],
        )

    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    shop.draft().append(orders(spark, 3)).publish()

    assert shop[ORDER.name].count() == 3 and not spark.catalog.databaseExists(namespace)


def test_republishing_recovers_from_missed_catalog_sync(
    spark, shop, namespace, monkeypatch
):
    publish_tables(shop, namespace)
    with monkeypatch.context() as patch:
        patch.setattr("tallyhouse.sources.layer.follow_layer", lambda layer: None)
        shop.draft().append(orders(spark, 1)).publish()

    publish_tables(Layer(spark, shop.root, SHOP_MODEL), namespace)

    assert rows_of(spark.table(f"{namespace}.`order`")) == [(1, 5)]


def test_catalog_tables_support_predicate_pushdown_column_pruning_and_comments(
    spark, shop, namespace
):
    shop.draft().append(orders(spark, 1, 11)).publish()
    publish_tables(shop, namespace)

    plan = get_physical_plan(
        spark.sql(f"SELECT ordernumber FROM {namespace}.`order` WHERE ordernumber = 11")
    )

    assert "EqualTo(order_number,11)" in plan and "net_amount" not in plan
    assert (
        spark.catalog.listColumns(f"{namespace}.`order`")[0].description
        == ORDER.fields[0].comment
    )


def test_publishing_rejects_unowned_or_invalid_namespaces(
    spark, shop, tmp_path, namespace
):
    publish_tables(Layer(spark, str(tmp_path / "other"), SHOP_MODEL), namespace)

    for rejected_namespace in (namespace, "default", "no`name"):
        with pytest.raises(ValueError, match="namespace"):
            publish_tables(shop, rejected_namespace)


@pytest.mark.parametrize("model", [MART, MODELS[-1]], ids=["ours", "another site's"])
def test_catalog_includes_mart_table_and_column_descriptions(
    spark, tmp_path, namespace, model
):
    publish_tables(Layer(spark, str(tmp_path), model), namespace)
    catalog = spark.newSession().catalog

    documented_columns = {
        column.name
        for column in catalog.listColumns(f"{namespace}.factsales")
        if column.description
    }

    assert sum(bool(table.description) for table in catalog.listTables(namespace)) == 6
    assert documented_columns >= {
        "countrykey",
        "netrevenue",
        "netrevenueusd",
        "grossprofit",
        "grossprofitmargin",
    }
