"""Tests for layer publishing, merges, constraint audits, resets and scratch table storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    ConstraintError,
    audit,
    enforce_keys,
    find_limit_violations,
)
from tallyhouse.operators.frames import constant_table
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.merge import insert_if_absent, range_partition_expr, upsert
from tallyhouse.plans.quality.queries import layer_constraint_audit, layer_reset
from tallyhouse.plans.warehouse.sql import FILE_CTES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Field, Model, Table
from tallyhouse.sources.scratch import materialize, scratch_scope, get_shared_folder
from tests.comparing import get_physical_plan, rows_of, run_sql
from tests.running import recorded_frames

SHOPS = Table(
    "shops",
    (
        Field("id", "bigint"),
        Field(
            "code",
            "string",
            required=True,
            max_length=3,
            comment="The shop's short name",
        ),
    ),
    key=("id",),
    unique=("code",),
)
STOCK = Table(
    "stock",
    (
        Field("item", "bigint"),
        Field("shop", "bigint"),
        Field("pieces", "bigint", fits="int"),
    ),
    key=("item", "shop"),
    references={"shop": "shops"},
    partition=range_partition_expr("item", width=10),
)
MODEL = Model("trade", (SHOPS, STOCK))


def table(spark, table_def, *rows):
    return constant_table(spark, rows, table_def.ddl)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens the test layer from disk, as a new application would."""
    return lambda: Layer(spark, str(tmp_path), MODEL)


def test_draft_is_not_visible_until_published(spark, reopen):
    draft = (
        reopen()
        .draft()
        .append(
            {
                "shops": table(spark, SHOPS, (1, "a")),
                "stock": table(spark, STOCK, (1, 1, 5)),
            }
        )
    )

    assert rows_of(draft["shops"]) == [(1, "a")] and rows_of(reopen()["shops"]) == []

    draft.publish(batch=4)
    assert rows_of(reopen()["shops"]) == [(1, "a")]
    assert rows_of(reopen()["stock"]) == [(1, 1, 5)] and reopen().marks == {"batch": 4}


def test_publish_rejects_concurrent_writers(spark, reopen):
    layer = reopen()
    first_draft = layer.draft()
    same_app_draft = layer.draft()
    other_app_draft = reopen().draft()
    first_draft.append({"shops": table(spark, SHOPS, (1, "a"))}).publish()

    with pytest.raises(RuntimeError):
        same_app_draft.publish()
    with pytest.raises(FileExistsError):
        other_app_draft.publish()
    assert rows_of(reopen()["shops"]) == [(1, "a")]


def test_insert_if_absent_keeps_existing_rows(spark, reopen):
    for rows in ([(1, "a")], [(1, "b"), (2, "c")], [(2, "c")]):
        insert_if_absent(
            reopen().draft(), {"shops": table(spark, SHOPS, *rows)}
        ).publish()

    assert rows_of(reopen()["shops"]) == [(1, "a"), (2, "c")]


def test_initial_load_skips_anti_join(spark, reopen):
    assert "Join" not in get_physical_plan(
        anti_join(spark.range(5), reopen()["shops"], ["id"])
    )


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, reopen):
    def keep_max_pieces(combined_df):
        return combined_df.groupBy(*STOCK.key).agg(F.max("pieces").alias("pieces"))

    def run_upsert(*rows):
        draft = reopen().draft()
        upsert(draft, "stock", table(spark, STOCK, *rows), keep_max_pieces)
        draft.publish()
        return set(draft.folders["stock"])

    before = run_upsert(*((item, 1, 5) for item in range(0, 80, 5)))
    after = run_upsert((15, 1, 9), (16, 1, 2), (25, 1, 4), (35, 1, 5))

    assert len(before) == 8 and len(before - after) == len(after - before) == 1
    assert rows_of(reopen().read("stock", {1})) == [(10, 1, 5), (15, 1, 9), (16, 1, 2)]
    assert reopen()["stock"].count() == 17
    assert reopen().unused_folders() == [
        f"{reopen().path}/{folder}" for folder in before - after
    ]
    assert run_upsert((15, 1, 9), (16, 1, 2)) == after
    assert run_upsert((17, 1, 1)) > after and reopen()["stock"].count() == 18


def test_layer_keeps_original_partitioning(spark, reopen, tmp_path):
    coarse_model = MODEL.with_partitions(
        {"stock": range_partition_expr("item", width=100)}
    )
    Layer(spark, str(tmp_path), coarse_model).draft().append(
        {"stock": table(spark, STOCK, (150, 1, 5))}
    ).publish()

    assert (
        reopen().model["stock"].partition
        == coarse_model["stock"].partition
        != STOCK.partition
    )


def test_reset_empties_tables_but_keeps_schema_and_files(spark, reopen, tmp_path):
    reopen().draft().append({"shops": table(spark, SHOPS, (1, "a"))}).publish(batch=1)
    files = set(tmp_path.rglob("*"))

    reopen().reset()

    layer = reopen()
    stored_df = spark.read.parquet(f"{layer.path}/{layer.folders['shops'][0]}")
    assert stored_df.isEmpty() and stored_df.dtypes == [
        ("id", "bigint"),
        ("code", "string"),
    ]
    assert stored_df.schema["code"].metadata["comment"] == "The shop's short name"
    assert layer.marks == {} and files <= set(tmp_path.rglob("*"))


def test_audit_counts_violations_per_constraint(spark):
    tables = {
        "shops": table(
            spark, SHOPS, (1, "a"), (1, "a"), (1, "long"), (2, None), (None, None)
        ),
        "stock": table(
            spark,
            STOCK,
            (1, 1, 2**31),
            (1, 1, 1),
            (2, 9, 1),
            (3, 9, 1),
            (3, 8, 1),
            (4, None, None),
        ),
    }

    assert rows_of(audit(MODEL, tables)) == [
        ("shops", "length", "code", 1),
        ("shops", "not_null", "code", 2),
        ("shops", "not_null", "id", 1),
        ("shops", "primary_key", "id", 2),
        ("shops", "unique", "code", 1),
        ("stock", "foreign_key", "shop", 3),
        ("stock", "not_null", "item", 0),
        ("stock", "not_null", "shop", 1),
        ("stock", "primary_key", "item,shop", 1),
        ("stock", "range", "pieces", 1),
    ]
    assert rows_of(find_limit_violations(tables["shops"], SHOPS)) == [
        (None, None),
        (1, "long"),
        (2, None),
    ]
    with pytest.raises(
        ConstraintError, match="3 rows of stock break foreign_key on shop"
    ):
        enforce_keys(MODEL, tables)


def test_loaded_layers_satisfy_key_constraints_and_report_length_violations(
    spark, hostile_dir
):
    violations = {
        tuple(row[:-1]): row.violations
        for row in layer_constraint_audit(spark, hostile_dir).collect()
    }

    for kind, num_constraints in {
        "primary_key": 32,
        "unique": 4,
        "foreign_key": 31,
    }.items():
        assert [
            count for constraint, count in violations.items() if constraint[2] == kind
        ] == [0] * num_constraints
    _, overlong_rows = run_sql(
        hostile_dir, f"{FILE_CTES} FROM products WHERE length(product_id) > 254"
    )
    assert (
        violations["warehouse", "Product", "length", "product_id"]
        == len(overlong_rows)
        > 0
    )


def test_reset_does_not_affect_other_layers(spark, hostile_dir):
    row_counts = layer_reset(spark, hostile_dir, "vault").collect()

    assert len(row_counts) == 8 + 18 + 6 and all(
        row.rows_before > 0 for row in row_counts
    )
    assert all(
        row.rows_after == (0 if row.layer == "vault" else row.rows_before)
        for row in row_counts
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()

    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    files_before = set(checkpoint_dir.rglob("*"))

    with scratch_scope(spark):
        run_concurrently(
            spark, lambda: materialize(unscoped_df), lambda: materialize(unscoped_df)
        )
        assert set(checkpoint_dir.rglob("*")) > files_before

    assert set(checkpoint_dir.rglob("*")) == files_before


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("held", "used", "duplicates", "orphans"),
    [
        ([-1, 0, 63, 64], [63, -1, 63], 0, 0),
        ([63, 63], [62, 62], 1, 2),
        ([0], [64, -64, None], 0, 2),
    ],
)
def test_audit_uses_bitmaps_and_counts_per_id_only_on_violation(
    spark, held, used, duplicates, orphans
):
    fields = (Field("id", "bigint"),)
    model = Model(
        "ids",
        (
            Table("held", fields, key=("id",)),
            Table("used", fields, references={"id": "held"}),
        ),
    )
    tables = {
        name: constant_table(spark, [(value,) for value in values], "id bigint")
        for name, values in {"held": held, "used": used}.items()
    }

    with recorded_frames() as frames:
        violations = rows_of(audit(model, tables, limits=False), "kind", "violations")

    assert violations == [("foreign_key", orphans), ("primary_key", duplicates)]
    assert any("rows_0" in get_physical_plan(df) for df in frames) == bool(
        duplicates or orphans
    )
