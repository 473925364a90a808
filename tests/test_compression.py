"""Tests for the Parquet compression codec of scratch tables and layers."""

from __future__ import annotations

from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Model, Table, make_fields
from tallyhouse.sources.scratch import materialize


def test_scratch_tables_and_layers_use_zstd_compression(spark):
    df = spark.range(10)
    fields = make_fields("bigint", "id")
    model = Model(
        "ids", (Table("plain", fields), Table("parted", fields, partition="id % 2"))
    )
    layer = Layer.scratch(spark, model, plain=df, parted=df)

    for table in (materialize(df), *layer.values()):
        assert table.count() == 10 and all(
            file.endswith(".zstd.parquet") for file in table.inputFiles()
        )
