"""Tests that streams and upserts reach the same state regardless of batching, ordering, replays or interruptions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.plans.history.line_store import LINE_STORE, upsert_batch
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layer import Layer
from tallyhouse.streaming import customers, revenue, sql, validation, warehouse
from tallyhouse.streaming.feed import apply_batch_once, read_file_stream, start_pipeline
from tests.comparing import collect_layer_rows, rows_of
from tests.made_up import APRIL, MARCH, MAY, order_lines


@pytest.mark.parametrize(
    "feed",
    [validation.FEED, warehouse.FEED, revenue.FEED],
    ids=lambda feed: feed.model.name,
)
def test_resumed_out_of_order_stream_matches_single_batch(
    spark, hostile_dir, tmp_path, stop_before_publish, feed
):
    records_df = read_input(spark, hostile_dir, feed.input_table)
    input_dir = str(tmp_path / "inbox")
    single_batch_layer = Layer.scratch(spark, feed.model)
    apply_batch_once(single_batch_layer, feed.job, records_df, 0)
    for predicate in (
        "load_date > '2020-06-01' OR row_num > 8000",
        "load_date <= '2020-06-01' AND row_num <= 8000",
    ):
        records_df.filter(predicate).coalesce(1).write.mode("append").parquet(input_dir)

    def run_stream():
        layer = Layer(spark, str(tmp_path), feed.model)
        start_pipeline(
            read_file_stream(spark, input_dir, feed.input_table, 1), layer, feed.job
        ).awaitTermination()
        return layer

    stop_before_publish(2)
    with pytest.raises(StreamingQueryException):
        run_stream()
    resumed_layer = run_stream()
    apply_batch_once(resumed_layer, feed.job, records_df, 1)

    assert resumed_layer.marks == {"batch": 1}
    assert collect_layer_rows(resumed_layer) == collect_layer_rows(single_batch_layer)


def test_correction_retracts_order_line_from_original_month(spark):
    layer = Layer.scratch(spark, revenue.LIVE_REVENUE)
    batches = [
        {},
        {"load_date": MAY, "order_date": date(2021, 1, 5)},
        {"load_date": APRIL, "revenue_usd": "999"},
    ]
    snapshots = []

    for batch_id, overrides in enumerate(batches):
        apply_batch_once(
            layer, revenue.book_batch, order_lines(spark, overrides), batch_id
        )
        snapshots.append(
            rows_of(
                layer["monthly_revenue"], "month", "transactions", "net_revenue_usd"
            )
        )

    assert snapshots == [[(2, 1, 90)], [(1, 1, 90)], [(1, 1, 90)]]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark):
    layer = Layer.scratch(spark, revenue.LIVE_REVENUE)
    layer.draft().publish(batch=5)

    with pytest.raises(RuntimeError, match="started over"):
        apply_batch_once(layer, revenue.book_batch, order_lines(spark, {}), 0)


def test_customer_surrogate_key_is_stable_with_late_arriving_records(spark):
    layer = Layer.scratch(spark, customers.LIVE_CUSTOMERS)
    batches = [
        order_lines(spark, {"row_num": 9, "city": "Kiel"}),
        order_lines(spark, {"city": None}, {"customer_id": 1}, {"customer_id": None}),
    ]

    for batch_id, batch_df in enumerate(batches):
        apply_batch_once(layer, customers.load_batch, batch_df, batch_id)

    assert rows_of(layer["hubcustomer"], "hub_customer_id", "customer_id") == [
        (0, None),
        (1, 7),
        (2, 1),
    ]
    assert rows_of(layer["satcustomer"], "hub_customer_id", "city") == [
        (0, "Bonn"),
        (1, None),
        (2, "Bonn"),
    ]


def test_upsert_keeps_latest_versions_after_backfill_interruption_and_replay(
    spark, stop_before_publish
):
    recent_df = order_lines(
        spark, {"load_date": MAY, "costs_usd": None}, {"load_date": MAY}
    )
    backfill_df = order_lines(
        spark, {}, {"order_number": 5_000_000}, {"order_item": None}
    )
    store = Layer.scratch(spark, LINE_STORE)
    upsert_batch(store, recent_df)
    rows_before = collect_layer_rows(store)

    stop_before_publish(1)
    with pytest.raises(InterruptedError):
        upsert_batch(store, backfill_df)
    assert collect_layer_rows(store) == rows_before
    for _ in range(2):
        upsert_batch(store, backfill_df)

    columns = ("order_number", "load_date", "first_load_date", "costs_usd")
    assert rows_of(store["current_lines"], *columns) == [
        (1, MAY, MARCH, None),
        (5_000_000, MARCH, MARCH, 60),
    ]
    assert rows_of(store["keyless_records"], "load_date", "row_num") == [(MARCH, 3)]


def test_single_row_upsert_rewrites_small_fraction_of_large_table(spark, data_root):
    records_df = read_input(spark, f"{data_root}/sf0.1", "order_lines")
    store = Layer.scratch(spark, LINE_STORE)
    correction_df = (
        records_df.dropna()
        .orderBy("row_num")
        .limit(1)
        .withColumn("load_date", F.lit(date(2030, 1, 1)))
    )
    rows_written = []

    for batch_df in (records_df, correction_df, correction_df):
        snapshot = store.snapshot()
        upsert_batch(store, batch_df)
        rows_written.append(store.added_since(snapshot, "current_lines").count())

    assert 0 < rows_written[1] < rows_written[0] / 10 and rows_written[2] == 0
