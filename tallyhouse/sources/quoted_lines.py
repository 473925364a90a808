"""Assemble multiline records, whose quoted fields contain line breaks, without reading a file in a single task.

Whether a line starts inside quotes depends on all preceding lines. However, a line has only four possible state
transitions: preserve the state, toggle it, reset it to open or reset it to closed. Each input split computes its
transitions for both initial states, and a pass over each file's splits then resolves their actual initial states.

Quote state is tracked during the scan, and the lines are materialized once, bucketed by split. A line that continues
the previous one under both initial states is merged into it locally. Only the remaining record fragments are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize, materialize_bucketed
from tallyhouse.sources.text_files import (
    SPLIT_COLUMNS,
    scan_lines,
    split_order,
    with_file_name,
)

QUOTED_BODY_PATTERN = '(?:[^"]++|"")*+'


def read_record_texts(
    spark: SparkSession, path: str, separator: str, only: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return each file's first record and the remaining records as two DataFrames.

    Both have ``file_name``, a 1-based ``row_num`` and ``line_text``. Line breaks within a record are normalized to
    line feeds. Empty lines outside quotes are skipped. An unterminated quote extends to the end of its file.
    """
    lines_df = materialize_bucketed(
        _track_quote_state(scan_lines(spark, path, only), separator), ["_split"]
    )

    split_aggs = (F.max(name).alias(name) for name in SPLIT_COLUMNS)
    end_state_aggs = (
        F.max_by(name, "_line_id").alias(name) for name in ("_open", "_records")
    )
    splits_df = (
        lines_df.filter(F.isnotnull("_path"))
        .groupBy("_split")
        .agg(*split_aggs, *end_state_aggs)
    )
    file_window = Window.partitionBy("file_name").orderBy(*split_order())
    splits_df = _compose_quote_states(
        with_file_name(splits_df, path), file_window
    ).withColumn("_state", F.col("_was_open")[0].cast("int"))
    record_count = F.get("_records", "_state")
    row_offset = (
        F.sum(record_count).over(_cumulative_window(file_window)) - record_count
    ).alias("_before")
    rank = F.row_number().over(file_window).alias("_rank")
    splits_df = materialize(
        splits_df.select("_split", "file_name", "_state", rank, row_offset)
    )
    first_records_df = _records(lines_df, splits_df.filter("_before <= _state")).filter(
        "row_num = 1"
    )
    return first_records_df, _records(lines_df, splits_df).filter("row_num > 1")


def _track_quote_state(lines_df: DataFrame, separator: str) -> DataFrame:
    """Merge continuation lines into record fragments, each tagged with ``_split``, the ID of its split's first line.

    ``_was_open`` and ``_open`` are the quote states before and after a fragment, and ``_records`` is the running
    count of records started. Each holds one value per possible initial state of the split. The long ``_path`` is
    retained on only a few fragments, including the last one of each split.
    """
    split_columns = list(SPLIT_COLUMNS)

    def slice_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_boundary = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in split_columns
                )
            )
            starts = [
                0,
                *(
                    np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1
                ).tolist(),
            ]
            yield from (
                batch[start:stop]
                for start, stop in zip(starts, [*starts[1:], len(batch)])
            )

    def to_pair_array(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, 2, dtype=np.int32), values.ravel()
        )

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        for batch in slice_by_split(batches):
            if (
                split_key := [batch[name][0].as_py() for name in split_columns]
            ) != current_key:
                current_key = split_key
                split_id = batch["_line_id"][0]
                state = np.array([False, True])
                prior_counts = 0
            from_outside, from_inside, non_empty = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("_from_outside", "_from_inside", "_filled")
            )
            toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
            last_reset = np.maximum.accumulate(
                np.where(from_outside == from_inside, np.arange(len(batch)), -1)
            )[:, None]
            is_open = (
                np.where(last_reset < 0, state, (from_outside ^ toggled)[last_reset])
                ^ toggled[:, None]
            )
            was_open = np.vstack([state, is_open[:-1]])
            record_counts = prior_counts + np.cumsum(
                ~was_open & non_empty[:, None], axis=0, dtype=np.int64
            )
            state = is_open[-1]
            prior_counts = record_counts[-1]

            bounds = np.flatnonzero(
                np.r_[True, ~was_open[1:].all(axis=1), True]
            ).astype(np.int32)
            first, last, texts = bounds[:-1], bounds[1:] - 1, batch["line_text"]
            yield pa.record_batch(
                {
                    "_split": pa.repeat(split_id, len(first)),
                    "_path": batch["_path"].take(pa.array(last, mask=last < last[-1])),
                    **{
                        name: batch[name].take(first)
                        for name in ("_offset", "_line_id", "_filled")
                    },
                    "line_text": pc.binary_join(
                        pa.ListArray.from_arrays(bounds, texts),
                        pa.scalar("\n", texts.type),
                    ),
                    "_was_open": to_pair_array(was_open[first]),
                    "_open": to_pair_array(is_open[last]),
                    "_records": to_pair_array(record_counts[last]),
                }
            )

    text = F.col("line_text")
    flags = {
        "_from_outside": text.contains('"') & _ends_inside_quotes(text, separator),
        "_from_inside": ~text.contains('"')
        | _ends_inside_quotes(F.concat(F.lit('"'), text), separator),
        "_filled": text != "",
    }
    return lines_df.withColumns(flags).mapInArrow(
        build_fragments,
        "_split bigint, _path string, _offset bigint, _line_id bigint, _filled boolean, line_text string, "
        "_was_open array<boolean>, _open array<boolean>, _records array<bigint>",
    )


def _records(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Assemble the records of the given splits, using each one's initial ``_state`` and row offset ``_before``."""
    numbered_df = lines_df.join(splits_df, "_split").withColumn(
        "row_num", F.expr("_before + _records[_state]")
    )
    is_partial = F.get("_was_open", "_state") | F.get("_open", "_state")
    complete_df = numbered_df.filter(~is_partial & F.col("_filled"))
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("_rank", "_line_id", "line_text"))
    )
    merged_df = (
        numbered_df.filter(is_partial)
        .groupBy("file_name", "row_num")
        .agg(F.array_join(sorted_fragments["line_text"], "\n"))
    )
    return complete_df.select("file_name", "row_num", "line_text").union(merged_df)


def _ends_inside_quotes(line: Column, separator: str) -> Column:
    sep_pattern = re.escape(separator)
    return line.rlike(
        f'^(?:(?:"{QUOTED_BODY_PATTERN}"|(?!"))[^{sep_pattern}]*+{sep_pattern})*+"{QUOTED_BODY_PATTERN}\\z'
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _compose_quote_states(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions cumulatively over a window.

    On input, ``_open`` says whether a row ends inside quotes when it starts outside and when it starts inside. On
    output, it is indexed by the window's initial state instead, and ``_was_open`` holds the state before the row.
    """
    from_outside = F.col("_open")[0]
    from_inside = F.col("_open")[1]
    toggled = (
        F.count_if(from_outside & ~from_inside).over(_cumulative_window(window)) % 2
        == 1
    )
    reset_state = F.when(from_outside == from_inside, from_outside != F.col("_flipped"))
    last_reset_state = F.last(reset_state, ignorenulls=True).over(
        _cumulative_window(window)
    )
    initial_states = F.array(F.lit(False), F.lit(True))
    end_states = F.transform(
        initial_states, lambda state: F.coalesce("_settled", state) != F.col("_flipped")
    )
    return (
        transitions_df.withColumn("_flipped", toggled)
        .withColumn("_settled", last_reset_state)
        .withColumn("_open", end_states)
        .withColumn(
            "_was_open", F.coalesce(F.lag("_open").over(window), initial_states)
        )
        .drop("_flipped", "_settled")
    )
