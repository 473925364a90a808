"""Idempotent merges into existing tables: insert-if-absent and upsert."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join, prune_to_keys, in_batch_key_range
from tallyhouse.sources.layer import LayerTransaction
from tallyhouse.sources.schema import Table
from tallyhouse.sources.scratch import materialize_and_collect_distinct

RANGE_WIDTH = 4096

# Each task writes one file per table partition that it has rows for. Above this many, rebalancing is worth a shuffle.
_FILES_PER_TASK = 4


class MergeChanges(NamedTuple):
    """The rows that a merge removed from and added to a table."""

    removed: DataFrame
    added: DataFrame


def insert_if_absent(
    txn: LayerTransaction, batches: Mapping[str, DataFrame]
) -> LayerTransaction:
    """Append the rows of each batch whose key is not yet in the target table. Existing rows are never updated.

    Each batch must be unique by key. Tables without a key, such as quarantine tables, are matched on all columns.
    """
    inserts = {}
    for name, df in batches.items():
        table = txn.model[name]
        existing_df = (
            txn[name].filter(in_batch_key_range(table.key[0], df))
            if table.rising_key
            else txn[name]
        )
        inserts[name] = anti_join(
            table.conform(df), existing_df, table.key or table.columns
        )
    return txn.append(inserts)


def range_partition_expr(
    column: str, width: int = RANGE_WIDTH, num_partitions: int = 65_536
) -> str:
    """Build a range partition expression for an increasing numeric key, so that a batch touches few partitions.

    A late-arriving update rewrites one range of ``width`` keys or, once the ranges wrap around, one of the
    ``num_partitions`` partitions.
    """
    return f"pmod(coalesce(`{column}` div {width}, -1), {num_partitions})"


def repartition_for_write(
    df: DataFrame, table: Table, num_partitions: int
) -> DataFrame:
    """Rebalance by table partition if writing to ``num_partitions`` partitions would create many small files."""
    if num_partitions <= _FILES_PER_TASK:
        return df
    return (
        df.withColumn("_partition", F.expr(table.partition))
        .hint("rebalance", "_partition")
        .drop("_partition")
    )


def upsert(
    txn: LayerTransaction,
    name: str,
    df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> MergeChanges:
    """Upsert rows with non-null keys into a partitioned table.

    ``deduplicate`` reduces rows to one per key. It is applied to existing and incoming rows alike, so the result
    does not depend on batch order. Only existing rows that match a key in the batch take part. A partition is
    rewritten only if one of its rows changes; one with only new keys is appended to, and a replayed batch writes nothing.
    """
    table = txn.model[name]
    partition = F.expr(txn.model[name].partition)
    batch, batch_partitions = materialize_and_collect_distinct(
        table.conform(deduplicate(table.conform(df))), partition
    )
    existing_df = txn.read(name, batch_partitions).filter(
        in_batch_key_range(table.key[0], batch)
    )
    candidates_df = existing_df.select(
        *table.key, F.struct(*table.columns).alias("old")
    )
    matched_df, matched_partitions = materialize_and_collect_distinct(
        batch.join(prune_to_keys(candidates_df, batch, table.key), list(table.key)),
        partition,
    )

    resolved_df = table.conform(
        deduplicate(matched_df.select(*table.columns).union(matched_df.select("old.*")))
    )
    resolved_df = resolved_df.join(
        matched_df.select(*table.key, "old"), list(table.key)
    )
    updates_df = resolved_df.filter(F.struct(*table.columns) != F.col("old"))
    updated_partitions = set()
    if matched_partitions:
        updates_df, updated_partitions = materialize_and_collect_distinct(
            updates_df, partition
        )
    added_df = (
        anti_join(batch, matched_df, table.key).unionByName(updates_df.drop("old"))
        if matched_partitions
        else batch
    )
    unchanged_df = anti_join(txn.read(name, updated_partitions), updates_df, table.key)
    if updated_partitions or not added_df.isEmpty():
        txn.replace(
            {
                name: repartition_for_write(
                    unchanged_df.unionByName(added_df), table, len(batch_partitions)
                )
            },
            updated_partitions,
        )
    return MergeChanges(updates_df.select("old.*"), added_df)
