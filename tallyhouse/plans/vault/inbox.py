"""Incrementally ingest a landing directory, loading each file into the vault exactly once.

Reloading a file would make it the latest delivery and revert every correction made since. To prevent this, the vault
tracks loaded files by a digest of their numbered records and publishes that list in the same version as the records.
The digest ignores file names, timestamps, line endings and blank lines.

A file's ``stamp``, a fingerprint of its path, size and modification time, is only used to avoid rereading it. Stamps
of duplicate files are stored outside the vault, so a run that finds no new content leaves the vault unchanged.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import fill_defaults
from tallyhouse.operators.joins import anti_join, lookup
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.intake.exports import (
    SALES_LAYOUT,
    split_by_field_count,
    with_types,
)
from tallyhouse.plans.vault.load import draft_exports
from tallyhouse.plans.vault.model import LOADED_FILES, ORDER_LINE, UNKNOWN_ID
from tallyhouse.sources.delimited import Layout, read_records
from tallyhouse.sources.layer import Layer, Snapshot
from tallyhouse.sources.schema import Model, Table
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.text_files import list_files

log = logging.getLogger(__name__)

_SIGHTING = ["file_name", "stamp"]

KNOWN_COPIES = Table(
    "known_copies",
    tuple(LOADED_FILES[name] for name in (*_SIGHTING, "digest")),
    comment="Files that were read and passed over, because the vault had their records",
)
INBOX = Model("inbox", (KNOWN_COPIES,))


def load_new_exports(
    vault: Layer,
    path: str,
    load_date: date,
    *,
    layout: Layout = SALES_LAYOUT,
    source_system: str = "sales_export",
) -> int:
    """Load the files under ``path`` that have new content as one delivery, and return the number of files loaded.

    Files that were only touched, rewritten, renamed or copied are skipped, regardless of directory. A file whose
    records changed is reloaded in full. If several new files have identical content, the first by name is loaded.
    An interrupted run is safe to retry.

    Runs with the same load date append to the same delivery, which keeps the first record for each order line.
    """
    spark = vault.spark
    inbox = Layer(vault.spark, vault.root, INBOX)
    with scratch_scope(spark):
        pending_df = materialize(
            anti_join(list_files(spark, path), _settled(vault, inbox), _SIGHTING)
        )
        # Collects one path per file, comparable to the file listing that Spark keeps for any scan.
        file_paths = [
            file_path
            for (file_path,) in pending_df.select(F.explode("parts")).collect()
        ]
        if not file_paths:
            return 0
        records = read_records(
            spark,
            path,
            layout,
            lambda texts: with_types(_with_record_hash(texts, layout)),
            only=file_paths,
        )
        files_df = materialize(_with_file_digest(pending_df.drop("parts"), records))
        unique_files_df = first_per_key(
            files_df, ["digest"], ["file_name"], [*_SIGHTING, "records"]
        )
        new_files_df = materialize(
            anti_join(unique_files_df, vault[LOADED_FILES.name], ["digest"])
        )
        if loaded_count := new_files_df.count():
            new_records = lookup(
                records, new_files_df, ["file_name"], "left_semi", salt_by=["row_num"]
            )
            draft = draft_exports(
                vault, *split_by_field_count(new_records), load_date, source_system
            )
            draft.append(
                {
                    LOADED_FILES.name: new_files_df.withColumn(
                        "load_date", F.lit(load_date)
                    )
                }
            ).publish()
        if duplicate_count := files_df.count() - loaded_count:
            inbox.draft().append(
                {KNOWN_COPIES.name: anti_join(files_df, new_files_df, _SIGHTING)}
            ).publish()
    log.info(
        "Loaded %d files of %s into %s, and passed over %d copies",
        loaded_count,
        path,
        vault.path,
        duplicate_count,
    )
    return loaded_count


def summarize_line_versions(vault: Snapshot) -> DataFrame:
    """Return each order line's ``versions`` count, ``first_load`` and ``last_load`` dates, and latest attributes."""
    history_df = (
        vault[ORDER_LINE.satellite.name]
        .groupBy(ORDER_LINE.id)
        .agg(
            F.count("*").cast("int").alias("versions"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
            # A line has one version per load date, so all values come from the same row. Unused columns are pruned.
            *(
                F.max_by(name, "load_date").alias(name)
                for name in ORDER_LINE.attributes
            ),
        )
    )
    lines_df = vault[ORDER_LINE.table.name].filter(F.col(ORDER_LINE.id) != UNKNOWN_ID)
    return lines_df.join(history_df, ORDER_LINE.id).select(
        *ORDER_LINE.key, *history_df.drop(ORDER_LINE.id).columns
    )


def _settled(vault: Snapshot, inbox: Snapshot) -> DataFrame:
    """Return the name and stamp of each file that has already been processed.

    Duplicates are included only while their digest is in the vault, so they are read again after a reset.
    """
    loaded_df = vault[LOADED_FILES.name]
    duplicates_df = inbox[KNOWN_COPIES.name].join(loaded_df, "digest", "left_semi")
    return loaded_df.select(*_SIGHTING).union(duplicates_df.select(*_SIGHTING))


def _with_record_hash(texts: DataFrame, layout: Layout) -> DataFrame:
    # Spark's hash skips nulls, so replace them with empty strings to distinguish which field is missing.
    fields = (F.coalesce(name, F.lit("")) for name in layout.fields)
    return texts.withColumn("record_hash", F.xxhash64(*fields, "line_text"))


def _with_file_digest(files_df: DataFrame, records: DataFrame) -> DataFrame:
    """Add each file's ``records`` count and content ``digest``, computed in parallel across its input splits."""
    digest_halves = (
        F.bit_xor(F.xxhash64(F.lit(seed), "row_num", "record_hash")) for seed in (0, 1)
    )
    digests_df = records.groupBy("file_name").agg(
        F.format_string("%016x%016x", *digest_halves).alias("digest"),
        F.count("*").alias("records"),
    )
    return fill_defaults(
        files_df.join(digests_df, "file_name", "left"),
        {"digest": "0" * 32, "records": 0},
    )
