"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve the input schema, including any extra columns. Every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import packing
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.execution import store
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.queries import (
    SEQUENCE_TOKENS,
    train_toxicity_model,
    training_pieces,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.files import TemporaryFolder
from tallyhouse.sources.scratch import scratch_scope, get_shared_folder


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop rows that score 0.5 or higher.

    The score depends only on the row's text. Null text is treated as an empty string.
    """
    with scratch_scope(spark):
        model = train_toxicity_model(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        )
    return drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that become blank as a result.

    Null and blank texts pass through unchanged, and duplicate rows are cleaned identically.
    """
    return drop_repeated_lines(docs, max_edits=1)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group.

    Documents are grouped by both their current text and their original text in ``sf_dir``, before line deduplication.
    Null and blank texts form a single group, and only one copy of a duplicate row is kept.
    """
    originals = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, shingle_words=3, max_distance=3, originals=originals
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of up to 2,048 token ids, recording the document chunks in each.

    All rows are packed, including duplicates. Null text produces only the end token.
    """
    return packing.pack_sequences(training_pieces(docs), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder.

    Once an output is written, the stage's scratch tables and the previous stage's output are cleaned up.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), f"{folder.path}/{name}")
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return docs
