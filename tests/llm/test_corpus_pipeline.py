"""End-to-end pipeline tests on the sample documents, with test cases injected for each stage."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.execution import store
from tallyhouse.llm.simhash import near_duplicate_groups
from tests.comparing import sort_rows, rows_of
from tests.llm.made_up import documents, edge_case_documents, random_text

ORIGINAL, COPY, SHARES_A_LINE, RESPACED, LEAK = range(5000, 5005)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    rng = Random(12)
    first_line = random_text(rng, 200)
    second_line = random_text(rng, 60)
    injected_rows = [
        (ORIGINAL, f"{first_line}\n{second_line}"),
        (COPY, f"{first_line}\n{second_line}"),
        (SHARES_A_LINE, f"{second_line}\n{random_text(rng, 60)}"),
        (RESPACED, f"{first_line}\n{second_line}".replace(" ", "  ")),
        (
            LEAK,
            f"{random_text(rng, 50)} {' '.join(read_table(spark, sample_dir, 'benchmark').first().text.split())} end",
        ),
    ]
    injected_df = documents(spark, injected_rows + edge_case_documents(2000))
    stage_dfs = {
        "input": read_table(spark, sample_dir, "documents").unionByName(
            injected_df, allowMissingColumns=True
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = store(stage(spark, list(stage_dfs.values())[-1], sample_dir))
    return stage_dfs


def test_all_stages_except_last_preserve_input_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )


def test_each_stage_removes_its_injected_case(results):
    is_injected = F.col("doc_id").between(ORIGINAL, LEAK)
    stage_dfs = results | {
        "best_fit_packing": results["best_fit_packing"].select(
            F.explode("doc_ids").alias("doc_id")
        )
    }

    assert {
        name: sorted({row.doc_id for row in df.filter(is_injected).collect()})
        for name, df in stage_dfs.items()
    } == {
        "input": [ORIGINAL, COPY, SHARES_A_LINE, RESPACED, LEAK],
        "toxicity": [ORIGINAL, COPY, SHARES_A_LINE, RESPACED, LEAK],
        "line_dedup": [ORIGINAL, SHARES_A_LINE, RESPACED, LEAK],
        "simhash_near_dedup": [ORIGINAL, SHARES_A_LINE, LEAK],
        "benchmark_decontamination": [ORIGINAL, SHARES_A_LINE],
        "best_fit_packing": [ORIGINAL, SHARES_A_LINE],
    }


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(
    spark, sample_dir, results
):
    labels_df = read_table(spark, sample_dir, "labels")
    input_counts = dict(labels_df.groupBy("toxic").count().collect())
    output_counts = dict(
        labels_df.join(results["toxicity"], "doc_id", "left_semi")
        .groupBy("toxic")
        .count()
        .collect()
    )

    assert (
        output_counts[0] > 0.99 * input_counts[0]
        and output_counts.get(1, 0) < 0.25 * input_counts[1]
    )


def test_retained_documents_round_trip_through_packed_sequences(results, plain_ids):
    actual_pieces = [
        (doc_id, piece, ids.tolist())
        for row in results["best_fit_packing"].collect()
        for doc_id, piece, ids in zip(
            row.doc_ids,
            row.pieces,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
        )
    ]
    tokenized_docs = [
        (row.doc_id, [*plain_ids(row.text), 0])
        for row in results["benchmark_decontamination"].collect()
    ]

    expected_pieces = [
        (doc_id, i // 2048, ids[i : i + 2048])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 2048)
    ]
    assert sort_rows(actual_pieces) == sort_rows(expected_pieces)
    assert (
        results["best_fit_packing"]
        .filter("length > 2048 OR length(ids) != 4 * length")
        .isEmpty()
    )


def test_removes_near_duplicates_after_line_dedup_strips_most_of_their_text(
    spark, tmp_path
):
    rng, data_dir = Random(13), str(tmp_path)
    originals = [[random_text(rng, 30) for _ in range(40)] for _ in range(20)]
    near_duplicates = [[*lines[:-1], f"{lines[-1]} changed"] for lines in originals]
    documents(
        spark, enumerate(map("\n".join, originals + near_duplicates))
    ).write.parquet(f"{data_dir}/documents.parquet")
    docs_df = read_table(spark, data_dir, "documents")
    canonical_ids = {
        doc_id
        for (doc_id,) in rows_of(
            near_duplicate_groups(docs_df).filter("is_first"), "doc_id"
        )
    }
    orphan_id, reused_id, *other_ids = sorted(set(range(40)) - canonical_ids)
    # Simulate one original being dropped upstream and one ID being reused for an unrelated text.
    input_df = docs_df.filter(~F.col("doc_id").isin(orphan_id - 20, reused_id)).union(
        documents(spark, [(reused_id, "unrelated")])
    )

    line_deduped_df = store(
        corpus_pipeline.remove_repeated_lines(spark, input_df, data_dir)
    )
    deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, line_deduped_df, data_dir
    )

    assert len(other_ids) > 15 and line_deduped_df.count() == 39
    assert {row.doc_id for row in deduped_df.collect()} == canonical_ids - {
        orphan_id - 20
    } | {orphan_id, reused_id}


def test_handles_empty_tables_and_keeps_only_final_checkpoint(
    spark, sample_dir, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).filter(F.lit(False)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert [
        marker.parent.name
        for marker in set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers
    ] == ["best_fit_packing"]
