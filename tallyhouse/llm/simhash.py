"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each fingerprint's Hamming distance to 64 fixed reference fingerprints (pivots) is precomputed. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their distance, so a
pair is pruned as soon as one such difference exceeds ``max_distance``. Only the remaining pairs are compared exactly.

A single table over all fingerprints would take quadratic time, so they are first bucketed without false negatives:
by the pigeonhole principle, two close fingerprints agree on at least one of ``max_distance + 1`` disjoint bit masks.
Oversized buckets are split recursively on the bits that still vary within them, until every bucket is small.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tallyhouse.llm.arrays import STRETCH, slice_by_weight, concat_ranges
from tallyhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    sanitized_text,
    wrap_rows,
)
from tallyhouse.llm.execution import (
    Batches,
    make_arrow_udf,
    map_batches,
    might_contain,
    store,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.winners import first_per_key

# The rows of the 64 x 64 Hadamard matrix. Any two differ in 32 bits, so no pivot is redundant.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(64)],
    np.uint64,
)

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 14
_PAIR_BATCH_SIZE = 1 << 19
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by a per-bit majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    word_iters = tee(chain.from_iterable(_iter_word_chunks(text)), shingle_words)
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset, words in enumerate(word_iters))),
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for hashes in batched(
        map(xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hashes)
    if not shingle_count and (normalized_text := b" ".join(text.lower().split())):
        return int.from_bytes(xxh64_digest(normalized_text, _SEED), signed=True)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 4096,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's lowest id),
    ``component_size`` (its row count), ``is_first`` (whether this is its first document) and the document key columns.

    Null and empty texts have fingerprint 0 and therefore form one group. Duplicate rows get identical results. Rows
    with a null id are included, and a group containing only such rows has a null ``component_id``. Very long texts are
    processed in chunks without truncation, and empty input gives empty output. ``bucket_size`` limits the work per
    task and does not affect the result.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_buffer().to_pybytes(), shingle_words) for text in texts),
            pa.int64(),
        )

    fingerprint_col = make_arrow_udf(docs.sparkSession, compute_fingerprints, "bigint")(
        sanitized_text()
    )
    fingerprints = store(
        docs.select("doc_id", *doc_key_exprs(), fingerprint_col.alias("fingerprint"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance, bucket_size)
    )
    with_roots = lookup(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    members = store(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("lowest_id"),
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
        F.count("*").alias("size"),
    )
    return lookup(members, store(groups.filter("size > 1")), ["root"]).select(
        "doc_id",
        "fingerprint",
        F.coalesce("lowest_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (F.isnull("first") | (F.col("first") == F.struct(*DOC_KEY_COLUMNS))).alias(
            "is_first"
        ),
        *DOC_KEY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, that of its first document, preserving all columns.

    Ties between duplicate rows are broken by a hash of all columns. Documents in singleton groups are not shuffled.

    Line deduplication reduces a near-duplicate to the lines that differ, after which it can no longer be detected.
    Pass the documents from before that step as ``originals`` to also drop any document whose original is in the same
    group as an earlier document's original. An original must have the document's id and contain all of its lines.
    """
    find_groups = partial(
        near_duplicate_groups, shingle_words=shingle_words, max_distance=max_distance
    )
    members = (
        find_groups(docs)
        .filter("component_size > 1")
        .select(*DOC_KEY_COLUMNS, "is_first")
    )
    if originals is not None:
        members = members.union(
            _group_members_by_original(docs, originals, find_groups(originals))
        )
    members = store(members)
    rows = wrap_rows(docs, *doc_key_exprs())
    maybe_duplicate = might_contain(members, "digest")
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(F.xxhash64(F.to_json("row")))
    )
    candidates = (
        rows.filter(maybe_duplicate).withColumn("copy", row_number).filter("copy = 1")
    )
    deduplicated = candidates.join(
        members.filter("NOT is_first").select(*DOC_KEY_COLUMNS).distinct(),
        DOC_KEY_COLUMNS,
        "left_anti",
    )
    return (
        rows.filter(~maybe_duplicate)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return a linear number of edges with the same connected components as all pairs within ``max_distance``."""
    rows = _split_buckets_by_mask(
        fingerprints.select("fingerprint", F.lit(0).alias("bucket")).distinct(),
        _split_into_masks(F.lit(-1), max_distance),
    )
    finalized = []
    while True:
        rows = store(rows)
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = rows.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        # With more than 2 ** max_distance distinct fingerprints, enough bits vary for every mask to be non-empty.
        oversized = bucket_stats.filter(
            F.col("size") > max(bucket_size, 1 << max_distance)
        )
        oversized = store(
            oversized.select(
                "bucket",
                _split_into_masks(F.col("varying"), max_distance).alias("masks"),
            )
        )
        if oversized.isEmpty():
            break
        with_masks = store(lookup(rows, oversized, ["bucket"]))
        finalized.append(with_masks.filter(F.isnull("masks")).drop("masks"))
        rows = _split_buckets_by_mask(with_masks, F.col("masks"))
    by_bucket = (
        union_all([*finalized, rows])
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_batches(
        by_bucket,
        partial(_link_buckets, max_distance),
        "fingerprint bigint, partner bigint",
    )


def _group_members_by_original(
    docs: DataFrame, originals: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the key of each document whose original is in a duplicate group, and whether it is first in that group."""

    def hash_lines(
        texts: DataFrame, filter_keys: DataFrame, output_col: str
    ) -> DataFrame:
        hashes = F.transform(
            F.split(sanitized_text(), "\n"), lambda line: F.xxhash64(line)
        ).alias(output_col)
        return (
            texts.select(*doc_key_exprs(), "text")
            .filter(might_contain(filter_keys, "rank"))
            .select(*DOC_KEY_COLUMNS, hashes)
        )

    grouped = groups.filter("component_size > 1 AND doc_id IS NOT NULL")
    # Keep only the first original per id to avoid join fan-out.
    grouped = store(
        first_per_key(grouped, ["rank"], ["digest"], ["digest", "component_id"])
    )
    doc_lines = store(hash_lines(docs, grouped, "lines"))
    original_lines = (
        hash_lines(originals, doc_lines, "original_lines")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(grouped, DOC_KEY_COLUMNS)
    )
    matched = lookup(doc_lines, store(original_lines.drop("digest")), ["rank"], "inner")
    members = store(
        matched.filter("size(array_except(lines, original_lines)) = 0").select(
            *DOC_KEY_COLUMNS, "component_id"
        )
    )
    first_keys = store(
        members.groupBy("component_id").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
        )
    )
    return lookup(members, first_keys, ["component_id"]).select(
        *DOC_KEY_COLUMNS, F.col("first") == F.struct(*DOC_KEY_COLUMNS)
    )


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        stop = _WHITESPACE_PATTERN.search(text, start + STRETCH).end()
        yield text[start:stop].lower().split()
        start = stop


def _split_into_masks(bits: Column, max_distance: int) -> Column:
    """Distribute the set bits round-robin across ``max_distance + 1`` masks."""
    num_masks = max_distance + 1
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_masks)))


def _split_buckets_by_mask(rows: DataFrame, masks: Column) -> DataFrame:
    """Emit each fingerprint once per mask, in a sub-bucket keyed by its current bucket, the mask and its masked bits."""
    sub_bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return rows.withColumn("mask", F.explode(masks)).select(
        "fingerprint", sub_bucket.alias("bucket")
    )


def _link_buckets(max_distance: int, batches: Batches) -> Batches:
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_close_pairs(
            buckets, fingerprints.view(np.uint64), max_distance
        ):
            _union_components(roots, node_indices[left], node_indices[right])
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"fingerprint": nodes[is_non_root], "partner": nodes[roots][is_non_root]}
        )


def _rebatch_by_bucket(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch bucket-sorted input into (buckets, fingerprints) arrays so that no bucket spans two batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _iter_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of same-bucket pairs within ``max_distance``, in batches of bounded size."""
    pivot_distances = np.bitwise_count(PIVOTS[:, None] ^ fingerprints)
    # Sort by bucket and distance to the first pivot, so that each fingerprint's candidates directly follow it.
    sort_key = np.unique(buckets, return_inverse=True)[1] * 256 + pivot_distances[0]
    order = np.argsort(sort_key)
    candidate_starts = np.arange(1, len(order) + 1)
    candidate_counts = (
        np.searchsorted(sort_key[order], sort_key[order] + max_distance, side="right")
        - candidate_starts
    )
    remaining_distances = pivot_distances[1:].astype(np.int8)
    for chunk in slice_by_weight(candidate_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(order[chunk], candidate_counts[chunk])
        right = order[concat_ranges(candidate_starts[chunk], candidate_counts[chunk])]
        for distances in remaining_distances:
            within_bound = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[within_bound]
            right = right[within_bound]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place, keeping each node pointed at its component's lowest node."""
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]
