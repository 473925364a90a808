"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

Near duplicates are found by joining on deletion neighbourhoods (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). A variant of a line has ``max_edits`` gaps, each marking a character deleted from either this line
or the matching one. Two lines share a variant if and only if they are within the edit distance, so each line is compared
only with the earliest line for each of its variants, which avoids pairwise comparison within a group.

The number of variants grows with line length, so shuffling them all would move many times the size of the corpus.
Only candidate lines therefore emit variants: ``max_edits`` edits leave at least one of ``max_edits + 1`` segments
unchanged, and almost no lines share a segment with another line. This prefilter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import STRETCH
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
from tallyhouse.operators.joins import lookup

_LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "number"]
_NON_BLANK_PATTERN = r"(?U)\S"
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Characters are hashed as their code point plus 2, so this sentinel cannot collide with a real character.
_GAP_SYMBOL = np.uint64(1)


def dedup_lines(docs: DataFrame, *, max_edits: int = 1) -> DataFrame:
    """Return ``doc_id``, ``text`` with duplicate lines removed, and the count ``n_removed`` for every row.

    Lines are split on line feeds. A line is removed if any earlier line, whether or not it was itself removed, is
    within Levenshtein distance ``max_edits``. Lines are ordered by document id, then by position in the document.
    Blank lines are kept. A null text stays null and has no lines. Null ids sort last, and duplicate rows are treated
    as one document, so they all get the same result.

    A near-duplicate line has about ``length ** max_edits`` variants, so ``max_edits`` above 1 is only practical for
    short lines.
    """
    return _remove_duplicate_lines(docs, max_edits).select(
        "row.doc_id", "text", "n_removed"
    )


def drop_repeated_lines(docs: DataFrame, *, max_edits: int = 1) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all input columns.

    Documents left blank by deduplication are dropped; those that were already blank are kept. If there is an
    ``n_chars`` column, it is recomputed for rows whose text changed.
    """
    changed = F.col("n_removed") > 0
    deduped = _remove_duplicate_lines(docs, max_edits).filter(
        ~changed | F.col("text").rlike(_NON_BLANK_PATTERN)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return deduped.select(row.alias("row")).select("row.*")


def find_repeated_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the document key and 0-based line ``number`` of every line to remove. A line may be listed twice."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    probes = list(_segment_probes(max_edits))
    keys = {
        f"key_{index}": _segment_key(*probe, max_edits)
        for index, probe in enumerate(probes)
    }
    # Segments with no length difference or shift cover the whole line, so together their keys identify its text.
    exact_keys = [
        name
        for name, (length_diff, _, shift) in zip(keys, probes)
        if length_diff == shift == 0
    ]
    non_blank = _explode_lines(docs.select(*doc_key_exprs(), "text")).filter(
        F.col("line").rlike(_NON_BLANK_PATTERN)
    )
    lines = store(
        non_blank.withColumn("length", F.length("line")).withColumns(keys).drop("line")
    )
    occurrence_aggs = F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("first"), F.count(
        "*"
    ).alias("count")
    distinct_lines = store(lines.groupBy(*keys, "length").agg(*occurrence_aggs))
    duplicate_groups = distinct_lines.filter("count > 1").select(*exact_keys, "first")
    prefiltered = lines.select(*exact_keys, *_LINE_KEY_COLUMNS).filter(
        might_contain(duplicate_groups, exact_keys[-1])
    )
    exact_duplicates = (
        lookup(prefiltered, duplicate_groups, exact_keys, "inner")
        .filter(F.col("first") != F.struct(*_LINE_KEY_COLUMNS))
        .select(*_LINE_KEY_COLUMNS)
    )
    if not max_edits:
        return exact_duplicates
    return exact_duplicates.unionByName(
        _find_near_duplicates(
            _find_candidates(docs, distinct_lines, dict(zip(keys, probes)), max_edits),
            max_edits,
        )
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``. Runs in time linear in the string length."""
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _remove_duplicate_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return ``row``, its deduplicated ``text`` and ``n_removed``. This is the only shuffle of the full corpus text."""
    line_numbers = F.sort_array(F.collect_set("number")).alias("removed")
    removals = store(
        find_repeated_lines(docs, max_edits).groupBy(*DOC_KEY_COLUMNS).agg(line_numbers)
    )
    removed = F.col("removed")
    text = F.col("row.text")

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(removed, -1)
        upper_bounds = F.array_append(removed, F.size(lines))
        remaining = F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
        return F.array_join(F.flatten(remaining), "\n")

    # Wrap the lines in a single-element array so the text is split once rather than once per removed line.
    deduped_text = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    return (
        wrap_rows(docs, *doc_key_exprs())
        .join(removals, DOC_KEY_COLUMNS, "left")
        .select(
            "row",
            F.when(removed.isNull(), text).otherwise(deduped_text).alias("text"),
            F.coalesce(F.array_size(removed), F.lit(0)).alias("n_removed"),
        )
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        *DOC_KEY_COLUMNS,
        F.posexplode(F.split(sanitized_text(), "\n")).alias("number", "line"),
    )


def _segment_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (length difference, segment index, shift) for each possible position of a match's unedited segment.

    The length difference is how much shorter the matching line is. At least one unedited segment has no more edits
    before it than there are segments before it, and likewise after it (Li et al., "Pass-Join", 2011).
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            shifts = range(-segment, segment + 1)
            yield from (
                (length_diff, segment, shift)
                for shift in shifts
                if abs(length_diff - shift) <= max_edits - segment
            )


def _segment_bounds(
    length_diff: int, segment: int, shift: int, max_edits: int
) -> list[Column]:
    bound_sql = "greatest(0, CAST((length - {}) * {}L DIV {} AS INT) + {})"
    return [
        F.expr(bound_sql.format(length_diff, index, max_edits + 1, shift))
        for index in (segment, segment + 1)
    ]


def _segment_key(length_diff: int, segment: int, shift: int, max_edits: int) -> Column:
    start, stop = _segment_bounds(length_diff, segment, shift, max_edits)
    return F.xxhash64(
        F.col("length") - length_diff,
        F.lit(segment),
        F.substring("line", start + 1, stop - start),
    )


def _find_candidates(
    docs: DataFrame, distinct_lines: DataFrame, probes: dict[str, tuple], max_edits: int
) -> DataFrame:
    """Return the distinct lines that share a segment, each with the intersection of its shared segments' ranges."""
    segment_structs = [
        F.struct(F.col(key).alias("key"), start.alias("start"), stop.alias("stop"))
        for key, probe in probes.items()
        for start, stop in [_segment_bounds(*probe, max_edits)]
    ]
    segments = distinct_lines.select("first.*", F.inline(F.array(*segment_structs)))
    shared_keys = store(
        segments.groupBy("key").count().filter("count > 1").select("key")
    )
    shared_segments = lookup(
        store(segments.filter(might_contain(shared_keys, "key"))),
        shared_keys,
        ["key"],
        "left_semi",
    )
    fixed_range_aggs = F.max("start").alias("fixed_start"), F.min("stop").alias(
        "fixed_stop"
    )
    fixed_ranges = store(
        shared_segments.groupBy(*_LINE_KEY_COLUMNS).agg(*fixed_range_aggs)
    )
    texts = docs.select(*doc_key_exprs(), "text").filter(
        might_contain(fixed_ranges, "digest")
    )
    return store(
        _explode_lines(texts)
        .join(fixed_ranges, _LINE_KEY_COLUMNS)
        .dropDuplicates(_LINE_KEY_COLUMNS)
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of the candidates that are within ``max_edits`` of an earlier candidate."""
    schema = "variant bigint, rank bigint, digest bigint, number int"
    variants = map_batches(
        candidates.repartition(*_LINE_KEY_COLUMNS),
        partial(_emit_variants, max_edits),
        schema,
    )
    # Lines that share a variant are distinct and differ only at its gaps, so the alphabet bounds the window size.
    earliest = F.min(F.struct(*_LINE_KEY_COLUMNS)).over(Window.partitionBy("variant"))
    candidate_pairs = (
        variants.withColumn("earlier", earliest)
        .filter(F.col("earlier") != F.struct(*_LINE_KEY_COLUMNS))
        .drop("variant")
    )
    later_df = store(
        candidate_pairs.distinct().join(
            candidates.select(*_LINE_KEY_COLUMNS, "line"), _LINE_KEY_COLUMNS
        )
    )
    earlier_df = candidates.select(
        F.struct(*_LINE_KEY_COLUMNS).alias("earlier"),
        F.col("line").alias("earlier_line"),
    )

    def verify_pairs(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), earlier_lines.to_pylist())
        return pa.array(
            [
                is_within_edit_distance(line, earlier, max_edits)
                for line, earlier in pairs
            ],
            pa.bool_(),
        )

    is_match = make_arrow_udf(candidates.sparkSession, verify_pairs, "boolean")(
        "line", "earlier_line"
    )
    return (
        lookup(later_df, earlier_df, ["earlier"], "inner")
        .filter(is_match)
        .select(*_LINE_KEY_COLUMNS)
    )


def _emit_variants(max_edits: int, batches: Batches) -> Batches:
    def build_batch(
        batch: pa.RecordBatch, rows: list[int], hashes: list[np.ndarray]
    ) -> pa.RecordBatch:
        line_keys = batch.select(_LINE_KEY_COLUMNS).take(
            np.repeat(rows, [len(chunk) for chunk in hashes])
        )
        return line_keys.add_column(
            0, "variant", pa.array(np.concatenate(hashes).view(np.int64))
        )

    for batch in batches:
        rows, hashes, num_buffered = [], [], 0
        for row, line in enumerate(batch.to_pylist()):
            symbols = np.frombuffer(line["line"].encode("utf-32-le"), "<u4").astype(
                np.uint64
            ) + np.uint64(2)
            is_fixed = np.zeros(len(symbols), bool)
            is_fixed[line["fixed_start"] : line["fixed_stop"]] = True
            for chunk in _variant_hashes(symbols, is_fixed, max_edits):
                if num_buffered > STRETCH:
                    yield build_batch(batch, rows, hashes)
                    rows, hashes, num_buffered = [], [], 0
                rows.append(row)
                hashes.append(chunk)
                num_buffered += len(chunk)
        if rows:
            yield build_batch(batch, rows, hashes)


def _variant_hashes(
    symbols: np.ndarray, is_fixed: np.ndarray, num_gaps: int
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of all variants that keep the ``is_fixed`` characters contiguous and unchanged."""
    delete_positions = np.flatnonzero(~is_fixed)
    insert_positions = np.flatnonzero(
        np.concatenate([[True], ~(is_fixed[:-1] & is_fixed[1:]), [True]])
    )
    if num_gaps > 1:
        for pos in delete_positions:
            yield from _variant_hashes(
                np.where(np.arange(len(symbols)) == pos, _GAP_SYMBOL, symbols),
                is_fixed,
                num_gaps - 1,
            )
        for pos in insert_positions:
            yield from _variant_hashes(
                np.insert(symbols, pos, _GAP_SYMBOL),
                np.insert(is_fixed, pos, False),
                num_gaps - 1,
            )
        return
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE))
    prefix_hashes = np.cumulative_sum(symbols * powers[:-1], include_initial=True)
    full_hash = prefix_hashes[-1:]
    yield (full_hash + (_GAP_SYMBOL - symbols) * powers[:-1])[delete_positions]
    yield (
        prefix_hashes + _GAP_SYMBOL * powers + (full_hash - prefix_hashes) * _HASH_BASE
    )[insert_positions]
