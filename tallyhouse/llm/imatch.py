"""I-Match document fingerprinting, implemented with built-in Spark functions only.

Based on Chowdhury et al., "Collection statistics for fast duplicate document detection" (2002), and Kolcz et al.,
"Improved robustness of signature-based near-replica detection via lexicon randomization" (2004).

The lexicon contains the corpus's mid-frequency terms. A text's main signature is a hash of its sorted, distinct
lexicon terms, so it ignores word order, repetition, stop words and typos. Changing a single lexicon term changes
that hash, so each additional signature hashes the terms in a random subset of the lexicon. Subset sizes decrease
geometrically, so for any text length some subsets contain only a few of its terms and are robust to large edits.

The lexicon poorly represents a text made up mostly of common or rare terms, such as one duplicated so often that all
its terms become common. Each text's remaining terms, the secondary lexicon, are therefore hashed the same way into
separate fields. Terms outside the IDF band never affect the primary lexicon's signatures.

A fingerprint consists of the primary signatures joined by ``-``, then ``+`` and the secondary signatures. A signature
is empty if the text has no terms for it. Otherwise a main signature has 16 hex digits, and a subset signature has one
digit for the term count (capped at 15) and seven for the hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, as_column
from tallyhouse.llm.corpus import DOC_KEY_COLUMNS, sanitized_text
from tallyhouse.llm.execution import store
from tallyhouse.llm.neighbours import with_next
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranges import RangePartitioner
from tallyhouse.operators.skew import num_shuffle_partitions

_NUM_CODES = 1 << 31
_SHRINKAGE = 0.9
_SUBSETS_PER_PASS = 8
_BROADCAST_ROW_BYTES = 64
# Each lexicon file holds at most as many terms as this many average documents.
_DOCUMENTS_PER_FILE = 1000
_SECONDARY_SEPARATOR = "+"


def build_lexicon(
    docs: DataFrame, *, idf_band: tuple[float, float] = (2.3, 8.0), seed: int = 0
) -> DataFrame:
    """Return each ``term`` whose IDF, ``ln(documents / document frequency)``, is in the band, with a random ``code``.

    The default keeps terms that occur in between 1 in 3,000 and 1 in 10 documents. Regardless of corpus size, the
    lexicon size is bounded by ``exp(max IDF)`` times the mean number of distinct terms per document.
    A term is a lowercased run of letters and digits. All rows are counted, including duplicates and rows without text.
    """
    num_docs = docs.count()
    min_doc_freq, max_doc_freq = (
        num_docs * math.exp(-idf) for idf in reversed(idf_band)
    )
    doc_freqs = (
        docs.select(F.explode(_distinct_terms()).alias("term")).groupBy("term").count()
    )
    lexicon = doc_freqs.filter(
        F.col("count").between(min_doc_freq, max_doc_freq)
    ).select("term", _term_code(seed).alias("code"))
    # Derive the file count from the lexicon size bound, since the session's shuffle partitions are sized for the corpus.
    num_files = int(num_docs / max(min_doc_freq, 1)) // _DOCUMENTS_PER_FILE + 1
    return store(lexicon.repartition(min(num_files, num_shuffle_partitions(docs))))


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    subsets: int = 48,
    seed: int = 0,
    partitioned_by: Sequence[str] = (),
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Replace ``text`` with a ``fingerprint`` column, overwriting any existing fingerprint.

    Identical texts get identical fingerprints. Null text is treated as empty, and long texts are not truncated.
    ``seed`` assigns secondary terms to subsets, as in ``build_lexicon``. A text with no letters or digits has no terms,
    so its secondary main signature is a hash of the full text. Rows identical in all columns are deduplicated, ids may
    be null, and empty input gives empty output.

    A lexicon larger than ``max_broadcast_bytes`` uses a shuffle join. With a smaller one, no shuffle is needed if
    ``partitioned_by`` lists the columns the input is already partitioned by, and that partitioning is preserved.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("text", "fingerprint")
    ]
    row_struct = F.struct(*(docs[f"`{name}`"] for name in passthrough_cols))
    partition_aliases = {name: f"place_{i}" for i, name in enumerate(partitioned_by)}
    partition_cols = (
        docs[f"`{name}`"].alias(alias) for name, alias in partition_aliases.items()
    )
    wrapped_df = docs.select(
        row_struct.alias("row"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
        "text",
        *partition_cols,
    )
    keyed_df = wrapped_df.withColumns(
        {
            "key": F.xxhash64("row.doc_id"),
            "tie": F.xxhash64(F.to_json("row"), "text_hash"),
        }
    )
    group_keys = ["tie", "key", *partition_aliases.values()]
    terms = keyed_df.select(
        *group_keys,
        "row",
        "text_hash",
        F.posexplode_outer(_distinct_terms()).alias("index", "term"),
    )
    # Attach the row only to a text's first term, so the other columns are sorted and shuffled once rather than per term.
    head = F.when(F.coalesce("index", F.lit(0)) == 0, F.struct("row", "text_hash"))
    terms = terms.select(*group_keys, head.alias("head"), "term")

    lexicon_bytes = (
        lexicon.agg(F.sum(F.octet_length("term") + _BROADCAST_ROW_BYTES)).first()[0]
        or 0
    )
    if lexicon_bytes <= max_broadcast_bytes:
        joined_df = terms.join(F.broadcast(lexicon), "term", "left")
    else:
        joined_df = lookup(terms, lexicon, ["term"])
    secondary_code = F.when(F.isnull("code") & F.isnotnull("term"), _term_code(seed))
    codes_by_doc = (
        joined_df.withColumn("other", secondary_code)
        .groupBy(*group_keys)
        .agg(
            F.first("head", ignorenulls=True).alias("head"),
            F.collect_list("code").alias("codes"),
            F.collect_list("other").alias("others"),
        )
    )
    # Wrap the codes in a single-element array so they are sorted once rather than once per signature.
    sorted_codes = F.array(
        F.struct(
            *(
                F.sort_array(F.array_distinct(name)).alias(name)
                for name in ("codes", "others")
            )
        )
    )
    fingerprint_col = F.transform(
        sorted_codes, lambda codes: _signatures(codes, F.col("head.text_hash"), subsets)
    )[0]
    # Spark tracks partitioning through column aliases, but not through struct fields.
    output_cols = (
        (
            F.col(partition_aliases[name])
            if name in partition_aliases
            else F.col("head.row")[name]
        ).alias(name)
        for name in passthrough_cols
    )
    return codes_by_doc.select(*output_cols, fingerprint_col.alias("fingerprint"))


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the similarity, from 0 to 1, of two fingerprints built with the same lexicon; exactly 1 if they are equal.

    The score is the weighted fraction of matching subsets among those that are non-empty for either text. A subset with
    many terms differs after almost any edit and carries little signal, so its weight is the inverse square of its term
    count. The secondary score is blended in as secondary terms outnumber primary ones: its weight is 0 while they make
    up at most half of all terms, and rises steadily to 1 when neither text has primary lexicon terms.
    """
    left, right, sum_fields = (
        as_column(left),
        as_column(right),
        ("agreeing", "all", "terms"),
    )

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        left_count, right_count = (
            F.instr(F.lit("123456789abcdef"), F.rpad(signature, 1, "0"))
            for signature in (left_sig, right_sig)
        )
        weight = F.when(
            F.concat(left_sig, right_sig) != "",
            F.pow(F.greatest(left_count, right_count), -2),
        ).otherwise(0.0)
        values = (
            F.when(left_sig == right_sig, weight).otherwise(0.0),
            weight,
            left_count + right_count,
        )
        return F.struct(*(value.alias(name) for name, value in zip(sum_fields, values)))

    def sum_subset_scores(left_sigs: Column, right_sigs: Column) -> Column:
        subset_sigs = (
            F.filter(F.split(signatures, "-"), lambda _, index: index > 0)
            for signatures in (left_sigs, right_sigs)
        )
        return F.aggregate(
            F.zip_with(*subset_sigs, compare_signatures),
            F.struct(*(F.lit(0.0).alias(name) for name in sum_fields)),
            lambda acc, subset: F.struct(
                *((acc[name] + subset[name]).alias(name) for name in sum_fields)
            ),
        )

    def blend_scores(totals: Column) -> Column:
        primary, secondary = (
            F.zeroifnull(F.try_divide(totals[i]["agreeing"], totals[i]["all"]))
            for i in (0, 1)
        )
        primary_terms = totals[0]["terms"]
        secondary_terms = totals[1]["terms"]
        weight = F.greatest(
            F.try_divide(
                secondary_terms - primary_terms, secondary_terms + primary_terms
            ),
            F.lit(0.0),
        )
        return primary + weight * (secondary - primary)

    parts = (
        F.split(fingerprint_col, rf"\{_SECONDARY_SEPARATOR}")
        for fingerprint_col in (left, right)
    )
    return F.when(left == right, 1.0).otherwise(
        F.transform(F.array(F.zip_with(*parts, sum_subset_scores)), blend_scores)[0]
    )


def compare_edits(
    docs: DataFrame, lexicon: DataFrame, *, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint each document's ``text`` and ``edited`` text, and return their similarity as ``near_edited``.

    ``docs`` must include the document key columns. The result keeps them, has one row per document, and adds the text's
    ``n_chars`` and ``edited_sha256``. Null texts are treated as empty. See ``fingerprint`` for ``partitioned_by``.
    """
    doc_cols = ["doc_id", *DOC_KEY_COLUMNS, "n_chars"]
    extra_partition_cols = [name for name in partitioned_by if name not in doc_cols]
    sanitized_df = docs.withColumns(
        {name: sanitized_text(name) for name in ("text", "edited")}
    )
    versions = sanitized_df.withColumn(
        "n_chars", F.length("text").cast("bigint")
    ).selectExpr(
        *doc_cols,
        *extra_partition_cols,
        "stack(2, CAST(NULL AS STRING), text, sha2(edited, 256), edited) AS (edited_sha256, text)",
    )
    fingerprints = fingerprint(versions, lexicon, partitioned_by=partitioned_by)
    paired_df = fingerprints.groupBy(*doc_cols, *extra_partition_cols).agg(
        F.max("edited_sha256").alias("edited_sha256"),
        F.max(F.when(F.isnull("edited_sha256"), F.col("fingerprint"))).alias(
            "fingerprint"
        ),
        F.max(F.when(F.isnotnull("edited_sha256"), F.col("fingerprint"))).alias(
            "edited_fingerprint"
        ),
    )
    return paired_df.drop(*extra_partition_cols).withColumn(
        "near_edited", likeness("fingerprint", "edited_fingerprint")
    )


def compare_neighbours(
    fingerprints: DataFrame, partitioner: RangePartitioner
) -> DataFrame:
    """Add ``near_next``, the similarity of each ``fingerprint`` to the next document's, and drop the key columns.

    ``partitioner`` is the documents' range partitioner. See ``with_next`` for how the next document is determined.
    """
    scored_df = with_next(fingerprints, "fingerprint", partitioner).withColumn(
        "near_next", likeness("fingerprint", "next")
    )
    return scored_df.drop(*DOC_KEY_COLUMNS, "range", "next")


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(sanitized_text()), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _term_code(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "term"), _NUM_CODES).cast("int")


def _signatures(term_codes: Column, text_hash: Column, num_subsets: int) -> Column:
    def build_signatures(codes: Column, fallback: Column) -> Column:
        main_sig = F.when(
            F.size(codes) > 0, F.format_string("%016x", F.xxhash64(codes))
        ).otherwise(fallback)
        return F.concat_ws("-", main_sig, _subset_signatures(codes, num_subsets))

    full_text_sig = F.when(
        F.size(term_codes["codes"]) == 0, F.format_string("%016x", text_hash)
    ).otherwise("")
    return F.concat_ws(
        _SECONDARY_SEPARATOR,
        build_signatures(term_codes["codes"], F.lit("")),
        build_signatures(term_codes["others"], full_text_sig),
    )


def _subset_signatures(codes: Column, num_subsets: int) -> Column:
    """Return one signature per code range. Codes are random, so each range is a random subset of the lexicon."""
    bounds = [
        round((_NUM_CODES - 1) * _SHRINKAGE**subset)
        for subset in range(num_subsets + 1)
    ]

    def filter_range(
        candidates: Column, low: Column | int, high: Column | int
    ) -> Column:
        return F.array(F.filter(candidates, lambda code: (code <= high) & (code > low)))

    def hash_subset(subset_codes: Column) -> Column:
        hex_digits = F.format_string(
            "%x%07x",
            F.least(F.size(subset_codes), F.lit(15)),
            F.pmod(F.xxhash64(subset_codes), 1 << 28),
        )
        return F.when(F.size(subset_codes) > 0, hex_digits).otherwise("")

    def hash_subset_group(group_bounds: list[int]) -> Column:
        """Compute the signatures of several adjacent subsets with a single pass over the full code array."""

        def hash_each_subset(group_codes: Column) -> Column:
            lows = F.lit(group_bounds[1:])
            highs = F.lit(group_bounds[:-1])
            return F.zip_with(
                lows,
                highs,
                lambda low, high: F.transform(
                    filter_range(group_codes, low, high), hash_subset
                )[0],
            )

        return F.transform(
            filter_range(codes, group_bounds[-1], group_bounds[0]), hash_each_subset
        )[0]

    bounds_per_pass = (
        bounds[start : start + _SUBSETS_PER_PASS + 1]
        for start in range(0, num_subsets, _SUBSETS_PER_PASS)
    )
    return F.concat(
        F.array().cast("array<string>"), *map(hash_subset_group, bounds_per_pass)
    )
