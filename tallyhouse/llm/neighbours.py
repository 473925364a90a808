"""Compute a global ``lead`` over documents without moving the corpus into a single partition."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import DOC_KEY_COLUMNS, doc_key_exprs
from tallyhouse.llm.execution import store
from tallyhouse.operators.ranges import RangePartitioner
from tallyhouse.operators.skew import num_shuffle_partitions

_RANGES_PER_TASK = 8


def document_ranges(docs: DataFrame) -> RangePartitioner:
    """Split the document keys into ranges of roughly equal size, each starting at an existing key."""
    doc_keys = store(docs.select(*doc_key_exprs()))
    ranges = RangePartitioner.of(
        doc_keys, num_shuffle_partitions(docs) * _RANGES_PER_TASK
    )
    min_key = doc_keys.orderBy(*DOC_KEY_COLUMNS).first() or ranges.starts[0]
    return replace(ranges, starts=(tuple(min_key), *ranges.starts[1:]))


def with_next(df: DataFrame, column: str, ranges: RangePartitioner) -> DataFrame:
    """Add ``next``, the value of ``column`` in the following document, and ``range``, the partition key.

    ``df`` must contain the key of every document that ``ranges`` was built from. The order wraps around: the last
    document is followed by the first, and a single document by itself. Duplicate rows are treated as one document and
    produce one output row.

    Each range is processed independently, using a copy of the first row of the next range.
    """
    with_range = df.withColumn("range", ranges.number())
    is_first = (ranges.start(F.col("range")) == ranges.key()).cast("int")
    replicated = with_range.withColumn(
        "lent", F.explode(F.sequence(F.lit(0), is_first))
    )
    replicated = replicated.withColumn(
        "range", F.pmod(F.col("range") - F.col("lent"), len(ranges))
    )
    sort_key = F.struct("lent", *DOC_KEY_COLUMNS)
    window = Window.partitionBy("range").orderBy("lent", *DOC_KEY_COLUMNS)
    with_lead = replicated.withColumns(
        {
            "next": F.lead(column).over(window),
            "next_place": F.lead(sort_key).over(window),
        }
    )
    return with_lead.filter(
        (F.col("lent") == 0) & (F.col("next_place") != sort_key)
    ).drop("lent", "next_place")
