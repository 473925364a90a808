"""Shared helpers for text jobs: input tables, text sanitization and document keys.

Jobs accept any DataFrame with ``doc_id`` and ``text``. They select the columns they need before adding new ones, so
extra input columns cannot cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName
from tallyhouse.sources.inputs import input_path

DOC_KEY_COLUMNS = ["rank", "digest"]

_MAX_RANK = (1 << 63) - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def sanitized_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def doc_key_exprs() -> list[Column]:
    """Return ``rank`` and ``digest``, the non-null composite key that identifies and orders documents.

    Documents sort by ascending id, nulls last. Rows with the same id are the same document only if their text also
    matches; otherwise a hash of the text breaks the tie deterministically.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64(doc_id, "text").alias("digest"),
    ]


def wrap_rows(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``extra_cols``. Use ``select("row.*")`` to restore the rows."""
    return docs_df.select(F.struct("*").alias("row"), *extra_cols)
