"""Read and write folders of text files, tracking each line's source file and position for any input split size."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder

SPLIT_COLUMNS = ("_path", "_offset")

# A file too large for one writer is stored as a directory of ordered part files. File names can be arbitrarily long,
# so the directory is named by the hash of the file name, and a lookup table alongside maps hashes back to names.
_PARTS_PARTITION_COLUMN = "parts_of"
_FILE_NAMES_DIR = "_file_names"
# Hidden files that contain no records: checksums, commit markers and desktop metadata.
_MARKER_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS|\.DS_Store")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as text files in a new folder."""
    if Folder(lines.sparkSession, path).names():
        raise FileExistsError(path)
    add_files(lines, path)


def add_files(lines: DataFrame, path: str) -> None:
    """Append files in the :func:`write_lines` layout. The file names must not already exist in the folder."""
    file_names = (
        lines.select("file_name")
        .distinct()
        .select(F.sha2("file_name", 256).alias(_PARTS_PARTITION_COLUMN), "file_name")
    )
    run_concurrently(
        lines.sparkSession,
        lambda: parts_writer(lines).mode("append").text(path),
        lambda: file_names.write.mode("append").parquet(
            f"{path}/{_FILE_NAMES_DIR}/names"
        ),
    )


def parts_writer(lines: DataFrame) -> DataFrameWriter:
    """Return a writer that stores each file's lines as ordered part files in their own partition directory."""
    partitioned_df = lines.repartitionByRange("file_name", "line_no").withColumn(
        _PARTS_PARTITION_COLUMN, F.sha2("file_name", 256)
    )
    sorted_df = partitioned_df.sortWithinPartitions(_PARTS_PARTITION_COLUMN, "line_no")
    return sorted_df.select(_PARTS_PARTITION_COLUMN, "line_text").write.partitionBy(
        _PARTS_PARTITION_COLUMN
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file_name`` with the paths of its ``parts``, without reading their contents.

    ``stamp`` is a hash of the parts' paths, sizes and modification times.
    """
    _, files_df = run_concurrently(
        spark,
        lambda: _check_no_hidden_files(Folder(spark, path)),
        lambda: spark.read.format("binaryFile").load(path, recursiveFileLookup=True),
    )
    parts_df = with_file_name(
        files_df.selectExpr(
            "_metadata.file_path AS _path", "length", "modificationTime"
        ),
        path,
    )
    fingerprint = F.bit_xor(F.xxhash64("_path", "length", "modificationTime"))
    return parts_df.groupBy("file_name").agg(
        fingerprint.alias("stamp"), F.collect_list("_path").alias("parts")
    )


def scan_lines(
    spark: SparkSession, path: str, part_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read each ``line_text`` with its input split, its ``_task`` and a ``_line_id`` that is sequential per task.

    ``part_paths`` limits the scan to a subset of the parts from :func:`list_files`; other parts are not opened.
    """
    if part_paths is None:
        _check_no_hidden_files(Folder(spark, path))
    lines = spark.read.text(path, recursiveFileLookup=True)
    return (
        lines
        if part_paths is None
        else lines.filter(F.col("_metadata.file_path").isin(list(part_paths)))
    ).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().alias("_line_id"),
        F.col("value").alias("line_text"),
    )


def split_order() -> list[Column]:
    """Return the sort keys that order the input splits of one file."""
    return [F.length("_path"), F.col("_path"), F.col("_offset")]


def with_file_name(df: DataFrame, path: str) -> DataFrame:
    """Derive ``file_name`` from ``_path``. The name is the file's path relative to the folder, so it is unique."""
    folder = Folder(df.sparkSession, path).nearest_folder()
    relative_path = F.regexp_replace(
        "_path", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{folder.depth()}}}/", ""
    )
    decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    if _FILE_NAMES_DIR not in folder:
        return df.withColumn("file_name", decoded_path)
    reader = df.sparkSession.read.schema(
        f"{_PARTS_PARTITION_COLUMN} string, file_name string"
    )
    file_names = reader.parquet(f"{folder.path}/{_FILE_NAMES_DIR}/names")
    keyed_df = df.withColumn(
        _PARTS_PARTITION_COLUMN,
        F.regexp_extract("_path", f"/{_PARTS_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1),
    )
    return (
        lookup(keyed_df, file_names, [_PARTS_PARTITION_COLUMN])
        .withColumn("file_name", F.coalesce("file_name", decoded_path))
        .drop(_PARTS_PARTITION_COLUMN)
    )


def _check_no_hidden_files(folder: Folder) -> None:
    """Raise on file names that start with ``_`` or ``.``, because Spark would silently skip their records."""
    file_names_dir = f"{folder.nearest_folder().path}/{_FILE_NAMES_DIR}"
    hidden_files = [
        file
        for file in folder.hidden()
        if file != file_names_dir
        and not _MARKER_FILE_PATTERN.fullmatch(file.rpartition("/")[2])
    ]
    if hidden_files:
        raise ValueError(
            f"Spark cannot read names that begin with '_' or '.'. Rename or move: {', '.join(hidden_files)}"
        )
