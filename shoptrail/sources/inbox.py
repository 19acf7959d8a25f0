"""Readers for queue consumer output: batched delivery files or single-message files."""

import re
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
)

from shoptrail.functions.times import folder_date, in_date_range
from shoptrail.schemas import DELIVERY, STRING, build_schema
from shoptrail.sources import folders
from shoptrail.sources.skipped_files import read_skipped_files

_INBOX_SCHEMA = build_schema(DELIVERY, broken_line=STRING)
_INBOX_OPTIONS = {"columnNameOfCorruptRecord": "broken_line"}
_MAX_UNDATED_RANGES = 64


def read_inbox(
    spark: SparkSession, inbox_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all deliveries from a Parquet or JSON Lines file or directory."""
    return _preserve_corrupt_records(
        spark.read.load(inbox_path, file_format, _INBOX_SCHEMA, **_INBOX_OPTIONS)
    )


def stream_inbox(
    spark: SparkSession,
    inbox_path: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream deliveries from a directory, picking up new files as they arrive."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )
    return _preserve_corrupt_records(
        spark.readStream.load(
            inbox_path, file_format, _INBOX_SCHEMA, **_INBOX_OPTIONS, **rate_limit
        )
    )


def read_message_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``*.json`` file under ``root``, even if empty, as a relative ``file_path`` and full ``file_content``.

    Files are read as bytes and parsed later, so a malformed or very large file never fails the scan.
    """
    file_system, hadoop_path = folders.resolve_path(spark, root)
    qualified_root = file_system.makeQualified(hadoop_path)
    binary_files = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    file_path = regexp_replace(
        "path", f"^{re.escape(qualified_root.toString())}/", ""
    ).alias("file_path")
    scanned_files = binary_files.select(file_path, "content")

    # Anti-join to avoid duplicates: Spark does read some names that look hidden, such as those with an equals sign.
    skipped_files = read_skipped_files(spark, root, ".json").join(
        scanned_files.select("file_path"), "file_path", "left_anti"
    )
    file_content = make_valid_utf8(col("content").cast(STRING)).alias("file_content")
    return scanned_files.union(skipped_files).select("file_path", file_content)


def filter_by_arrival_date(
    files: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter files to arrival dates from ``start`` to ``end``. Undated files are kept, as they may be in range.

    A path-only first pass collects the path ranges of the undated files. The scan is then filtered by path range,
    which lets it skip file contents for other dates.
    """
    path = col("file_path")
    arrival_date = col("folder_date")
    files_with_date = files.withColumn("folder_date", folder_date(path))
    if not (start or end):
        return files_with_date
    path_prefix = regexp_extract(path, r"^([\d/]{10}|.?)", 1)
    ranges_df = (
        files_with_date.filter(arrival_date.isNull())
        .groupBy(path_prefix)
        .agg(F.min(path), F.max(path))
    )
    undated_ranges = ranges_df.take(_MAX_UNDATED_RANGES + 1)
    if len(undated_ranges) <= _MAX_UNDATED_RANGES:
        # A date directory name is followed by "/", which sorts just before "0", so the upper bound includes the end date.
        in_path_range = path.between(
            f"{start or date.min}".replace("-", "/"),
            f"{end or date.max}0".replace("-", "/"),
        )
        files_with_date = files_with_date.filter(
            reduce(
                or_,
                (path.between(low, high) for _, low, high in undated_ranges),
                in_path_range,
            )
        )
    return files_with_date.filter(
        arrival_date.isNull() | in_date_range(arrival_date, start, end)
    )


def _preserve_corrupt_records(df: DataFrame) -> DataFrame:
    """Use a corrupt record's raw line as its body, so it is ingested and quarantined like any invalid message."""
    return df.withColumn("body", coalesce("body", "broken_line")).drop("broken_line")
