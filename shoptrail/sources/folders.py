"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Collection, Iterator
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_VERSION_ID_PATTERN = re.compile(r"\d{8}T\d{12}Z-[0-9a-f]{8}")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def delete_run_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. The caller must have named it with ``new_stamp`` and written it in this run."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def content(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory as bytes."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def list_data_entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the entry names in a directory, if it exists, excluding markers and uncommitted writes."""
    file_system, hadoop_path = resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        statuses = file_system.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            if not (name := statuses.next().getPath().getName()).startswith(("_", ".")):
                yield name


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size of every file under a directory, including hidden files."""
    file_system, hadoop_path = resolve_path(spark, path)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if status.isDirectory():
            yield from (
                (f"{name}/{subpath}", file_size)
                for subpath, file_size in list_files_recursive(spark, f"{path}/{name}")
            )
        else:
            yield name, status.getLen()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains anything other than markers and uncommitted writes."""
    return any(list_data_entries(spark, path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def build_glob_pattern(names: Collection) -> str:
    """Build a glob pattern matching any of the names. A single name stays literal to avoid a directory listing."""
    alternatives = ",".join(map(str, names))
    return alternatives if len(names) == 1 else f"{{{alternatives}}}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def new_stamp() -> str:
    """Generate a unique version ID that sorts by creation time, for use as a directory name."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


def list_version_ids(spark: SparkSession, path: str) -> list[str]:
    """List the version IDs (see ``new_stamp``) in a directory, newest first."""
    return sorted(
        filter(_VERSION_ID_PATTERN.fullmatch, list_data_entries(spark, path)),
        reverse=True,
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")
