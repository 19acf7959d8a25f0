"""Read the files that Spark's readers skip: empty files and files with a hidden path component."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shoptrail.runtime import new_work_dir, stage_with_metrics, distribute_package
from shoptrail.sources import folders

_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]|\._COPYING_/")
_FILE_CONTENT_SCHEMA = "file_path string, content binary"
# Approximate size of each Arrow batch of file contents passed to Spark.
_BATCH_BYTES = 8 << 20


def read_skipped_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Recursively read empty or hidden files ending in ``suffix`` as a relative ``file_path`` and ``content``.

    Listing and reading run on the executors. If they can't open the file system with Arrow, the driver reads
    the same files through Hadoop, which is slower but holds only one batch in memory at a time.
    """
    distribute_package(spark)
    file_system, hadoop_path = folders.resolve_path(spark, root)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    if spark.sparkContext.parallelize([uri], 1).map(_is_arrow_readable).first():
        return _read_in_tasks(spark, uri, suffix)
    return _read_through_hadoop(spark, root, suffix)


def _is_arrow_readable(uri: str) -> bool:
    try:
        file_system, root = fs.FileSystem.from_uri(uri)
        return file_system.get_file_info(root).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _read_in_tasks(spark: SparkSession, uri: str, suffix: str) -> DataFrame:
    """List the directory tree breadth-first, distributing each level across tasks, then read the skipped files."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for directory in _iter_paths(batches):
            child_paths = []
            for entry in file_system.get_file_info(
                fs.FileSelector(f"{root}/{directory}".rstrip("/"))
            ):
                path = directory + entry.base_name
                if entry.type == fs.FileType.Directory:
                    child_paths.append(f"{path}/")
                elif entry.is_file and _is_skipped(path, entry.size, suffix):
                    child_paths.append(path)
            yield pa.record_batch({"path": pa.array(child_paths, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        yield from _to_record_batches(
            (path, _content(file_system, f"{root}/{path}"))
            for path in _iter_paths(batches)
        )

    parallelism = spark.sparkContext.defaultParallelism
    is_dir = col("path").endswith("/")
    pending_dirs = spark.range(1).select(lit("").alias("path"))
    pending_count = 1
    files = pending_dirs.limit(0)
    while pending_count:
        entries = pending_dirs.repartition(min(pending_count, parallelism)).mapInArrow(
            list_children, "path string"
        )
        entries, metrics = stage_with_metrics(entries, folders=count_if(is_dir))
        pending_dirs = entries.filter(is_dir)
        files = files.union(entries.filter(~is_dir))
        pending_count = metrics["folders"]
    return files.repartition(parallelism).mapInArrow(read_files, _FILE_CONTENT_SCHEMA)


def _read_through_hadoop(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    staging_dir = new_work_dir(spark, "skipped")
    folders.create(spark, staging_dir)
    paths = (
        path
        for path, size in folders.list_files_recursive(spark, root)
        if _is_skipped(path, size, suffix)
    )
    for batch in _to_record_batches(
        (path, folders.content(spark, f"{root}/{path}")) for path in paths
    ):
        spark.createDataFrame(pa.table(batch)).write.parquet(staging_dir, mode="append")
    return spark.read.schema(_FILE_CONTENT_SCHEMA).parquet(staging_dir)


def _is_skipped(path: str, size: int, suffix: str) -> bool:
    return path.endswith(suffix) and (
        size == 0 or bool(_HIDDEN_PATH_PATTERN.search(path))
    )


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _content(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as stream:
        return stream.read()


def _to_record_batches(files: Iterable[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in files:
        rows.append({"file_path": path, "content": content})
        buffered_bytes += len(path) + len(content)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
