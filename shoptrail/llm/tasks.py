"""Helpers for running this package's Python code in Spark tasks and handling the results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shoptrail.llm.texts import CHUNK_BYTES, iter_chunk_slices
from shoptrail.runtime import distribute_package

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF to a text column and any extra columns, about ``chunk_bytes`` of text per call."""
    distribute_package(SparkSession.active())

    def apply_in_chunks(*batch: pa.Array) -> pa.Array:
        release_memory()
        results = [
            func(*(column[chunk] for column in batch))
            for chunk in iter_chunk_slices(batch[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)(*columns)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column. A Python UDF that produces the struct still runs once per row."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.withColumns({name: struct_col[name] for name in field_names})


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, so that disk usage doesn't accumulate across steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
