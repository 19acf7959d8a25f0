"""Helpers to evaluate an expensive expression once. Spark otherwise recomputes it at every reference."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator, which blocks predicate pushdown so downstream filters don't recompute it."""
    return df.withColumn(name, explode(array(value)))
