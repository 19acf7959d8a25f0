"""Per-group row selection and aggregation that scale to groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, row_number, struct, when

from shoptrail.operators.ordered import with_running_total
from shoptrail.operators.skew import salted_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, nulls first.

    Partial aggregation keeps only one candidate per key and task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *other_cols)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a ``row_number`` limit before the shuffle, so a large group contributes only
    ``limit`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each non-null key.

    ``percentiles`` maps each output column to a percent. The result is the value at position
    ``ceil(percent * n / 100)`` among the key's ``n`` sorted non-null values. Unlike Spark's ``percentile``, this
    never holds a group's values in one task's memory.
    """
    value_counts = df.dropna(subset=[key, value_col]).groupBy(key, value_col).count()
    ranked = with_running_total(
        value_counts, [key], [value_col], col("count"), "position"
    )
    group_sizes = ranked.groupBy(key).agg(F.sum("count").alias("size"))
    percentile_exprs = (
        F.min(
            when(col("position") * 100 >= col("size") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        salted_join(ranked, group_sizes, [key], spread_by=value_col)
        .groupBy(key)
        .agg(*percentile_exprs)
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty ones."""
    counts = (df.agg(lit(name), count("*")) for name, df in tables.items())
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def values_to_df(spark: SparkSession, output_col: str, values: Sequence) -> DataFrame:
    """Create a DataFrame with one row per value, for groups that a report must show even when empty."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(output_col)
    )
