"""Window functions for keys with too many rows for one task.

``Window.partitionBy(key).orderBy(order_by)`` sends all rows of a key to one task, or the whole table if there
is no key. Here rows are range-partitioned by key *and* sort order into evenly sized *chunks*, so a hot key spans
many of them even if all its rows share one timestamp. Windows run per chunk and key, and any state that must
cross a chunk boundary is propagated separately: at most one row per chunk.

``order_by`` should be unique within a key, since tied rows stay in the same chunk.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shoptrail.runtime import checkpoint_with_metrics

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the key's following row, null on its last row."""
    return _with_next_across_chunks(
        _range_partition(df, keys, order_by), keys, columns
    ).drop("_chunk", "_index")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of the non-null ``value`` per key, including the current row."""
    running_window = _chunk_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    local_totals = _range_partition(df, keys, order_by).withColumn(
        output_col, F.sum(value).over(running_window)
    )
    with_carry = _with_carry(local_totals, keys, max_by(output_col, "_index"), F.sum)
    return with_carry.withColumn(
        output_col, col(output_col) + zeroifnull("_carry")
    ).select(*df.columns, output_col)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number each key's rows from 1; with no keys, number the whole table."""
    if keys:
        return with_running_total(df, keys, order_by, lit(1), output_col)
    with_carry = _with_carry(
        _range_partition(df, keys, order_by), keys, count("*"), F.sum
    )
    return with_carry.select(
        *df.columns, (zeroifnull("_carry") + col("_index") + 1).alias(output_col)
    )


def aggregate_partial_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    detail: Sequence[str] = (),
) -> DataFrame:
    """Find maximal runs of consecutive rows with null-safe equal ``state_cols`` (gaps and islands).

    Returns partial aggregates for the caller to group by ``keys`` and ``run`` (numbered from 1 per key). Each
    has the ``state_cols`` and ``detail`` columns and a row count in ``rows``. ``first_at`` and ``last_at`` are its
    minimum and maximum of the leading sort column. ``next_at`` is the start of the next run, and is set only on
    the partial aggregate that contains the run's last row.
    """
    time_col = order_by[0]
    with_lead = _with_next_across_chunks(
        _range_partition(df.withColumn("_state", struct(*state_cols)), keys, order_by),
        keys,
        ["_state", time_col],
    )
    flagged = with_lead.withColumn(
        "_ends", col("next").isNotNull() & ~col("_state").eqNullSafe(col("next._state"))
    )
    preceding_window = _chunk_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    partial_runs = (
        flagged.withColumn("_earlier_ends", count_if("_ends").over(preceding_window))
        .groupBy("_chunk", *keys, "_earlier_ends", "_state", *detail)
        .agg(
            count("*").alias("rows"),
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.max(when(col("_ends"), col("next")[time_col])).alias("next_at"),
            count_if("_ends").alias("_ends"),
        )
    )
    run_number = zeroifnull("_carry") + col("_earlier_ends") + 1
    with_carry = _with_carry(partial_runs, keys, F.sum("_ends"), F.sum)
    return with_carry.select(
        *keys,
        run_number.alias("run"),
        "_state.*",
        *detail,
        "rows",
        "first_at",
        "last_at",
        "next_at",
    )


class AsOfSide(NamedTuple):
    """One side of an as-of join: its row filter and the columns to keep."""

    condition: Column
    columns: Sequence[str]


def match_as_of(
    df: DataFrame, keys: Sequence[str], time_col: str, left: AsOfSide, right: AsOfSide
) -> DataFrame:
    """As-of join each left row to the latest right row with equal keys at or before its ``time_col``.

    ``match`` is a struct of that right row's ``time_col`` and columns, or null. Timestamp ties resolve to the
    row with the smallest values in those columns. Null keys never match. Both sides are read in one pass and
    merged in time order, so candidate pairs are never materialized.
    """
    is_candidate = reduce(
        and_, (col(name).isNotNull() for name in (*keys, time_col)), right.condition
    )
    sides = df.filter(left.condition | is_candidate).select(
        *keys,
        time_col,
        when(left.condition, struct(*left.columns)).alias("_left"),
        when(is_candidate, struct(time_col, *right.columns)).alias("match"),
    )
    timeline = _range_partition(
        sides, keys, [time_col, asc_nulls_first("_left"), desc("match")]
    )

    window = _chunk_window(keys)
    forward_filled = timeline.withColumns(
        {
            "match": _last_non_null(col("match")).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_is_last": lead("_index").over(window).isNull(),
        }
    )
    local_matches = forward_filled.filter(col("_left").isNotNull() | col("_is_last"))
    with_carry = _with_carry(
        local_matches, keys, max_by("match", "_index"), _last_non_null
    )
    match = coalesce("match", "_carry").alias("match")
    return with_carry.filter(col("_left").isNotNull()).select(
        *keys, time_col, "_left.*", match
    )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition and sort the rows, adding ``_chunk`` and each row's ``_index`` within it.

    Spark resamples the range boundaries on every evaluation, so a plan may use the result only once.
    Checkpoint it before any reuse.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return partitioned.withColumns(
        {
            "_chunk": spark_partition_id(),
            "_index": monotonically_increasing_id() % (1 << _INDEX_BITS),
        }
    )


def _chunk_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_chunk", *keys).orderBy("_index")


def _with_next_across_chunks(
    chunked: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``next``, copying each chunk's first row to the end of the previous one so ``lead`` crosses the boundary.

    The previous chunk is never empty, because its upper bound is one of its own rows.
    """
    is_chunk_start = (col("_index") == 0) & (col("_chunk") > 0)
    replicated = chunked.withColumn(
        "_lent", explode(when(is_chunk_start, lit([0, 1])).otherwise(lit([0])))
    )
    chunk_offset = col("_lent")
    overlapping = replicated.withColumns(
        {
            "_chunk": col("_chunk") - chunk_offset,
            "_index": col("_index") + chunk_offset * (1 << _INDEX_BITS),
        }
    )
    return (
        overlapping.withColumn("next", lead(struct(*columns)).over(_chunk_window(keys)))
        .filter(chunk_offset == 0)
        .drop("_lent")
    )


def _with_carry(
    chunked: DataFrame,
    keys: Sequence[str],
    chunk_agg: Column,
    combine: Callable[[Column], Column],
) -> DataFrame:
    """Add ``_carry``: the combined ``chunk_agg`` results of the key's preceding chunks; null if there are none.

    The input is read twice, so it is eagerly checkpointed.
    """
    chunked, metrics = checkpoint_with_metrics(chunked, last_chunk=F.max("_chunk"))
    if not metrics["last_chunk"]:
        return chunked.withColumn("_carry", lit(None))

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_values = (
        chunked.groupBy("_chunk", *keys)
        .agg(chunk_agg.alias("_summary"))
        .select(
            "_chunk",
            struct(*keys).alias("_owner"),
            combine(col("_summary")).over(preceding_window).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
    # Only a chunk's first key can have preceding chunks, which limits the broadcast to one row per shuffle partition.
    joined = chunked.join(broadcast(carry_values), "_chunk", "left")
    return joined.withColumn(
        "_carry", when(struct(*keys).eqNullSafe(col("_owner")), col("_carry"))
    )
