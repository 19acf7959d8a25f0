"""Sharding by contiguous ranges of a Hilbert curve over several metadata columns.

The curve preserves locality across dimensions, so each shard has a small bounding box and a filter on any of the
columns can skip most files. Everything here runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    count,
    expr,
    getbit,
    greatest,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from shoptrail.functions.binding import let
from shoptrail.llm.cells import compute_quantile_cells
from shoptrail.operators.ordered import with_row_number


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the gapless zero-based position within the shard.

    Each dimension is quantised by rank into ``2 ** bits`` buckets, so any orderable type and any skew are supported.
    Nulls sort first. The ``ties`` columns break ties within a cell, so a hot cell spans several tasks and shards.

    Shard sizes differ by at most one row, and some shards are empty if there are fewer rows than shards. Duplicate
    rows get separate slots. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    if not 0 < len(dimensions) * bits < 63:
        raise ValueError(
            f"{len(dimensions)} dimensions of {bits} bits don't make an index of 1 to 62 bits"
        )
    buckets = (
        compute_quantile_cells(df, col(name), 1 << bits).level(col(name))
        for name in dimensions
    )
    index = let(
        array(*buckets),
        lambda point: curve_index(
            [point[axis] for axis in range(len(dimensions))], bits
        ),
    )
    indexed_df = df.select(struct("*").alias("row"), index.alias("index"))
    ranked_df = with_row_number(
        indexed_df, [], ["index", *(col("row")[name] for name in ties)], "rank"
    )

    num_rows = max(df.count(), 1)
    sharded_df = ranked_df.withColumn(
        "shard", expr(f"(rank - 1) * {num_shards} div {num_rows}")
    )
    row = (
        col("row")
        .withField("curve_index", col("index"))
        .withField("shard", col("shard").cast("int"))
        .withField(
            "slot",
            expr(
                f"rank - 1 - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``. Each file holds a contiguous range of the curve."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for pruning: the count of ``rows``, ``min_<dimension>`` and ``max_<dimension>``."""
    bounds = (
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    )
    return df.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def curve_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are below ``2 ** bits``.

    Starting at the most significant bit, the point's corner of the current cube is transformed into the cube's local
    frame, where the curve visits corners in Gray code order. See Hamilton, "Compact Hilbert indices", 2006.
    """
    num_dims = len(coordinates)

    def descend(cube: Column, bit: Column) -> Column:
        corner = sum(
            getbit(value, bit).cast("long") * (1 << axis)
            for axis, value in enumerate(coordinates)
        )
        local_corner = _rotate_left(
            corner.bitwiseXOR(cube["entry"]), num_dims - cube["turn"], num_dims
        )
        return let(
            let(local_corner, lambda code: _gray_decode(code, num_dims)),
            lambda rank: _get_subcube(cube, rank, num_dims),
        )

    zero = lit(0).cast("long")
    root_cube = struct(zero.alias("index"), zero.alias("entry"), lit(0).alias("turn"))
    return aggregate(lit(list(reversed(range(bits)))), root_cube, descend)["index"]


def _get_subcube(cube: Column, rank: Column, num_dims: int) -> Column:
    """Return the index, entry corner and rotation of the subcube at zero-based position ``rank`` in curve order."""
    prev_rank = greatest(rank - 1, lit(0))
    entry = _gray_encode(prev_rank.bitwiseAND(~1))
    odd_rank = prev_rank.bitwiseOR(1)
    direction = when(rank == 0, 0).otherwise(
        bit_count(odd_rank.bitwiseXOR(odd_rank + 1)) - 1
    )
    return struct(
        (shiftleft(cube["index"], num_dims) + rank).alias("index"),
        cube["entry"]
        .bitwiseXOR(_rotate_left(entry, cube["turn"], num_dims))
        .alias("entry"),
        ((cube["turn"] + direction + 1) % num_dims).alias("turn"),
    )


def _gray_encode(rank: Column) -> Column:
    return rank.bitwiseXOR(shiftright(rank, 1))


def _gray_decode(code: Column, width: int) -> Column:
    return sum(
        (bit_count(shiftright(code, bit)) % 2).cast("long") * (1 << bit)
        for bit in range(width)
    )


def _rotate_left(value: Column, shift: Column, width: int) -> Column:
    wrapped_bits = call_function("shiftright", value, width - shift)
    return (
        call_function("shiftleft", value, shift)
        .bitwiseOR(wrapped_bits)
        .bitwiseAND((1 << width) - 1)
    )
