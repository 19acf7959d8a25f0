"""Salted joins for skewed keys.

Adaptive query execution splits a skewed partition only if both sides of the join come straight from a shuffle,
so it can't help when rows are joined to an aggregate on the same key, such as impressions to their product's
totals. Here hot keys are detected and *salted*: their rows are distributed across salt buckets, and only the
matching rows on the other side are replicated, once per bucket.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.runtime import stage_with_metrics

# A key with more rows than this is hot, and is split into salt buckets of about this size.
PIECE_ROWS = 5_000
# Broadcast up to this many hot keys (16 bytes each). Larger sets use a shuffle join that Spark can split.
BROADCAST_KEYS = 1_000_000


class HotKeys(NamedTuple):
    """A staged table of salt bucket counts (``_pieces``) per hot key, and that table's row count.

    ``_key`` is the key's hash. Collisions are harmless: colliding keys are just salted the same way.
    """

    table: DataFrame
    size: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Find the keys large enough to need salting, by row count or by the sum of ``weight`` if given."""
    key_size = F.sum(weight) if weight else count("*")
    bucket_counts = df.groupBy(xxhash64(*keys).alias("_key")).agg(
        ceil(key_size / PIECE_ROWS).alias("_pieces")
    )
    hot_key_table, metrics = stage_with_metrics(
        bucket_counts.filter(col("_pieces") > 1), size=count("*")
    )
    return HotKeys(hot_key_table, metrics["size"])


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the result of ``df.join(lookup, keys, how)``, salting each hot key of ``df`` across many tasks.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: A column of ``df`` that varies within a key. Its hash determines the salt, so unlike
            with a random salt, a retried task sends every row to the same partition.
        hot: The result of ``find_hot_keys`` for ``df``, if available. Otherwise it is computed eagerly in an
            extra pass.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join can't be salted, since it would keep the repeated rows"
        )
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot.size:
        return df.join(lookup, list(keys), how)

    # Cast first, because equal values of different types hash differently.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    hot_key_table = broadcast(hot.table) if hot.size <= BROADCAST_KEYS else hot.table
    left, right = (
        side.withColumn("_key", key_hash).join(hot_key_table, "_key", "left")
        for side in (df, lookup)
    )
    num_buckets = coalesce("_pieces", lit(1))
    salted = left.withColumn("_piece", pmod(xxhash64(spread_by), num_buckets)).drop(
        "_key", "_pieces"
    )
    replicated = right.withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    ).drop("_key", "_pieces")
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece")
