"""Filter a large table by the keys of another, avoiding a shuffle where possible.

Small key sets are pushed down to the scan, which skips every row group whose Bloom filter matches none of them.
Larger sets are broadcast, but only if their measured size fits ``MAX_BROADCAST_BYTES``. Beyond that, both sides are
shuffled. All strategies return the same result.
"""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, lit, octet_length

from shoptrail.functions.measures import sum_counts
from shoptrail.operators.sieve import BloomFilter
from shoptrail.operators.skew import salted_join
from shoptrail.runtime import checkpoint_with_metrics

MAX_LISTED_KEYS = 5_000
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_HASH_ENTRY = 64


class BatchKeys:
    """The keys of a batch, measured once and reused to filter any number of tables."""

    def __init__(self, batch: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._values = batch.select(*keys)

    def narrow(self, history: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Return the rows of ``history`` that match a batch key.

        If ``history`` may have hot keys, ``spread_by`` names the column to salt them by when a shuffle is needed.
        """
        if self._condition:
            return history.filter(self._condition)
        if self._small_values is not None:
            return history.join(broadcast(self._small_values), self._keys, "left_semi")
        if spread_by:
            return salted_join(
                history,
                self._values.distinct(),
                self._keys,
                "left_semi",
                spread_by=spread_by,
            )
        return history.join(self._values.distinct(), self._keys, "left_semi")

    @cached_property
    def _condition(self) -> str | None:
        """A SQL ``IN`` predicate for the keys; None if there are too many or the key is not a single string column."""
        if [data_type for _, data_type in self._values.dtypes] != ["string"]:
            return None
        key_rows = self._values.take(MAX_LISTED_KEYS + 1)
        if len(key_rows) > MAX_LISTED_KEYS:
            return None
        literals = sorted(
            {_to_sql_literal(value) for (value,) in key_rows if value is not None}
        )
        return f"`{self._keys[0]}` IN ({', '.join(literals)})" if literals else "false"

    @cached_property
    def _small_values(self) -> DataFrame | None:
        # Deduplication costs a shuffle, so try it only if the keys are otherwise too large to broadcast.
        for values in (self._values, self._values.distinct()):
            if fits_broadcast(values.agg(broadcast_bytes(self._keys)).first()[0]):
                return values
        return None


def filter_by_batch_keys(
    batch: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Return the rows of ``history`` whose keys occur in ``batch``, which is usually far smaller."""
    return BatchKeys(batch, keys).narrow(history, spread_by)


def find_new_rows(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose keys don't occur in ``history``.

    The keys of ``history`` are deduplicated before the shuffle. For hot keys in ``batch``, use ``salted_join``.
    """
    return batch.join(history.select(*keys).distinct(), list(keys), "left_anti")


def find_new_wide_rows(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Like ``find_new_rows``, for a large batch of wide rows. Compares keys alone, so few full rows are shuffled."""
    new_keys, metrics = checkpoint_with_metrics(
        find_new_rows(history, batch.select(key), [key]), size=broadcast_bytes([key])
    )
    lookup = new_keys.toDF("_wanted")
    join_condition = col(key).eqNullSafe(col("_wanted"))
    if fits_broadcast(metrics["size"]):
        return batch.join(broadcast(lookup), join_condition, "left_semi")
    history_filter = BloomFilter(history, [key])
    ambiguous_rows = BloomFilter(new_keys, [key]).passing(history_filter.passing(batch))
    return history_filter.ruled_out(batch).unionByName(
        ambiguous_rows.join(lookup, join_condition, "left_semi")
    )


def drop_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``children`` whose key occurs in ``parents``.

    Orphans are found using only the key column, to avoid shuffling wide rows. If there are too many orphans to
    broadcast, only rows that pass both the orphan and the parent Bloom filters are shuffled.
    """
    children = children.filter(col(key).isNotNull())
    orphan_keys = children.select(key).distinct().join(parents, key, "left_anti")
    orphan_keys, metrics = checkpoint_with_metrics(
        orphan_keys, size=broadcast_bytes([key])
    )
    if fits_broadcast(metrics["size"]):
        return children.join(broadcast(orphan_keys), key, "left_anti")
    # Bloom filters are worth broadcasting only if they keep non-key columns out of the shuffle.
    if children.columns == [key]:
        return children.join(orphan_keys, key, "left_anti")
    orphan_filter = BloomFilter(orphan_keys, [key])
    parent_filter = BloomFilter(
        parents.select(col(key).try_cast(children.schema[key].dataType).alias(key)),
        [key],
    )
    ambiguous_rows = parent_filter.passing(orphan_filter.passing(children))
    return ambiguous_rows.join(orphan_keys, key, "left_anti").unionByName(
        orphan_filter.ruled_out(children)
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether ``df`` is so small that shuffling it is cheaper than running extra jobs to avoid the shuffle."""
    return len(df.select(lit(0)).take(MAX_LISTED_KEYS + 1)) <= MAX_LISTED_KEYS


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a size from ``broadcast_bytes`` is within the broadcast limit."""
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_bytes(keys: Sequence[str]) -> Column:
    """Return an aggregate that estimates the broadcast size of these columns in bytes."""
    return sum_counts(octet_length(concat_ws("", *keys)) + _BYTES_PER_HASH_ENTRY)


def _to_sql_literal(text: str) -> str:
    """Format a SQL string literal, hex-encoded if it has special characters so no Spark setting affects parsing."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ./+=:-]*", text, re.ASCII)
        else f"string(X'{text.encode().hex()}')"
    )
