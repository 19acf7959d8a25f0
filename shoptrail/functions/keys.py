"""Deterministic keys derived from the data. Unlike random keys, they are stable across task retries and reloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, conv, lit, md5, substring


def surrogate_key(natural_key: str, *ordinals: Column | str) -> Column:
    """Hash a natural key, optionally disambiguated by ordinals, into a fixed-width surrogate key."""
    return md5(concat_ws(":", natural_key, *ordinals))


def session_id() -> Column:
    """Return the first 16 hex digits of the MD5 of ``<user_id>_<session_number>``."""
    return substring(md5(concat_ws("_", "user_id", "session_number")), 1, 16).alias(
        "session_id"
    )


def fingerprint(text_col: str) -> Column:
    """Aggregate a text column into an order-independent checksum that accounts for nulls and duplicates.

    The checksum is the exact sum of a 120-bit hash per row, computed in two halves. Unlike a sorted list of the
    values, it has a fixed size and supports partial aggregation before the shuffle.
    """
    digest = md5(coalesce(concat(lit("="), text_col), lit("null")))
    hash_sums = (
        F.sum(conv(substring(digest, start, 15), 16, 10).cast("decimal(19,0)"))
        for start in (1, 16)
    )
    return concat_ws(":", *hash_sums)
