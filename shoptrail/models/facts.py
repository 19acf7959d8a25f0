"""Gold-layer fact tables for sessionized events and their items, and the analyst view that joins them."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from shoptrail.functions.keys import session_id
from shoptrail.functions.measures import discount_flag, stock_flag
from shoptrail.functions.times import utc_date, utc_hour
from shoptrail.operators.incremental import drop_orphans
from shoptrail.operators.ordered import with_row_number
from shoptrail.operators.sessions import with_session_number
from shoptrail.operators.sieve import BloomFilter
from shoptrail.runtime import DENSE_CODEC, checkpointed, staged
from shoptrail.schemas import FACT_EVENT_ITEMS, STRING
from shoptrail.settings import SESSION_GAP


def build_event_facts(
    events: DataFrame, processed_at: datetime, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Build one fact row per silver event. Sessions are correct only if ``events`` contains each user's full history."""
    return _to_event_facts(with_session_number(events, gap), session_id(), processed_at)


def build_event_facts_without_session(
    events: DataFrame, processed_at: datetime
) -> DataFrame:
    """Build one fact row per silver event, leaving ``session_id`` null for a later merge to populate."""
    return _to_event_facts(events, lit(None).cast(STRING), processed_at)


def build_item_facts(items: DataFrame, event_facts: DataFrame) -> DataFrame:
    """Build one fact row per silver item. Orphaned items are excluded until their event is in ``event_facts``."""
    return to_item_facts(drop_orphans(items, event_facts, "event_id"))


def compare_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Diff ``stored`` facts, each with a ``row_key``, against ``expected`` facts, whose first column is the fact id.

    Returns one row per stored or missing fact, with ``fact_id``, ``row_key``, the ``action`` that reconciles it, the
    ``changed_columns`` of an update, and the correct ``fact``. Duplicate ids are resolved by keeping the row with the
    lowest ``row_key``. The ``processed_at`` audit timestamp is not compared, and unchanged facts retain their own.
    """
    key = expected.columns[0]
    fact = struct(*expected.columns)
    ranked = _with_duplicate_rank(stored.select(key, "row_key", fact.alias("old")), key)
    joined = ranked.filter("copy = 1").join(
        expected.select(key, fact.alias("new")), key, "full"
    )
    old, new = col("old"), col("new")
    column_diffs = (
        when(~old[name].eqNullSafe(new[name]), name)
        for name in expected.columns
        if name != "processed_at"
    )
    changed_columns = when(
        old.isNotNull() & new.isNotNull(),
        nullif(concat_ws(",", *column_diffs), lit("")),
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(isnull("changed_columns"), "kept")
    )
    return (
        joined.unionByName(ranked.filter("copy > 1"), allowMissingColumns=True)
        .withColumn("changed_columns", changed_columns)
        .withColumn("action", action.otherwise("updated"))
        .withColumn("fact", when(col("action") == "kept", old).otherwise(new))
        .select(
            col(key).alias("fact_id"), "row_key", "action", "changed_columns", "fact"
        )
    )


def compare_item_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Diff item facts like ``compare_facts``, but keep only ``event_id`` in each ``fact`` struct.

    Item facts have no audit timestamp, so the correct rows are exactly those in ``expected``. Row content is shuffled
    as a SHA-256 digest truncated to 128 bits, and only rows whose digests differ are compared column by column.
    """
    id_cols = col("event_item_id").alias("fact_id"), "event_id"
    content_cols = [
        name for name in expected.columns if name not in ("event_item_id", "event_id")
    ]
    digest = unhex(substring(sha2(to_json(struct(*content_cols)), 256), 1, 32)).alias(
        "digest"
    )

    def stage_diff(old: DataFrame, new: DataFrame) -> DataFrame:
        return staged(
            compare_facts(old, new).withColumn("fact", struct("fact.event_id")),
            DENSE_CODEC,
        )

    digest_diff = stage_diff(
        stored.select(*id_cols, digest, "row_key"), expected.select(*id_cols, digest)
    )
    updated_filter = BloomFilter(digest_diff.filter("action = 'updated'"), ["fact_id"])
    full_inputs = stored.select(*id_cols, *content_cols, "row_key"), expected.select(
        *id_cols, *content_cols
    )
    return updated_filter.ruled_out(digest_diff).union(
        stage_diff(*map(updated_filter.passing, full_inputs))
    )


def listed_items(event_facts: DataFrame, item_facts: DataFrame) -> DataFrame:
    """Build the analyst view: item facts that have a list name, joined to their event's timestamp, user and session."""
    return (
        item_facts.filter(col("item_list_name").isNotNull())
        .join(event_facts, "event_id")
        .select(
            *FACT_EVENT_ITEMS.names,
            "event_timestamp",
            "user_id",
            "session_id",
            "event_date",
            "event_hour",
            col("processed_at").alias("processed_at_fact_events"),
        )
    )


def listed_items_from_silver(
    events: DataFrame, items: DataFrame, processed_at: datetime, gap: timedelta
) -> DataFrame:
    """Build ``listed_items`` directly from the silver tables, for when no facts are stored yet."""
    return listed_items(
        build_event_facts(events, processed_at, gap), to_item_facts(items)
    )


def _with_duplicate_rank(stored: DataFrame, key: str) -> DataFrame:
    """Add ``copy``, the row number within each id ordered by ``row_key``. Rows with a unique id hash skip the sort."""
    hashed = stored.withColumn("_hash", xxhash64(key))
    duplicate_filter = BloomFilter(
        checkpointed(hashed.groupBy("_hash").count().filter("count > 1")), ["_hash"]
    )
    ranked = with_row_number(
        duplicate_filter.passing(hashed), [key], ["row_key"], "copy"
    )
    return ranked.unionByName(
        duplicate_filter.ruled_out(hashed).withColumn("copy", lit(1))
    ).drop("_hash")


def _to_event_facts(
    events: DataFrame, session_id_col: Column, processed_at: datetime
) -> DataFrame:
    return events.select(
        "event_id",
        "event_timestamp",
        "user_id",
        "event_name",
        "platform",
        session_id_col.alias("session_id"),
        utc_date("event_timestamp").cast(STRING).alias("event_date"),
        utc_hour("event_timestamp").alias("event_hour"),
        col("message_id").alias("raw_message_id"),
        lit(processed_at).alias("processed_at"),
    )


def to_item_facts(items: DataFrame) -> DataFrame:
    """Build one fact row per silver item, assuming that the parent event facts exist."""
    derived_cols = {
        "event_item_id": col("item_record_id"),
        "position_in_list": col("item_list_index"),
        "has_discount": discount_flag(),
        "in_stock": stock_flag(),
    }
    return items.withColumns(derived_cols).select(FACT_EVENT_ITEMS.names)
