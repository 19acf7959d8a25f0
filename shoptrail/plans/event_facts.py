"""Incremental merges into the event fact table, including late and out-of-order events.

A session id contains the session's ordinal, so a late event that starts a session, or merges two, renumbers
all of that user's later sessions. The users affected by a load are therefore re-sessionized from their earliest new
event onward, and only date partitions in which a stored id changes are rewritten. In-order events continue from their
user's session state (``tails``: the last event time and the session count), without reading any stored facts.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    greatest,
    isnull,
    last,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from shoptrail.functions.keys import session_id
from shoptrail.functions.measures import sum_counts
from shoptrail.functions.times import to_micros, micros_between, utc_date
from shoptrail.models.dimensions import (
    platform_measures,
    user_sessions,
    mask_non_boundary_ids,
)
from shoptrail.models.facts import build_event_facts, build_event_facts_without_session
from shoptrail.operators.incremental import (
    broadcast_bytes,
    fits_broadcast,
    find_new_wide_rows,
    filter_by_batch_keys,
)
from shoptrail.operators.sessions import (
    SESSION_KEY,
    SLOT_KEY,
    Measure,
    join_slots,
    merged,
    session_slots,
    count_measure,
    with_slot,
)
from shoptrail.operators.sieve import BloomFilter
from shoptrail.runtime import checkpointed, checkpoint_with_metrics
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import (
    CUTOFF,
    read_events,
    split_by_arrival,
    create_working_store,
)
from shoptrail.sources.store import Load
from shoptrail.sources.tables import Table

_EXPECTED_ID_COLUMNS = [*SLOT_KEY, "right_id"]


class MergeResult(NamedTuple):
    """The number of facts inserted (``added``), and each affected user's sessions from the first change (``visits``)."""

    added: int
    visits: DataFrame


def merge_event_facts(
    table: Table,
    events: DataFrame,
    load: Load,
    gap: timedelta = SESSION_GAP,
    tails: DataFrame | None = None,
    before_write: Callable[[Collection[str]], None] = lambda dates: None,
) -> MergeResult:
    """Insert a fact per event into its date partition, and correct session ids to match a single full load.

    Args:
        tails: The ``last_seen_at`` and ``total_sessions`` of the users with stored facts. Pass this only if none of
            ``events`` has a fact yet. If omitted, full user histories are read; the merge is then idempotent, and
            a retry completes a partially written load.
        before_write: Called with the dates of an existing table that are about to change.
    """
    table.recover()
    if table.is_new():
        return MergeResult(
            table.append(build_event_facts(events, load.time, gap)),
            user_sessions(events, gap),
        )

    incoming = build_event_facts_without_session(events, load.time)
    if tails is None:
        user_history = filter_by_batch_keys(
            events, table.read(), ["user_id"], spread_by="event_id"
        )
        slots, metrics = _resolve_session_ids(
            _build_fact_slots(
                mask_non_boundary_ids(
                    user_history.unionByName(incoming), "raw_message_id"
                ),
                gap,
            )
        )
        candidate_duplicates = BloomFilter(events, ["event_id"]).passing(
            table.read_partitions(event_date=metrics["gaining"].split())
        )
        incoming, insert_metrics = checkpoint_with_metrics(
            find_new_wide_rows(candidate_duplicates, incoming, "event_id"),
            added=count("*"),
        )
        metrics |= insert_metrics
    else:
        slots, metrics = _resolve_session_ids_from_tails(incoming, table, tails, gap)
    stale_dates = metrics["stale"].split()
    incoming_dates = metrics["gaining"].split()
    expected_ids = slots.select(_EXPECTED_ID_COLUMNS)

    def assign_session_ids(facts: DataFrame) -> DataFrame:
        if fits_broadcast(metrics["bytes"]):
            joined = with_slot(facts, gap).join(
                broadcast(expected_ids), SLOT_KEY, "left"
            )
        else:
            joined = join_slots(facts, expected_ids, gap, "left")
        return joined.withColumn("session_id", coalesce("right_id", "session_id"))

    before_write({*stale_dates, *incoming_dates})
    on_stale_date = col("event_date").isin(stale_dates)
    if stale_dates:
        existing_facts = table.read_partitions(event_date=stale_dates)
        new_facts = incoming.filter(on_stale_date)
        if fits_broadcast(metrics["bytes"]):
            table.revise_partitions(
                assign_session_ids(existing_facts.unionByName(new_facts))
            )
        else:
            # Facts whose session id is unchanged are already partitioned by date, so only shuffle the rest.
            flagged = BloomFilter(slots.filter(_is_stale()), SLOT_KEY).marked(
                with_slot(existing_facts, gap), "may_change"
            )
            may_change = col("may_change") | isnull("session_id")
            to_update, unchanged = (
                flagged.filter(condition).select(existing_facts.columns)
                for condition in (may_change, ~may_change)
            )
            updated = (
                assign_session_ids(to_update.unionByName(new_facts))
                .select(existing_facts.columns)
                .hint("rebalance", "event_date")
            )
            replace(table, rebalance=False).revise_partitions(unchanged.union(updated))
    if metrics["added"] and set(incoming_dates) - set(stale_dates):
        table.append(assign_session_ids(incoming.filter(~on_stale_date)))
    sessions = (
        slots.repartition("user_id")
        .groupBy(SESSION_KEY)
        .agg(*merged(platform_measures()))
    )
    return MergeResult(metrics["added"], sessions)


def _resolve_session_ids(
    slots: DataFrame, **extra_metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint slots with their expected session id (``right_id``), and collect merge metrics.

    The metrics include the dates with outdated ids (``stale``) and those with incoming events (``gaining``).
    """
    return checkpoint_with_metrics(
        slots.withColumn("right_id", session_id()),
        stale=_collect_dates_where(_is_stale()),
        gaining=_collect_dates_where(col("incoming") > 0),
        added=sum_counts("incoming"),
        bytes=broadcast_bytes(_EXPECTED_ID_COLUMNS),
        **extra_metrics,
    )


def _resolve_session_ids_from_tails(
    incoming: DataFrame, table: Table, tails: DataFrame, gap: timedelta
) -> tuple[DataFrame, dict[str, Any]]:
    """Resolve session ids from ``tails``, initially assuming that events arrive in order.

    If any are late, resolve again with those users' stored facts, starting one gap before the earliest late event.
    """
    is_late = col("started_at") <= col("last_seen_at")
    lookback_start = timestamp_micros(
        unix_micros(F.min(when(is_late, col("started_at")))) - to_micros(gap)
    )
    slots, metrics = _resolve_session_ids(
        _offset_session_numbers(_build_fact_slots(incoming, gap), tails, gap),
        since=utc_date(lookback_start).cast("string"),
    )
    if not metrics["since"]:
        return slots, metrics
    recent_facts = table.read_partitions(
        event_date=[day for day in table.partitions() if day >= metrics["since"]]
    )
    user_history = filter_by_batch_keys(
        slots.filter(is_late), recent_facts, ["user_id"], spread_by="event_id"
    )
    return _resolve_session_ids(
        _offset_session_numbers(
            _build_fact_slots(user_history.unionByName(incoming), gap), tails, gap
        )
    )


def _build_fact_slots(facts: DataFrame, gap: timedelta) -> DataFrame:
    """Build session slots with their ``incoming`` event count and their ``lowest`` and ``highest`` stored session id."""
    stored_id = col("session_id")
    id_range = {
        "lowest": Measure(F.min, stored_id),
        "highest": Measure(F.max, stored_id),
    }
    events = facts.withColumnRenamed("raw_message_id", "message_id")
    return session_slots(
        events,
        gap,
        incoming=count_measure(stored_id.isNull()),
        **id_range,
        **platform_measures(),
    )


def _offset_session_numbers(
    slots: DataFrame, tails: DataFrame, gap: timedelta
) -> DataFrame:
    """Offset session numbers by the number of stored sessions that the slots neither include nor continue."""
    ordered_window = Window.partitionBy("user_id").orderBy("slot")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_id = last("lowest", ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = slots.withColumn(
        "opens", col("lowest").isNotNull() & ~col("lowest").eqNullSafe(previous_id)
    )
    with_counts = flagged.withColumns(
        {
            "included": count_if("opens").over(unbounded_window),
            "begin": F.min("started_at").over(unbounded_window),
        }
    )
    continues_last_session = (
        micros_between("last_seen_at", "begin") <= to_micros(gap)
    ).cast("int")
    offset = zeroifnull(
        col("total_sessions") - greatest("included", continues_last_session)
    )
    joined = with_counts.join(
        tails.select("user_id", "last_seen_at", "total_sessions"), "user_id", "left"
    )
    return joined.withColumn("session_number", col("session_number") + offset)


def _is_stale() -> Column:
    """Return whether a slot has a stored session id that differs from the expected one (``right_id``)."""
    return (col("lowest") != col("right_id")) | (col("highest") != col("lowest"))


def _collect_dates_where(condition: Column) -> Column:
    """Aggregate the distinct dates spanned by slots matching ``condition`` into a space-separated string."""
    dates = sequence(utc_date("started_at"), utc_date("ended_at")).cast("array<string>")
    return array_join(array_distinct(flatten(collect_set(when(condition, dates)))), " ")


def fact_events_build(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Write event facts for all silver events, partitioned by date, and return the stored table."""
    table = create_working_store(spark, data_dir).fact_events
    merge_event_facts(table, read_events(spark, data_dir), Load(), gap)
    return table.read()


def late_events_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load the events received before ``cutoff``, then the rest; return each fact's session id after each load."""
    table = create_working_store(spark, data_dir).fact_events
    initial_batch, incremental_batch = split_by_arrival(
        read_events(spark, data_dir), cutoff
    )
    sessions_by_user = merge_event_facts(table, initial_batch, Load()).visits.groupBy(
        "user_id"
    )
    tails = sessions_by_user.agg(
        F.max("ended_at").alias("last_seen_at"),
        F.max("session_number").alias("total_sessions"),
    )
    previous_ids = checkpointed(
        table.read().select("event_id", col("session_id").alias("previous_session_id"))
    )
    merge_event_facts(table, incremental_batch, Load(), tails=checkpointed(tails))
    return (
        table.read()
        .select("event_id", "user_id", "event_date", "session_id")
        .join(previous_ids, "event_id", "left")
    )
