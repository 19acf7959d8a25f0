"""Sessionization: split each user's events wherever inactivity exceeds the session gap.

A window over each user's events would put all signed-out traffic, which shares one user id, into a single
task. Time is therefore bucketed into *slots* as long as the gap. A slot's events always share a session, so they
are pre-aggregated per user and slot, and the window runs over only those rows: at most 48 per user and day at the
default gap, regardless of event volume.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, struct, when

from shoptrail.functions.times import to_micros, micros_between, period_number
from shoptrail.operators.skew import salted_join
from shoptrail.schemas import EVENT_ORDER
from shoptrail.settings import SESSION_GAP

SLOT_KEY = ["user_id", "slot"]
SESSION_KEY = ["user_id", "session_number"]


class Measure(NamedTuple):
    """An aggregate whose function can also merge partial results, such as ``sum``, ``min`` or ``max``."""

    function: Callable[[Column], Column]
    value: Column


def count_measure(condition: Column | None = None) -> Measure:
    """Return a measure that counts events, optionally only those matching ``condition``."""
    return Measure(F.sum, lit(1) if condition is None else condition.cast("int"))


def first_event(*columns: str) -> Measure:
    """Return a measure that selects the earliest event's sort keys and ``columns`` as a struct."""
    return Measure(F.min, struct(*EVENT_ORDER, *columns))


def last_event(*columns: str) -> Measure:
    """Return a measure that selects the latest event's sort keys and ``columns`` as a struct."""
    return Measure(F.max, struct(*EVENT_ORDER, *columns))


def merged(measures: Mapping[str, Measure]) -> list[Column]:
    """Return the aggregates that merge partial results for ``started_at``, ``ended_at`` and ``measures``."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(
            measure.function(col(name)).alias(name)
            for name, measure in measures.items()
        ),
    ]


def with_slot(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add each event's time bucket as ``slot``."""
    return events.withColumn("slot", period_number("event_timestamp", gap))


def activity_slots(
    events: DataFrame, gap: timedelta = SESSION_GAP, /, **measures: Measure
) -> DataFrame:
    """Aggregate events per user and slot into ``started_at``, ``ended_at`` and the given measures."""
    return (
        with_slot(events, gap)
        .groupBy(SLOT_KEY)
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            *(
                measure.function(measure.value).alias(name)
                for name, measure in measures.items()
            ),
        )
    )


def session_number(gap: timedelta = SESSION_GAP) -> Column:
    """Return a slot's session number, starting at 1 per user. Slots must be no longer than ``gap``."""
    window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = micros_between(
        lag("ended_at").over(window), "started_at"
    ) <= to_micros(gap)
    return F.sum(when(is_same_session, 0).otherwise(1)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def session_slots(
    events: DataFrame, gap: timedelta = SESSION_GAP, /, **measures: Measure
) -> DataFrame:
    """Return ``activity_slots`` with each slot's ``session_number``."""
    return activity_slots(events, gap, **measures).withColumn(
        "session_number", session_number(gap)
    )


def sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP, /, **measures: Measure
) -> DataFrame:
    """Return one row per session: ``user_id``, ``session_number``, ``started_at``, ``ended_at`` and the measures."""
    return (
        session_slots(events, gap, **measures)
        .groupBy(SESSION_KEY)
        .agg(*merged(measures))
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or lie within ``gap`` of each other, summing ``sum_cols``.

    Intervals run from ``started_at`` to ``ended_at``. Given partial sessions, such as the ``activity_slots`` of
    separate batches, this returns the complete sessions.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", micros_between(previous_max_end, "started_at") > to_micros(gap)
        )
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(*merged({}), *(F.sum(name).alias(name) for name in sum_cols))
        .drop("run")
    )


def join_slots(
    events: DataFrame,
    slots: DataFrame,
    gap: timedelta = SESSION_GAP,
    how: str = "inner",
) -> DataFrame:
    """Join each event to its slot. High-volume slots, such as a bot's, are salted across many tasks."""
    return salted_join(
        with_slot(events, gap), slots, SLOT_KEY, how, spread_by="event_id"
    )


def with_session_number(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add each event's ``session_number``."""
    session_numbers = session_slots(events, gap).select(*SLOT_KEY, "session_number")
    return join_slots(events, session_numbers, gap).drop("slot")
