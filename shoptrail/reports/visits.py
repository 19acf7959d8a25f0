"""Session reports: duration, bounce rate and event transitions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from shoptrail.functions.keys import session_id
from shoptrail.functions.measures import is_event, safe_divide, revenue
from shoptrail.functions.times import to_micros, micros_between, utc_date
from shoptrail.models.journeys import has_next_within, add_entry_transitions
from shoptrail.models.silver import item_rows
from shoptrail.operators.groups import values_to_df
from shoptrail.operators.ordered import with_next
from shoptrail.operators.sessions import (
    SESSION_KEY,
    activity_slots,
    first_event,
    last_event,
    merged,
    session_number,
    sessions,
    count_measure,
    with_session_number,
)
from shoptrail.schemas import EVENT_ORDER, MONEY_TOTAL, PRODUCT_VIEW, PURCHASE
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_events, read_silver, session_gap

COMPARED_GAP_MINUTES = (5, 15, 30, 60, 720)


def summarize_sessions(
    events: DataFrame, items: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the duration, depth, entry and exit events, and revenue of each session."""
    user_sessions = sessions(
        events,
        gap,
        first=first_event("platform", "event_name"),
        last=last_event("event_name"),
        events=count_measure(),
        orders=count_measure(is_event(PURCHASE)),
    )
    item_metrics = (
        item_rows(
            with_session_number(events, gap).filter(is_event(PRODUCT_VIEW, PURCHASE)),
            items,
        )
        .groupBy(SESSION_KEY)
        .agg(
            count_distinct(when(is_event(PRODUCT_VIEW), col("item_id"))).alias(
                "products_viewed"
            ),
            revenue(),
        )
    )
    return user_sessions.join(item_metrics, SESSION_KEY, "left").select(
        "user_id",
        session_id(),
        "started_at",
        "ended_at",
        micros_between("started_at", "ended_at").alias("duration_micros"),
        "first.platform",
        col("first.event_name").alias("entry_event"),
        col("last.event_name").alias("exit_event"),
        "events",
        zeroifnull("products_viewed").alias("products_viewed"),
        zeroifnull("revenue").cast(MONEY_TOTAL).alias("revenue"),
        (col("orders") > 0).alias("converted"),
    )


def explain_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each event with the user's previous event time, a session start flag, and its session number and ID."""
    descending_order = [desc(name) for name in EVENT_ORDER]
    lagged_events = with_next(
        with_session_number(events, gap),
        ["user_id"],
        descending_order,
        ["event_timestamp"],
    )
    idle_micros = micros_between("next.event_timestamp", "event_timestamp")
    return lagged_events.select(
        "event_id",
        "user_id",
        "event_timestamp",
        col("next.event_timestamp").alias("previous_event_at"),
        (idle_micros.isNull() | (idle_micros > to_micros(gap))).alias(
            "is_session_start"
        ),
        "session_number",
        session_id(),
    )


def daily_bounce_rate(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the share of single-event sessions by session start date."""
    return (
        sessions(events, gap, events=count_measure())
        .groupBy(utc_date("started_at").alias("session_date"))
        .agg(
            count("*").alias("sessions"), count_if(col("events") == 1).alias("bounces")
        )
        .withColumn("bounce_rate", safe_divide("bounces", "sessions"))
    )


def compare_session_gaps(
    events: DataFrame, gap_minutes: Sequence[int] = COMPARED_GAP_MINUTES
) -> DataFrame:
    """Count sessions, bounces and conversions for each inactivity gap in ``gap_minutes``.

    Activity slots for the shortest gap are also valid for longer gaps, so events are read and shuffled only once.
    """
    measures = {"events": count_measure(), "orders": count_measure(is_event(PURCHASE))}
    slots = activity_slots(events, timedelta(minutes=min(gap_minutes)), **measures)
    session_numbers = (
        struct(lit(minutes), session_number(timedelta(minutes=minutes)))
        for minutes in gap_minutes
    )
    metrics_by_gap = (
        slots.withColumn("numberings", array(*session_numbers))
        .select("*", inline("numberings").alias("gap_minutes", "session_number"))
        .groupBy("gap_minutes", *SESSION_KEY)
        .agg(*merged(measures))
        .groupBy("gap_minutes")
        .agg(
            count("*").alias("sessions"),
            count_if(col("events") == 1).alias("bounces"),
            count_if(col("orders") > 0).alias("purchasing_sessions"),
            (avg(micros_between("started_at", "ended_at")) / 1e6).alias("mean_seconds"),
        )
    )
    gaps = values_to_df(events.sparkSession, "gap_minutes", gap_minutes)
    return gaps.join(metrics_by_gap, "gap_minutes", "left").fillna(
        0, ["sessions", "bounces", "purchasing_sessions"]
    )


def transition_matrix(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the count, probability and mean time of each event transition. Null marks a session entry or exit."""
    has_next_in_session = has_next_within(gap)
    transitions = (
        with_next(events, ["user_id"], EVENT_ORDER, ["event_name", "event_timestamp"])
        .groupBy(
            col("event_name").alias("source"),
            when(has_next_in_session, col("next.event_name")).alias("target"),
        )
        .agg(
            count("*").alias("steps"),
            avg(
                when(
                    has_next_in_session,
                    micros_between("event_timestamp", "next.event_timestamp"),
                )
            ).alias("mean_micros"),
        )
    )
    return add_entry_transitions(transitions).select(
        col("source").alias("from_event"),
        col("target").alias("to_event"),
        col("steps").alias("transitions"),
        safe_divide("steps", F.sum("steps").over(Window.partitionBy("source"))).alias(
            "probability"
        ),
        (col("mean_micros") / 1e6).alias("mean_seconds"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table for dashboards."""
    return summarize_sessions(
        *read_silver(spark, data_dir), gap=session_gap(spark, data_dir)
    )


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event's session assignment and the timestamps that determine it."""
    return explain_sessions(
        read_events(spark, data_dir), gap=session_gap(spark, data_dir)
    )


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily share of single-event sessions."""
    return daily_bounce_rate(
        read_events(spark, data_dir), gap=session_gap(spark, data_dir)
    )


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensitivity of session metrics to the inactivity gap."""
    return compare_session_gaps(read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between event types, including session entries and exits."""
    return transition_matrix(
        read_events(spark, data_dir), gap=session_gap(spark, data_dir)
    )
