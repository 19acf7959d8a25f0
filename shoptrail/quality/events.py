"""Data quality audits for loaded events: arrival lag, delivery outages and duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    session_window,
    sqrt,
    struct,
    unix_micros,
    when,
)

from shoptrail.functions.keys import fingerprint
from shoptrail.functions.times import to_micros, micros_between, period_start, utc_date
from shoptrail.operators.groups import exact_percentiles
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.runtime import staged, stage_with_metrics
from shoptrail.sources.dataset import read_events, read_silver

LATE_ARRIVAL_THRESHOLD = timedelta(minutes=30)

# In epoch microseconds this is early 1973, so anything smaller was most likely sent in milliseconds.
_SMALLEST_PLAUSIBLE_MICROS = 10**14

OUTAGE_PERIOD = timedelta(days=1)
# To flag an outage, the late event count must exceed the expected count by both this factor and this z-score.
_OUTAGE_FACTOR = 2
_OUTAGE_DEVIATIONS = 3


def summarize_arrival_lag(events: DataFrame) -> DataFrame:
    """Count wrong-unit, future-dated and late events per received date, and compute exact lag percentiles."""
    has_wrong_unit = col("event_timestamp_micros") < _SMALLEST_PLAUSIBLE_MICROS
    lags = events.select(
        utc_date("received_at").alias("received_date"),
        has_wrong_unit.alias("wrong_unit"),
        when(~has_wrong_unit, micros_between("event_timestamp", "received_at")).alias(
            "lag"
        ),
    )
    lag = col("lag")
    counts = lags.groupBy("received_date").agg(
        count("*").alias("events"),
        count_if("wrong_unit").alias("wrong_unit"),
        count_if(lag < 0).alias("ahead"),
        count_if(lag > to_micros(LATE_ARRIVAL_THRESHOLD)).alias("late"),
        count_if(lag > to_micros(timedelta(days=1))).alias("over_a_day"),
    )
    percentiles = exact_percentiles(
        lags, "received_date", "lag", {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    )
    return counts.join(percentiles, "received_date", "left")


def detect_outages(events: DataFrame, period: timedelta = OUTAGE_PERIOD) -> DataFrame:
    """Find event-time intervals with significantly more late events than the overall late rate predicts.

    Adjacent periods are merged into one outage. Reports covering it were incomplete until ``caught_up_at``, when
    its last late event arrived. Periods starting before the first load are excluded: their events can only be late.
    """
    is_late = micros_between("event_timestamp", "received_at") > to_micros(
        LATE_ARRIVAL_THRESHOLD
    )
    period_stats = (
        events.filter(col("event_timestamp_micros") >= _SMALLEST_PLAUSIBLE_MICROS)
        .groupBy(period_start("event_timestamp", period).alias("period_start"))
        .agg(
            count("*").alias("events"),
            count_if(is_late).alias("late"),
            F.max(when(is_late, col("received_at"))).alias("caught_up_at"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    period_stats, metrics = stage_with_metrics(
        period_stats,
        late_share=F.sum("late") / F.sum("events"),
        first_load=unix_micros(F.min("first_received_at")),
    )
    period_stats = period_stats.filter(
        unix_micros("period_start") >= lit(metrics["first_load"])
    )
    expected_late = col("events") * (metrics["late_share"] or 0.0)
    # Variance-stabilizing transform: the square root of a Poisson count has a standard deviation of about 0.5.
    z_score = 2 * (sqrt("late") - sqrt(expected_late))
    return (
        period_stats.filter(
            (col("late") >= _OUTAGE_FACTOR * expected_late)
            & (z_score >= _OUTAGE_DEVIATIONS)
        )
        .groupBy(session_window("period_start", f"{to_micros(period)} microseconds"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("late").alias("late"),
            F.sum(expected_late).alias("expected_late"),
            F.max("caught_up_at").alias("caught_up_at"),
        )
        .select(
            col("session_window.start").alias("started_at"),
            col("session_window.end").alias("ended_at"),
            "*",
        )
        .drop("session_window")
    )


def find_duplicate_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return events with the same user, timestamp, name, platform and products as an earlier event.

    A duplicate is labeled ``redelivered`` if it has the original's message ID, and ``resent`` otherwise.
    """
    dedup_keys = ["user_id", "event_timestamp", "event_name", "platform"]
    # Few events share these keys, so compare items only for those candidates.
    duplicate_counts = staged(
        events.groupBy(dedup_keys).count().filter(col("count") > 1)
    )
    hot_keys = find_hot_keys(duplicate_counts, dedup_keys, weight="count")
    candidates = staged(
        salted_join(
            events,
            duplicate_counts,
            dedup_keys,
            "left_semi",
            spread_by="event_id",
            hot=hot_keys,
        )
    )
    candidate_items = items.join(candidates, "event_id", "left_semi")
    fingerprints = candidate_items.groupBy("event_id").agg(
        fingerprint("item_id").alias("products")
    )
    fingerprinted_events = staged(
        candidates.join(fingerprints, "event_id", "left").fillna({"products": ""})
    )
    groups = fingerprinted_events.groupBy(*dedup_keys, "products").agg(
        count("*").alias("group_size"),
        F.min(struct("received_at", "message_id", "event_id")).alias("original"),
    )
    cause = when(
        col("message_id") == col("original.message_id"), "redelivered"
    ).otherwise("resent")
    return (
        salted_join(
            fingerprinted_events,
            groups,
            [*dedup_keys, "products"],
            spread_by="event_id",
        )
        .withColumns({"original_event_id": col("original.event_id"), "cause": cause})
        .filter(col("event_id") != col("original_event_id"))
        .select("event_id", "message_id", "original_event_id", "group_size", "cause")
    )


def arrival_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival lag per received date."""
    return summarize_arrival_lag(read_events(spark, data_dir))


def delivery_outages(
    spark: SparkSession, data_dir: str, period: timedelta = OUTAGE_PERIOD
) -> DataFrame:
    """Report each delivery outage and when its last delayed event arrived."""
    return detect_outages(read_events(spark, data_dir), period)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events in the silver layer."""
    return find_duplicate_events(*read_silver(spark, data_dir))
