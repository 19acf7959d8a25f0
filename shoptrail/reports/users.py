"""User reports: cohort retention, activity, order history and RFM scores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    unix_micros,
)

from shoptrail.functions.measures import is_event, sum_amounts, safe_divide
from shoptrail.functions.times import week_start_date, utc_date
from shoptrail.models.silver import with_item_totals
from shoptrail.operators.groups import exact_percentiles
from shoptrail.operators.ordered import with_row_number
from shoptrail.operators.sessions import Measure, sessions
from shoptrail.operators.trailing import count_rolling_users
from shoptrail.runtime import staged
from shoptrail.schemas import EVENT_ORDER, MONEY_TOTAL, PURCHASE
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_events, read_silver, read_table, session_gap

_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def sessions_since_last_seen(
    events: DataFrame, dim_users: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """For each current user row, count all sessions and those with an event received after ``last_seen_at``."""
    user_sessions = sessions(
        events, gap, received_at=Measure(F.max, col("received_at"))
    )
    return (
        dim_users.filter("is_current")
        .join(user_sessions, "user_id", "left")
        .groupBy("user_sk", "user_id")
        .agg(
            count("session_number").alias("all_sessions"),
            count_if(col("received_at") > col("last_seen_at")).alias("sessions_since"),
        )
    )


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """Count weekly active users and buyers by cohort (the week of a user's first event). Weeks start on Monday."""
    user_weeks = events.groupBy(
        "user_id", week_start_date(utc_date("event_timestamp")).alias("week")
    ).agg(bool_or(is_event(PURCHASE)).alias("bought"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
        # Every member is active in the cohort's first week, so the maximum equals the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", safe_divide("active_users", "cohort_users"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_users",
            "active_users",
            "buyers",
            "retention",
        )
    )


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for each day with events."""
    user_days = events.select(
        utc_date("event_timestamp").alias("event_date"), "user_id"
    ).distinct()
    counts = count_rolling_users(
        user_days, [], "event_date", {"users_1d": 1, "users_7d": 7, "users_28d": 28}
    )
    return counts.withColumn("stickiness", safe_divide("users_1d", "users_28d"))


def compute_rfm_scores(events: DataFrame, items: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value. Equal values share a score.

    A score is one plus the number of quintile boundaries below the value. This needs only twelve exact
    percentiles and avoids a global ranking of buyers.
    """
    orders = with_item_totals(events.filter(is_event(PURCHASE)), items)
    buyers = staged(
        orders.groupBy("user_id").agg(
            F.max("event_timestamp").alias("last_purchase_at"),
            count("*").alias("orders"),
            sum_amounts("amount").alias("revenue"),
        )
    )
    metrics = {
        "recency_score": unix_micros("last_purchase_at"),
        "frequency_score": col("orders"),
        "money_score": col("revenue"),
    }
    values = buyers.select(
        *(value.cast(MONEY_TOTAL).alias(name) for name, value in metrics.items())
    )
    percentiles = exact_percentiles(
        values.unpivot([], list(metrics), "score", "value"),
        "score",
        "value",
        _QUINTILES,
    )
    boundaries = {name: cutoffs for name, *cutoffs in percentiles.collect()}

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > boundary).cast("int")
                for boundary in boundaries.get(name, ())
            ),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def order_sequence(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return each purchase event with its order value and 1-based order number per buyer."""
    orders = with_item_totals(events.filter(is_event(PURCHASE)), items).select(
        "user_id", *EVENT_ORDER, "platform", "item_rows", "amount"
    )
    return with_row_number(orders, ["user_id"], EVENT_ORDER, "order_number").select(
        "event_id",
        "user_id",
        "order_number",
        col("event_timestamp").alias("ordered_at"),
        "platform",
        "item_rows",
        col("amount").alias("order_value"),
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order table, which distinguishes first purchases from repeat purchases."""
    return order_sequence(*read_silver(spark, data_dir))


def user_sessions_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staleness of the stored user dimension, in sessions per user."""
    events = read_events(spark, data_dir)
    users = read_table(spark, data_dir, "dim_users")
    return sessions_since_last_seen(events, users, session_gap(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention by the week in which users were first seen."""
    return weekly_cohorts(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active users, new users and stickiness per day."""
    return active_users(read_events(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and monetary (RFM) scores for each buyer."""
    return compute_rfm_scores(*read_silver(spark, data_dir))
