"""Traffic totals by event type, day, platform and hour. Distinct counts are exact in every subtotal."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from shoptrail.functions.measures import (
    sum_counts,
    ctr,
    is_event,
    sum_amounts,
    safe_divide,
)
from shoptrail.functions.times import utc_date, utc_hour
from shoptrail.models.silver import with_item_totals
from shoptrail.operators.sessions import with_session_number
from shoptrail.schemas import LIST_VIEW, PRODUCT_VIEW, PURCHASE
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import (
    has_facts,
    read_events,
    read_silver,
    read_table,
    session_gap,
)


def totals_by_event_name(
    facts: DataFrame, session_col: str = "session_id"
) -> DataFrame:
    """Summarize volume, users, non-null sessions and time range per event name, including unknown names."""
    return (
        facts.groupBy("event_name", "user_id", session_col)
        .agg(
            count("*").alias("events"),
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
        .groupBy("event_name")
        .agg(
            F.sum("events").alias("event_count"),
            count_distinct("user_id").alias("unique_users"),
            count(session_col).alias("sessions"),
            F.min("first").alias("first_event"),
            F.max("last").alias("last_event"),
        )
    )


def totals_by_day(
    events: DataFrame, items: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate users, sessions, CTR, orders and revenue by day and platform. A null platform marks the daily total."""
    per_session = (
        with_item_totals(with_session_number(events, gap), items)
        .withColumn("platform", explode(array("platform", lit(None))))
        .groupBy(
            utc_date("event_timestamp").alias("event_date"),
            "platform",
            "user_id",
            "session_number",
        )
        .agg(
            count("*").alias("events"),
            count_if(is_event(PURCHASE)).alias("orders"),
            F.sum(when(is_event(LIST_VIEW), col("item_rows"))).alias("impressions"),
            F.sum(when(is_event(PRODUCT_VIEW), col("item_rows"))).alias("views"),
            F.sum(when(is_event(PURCHASE), col("amount"))).alias("revenue"),
        )
    )
    totals = per_session.groupBy("event_date", "platform").agg(
        F.sum("events").alias("events"),
        F.sum("orders").alias("orders"),
        count_distinct("user_id").alias("users"),
        count("*").alias("sessions"),
        sum_counts("impressions").alias("impressions"),
        sum_counts("views").alias("views"),
        sum_amounts("revenue").alias("revenue"),
    )
    base_cols = totals.drop("revenue").columns
    return totals.select(
        *base_cols,
        ctr(),
        "revenue",
        safe_divide("revenue", "orders").alias("order_value")
    )


def totals_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Count events, orders and users by weekday (Monday is 1) and hour. Nulls mark subtotals and the grand total."""
    weekday = (F.weekday(utc_date("event_timestamp")) + 1).alias("weekday")
    per_user = events.groupBy(
        weekday, utc_hour("event_timestamp").alias("event_hour"), "user_id"
    ).agg(count("*").alias("events"), count_if(is_event(PURCHASE)).alias("orders"))
    agg_exprs = [
        *(sum_counts(name).alias(name) for name in ("events", "orders")),
        count_distinct("user_id").alias("users"),
    ]
    grouped = per_user.groupingSets(
        [["weekday", "event_hour"], ["weekday"], ["event_hour"]],
        "weekday",
        "event_hour",
    )
    # Compute the grand total separately, because a grouping set would produce no row for empty input.
    return grouped.agg(*agg_exprs).unionByName(
        per_user.agg(*agg_exprs), allowMissingColumns=True
    )


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics for each event type."""
    if has_facts(spark, data_dir):
        return totals_by_event_name(read_table(spark, data_dir, "fact_events"))
    sessionized_events = with_session_number(
        read_events(spark, data_dir), session_gap(spark, data_dir)
    )
    return totals_by_event_name(sessionized_events, "session_number")


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily KPI table for the growth dashboard."""
    return totals_by_day(
        *read_silver(spark, data_dir), gap=session_gap(spark, data_dir)
    )


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and orders by weekday and hour."""
    return totals_by_hour_of_week(read_events(spark, data_dir))
