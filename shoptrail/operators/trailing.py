"""Exact distinct counts over rolling windows of calendar days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    isnull,
    lag,
    least,
    lit,
    sequence,
    when,
)

from shoptrail.functions.measures import sum_counts


def count_rolling_users(
    daily_activity: DataFrame,
    keys: Sequence[str],
    date_col: str,
    periods: Mapping[str, int],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """For each key and date with activity, count the distinct users in the rolling periods ending on that date.

    ``daily_activity`` has one row per key, date and ``user_id``; ``periods`` maps each output column to its length
    in days. ``new_users`` counts first-time users, and the columns in ``sum_cols`` are summed over the longest
    period.

    Each user is counted at their first visit in the period, i.e. the one with no previous visit inside it.
    Visits are pre-aggregated by date and days since the previous visit before being exploded across the periods,
    so the per-user work doesn't grow with the period length. The only window holds one row per date for a user.
    """
    if min(periods.values()) < 1:
        raise ValueError(f"a period must last at least one day: {dict(periods)}")
    max_days = max(periods.values())
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    days_since_previous = datediff(
        date_col,
        lag(date_col).over(Window.partitionBy(*keys, "user_id").orderBy(date_col)),
    )
    visits = (
        daily_activity.withColumn("away", days_since_previous)
        .groupBy(
            *keys,
            date_col,
            least("away", lit(max_days)).alias("days_away"),
            isnull("away").alias("is_new"),
        )
        .agg(count("*").alias("visitors"), *sum_exprs)
        .withColumn("age", explode(sequence(lit(0), lit(max_days - 1))))
    )
    age, visitors = col("age"), col("visitors")
    count_exprs = (
        sum_counts(
            when((age < days) & (age + col("days_away") >= days), visitors)
        ).alias(name)
        for name, days in periods.items()
    )
    return (
        visits.groupBy(*keys, date_add(date_col, age).alias(date_col))
        .agg(
            *count_exprs,
            *sum_exprs,
            sum_counts(when((age == 0) & col("is_new"), visitors)).alias("new_users"),
            bool_or(age == 0).alias("has_activity"),
        )
        .filter("has_activity")
        .drop("has_activity")
    )
