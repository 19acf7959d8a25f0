"""Engagement, click-through rate (CTR) and revenue attribution for product lists.

List names are matched exactly, so ``''``, ``'(not set)'`` and case or whitespace variants count as separate lists.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    sqrt,
    when,
)

from shoptrail.functions.measures import (
    ctr,
    is_event,
    line_amount,
    sum_amounts,
    safe_divide,
    step_counts,
)
from shoptrail.functions.times import to_micros, micros_between, utc_date
from shoptrail.models.journeys import label_impressions
from shoptrail.models.silver import item_rows, item_rows_with_list
from shoptrail.operators.ordered import AsOfSide, match_as_of, with_row_number
from shoptrail.operators.skew import salted_join
from shoptrail.operators.trailing import count_rolling_users
from shoptrail.runtime import staged
from shoptrail.schemas import LIST_VIEW, PRODUCT_VIEW, PURCHASE
from shoptrail.settings import LOOKBACK_DAYS
from shoptrail.sources.dataset import read_silver

ATTRIBUTION_WINDOW = timedelta(days=7)

# Half-width of the 95% confidence interval for a Poisson count on the square-root scale.
_SQRT_CI_MARGIN = 0.98


def rank_lists(events: DataFrame, items: DataFrame) -> DataFrame:
    """Rank lists by item row count across all event types."""
    counts = (
        item_rows_with_list(events, items)
        .groupBy("item_list_name")
        .agg(F.count("*").alias("interactions"))
    )
    ranked = with_row_number(
        counts, [], [desc("interactions"), "item_list_name"], "list_rank"
    )
    return ranked.withColumn("list_rank", col("list_rank").cast("int"))


def click_through(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute impressions, product views and CTR per list."""
    counts = (
        item_rows_with_list(events, items)
        .groupBy("item_list_name")
        .agg(*step_counts("impressions", "views"))
    )
    return counts.select("*", ctr())


def click_through_by_position(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute CTR per list and position, with the cumulative share of the list's views up to that position."""
    list_window = Window.partitionBy("item_list_name")
    cumulative_views = F.sum("views").over(list_window.orderBy("position_in_list"))
    return (
        item_rows_with_list(events, items)
        .filter(is_event(LIST_VIEW, PRODUCT_VIEW))
        .groupBy("item_list_name", col("item_list_index").alias("position_in_list"))
        .agg(*step_counts("impressions", "views"))
        .select(
            "*",
            ctr(),
            safe_divide(cumulative_views, F.sum("views").over(list_window)).alias(
                "cumulative_view_share"
            ),
        )
    )


def position_adjusted_clicks(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each list's ``lift`` (clicks over expected clicks) with a 95% confidence interval.

    Raw CTR favours short lists because top positions get the most clicks in any list. To correct for this
    position bias, each impression's expected click rate is the CTR of its position across all lists.
    """
    position_counts = staged(
        label_impressions(events, items)
        .filter(col("item_list_name").isNotNull())
        .groupBy("item_list_name", "item_list_index")
        .agg(F.count("*").alias("impressions"), count_if("clicked").alias("clicks"))
    )
    position_rates = position_counts.groupBy("item_list_index").agg(
        safe_divide(F.sum("clicks"), F.sum("impressions")).alias("rate")
    )
    lift_numerators = {
        "lift": col("clicks"),
        "lift_low": greatest(sqrt("clicks") - _SQRT_CI_MARGIN, lit(0)) ** 2,
        "lift_high": (sqrt(col("clicks") + 1) + _SQRT_CI_MARGIN) ** 2,
    }
    return (
        salted_join(
            position_counts,
            position_rates,
            ["item_list_index"],
            spread_by="item_list_name",
        )
        .groupBy("item_list_name")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum(col("impressions") * col("rate")).alias("expected_clicks"),
        )
        .withColumns(
            {
                name: safe_divide(count, "expected_clicks")
                for name, count in lift_numerators.items()
            }
        )
    )


def trailing_click_through(
    events: DataFrame, items: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute rolling CTR and distinct users over ``lookback_days`` for each day on which a list appears."""
    daily_counts = (
        item_rows_with_list(events, items)
        .groupBy(
            "item_list_name", utc_date("event_timestamp").alias("as_of"), "user_id"
        )
        .agg(*step_counts("impressions", "views"))
    )
    rolling_counts = count_rolling_users(
        daily_counts,
        ["item_list_name"],
        "as_of",
        {"users": lookback_days},
        ["impressions", "views"],
    )
    return rolling_counts.select(
        "as_of", "item_list_name", "impressions", "views", ctr(), "users"
    )


def last_view_attribution(
    events: DataFrame, items: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each purchased product to the list from which the buyer last viewed it within ``window``.

    Purchases with no matching view are grouped under a null list, so each purchase is counted exactly once.
    """
    purchases = AsOfSide(is_event(PURCHASE), ["item_record_id", "price", "quantity"])
    views = AsOfSide(
        is_event(PRODUCT_VIEW) & col("item_list_name").isNotNull(),
        ["item_list_name", "item_record_id"],
    )
    is_in_window = micros_between(
        "match.event_timestamp", "event_timestamp"
    ) <= to_micros(window)
    return (
        match_as_of(
            item_rows(events, items),
            ["user_id", "item_id"],
            "event_timestamp",
            purchases,
            views,
        )
        .groupBy(
            when(is_in_window, col("match.item_list_name")).alias("item_list_name")
        )
        .agg(
            F.count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_amounts(line_amount()).alias("revenue"),
        )
    )


def list_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lists engage users most."""
    return rank_lists(*read_silver(spark, data_dir))


def list_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CTR of each list."""
    return click_through(*read_silver(spark, data_dir))


def position_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CTR by product position within each list."""
    return click_through_by_position(*read_silver(spark, data_dir))


def list_click_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each list's position-adjusted click lift and its confidence interval."""
    return position_adjusted_clicks(*read_silver(spark, data_dir))


def lookback_list_metrics(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Report each list's rolling CTR for every day of its history."""
    return trailing_click_through(*read_silver(spark, data_dir), lookback_days)


def list_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the purchases, buyers and revenue attributed to each list."""
    return last_view_attribution(*read_silver(spark, data_dir))
