"""Product reports: impressions, funnel performance, trends, and the effect of discounts and stockouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    when,
)

from shoptrail.functions.measures import (
    conversion,
    sum_counts,
    ctr,
    discount_flag,
    is_event,
    safe_divide,
    revenue,
    step_counts,
    stock_flag,
)
from shoptrail.functions.times import within_days
from shoptrail.models.silver import item_rows, last_load_date, item_rows_with_product
from shoptrail.operators.ordered import aggregate_partial_runs, with_row_number
from shoptrail.schemas import ITEM_ROW_ORDER, LIST_VIEW, PRODUCT_VIEW
from shoptrail.sources.dataset import read_silver


def product_exposure(events: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate list views by product: impressions, distinct users, distinct lists and mean list position."""
    return (
        item_rows_with_product(events.filter(is_event(LIST_VIEW)), items)
        .groupBy("item_id")
        .agg(
            count("*").alias("impressions"),
            count_distinct("user_id").alias("users_reached"),
            count_distinct("item_list_name").alias("lists"),
            avg("item_list_index").alias("mean_position"),
        )
    )


def product_funnels(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return item row counts per funnel step, view-to-purchase conversion and revenue for each product."""
    counts = (
        item_rows_with_product(events, items)
        .groupBy("item_id")
        .agg(*step_counts(), revenue())
    )
    return counts.select(
        "item_id",
        "impressions",
        "views",
        "checkouts",
        "purchases",
        conversion(),
        "revenue",
    )


def rank_products(events: DataFrame, items: DataFrame) -> DataFrame:
    """Rank the output of ``product_funnels`` by purchase count."""
    return with_row_number(
        product_funnels(events, items),
        [],
        [desc("purchases"), "item_id"],
        "product_rank",
    )


def fastest_growing_products(
    events: DataFrame, items: DataFrame, as_of: date, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` products by week-over-week increase in views, for the week ending on ``as_of``."""
    views = events.filter(
        is_event(PRODUCT_VIEW) & within_days("event_timestamp", as_of, 14)
    )
    is_recent = within_days("event_timestamp", as_of, 7)
    sort_order = [desc("gain"), "item_id"]
    return (
        item_rows_with_product(views, items)
        .groupBy("item_id")
        .agg(
            count_if(is_recent).alias("recent_views"),
            count_if(~is_recent).alias("earlier_views"),
        )
        .withColumn("gain", col("recent_views") - col("earlier_views"))
        .filter(col("gain") > 0)
        .orderBy(sort_order)
        .limit(limit)
        .withColumn("growth", safe_divide("gain", "earlier_views"))
        .withColumn("trend_rank", row_number().over(Window.orderBy(sort_order)))
    )


def offer_effects(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute click-through and conversion rates by category, discount status and stock status."""
    counts = (
        item_rows(events, items)
        .groupBy("item_category", discount_flag(), stock_flag())
        .agg(*step_counts())
    )
    return counts.select("*", ctr(), conversion())


def sold_out_periods(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return each contiguous period in which a product was shown as sold out, with impression and user counts."""
    stock_rows = item_rows_with_product(events, items).filter(
        col("in_stock").isin(0, 1)
    )
    is_sold_out = col("in_stock") == 0
    # Only sold-out rows need the detail columns. Masking them collapses in-stock rows to one partial aggregate per run.
    masked_rows = stock_rows.withColumns(
        {
            "user_id": when(is_sold_out, col("user_id")),
            "is_impression": is_sold_out & is_event(LIST_VIEW),
        }
    )
    partial_runs = aggregate_partial_runs(
        masked_rows,
        ["item_id"],
        ITEM_ROW_ORDER,
        ["in_stock"],
        detail=["user_id", "is_impression"],
    )
    # Runs alternate between in stock and sold out, so every second run is a stockout period.
    period_number = ceil(col("run") / 2).cast("int").alias("spell")
    return (
        partial_runs.filter(is_sold_out)
        .groupBy("item_id", period_number)
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("last_seen_at"),
            F.max("next_at").alias("restocked_at"),
            sum_counts(when(col("is_impression"), col("rows"))).alias("impressions"),
            count_distinct("user_id").alias("users"),
        )
    )


def product_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions, mean list position and user reach per product."""
    return product_exposure(*read_silver(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel metrics and revenue per product, ranked by purchases."""
    return rank_products(*read_silver(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 products by increase in views for the week ending on the last load date."""
    events, items = read_silver(spark, data_dir)
    return fastest_growing_products(events, items, last_load_date(events))


def discount_stock_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare funnel metrics across discounted, full-price, in-stock and sold-out products."""
    return offer_effects(*read_silver(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which each product was shown as sold out."""
    return sold_out_periods(*read_silver(spark, data_dir))
