"""Revenue reports covering categories, promotions, installment plans and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    when,
)

from shoptrail.functions.measures import (
    is_event,
    line_amount,
    sum_amounts,
    safe_divide,
    revenue,
    step_counts,
)
from shoptrail.models.silver import item_rows, item_rows_with_product
from shoptrail.operators.groups import top_per_group
from shoptrail.operators.ordered import AsOfSide, match_as_of
from shoptrail.schemas import CATEGORY_LEVELS, LIST_VIEW, MONEY_TOTAL, PURCHASE
from shoptrail.sources.dataset import read_silver


def top_revenue_products_by_category(
    events: DataFrame, items: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products by revenue per category, using the category at the time of purchase."""
    sales = (
        item_rows_with_product(events.filter(is_event(PURCHASE)), items)
        .groupBy("item_category", "item_id")
        .agg(count("*").alias("purchases"), F.sum("quantity").alias("units"), revenue())
    )
    top_products = top_per_group(
        sales, ["item_category"], [desc("revenue"), "item_id"], limit, "category_rank"
    )
    return top_products.select(
        "item_category", "category_rank", "item_id", "purchases", "units", "revenue"
    )


def rollup_category_sales(events: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up sales over the category hierarchy. ``depth`` distinguishes subtotals from null categories."""
    return (
        item_rows(events.filter(is_event(PURCHASE)), items)
        .rollup(*CATEGORY_LEVELS)
        .agg(
            (len(CATEGORY_LEVELS) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("purchases"),
            F.sum("quantity").alias("units"),
            count_distinct("user_id").alias("buyers"),
            revenue(),
            sum_amounts("item_refund").alias("refunds"),
        )
        .select(
            "depth",
            *CATEGORY_LEVELS,
            "purchases",
            "units",
            "buyers",
            "revenue",
            "refunds",
        )
    )


def promotion_funnels(events: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate reach, clicks and revenue by promotion, creative and slot."""
    return (
        item_rows(events, items.filter(col("promotion_id").isNotNull()))
        .groupBy("promotion_id", "creative_name", "creative_slot")
        .agg(
            *step_counts(),
            count_distinct("user_id").alias("users"),
            count_if(is_event(PURCHASE) & col("coupon").isNotNull()).alias(
                "coupon_purchases"
            ),
            safe_divide(*step_counts("views", "impressions")).alias("ctr"),
            revenue(),
        )
    )


def installment_plans(events: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate purchases and financing surcharges by number of installments.

    Only installment prices in plain decimal format are parsed. Other formats, such as ``$1,317.58``, are
    counted in ``unreadable`` instead of being inferred.
    """
    installment_price = col("installment_price")
    is_plain_decimal = installment_price.rlike(r"^\d+(?:\.\d+)?\z")
    purchases = item_rows(events.filter(is_event(PURCHASE)), items)
    return (
        purchases.groupBy("number_of_installments")
        .agg(
            count("*").alias("purchases"),
            revenue(),
            sum_amounts(col("total_price") - line_amount()).alias("surcharge"),
            avg(when(is_plain_decimal, installment_price.try_cast("double"))).alias(
                "mean_installment"
            ),
            count_if(~is_plain_decimal).alias("unreadable"),
        )
        .select(
            "number_of_installments",
            "purchases",
            safe_divide("purchases", purchases.agg(count("*")).scalar()).alias(
                "purchase_share"
            ),
            "revenue",
            "surcharge",
            "mean_installment",
            "unreadable",
        )
    )


def compare_paid_to_listed_prices(events: DataFrame, items: DataFrame) -> DataFrame:
    """As-of join each purchased item to its latest listed price across all users. Ties use the lowest price."""
    purchases = AsOfSide(is_event(PURCHASE), ["item_record_id", "price"])
    listings = AsOfSide(
        is_event(LIST_VIEW) & col("price").isNotNull(), ["price", "item_record_id"]
    )
    return match_as_of(
        item_rows(events, items), ["item_id"], "event_timestamp", purchases, listings
    ).select(
        "item_record_id",
        "item_id",
        col("event_timestamp").alias("purchased_at"),
        "price",
        col("match.price").alias("listed_price"),
        col("match.event_timestamp").alias("listed_at"),
        (col("price") - col("match.price")).cast(MONEY_TOTAL).alias("price_difference"),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 10 products by revenue in each category."""
    return top_revenue_products_by_category(*read_silver(spark, data_dir))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, refunds and buyers at every level of the category hierarchy."""
    return rollup_category_sales(*read_silver(spark, data_dir))


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel metrics and revenue by promotion, creative and slot."""
    return promotion_funnels(*read_silver(spark, data_dir))


def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of purchases across installment plans."""
    return installment_plans(*read_silver(spark, data_dir))


def purchase_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase price with the product's latest listed price as of the purchase."""
    return compare_paid_to_listed_prices(*read_silver(spark, data_dir))
