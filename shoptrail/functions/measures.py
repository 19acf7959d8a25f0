"""Business metric definitions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from shoptrail.schemas import CHECKOUT, LIST_VIEW, MONEY_TOTAL, PRODUCT_VIEW, PURCHASE

STEP_EVENTS = {
    "impressions": LIST_VIEW,
    "views": PRODUCT_VIEW,
    "checkouts": CHECKOUT,
    "purchases": PURCHASE,
}


def is_event(*names: str) -> Column:
    """Check whether ``event_name`` exactly matches one of ``names``."""
    return col("event_name").isin(*names)


def step_counts(*steps: str) -> list[Column]:
    """Return a row count aggregate for each given funnel step, defaulting to all four."""
    return [
        count_if(is_event(STEP_EVENTS[step])).alias(step)
        for step in steps or STEP_EVENTS
    ]


def sum_counts(counts: Column | str) -> Column:
    """Sum the counts in a group, returning 0 if there are none."""
    return coalesce(F.sum(counts), lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def line_amount() -> Column:
    """Return price times quantity for an item row. Zero and negative values are included as is."""
    return col("price") * col("quantity")


def revenue() -> Column:
    """Sum the line amounts of the purchase rows."""
    return sum_amounts(when(is_event(PURCHASE), line_amount())).alias("revenue")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    numerator_col = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator_col.cast("double"), denominator)


def ctr() -> Column:
    """Return the click-through rate. It may exceed 1, since a view doesn't require a prior impression."""
    return safe_divide("views", "impressions").alias("ctr")


def conversion() -> Column:
    """Return the conversion rate as purchases per product view."""
    return safe_divide("purchases", "views").alias("conversion")


def discount_flag() -> Column:
    """Flag silver items with any discount label (even ``''`` or ``'0'``) or a positive discount amount. Never null."""
    return (
        col("discounts").isNotNull() | (col("discount_amount") > 0).eqNullSafe(True)
    ).alias("has_discount")


def stock_flag() -> Column:
    """Convert a silver item's ``in_stock`` to a boolean; null unless it is 0 or 1."""
    return when(col("in_stock").isin(0, 1), col("in_stock") == 1).alias("in_stock")
