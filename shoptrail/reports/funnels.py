"""Conversion funnels from list view to purchase, and checkout abandonment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.measures import is_event, safe_divide
from shoptrail.functions.times import to_micros, micros_between
from shoptrail.models.silver import item_rows_with_product, with_item_totals
from shoptrail.operators.sessions import (
    SESSION_KEY,
    SLOT_KEY,
    Measure,
    join_slots,
    session_slots,
    sessions,
    count_measure,
    with_slot,
)
from shoptrail.runtime import staged
from shoptrail.schemas import (
    CHECKOUT,
    EVENT_ORDER,
    FUNNEL,
    LIST_VIEW,
    PRODUCT_VIEW,
    PURCHASE,
)
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_events, read_silver, session_gap

RECOVERY_WINDOW = timedelta(days=7)


def session_funnel(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count the sessions containing each funnel step, in any order. The last step's share is the conversion rate."""
    totals = sessions(
        events, gap, **{name: count_measure(is_event(name)) for name in FUNNEL}
    ).agg(
        count("*").alias("all_sessions"),
        *(count_if(col(name) > 0).alias(name) for name in FUNNEL),
    )
    steps = (
        struct(
            lit(step).alias("step"),
            lit(name).alias("event_name"),
            col(name).alias("sessions"),
        )
        for step, name in enumerate(FUNNEL, start=1)
    )
    funnel = totals.select(inline(array(*steps)), "all_sessions")
    return funnel.withColumn("session_share", safe_divide("sessions", "all_sessions"))


def product_journeys(
    events: DataFrame, items: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count sessions per product at each step of the ordered funnel: impression, view, checkout, purchase.

    Uses min/max aggregates instead of sorting or scanning each session. The full sequence exists if and only if
    the first view after the first impression precedes the last checkout before the last purchase.
    """
    sort_key = struct(*EVENT_ORDER)
    journey_keys = [*SESSION_KEY, "item_id"]
    bounds = staged(_journey_bounds(events, items, gap))
    journey_steps = (
        item_rows_with_product(
            with_slot(events, gap).filter(is_event(PRODUCT_VIEW, CHECKOUT)), items
        )
        .join(bounds, [*SLOT_KEY, "item_id"])
        .filter(sort_key > col("shown"))
        .groupBy(journey_keys)
        .agg(
            F.min(when(is_event(PRODUCT_VIEW), sort_key)).alias("view"),
            F.max(when(is_event(CHECKOUT), sort_key)).alias("checkout"),
            F.max(
                when(is_event(CHECKOUT) & (sort_key < col("bought")), sort_key)
            ).alias("paid_checkout"),
        )
    )
    return (
        bounds.select("item_id", "is_first_slot")
        .unionByName(journey_steps, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            count_if("is_first_slot").alias("listed"),
            count("view").alias("viewed"),
            count_if(col("view") < col("checkout")).alias("checked_out"),
            count_if(col("view") < col("paid_checkout")).alias("purchased"),
        )
    )


def _journey_bounds(events: DataFrame, items: DataFrame, gap: timedelta) -> DataFrame:
    """Return each listed product's first impression (``shown``) and last purchase (``bought``) per session.

    Both are repeated for each slot containing the product, so the join for a long session is spread across tasks.
    """
    sort_key = struct(*EVENT_ORDER)
    journey_window = Window.partitionBy(*SESSION_KEY, "item_id")
    return (
        item_rows_with_product(
            join_slots(
                events.filter(is_event(*FUNNEL)), session_slots(events, gap), gap
            ),
            items,
        )
        .groupBy("item_id", *SESSION_KEY, "slot")
        .agg(
            F.min(when(is_event(LIST_VIEW), sort_key)).alias("first_listing"),
            F.max(when(is_event(PURCHASE), sort_key)).alias("last_purchase"),
        )
        .select(
            "item_id",
            *SESSION_KEY,
            "slot",
            (col("slot") == F.min("slot").over(journey_window)).alias("is_first_slot"),
            F.min("first_listing").over(journey_window).alias("shown"),
            F.max("last_purchase").over(journey_window).alias("bought"),
        )
        .filter(col("shown").isNotNull())
    )


def abandoned_checkouts(
    events: DataFrame,
    items: DataFrame,
    gap: timedelta = SESSION_GAP,
    recovery_window: timedelta = RECOVERY_WINDOW,
) -> DataFrame:
    """Return checkouts with no subsequent purchase in the same session, along with their basket value.

    ``recovered_at`` is the time of the user's next purchase, if it falls within ``recovery_window``.
    """
    purchased_at = when(is_event(PURCHASE), col("event_timestamp"))
    slots = session_slots(
        events,
        gap,
        first_order=Measure(F.min, purchased_at),
        last_order=Measure(F.max, purchased_at),
    )
    later_slots_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    purchase_times = slots.select(
        *SLOT_KEY,
        F.max("last_order").over(Window.partitionBy(SESSION_KEY)).alias("last_order"),
        F.min("first_order").over(later_slots_window).alias("next_order"),
    )
    checkouts = join_slots(events.filter(is_event(CHECKOUT)), purchase_times, gap)
    abandoned = checkouts.filter(
        col("last_order").isNull() | (col("last_order") < col("event_timestamp"))
    )
    is_recovered = micros_between("event_timestamp", "next_order") <= to_micros(
        recovery_window
    )
    return with_item_totals(abandoned, items).select(
        "event_id",
        "user_id",
        col("event_timestamp").alias("checkout_at"),
        "item_rows",
        col("amount").alias("basket_value"),
        when(is_recovered, col("next_order")).alias("recovered_at"),
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of sessions that reach each step from list view to purchase."""
    return session_funnel(
        read_events(spark, data_dir), gap=session_gap(spark, data_dir)
    )


def ordered_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of sessions per product that reach each funnel step in order."""
    return product_journeys(
        *read_silver(spark, data_dir), gap=session_gap(spark, data_dir)
    )


def checkout_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkouts that did not lead to a purchase in the same session."""
    return abandoned_checkouts(
        *read_silver(spark, data_dir), gap=session_gap(spark, data_dir)
    )
