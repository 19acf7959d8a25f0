"""User journey transformations shared by several reports and machine learning models."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.measures import is_event
from shoptrail.functions.times import to_micros, micros_between
from shoptrail.models.silver import item_rows_with_product
from shoptrail.operators.ordered import with_next
from shoptrail.operators.sessions import SESSION_KEY, with_session_number
from shoptrail.schemas import EVENT_ORDER, LIST_VIEW, PRODUCT_VIEW
from shoptrail.settings import SESSION_GAP

CLICK_WINDOW = timedelta(minutes=30)
_PRODUCTS_PER_BLOCK = 100
_BLOCK_KEY = ["next_event_id", "block"]


def get_event_products(
    events: DataFrame, items: DataFrame, event_name: str
) -> DataFrame:
    """Return the distinct ``(event_id, item_id)`` pairs for events named ``event_name``, excluding null item ids."""
    return (
        item_rows_with_product(events.filter(is_event(event_name)), items)
        .select("event_id", "item_id")
        .distinct()
    )


def has_next_within(max_gap: timedelta) -> Column:
    """Check whether a next event occurs at most ``max_gap`` later. Requires the ``next`` column from ``with_next``."""
    return (
        micros_between("event_timestamp", "next.event_timestamp") <= to_micros(max_gap)
    ).eqNullSafe(True)


def add_entry_transitions(transitions: DataFrame) -> DataFrame:
    """Add entry transitions, with a null ``source``, to the transition counts (``source``, ``target``, ``steps``).

    The input must include exit transitions, with a null ``target``. Every visit to a state then has exactly one
    outgoing transition, so the state's entry count is its outflow minus its inflow.
    """
    null_source = lit(None).cast("string")

    def build_flow(source: Column, target: str, sign: int) -> Column:
        return struct(
            source.alias("source"),
            col(target).alias("target"),
            (col("steps") * sign).alias("steps"),
        )

    flows = array(
        build_flow(col("source"), "target", 1),
        build_flow(null_source, "source", 1),
        build_flow(null_source, "target", -1),
    )
    extra_cols = [
        name
        for name in transitions.columns
        if name not in ("source", "target", "steps")
    ]
    has_source = col("source").isNotNull()
    return (
        transitions.select(inline(flows), *extra_cols)
        .groupBy("source", "target")
        .agg(
            F.sum("steps").alias("steps"),
            *(F.max(when(has_source, col(name))).alias(name) for name in extra_cols)
        )
        .filter(col("steps") > 0)
    )


def count_product_transitions(
    events: DataFrame, items: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count the transitions (``moves``) from ``item_id`` to a different ``next_item_id``.

    A transition links consecutive product views in a session, ignoring any other events in between. To limit skew,
    views with many products are split into blocks, which are joined to the previous view in separate tasks.
    """
    views = with_session_number(events, gap).filter(is_event(PRODUCT_VIEW))
    views_with_next = with_next(views, SESSION_KEY, EVENT_ORDER, ["event_id"])
    viewed_products = get_event_products(events, items, PRODUCT_VIEW)
    num_blocks = ceil(
        count("*").over(Window.partitionBy("event_id")) / _PRODUCTS_PER_BLOCK
    )
    targets = viewed_products.select(
        "event_id", pmod(xxhash64("item_id"), num_blocks), "item_id"
    ).toDF(*_BLOCK_KEY, "next_item_id")
    # The join can fan out from few rows to many pairs, so fix the partition count instead of sizing it to the input.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        views_with_next.select("event_id", col("next.event_id").alias("next_event_id"))
        .join(targets.select(_BLOCK_KEY).distinct(), "next_event_id")
        .join(viewed_products, "event_id")
        .repartition(num_partitions, *_BLOCK_KEY)
        .join(targets.repartition(num_partitions, *_BLOCK_KEY), _BLOCK_KEY)
        .filter(col("item_id") != col("next_item_id"))
        .groupBy("item_id", "next_item_id")
        .agg(count("*").alias("moves"))
    )


def label_impressions(
    events: DataFrame, items: DataFrame, click_window: timedelta = CLICK_WINDOW
) -> DataFrame:
    """Return each product list impression with its event's columns, labeled with ``clicked`` and ``clicked_at``.

    An impression counts as clicked if the user's very next event is a view of that product within ``click_window``.
    """
    events_with_next = with_next(
        events, ["user_id"], EVENT_ORDER, ["event_id", "event_name", "event_timestamp"]
    )
    next_is_product_view = has_next_within(click_window) & (
        col("next.event_name") == PRODUCT_VIEW
    )
    # Unclicked lists join on their own event id, which matches no product view. Null join keys would skew one task.
    join_key = when(next_is_product_view, col("next.event_id")).otherwise(
        col("event_id")
    )
    list_views = events_with_next.filter(is_event(LIST_VIEW)).withColumn(
        "view_id", join_key
    )
    viewed_products = (
        get_event_products(events, items, PRODUCT_VIEW)
        .toDF("view_id", "item_id")
        .withColumn("opened", lit(True))
    )
    is_clicked = col("opened").isNotNull()
    return (
        item_rows_with_product(list_views, items)
        .join(viewed_products, ["view_id", "item_id"], "left")
        .withColumns(
            {
                "clicked": is_clicked,
                "clicked_at": when(is_clicked, col("next.event_timestamp")),
            }
        )
        .drop("view_id", "next", "opened")
    )
