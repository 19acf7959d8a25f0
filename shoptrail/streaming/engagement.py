"""List engagement from an event stream: hourly metrics and attribution of product views to impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from shoptrail.functions.measures import ctr, is_event, revenue, step_counts
from shoptrail.functions.times import (
    to_micros,
    micros_between,
    utc_date,
    utc_hour_start,
)
from shoptrail.models.journeys import CLICK_WINDOW
from shoptrail.models.silver import (
    event_dates,
    item_rows_with_list,
    item_rows_with_product,
)
from shoptrail.operators.incremental import filter_by_batch_keys
from shoptrail.operators.ordered import AsOfSide, match_as_of
from shoptrail.operators.sessions import SLOT_KEY, with_slot
from shoptrail.operators.sieve import BloomFilter
from shoptrail.runtime import new_work_dir
from shoptrail.schemas import (
    DATE,
    INT,
    LIST_VIEW,
    LONG,
    MONEY_TOTAL,
    PRODUCT_VIEW,
    STRING,
    TIMESTAMP,
    build_schema,
    texts,
)
from shoptrail.sources.dataset import read_silver
from shoptrail.sources.tables import Table, bloom_filter_options, day_partitioned_table
from shoptrail.streaming.running import REPLAY_BATCHES, BatchwiseJob

_LIST_HOUR_SCHEMA = build_schema(hour_start=TIMESTAMP, item_list_name=STRING)
_LIST_METRICS_SCHEMA = build_schema(
    interactions=LONG, impressions=LONG, views=LONG, revenue=MONEY_TOTAL
)
ATTRIBUTED_VIEW_SCHEMA = build_schema(
    texts(
        "view_record_id", "impression_record_id", "user_id", "item_id", "item_list_name"
    ),
    position_in_list=INT,
    delay_micros=LONG,
)
_TOUCHPOINT_SCHEMA = build_schema(
    texts("user_id", "item_id", "event_name", "item_record_id", "item_list_name"),
    item_list_index=INT,
    event_timestamp=TIMESTAMP,
    day=DATE,
    batch_id=LONG,
)


def partition_items_by_arrival(
    events: DataFrame, items: DataFrame, output_dir: str
) -> DataFrame:
    """Write a one-time copy of the items partitioned by their event's ``arrival_date``, for per-batch partition pruning.

    A store's silver items don't need this copy: they are partitioned by load and indexed by event.
    """
    dated_items = items.join(
        events.select("event_id", utc_date("received_at").alias("arrival_date")),
        "event_id",
    )
    table = Table(
        items.sparkSession,
        output_dir,
        dated_items.schema,
        ("arrival_date",),
        options=bloom_filter_options("event_id"),
    )
    table.append(dated_items)
    return table.read()


class HourlyListMetricsJob(BatchwiseJob):
    """Maintains metrics per list and event-time hour, joining events to their rows in ``items``.

    The table is the only state, so late events are never dropped. Each micro-batch reads only the affected
    day partitions and is counted exactly once.
    """

    def __init__(self, root: str, items: DataFrame) -> None:
        super().__init__(root)
        self.items = items
        self._table = day_partitioned_table(
            items.sparkSession,
            f"{root}/hours",
            build_schema(_LIST_HOUR_SCHEMA, _LIST_METRICS_SCHEMA),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch's metrics into the stored hourly totals."""
        group_key = ["day", *_LIST_HOUR_SCHEMA.names]
        sum_exprs = [F.sum(name).alias(name) for name in _LIST_METRICS_SCHEMA.names]
        events = batch.withColumns(
            {
                "day": utc_date("event_timestamp"),
                "hour_start": utc_hour_start("event_timestamp"),
            }
        )
        batch_metrics = (
            item_rows_with_list(events, _get_batch_items(batch, self.items))
            .groupBy(group_key)
            .agg(
                count("*").alias("interactions"),
                *step_counts("impressions", "views"),
                revenue(),
            )
        )
        self._table.fold_in(
            batch_metrics, lambda df: df.groupBy(group_key).agg(*sum_exprs), batch_id
        )

    def read(self) -> DataFrame:
        """Return one row of metrics for each hour and list that has item rows."""
        return self._table.read().select(
            *_LIST_HOUR_SCHEMA.names,
            "interactions",
            "impressions",
            "views",
            ctr(),
            "revenue",
        )


class ViewAttributionJob(BatchwiseJob):
    """Matches each product view to the user's latest impression of that product within ``CLICK_WINDOW``.

    Views and impressions may arrive in either order and arbitrarily late. A stream-stream join would need unbounded
    state, and would pair every view with every impression. Instead, both are stored in date partitions, and each
    micro-batch recomputes attribution only for its own users, around the timestamps of its events.
    """

    def __init__(self, root: str, items: DataFrame) -> None:
        super().__init__(root)
        self.items = items
        self._touches = Table(
            items.sparkSession,
            f"{root}/touches",
            _TOUCHPOINT_SCHEMA,
            partition_by=("day", "batch_id"),
        )
        self._table = day_partitioned_table(
            items.sparkSession, f"{root}/views", ATTRIBUTED_VIEW_SCHEMA
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Attribute the micro-batch's views, and reattribute stored views that its impressions may have led to."""
        view_events = batch.filter(is_event(LIST_VIEW, PRODUCT_VIEW))
        touchpoints = item_rows_with_product(
            view_events, _get_batch_items(view_events, self.items)
        )
        partition_columns = {
            "day": utc_date("event_timestamp"),
            "batch_id": lit(batch_id),
        }
        self._touches.replace_partitions(touchpoints.withColumns(partition_columns))

        shifted_times = (
            timestamp_micros(
                unix_micros("event_timestamp") + n * to_micros(CLICK_WINDOW)
            )
            for n in (-1, 0, 1)
        )
        lookup_time = explode(array(*shifted_times)).alias("event_timestamp")
        affected_slots = with_slot(
            view_events.select("user_id", lookup_time), CLICK_WINDOW
        )
        stored_touchpoints = with_slot(
            self._touches.read_partitions(day=event_dates(affected_slots)), CLICK_WINDOW
        )
        # Slots are selected in full, so any impression missing for a view is older than the one it matches here.
        # For the same reason, Bloom filter false positives don't affect the result.
        candidates = BloomFilter(affected_slots, SLOT_KEY).passing(stored_touchpoints)
        viewed_filter = BloomFilter(
            candidates.filter(is_event(PRODUCT_VIEW)), ["user_id", "item_id"]
        )
        self._table.upsert(
            _match_views_to_impressions(viewed_filter.passing(candidates)),
            ["view_record_id"],
        )

    def read(self) -> DataFrame:
        """Return one row per view with a matching impression."""
        return self._table.read().select(ATTRIBUTED_VIEW_SCHEMA.names)


def _get_batch_items(batch: DataFrame, items: DataFrame) -> DataFrame:
    if "arrival_date" in items.columns:
        arrival_dates = [
            day for (day,) in batch.select(utc_date("received_at")).distinct().collect()
        ]
        items = items.filter(col("arrival_date").isin(arrival_dates))
    return filter_by_batch_keys(batch, items, ["event_id"])


def _match_views_to_impressions(touchpoints: DataFrame) -> DataFrame:
    views = AsOfSide(is_event(PRODUCT_VIEW), ["item_record_id", "day"])
    impressions = AsOfSide(
        is_event(LIST_VIEW), ["item_record_id", "item_list_name", "item_list_index"]
    )
    matched = match_as_of(
        touchpoints, ["user_id", "item_id"], "event_timestamp", views, impressions
    )
    return matched.select(
        col("item_record_id").alias("view_record_id"),
        col("match.item_record_id").alias("impression_record_id"),
        "user_id",
        "item_id",
        "match.item_list_name",
        col("match.item_list_index").alias("position_in_list"),
        micros_between("match.event_timestamp", "event_timestamp").alias(
            "delay_micros"
        ),
        "day",
    ).filter(col("delay_micros") <= to_micros(CLICK_WINDOW))


def stream_list_metrics(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the silver events, and return the final hourly metrics of every list."""
    events, items = read_silver(spark, data_dir)
    root = new_work_dir(spark, "list_hours")
    projected_items = items.select("event_id", "item_list_name", "price", "quantity")
    job = HourlyListMetricsJob(
        root, partition_items_by_arrival(events, projected_items, f"{root}/items")
    )
    job.replay(
        events.select("event_id", "event_timestamp", "event_name", "received_at"),
        batches,
    )
    return job.read()


def stream_click_attribution(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the silver events, and return each product view with the impression that led to it."""
    events, items = read_silver(spark, data_dir)
    root = new_work_dir(spark, "view_attribution")
    projected_items = items.select(
        "event_id", "item_record_id", "item_id", "item_list_name", "item_list_index"
    )
    job = ViewAttributionJob(
        root, partition_items_by_arrival(events, projected_items, f"{root}/items")
    )
    job.replay(
        events.select(
            "event_id", "user_id", "event_timestamp", "event_name", "received_at"
        ),
        batches,
    )
    return job.read()
