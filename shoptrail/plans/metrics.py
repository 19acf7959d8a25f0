"""The metrics layer: precomputed aggregates that dashboards read instead of the fact tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from shoptrail.functions.measures import STEP_EVENTS, revenue, step_counts
from shoptrail.functions.times import on_dates, utc_date, within_days
from shoptrail.models.silver import event_dates, last_load_date, item_rows_with_list
from shoptrail.reports.products import product_funnels
from shoptrail.runtime import new_work_dir
from shoptrail.schemas import (
    DATE,
    DOUBLE,
    LONG,
    MONEY_TOTAL,
    STRING,
    TIMESTAMP,
    build_schema,
)
from shoptrail.settings import LOOKBACK_DAYS
from shoptrail.sources.dataset import CUTOFF, read_silver, split_by_arrival
from shoptrail.sources.tables import Table

LIST_METRICS = build_schema(
    event_date=DATE,
    item_list_name=STRING,
    impressions=LONG,
    views=LONG,
    users=LONG,
    revenue=MONEY_TOTAL,
    last_received_at=TIMESTAMP,
)
PRODUCT_METRICS = build_schema(
    as_of=DATE,
    item_id=STRING,
    **dict.fromkeys(STEP_EVENTS, LONG),
    conversion=DOUBLE,
    revenue=MONEY_TOTAL,
)


class MetricsLayer:
    """The metric tables under ``root`` and their refresh jobs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.lists = Table(
            spark, f"{root}/list_metrics", LIST_METRICS, partition_by=("event_date",)
        )
        self.products = Table(
            spark, f"{root}/product_metrics", PRODUCT_METRICS, partition_by=("as_of",)
        )

    def refresh_lists(
        self, events: DataFrame, items: DataFrame, received_from: datetime | None = None
    ) -> None:
        """Upsert metrics for each (date, list) pair with item rows received at or after ``received_from``.

        Refreshes all pairs if ``received_from`` is None. Distinct user counts are not additive, so each affected
        date is recomputed from all of its events, not just the new ones.
        """
        if received_from is None:
            metrics = _daily_list_metrics(events, items)
        else:
            affected_dates = event_dates(
                events.filter(col("received_at") >= received_from)
            )
            recomputed = _daily_list_metrics(
                events.filter(on_dates("event_timestamp", affected_dates)), items
            )
            metrics = recomputed.filter(col("last_received_at") >= received_from)
        self.lists.upsert(metrics, ["event_date", "item_list_name"])

    def refresh_products(
        self,
        events: DataFrame,
        items: DataFrame,
        as_of: date | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> None:
        """Compute product metrics for the lookback window ending on ``as_of``, and overwrite that date's partition.

        ``as_of`` defaults to the date of the last load, since device clocks are unreliable.
        """
        as_of = as_of or last_load_date(events)
        recent_events = events.filter(
            within_days("event_timestamp", as_of, lookback_days)
        )
        self.products.replace_partitions(
            product_funnels(recent_events, items).withColumn("as_of", lit(as_of))
        )


def _daily_list_metrics(events: DataFrame, items: DataFrame) -> DataFrame:
    return (
        item_rows_with_list(events, items)
        .groupBy(utc_date("event_timestamp").alias("event_date"), "item_list_name")
        .agg(
            *step_counts("impressions", "views"),
            count_distinct("user_id").alias("users"),
            revenue(),
            F.max("received_at").alias("last_received_at"),
        )
    )


def list_metrics_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write daily list metrics as of ``cutoff``, refresh them incrementally with later loads, and return the table."""
    events, items = read_silver(spark, data_dir)
    layer = MetricsLayer(spark, new_work_dir(spark, "metrics"))
    layer.refresh_lists(split_by_arrival(events, cutoff)[0], items)
    layer.refresh_lists(events, items, received_from=cutoff)
    return (
        layer.lists.read()
        .withColumn("refreshed", col("last_received_at") >= cutoff)
        .drop("last_received_at")
    )


def lookback_product_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write product metrics for the lookback window to a new metrics layer, and return them."""
    layer = MetricsLayer(spark, new_work_dir(spark, "metrics"))
    layer.refresh_products(*read_silver(spark, data_dir), as_of, lookback_days)
    return layer.products.read()
