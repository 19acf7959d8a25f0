"""Type 2 slowly changing dimensions (SCD2) for products and users."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models.dimensions import platform_versions, product_versions
from shoptrail.operators.incremental import filter_by_batch_keys
from shoptrail.operators.skew import salted_join
from shoptrail.runtime import new_work_dir
from shoptrail.schemas import (
    BOOLEAN,
    INT,
    LONG,
    PRODUCT_ATTRIBUTES,
    STRING,
    TIMESTAMP,
    build_schema,
    texts,
)
from shoptrail.sources.dataset import CUTOFF, read_events, read_silver, split_by_arrival
from shoptrail.sources.tables import SnapshotTable

_VALIDITY_FIELDS = build_schema(
    valid_from=TIMESTAMP, valid_to=TIMESTAMP, is_current=BOOLEAN
)
PRODUCT_HISTORY = build_schema(
    build_schema(item_id=STRING, version=INT),
    texts(*PRODUCT_ATTRIBUTES),
    _VALIDITY_FIELDS,
    item_rows=LONG,
)
PLATFORM_HISTORY = build_schema(
    build_schema(user_id=STRING, version=INT, platform=STRING),
    _VALIDITY_FIELDS,
    events=LONG,
)


def merge_platform_history(
    table: SnapshotTable, all_events: DataFrame, batch: DataFrame
) -> None:
    """Update the platform history for a ``batch`` of events, where ``all_events`` holds every event so far.

    A late event may split a closed version, so all versions are rebuilt for the users in the batch. Other
    users' versions are unchanged.
    """
    rebuilt_versions = platform_versions(
        filter_by_batch_keys(batch, all_events, ["user_id"], spread_by="event_id")
    )
    unchanged_versions = salted_join(
        table.read(),
        batch.select("user_id").distinct(),
        ["user_id"],
        "left_anti",
        spread_by="version",
    )
    table.write(unchanged_versions.unionByName(rebuilt_versions))


def dim_items_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product history, with a new version whenever the name, brand or categories change."""
    table = SnapshotTable(
        spark, new_work_dir(spark, "product_history"), PRODUCT_HISTORY
    )
    table.write(product_versions(*read_silver(spark, data_dir)))
    return table.read()


def dim_users_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write the platform history for the events received before ``cutoff``, merge in the rest, and return it."""
    events = read_events(spark, data_dir)
    initial_batch, incremental_batch = split_by_arrival(events, cutoff)
    table = SnapshotTable(
        spark, new_work_dir(spark, "platform_history"), PLATFORM_HISTORY
    )
    table.write(platform_versions(initial_batch))
    merge_platform_history(table, events, incremental_batch)
    return table.read()
